"""Wavelet matrix: a sequence stored as bit planes that can be queried without decoding.

Each plane holds one bit of every symbol, most significant bit first. Between planes the symbols
are stably partitioned, zero bits first, so a position maps to the next level by *rank* and back
by *select* (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
"""

from dataclasses import dataclass

import numpy as np

# Block size of the rank directory, which stores the number of set bits before each block.
_BLOCK_BITS = 512
_WORD_BIT_OFFSETS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(65)], dtype=np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` symbols, encoded as indices into its sorted, distinct ``alphabet``.

    ``planes`` is indexed by plane, block and 64-bit word, and ``directory`` by plane and block.
    """

    size: int
    alphabet: np.ndarray
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from fewer than 2**32 small non-negative integers, such as token ids."""
        is_present = np.bincount(symbols) > 0
        alphabet = np.flatnonzero(is_present)
        codes = (
            (np.cumsum(is_present) - is_present)
            .astype(np.min_scalar_type(len(alphabet)))
            .take(symbols)
        )
        depth = max(len(alphabet) - 1, 1).bit_length()
        num_blocks = len(symbols) // _BLOCK_BITS + 1
        planes = np.zeros((depth, num_blocks * _BLOCK_BITS // 8), dtype=np.uint8)
        for level, plane in enumerate(planes):
            is_set = codes & 2 ** (depth - 1 - level) != 0
            plane[: (len(is_set) + 7) // 8] = np.packbits(is_set, bitorder="little")
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        planes = planes.view("<u8").reshape(depth, num_blocks, -1)
        counts = np.bitwise_count(planes).sum(axis=2)
        directory = np.cumsum(counts, axis=1) - counts
        return cls(
            len(symbols), alphabet.astype("<u4"), planes, directory.astype("<u4")
        )

    @classmethod
    def load(
        cls, size: int, alphabet: bytes, planes: bytes, directory: bytes
    ) -> "WaveletMatrix":
        """Deserialize a matrix from the little-endian bytes of its arrays."""
        num_blocks = size // _BLOCK_BITS + 1
        return cls(
            size,
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(planes, "<u8").reshape(
                -1, num_blocks, len(_WORD_BIT_OFFSETS)
            ),
            np.frombuffer(directory, "<u4").reshape(-1, num_blocks),
        )

    def _rank(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of a bit in a plane before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[np.clip(bit_offsets[:, None] - _WORD_BIT_OFFSETS, 0, 64)]
        ones = np.bitwise_count(self.planes[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones += self.directory[level, blocks]
        return np.where(bits, ones, positions - ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the occurrence of a bit at each zero-based rank."""
        ones = self.directory[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
        return positions

    def _zeros(self, level: int) -> int:
        return int(self._rank(level, 0, np.array([self.size]))[0])

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        return self._rank(level, bits, positions) + bits * self._zeros(level)

    def _run(self, symbol: int, start: int, stop: int) -> tuple[list[int], int, int]:
        """Return a symbol's code bits and the leaf-level bounds of its occurrences in a range."""
        code = int(np.searchsorted(self.alphabet, symbol))
        if code == len(self.alphabet) or self.alphabet[code] != symbol:
            return [], 0, 0
        bits = [code >> shift & 1 for shift in reversed(range(len(self.planes)))]
        bounds = np.array([start, stop])
        for level, bit in enumerate(bits):
            bounds = self._descend(level, bit, bounds)
        return bits, *bounds.tolist()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros(len(positions), dtype=np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
            codes = 2 * codes + bits
            positions = self._descend(level, bits, positions)
        return self.alphabet[codes]

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a symbol in the whole sequence or in ``[start, stop)``."""
        _, run_start, run_end = self._run(
            symbol, start, self.size if stop is None else stop
        )
        return run_end - run_start

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return all positions of a symbol in ascending order."""
        bits, run_start, run_end = self._run(symbol, 0, self.size)
        positions = np.arange(run_start, run_end)
        for level, bit in reversed(list(enumerate(bits))):
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all symbols by inverting each level's permutation; much faster than ``access``."""
        codes = np.zeros(self.size, dtype=np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            zeros = np.flatnonzero(bits == 0)
            ones = np.flatnonzero(bits.view(bool))
            lower_codes, codes = codes, np.empty_like(codes)
            codes[zeros] = lower_codes[: len(zeros)]
            codes[ones] = lower_codes[len(zeros) :] | 2**shift
        return self.alphabet.take(codes)
