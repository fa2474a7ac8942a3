"""Tokenize a batch of texts into words without allocating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.batches import to_binary_array

_SPACE = ord(" ")
_HASH_BATCH_SIZE = 2**16


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    return bytes(_SPACE if is_separator(bytes([byte])) else byte for byte in range(256))


# Byte translation tables that map every separator to a space.
VERBATIM_TABLE = _build_translation_table(bytes.isspace)
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in ``data``, each followed by one space.

    Word ``i`` starts at byte ``offsets[i]``, and text ``t`` starts at word ``texts[t]``. Both
    arrays include a final end offset.
    """

    data: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = VERBATIM_TABLE
    ) -> "Words":
        """Apply ``translation_table`` to non-null binary texts and split them on spaces."""
        raw_texts = texts.to_pylist()
        data = np.frombuffer(
            b" ".join([*raw_texts, b""]).translate(translation_table), np.uint8
        )
        keep_mask = data != _SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:])
        keep_mask[1:] |= keep_mask[:-1]
        data = data[keep_mask]
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in raw_texts], dtype=np.int64)
        )
        return cls(
            data=data,
            offsets=np.append(0, np.flatnonzero(data == _SPACE) + 1),
            texts=np.searchsorted(word_ends, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.texts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def digests(
        self, starts: np.ndarray, stops: np.ndarray, hash_fn: Callable[[bytes], bytes]
    ) -> bytes:
        """Hash ascending word ranges as space-joined text and return the concatenated digests."""
        batch_digests = []
        for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
            byte_starts = self.offsets[
                starts[batch_start : batch_start + _HASH_BATCH_SIZE]
            ]
            byte_ends = (
                self.offsets[stops[batch_start : batch_start + _HASH_BATCH_SIZE]] - 1
            )
            data = self.data[byte_starts[0] : byte_ends[-1]].tobytes()
            bounds = zip(
                (byte_starts - byte_starts[0]).tolist(),
                (byte_ends - byte_starts[0]).tolist(),
                strict=True,
            )
            batch_digests.append(
                b"".join([hash_fn(data[start:end]) for start, end in bounds])
            )
        return b"".join(batch_digests)
