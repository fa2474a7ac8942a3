"""Vectorized suffix array construction for a single shard.

Operators size each shard to fit in one task; Spark handles partitioning the data into shards.
"""

import numpy as np

from kinfold.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# Number of bytes compared per pass when sorting S-type suffixes. The alphabet has 512 symbols for
# the (byte, suffix type) pairs, plus an end-of-text sentinel.
_STRIDE = 4
_ALPHABET_SIZE = 513


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative keys, packing the index into each key for speed if it fits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)


class _Ranking:
    """A sort order that is refined incrementally until no ties remain.

    ``order`` maps each slot to its item. Tied items share a ``rank`` equal to their group's first
    slot plus one. A trailing sentinel rank of zero represents positions past the last item.
    """

    def __init__(self, keys: np.ndarray):
        self.order = np.arange(len(keys))
        self.rank = np.zeros(len(keys) + 1, dtype=np.int64)
        self.tied = self.refine(np.arange(len(keys)), keys)

    def refine(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the tied groups in ``slots`` by secondary keys and return the slots still tied."""
        items = self.order[slots]
        keys = self.rank[items] * (int(keys.max(initial=0)) + 1) + keys
        key_order = _stable_argsort(keys)
        items = items[key_order]
        boundary_mask = run_start_mask(keys[key_order])
        self.order[slots] = items
        self.rank[items] = np.maximum.accumulate(boundary_mask * (slots + 1))
        boundary_mask[:-1] &= boundary_mask[1:]
        return slots.compress(~boundary_mask)

    def by_doubling(self) -> np.ndarray:
        """Break ties by prefix doubling (ranks at offsets 1, 2, 4, ...) and return the order."""
        step = 1
        while len(self.tied):
            next_ranks = self.rank.take(self.order[self.tied] + step, mode="clip")
            self.tied = self.refine(self.tied, next_ranks)
            step *= 2
        return self.order


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative integers, such as word ids, by prefix doubling."""
    return _Ranking(symbols).by_doubling()


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort the S-type suffixes, i.e. those smaller than their successors (stage one).

    Suffixes are compared bytewise up to the next S-type suffix, whose rank breaks any remaining
    tie.
    """
    starts = np.flatnonzero(is_s_type)
    gaps = np.diff(starts, append=len(text))
    symbols = np.pad(text.astype(np.int16) * 2 + is_s_type + 1, (0, _STRIDE))

    def build_sort_keys(positions: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(positions), dtype=np.int64)
        for offset in range(_STRIDE):
            keys = keys * _ALPHABET_SIZE + symbols[offset:][positions]
        return keys

    ranking = _Ranking(build_sort_keys(starts))
    slots, depth = ranking.tied, _STRIDE
    while len(slots := slots[gaps[ranking.order[slots]] >= depth]):
        slots = ranking.refine(
            slots, build_sort_keys(starts[ranking.order[slots]] + depth)
        )
        depth += _STRIDE
    return starts[ranking.by_doubling()]


def two_stage_sort(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte sequence (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the
    end of their first byte's bucket. Each remaining L-type suffix sorts after its successor, so
    its position can be induced by scanning the buckets in ascending order.
    """
    suffix_array = np.empty(len(text), dtype=np.int64)
    if not len(text):
        return suffix_array
    run_starts = np.flatnonzero(run_start_mask(text))
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type = np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], False), run_lengths
    )
    preceding_repeats = np.zeros(len(text), dtype=np.int64)
    preceding_repeats[run_starts + run_lengths - 1] = run_lengths - 1
    prev_bytes = np.pad(text[:-1], (1, 0))

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_suffixes = _sort_s_type_suffixes(text, is_s_type)
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        first_bytes = text[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        # A run of identical bytes induces suffixes into its own bucket, shortest first.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        run_ends = run_ends.compress(preceding_repeats[run_ends] > 0)
        if len(run_ends):
            distances = concat_ranges(1, preceding_repeats[run_ends])
            induce(
                (np.repeat(run_ends, preceding_repeats[run_ends]) - distances)[
                    _stable_argsort(distances)
                ]
            )
        bucket = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induce(bucket.compress(prev_bytes[bucket] > byte) - 1)
    return suffix_array


class SuffixMatcher:
    """Computes common prefix lengths for suffix pairs of one sequence, eight bytes at a time."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._width = symbols.itemsize
        padded = symbols.tobytes() + bytes(8)
        self._blocks = np.ndarray(self._size + 1, "<u8", padded, strides=(self._width,))

    def lengths(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each suffix pair's common prefix length in symbols, capped at its limit."""
        max_lengths = self._size - np.maximum(left, right)
        max_lengths = max_lengths if limits is None else np.minimum(max_lengths, limits)
        match_lengths = np.zeros(len(left), dtype=np.int64)
        pairs, depth = np.arange(len(left)), 0
        while len(pairs):
            diff_bits = (
                self._blocks[left[pairs] + depth] ^ self._blocks[right[pairs] + depth]
            )
            equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            match_lengths[pairs] += equal_bits // (8 * self._width)
            depth += 8 // self._width
            pairs = pairs.compress((diff_bits == 0) & (max_lengths[pairs] > depth))
        return np.minimum(match_lengths, max_lengths)


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If adjacent suffixes also have the same preceding symbol, their LCP is one less than that of
    the pair starting one position earlier in the text, so only the other pairs are compared
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    preceding_symbols = symbols[suffix_array - 1]
    is_irreducible = (
        (preceding_symbols[1:] != preceding_symbols[:-1])
        | (current == 0)
        | (previous == 0)
    )
    current = current.compress(is_irreducible)
    previous = previous.compress(is_irreducible)
    match_ends = np.arange(len(suffix_array))
    match_ends[current] += SuffixMatcher(symbols).lengths(current, previous)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
