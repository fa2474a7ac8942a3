"""Tokenization of page batches, and the token runs (n-grams) used to compare pages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinfold.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    run_start_mask,
)
from kinfold.llm.spans import Spans
from kinfold.llm.suffix_arrays import build_lcp_array, sort_suffixes
from kinfold.llm.words import Words

# Word tokens have the ``_WORD`` bit set, so even their sketches never collide with block markers.
_BLOCK_START, _BLOCK_END, _WORD = range(3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize pages with one block per line, returning the concatenated tokens and page offsets.

    Each block is encoded as a start token, the 64-bit hash of each word, and an end token.
    """
    blocks = pc.split_pattern(texts, "\n")
    words = Words.split(blocks.flatten().cast(pa.binary()))
    codes, vocabulary = words.encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    boundaries = lengths_to_offsets(words.counts + 2)
    tokens = np.full(boundaries[-1], _BLOCK_END, dtype=np.uint64)
    tokens[boundaries[:-1]] = _BLOCK_START
    tokens[concat_ranges(boundaries[:-1] + 1, words.counts)] = (hashes | _WORD)[codes]
    return tokens, boundaries[lengths_to_offsets(blocks.value_lengths().to_numpy())]


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Truncate tokens to 16 bits. Equal runs stay equal, and distinct runs rarely collide."""
    return tokens.astype(np.uint16)


def _find_block_boundaries(tokens: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(tokens == _BLOCK_START), len(tokens))


@dataclass(frozen=True)
class Runs:
    """Sliding windows of ``width`` tokens within blocks. A shorter block forms a single run."""

    width: int
    pages: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray, width: int) -> "Runs":
        """Build all runs, in order, for the pages starting at ``offsets``."""
        boundaries = _find_block_boundaries(tokens)
        block_sizes = np.diff(boundaries)
        counts = np.maximum(block_sizes - width + 1, 1)
        starts = concat_ranges(boundaries[:-1], counts)
        stops = starts + np.repeat(np.minimum(block_sizes, width), counts)
        return cls(
            width,
            np.repeat(find_sequence_indices(offsets, boundaries[:-1]), counts),
            starts,
            stops,
        )

    def take(self, selection: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(
            self.width,
            self.pages[selection],
            self.starts[selection],
            self.stops[selection],
        )

    def union(self, other: "Runs") -> "Runs":
        """Concatenate these runs with other runs from the same token stream."""
        return Runs(
            max(self.width, other.width),
            np.append(self.pages, other.pages),
            np.append(self.starts, other.starts),
            np.append(self.stops, other.stops),
        )

    def suffix_groups(self, tokens: np.ndarray) -> np.ndarray:
        """Assign equal runs the same group id, using their adjacency in the suffix array."""
        lengths = np.full(len(tokens), self.width)
        lengths[self.starts] = self.stops - self.starts
        suffix_array = sort_suffixes(tokens)
        group_ids = np.empty(len(tokens), dtype=np.int64)
        group_ids[suffix_array] = np.cumsum(
            build_lcp_array(tokens, suffix_array) < lengths[suffix_array]
        )
        return group_ids[self.starts]

    def hashes(self, tokens: np.ndarray, seeds: pa.Array) -> np.ndarray:
        """Hash each run's tokens with its page's seed, giving a key that is stable across batches."""
        hashes = seeds.to_numpy().view(np.uint64)[self.pages]
        last_indices = self.stops - 1
        for offset in range(self.width):
            token = tokens[np.minimum(self.starts + offset, last_indices)]
            hashes = (hashes >> 29 ^ hashes) * _HASH_MULTIPLIER + token
        return hashes.view(np.int64)

    def count_pages(self, labels: np.ndarray) -> tuple["Runs", np.ndarray]:
        """Return a representative run and the distinct page count for each label."""
        order = np.argsort(labels, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(labels[order]))
        cumulative_pages = lengths_to_offsets(
            run_start_mask(labels[order], self.pages[order])
        )
        return self.take(order[group_starts]), np.diff(
            cumulative_pages[np.append(group_starts, len(order))]
        )

    def fill_blocks(self, tokens: np.ndarray, min_coverage: float) -> np.ndarray:
        """Flag blocks where the fraction of tokens covered by runs is at least ``min_coverage``."""
        spans = Spans.merged(np.zeros_like(self.starts), self.starts, self.stops)
        cumulative_covered = lengths_to_offsets(
            coverage_mask(len(tokens), spans.starts, spans.stops)
        )
        boundaries = _find_block_boundaries(tokens)
        return np.diff(cumulative_covered[boundaries]) >= min_coverage * np.diff(
            boundaries
        )
