"""Byte or word ranges within a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinfold.llm.arrays import coverage_mask, lengths_to_offsets, run_start_mask
from kinfold.llm.batches import to_binary_array, to_list_array

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint, non-adjacent half-open ranges, each within one row's text."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def merged(cls, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> "Spans":
        """Merge overlapping and adjacent ranges within each row."""
        base = rows.astype(np.int64) * (int(stops.max(initial=0)) + 1)
        order = np.argsort(base + starts, kind="stable")
        rows = rows[order]
        base = base[order]
        starts = starts[order].astype(np.int64)
        max_stops = np.maximum.accumulate(base + stops[order])
        is_start = run_start_mask(rows)
        is_start[1:] |= (base + starts)[1:] > max_stops[:-1]
        return cls(
            rows[is_start], starts[is_start], (max_stops - base)[np.roll(is_start, -1)]
        )

    def lists(self, num_rows: int) -> pa.Array:
        """Return the list of spans for each of ``num_rows`` rows, as ``SPANS_TYPE``."""
        spans = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return to_list_array(num_rows, self.rows, spans)

    def absolute(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert row-relative starts and stops to absolute positions using the row offsets."""
        return offsets[self.rows] + self.starts, offsets[self.rows] + self.stops


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove sorted byte ranges, each within one text, from the texts at ``offsets`` in ``data``."""
    removed_before = lengths_to_offsets(stops - starts)[
        np.searchsorted(starts, offsets)
    ]
    return to_binary_array(
        data[~coverage_mask(len(data), starts, stops)], offsets - removed_before
    )
