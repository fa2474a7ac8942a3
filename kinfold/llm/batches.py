"""Rebatch a task's Arrow record batches and convert buffers to and from NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Added to each row's text size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def rebatch_by_size(batches: Batches, target_bytes: int) -> Batches:
    """Rebatch by ``text`` size, ending each batch with the row that reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        start, consumed_bytes = 0, 0
        while (
            last := int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes))
        ) < len(batch):
            yield pa.concat_batches([*buffered, batch[start : last + 1]])
            buffered = []
            remaining_bytes = target_bytes
            start = last + 1
            consumed_bytes = end_offsets[last]
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    # Python workers are reused, so release memory that the next task may need.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Batches, key: str, target_rows: int) -> Batches:
    """Rebatch rows sorted by an integer key, adding whole groups until reaching ``target_rows``."""
    buffered = []
    for batch in batches:
        pending = pa.concat_batches([*buffered, batch])
        boundaries = np.flatnonzero(np.diff(pending[key].to_numpy())) + 1
        start = 0
        while (index := np.searchsorted(boundaries, start + target_rows)) < len(
            boundaries
        ):
            yield pending[start : boundaries[index]]
            start = int(boundaries[index])
        buffered = [pending[start:]]
    yield from filter(len, buffered)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a binary array with no nulls."""
    large_array = values.cast(pa.large_binary())
    _, offsets, data = large_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``data``. Offsets count elements, not bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(num_rows: int, row_indices: np.ndarray, values: pa.Array) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
