"""Executor-side NumPy and Arrow helpers. A ragged array of n rows is stored as flat values plus n + 1 ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXCERPT_BATCH_SIZE = 1 << 13


def to_text_array(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert a text column to a single contiguous array, replacing nulls with empty strings."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes``. A slice exceeds the target by at most its last row."""
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = [
        *find_run_starts(sizes_to_offsets(row_bytes)[:-1] // target_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a large string or binary array. The array must have no nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a ragged array to a binary array holding the raw bytes of each row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def excerpts(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Extract ``data[start:end]`` for each pair of positions. The slices may overlap."""
    sizes = (ends - starts).astype(np.int64)
    views = pa.LargeListViewArray.from_arrays(
        starts.astype(np.int64), sizes, pa.array(data)
    )
    batches = (
        views[i : i + _EXCERPT_BATCH_SIZE].flatten()
        for i in range(0, len(views), _EXCERPT_BATCH_SIZE)
    )
    return to_binary_array(
        np.concatenate([data[:0], *batches]), sizes_to_offsets(sizes)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def get_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map flat ``positions`` in a ragged array to their row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(changes(values))


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of non-negative 32-bit integers, assigning one dense code per distinct pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order. Ends are exclusive."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pack_byte_8grams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1).astype(np.uint64)
