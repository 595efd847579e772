"""Helpers for processing strings and lists as flat NumPy arrays within a task.

Rows are concatenated into one array. Their *bounds* are the start offset of each row, followed by
the end offset of the last row.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels hold several 8-byte values per byte of text, and are fastest when these fit in CPU cache.
SLICE_BYTES = 1 << 19


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and bounds of a list array, treating null lists as empty."""
    return list_array.flatten(), bounds_from_sizes(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and bounds. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lists(elements: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from elements and bounds. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), elements)


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's ids into one binary value of little-endian 32-bit integers."""
    return to_binary_array(ids.astype("<i4", copy=False), 4 * bounds).cast(pa.binary())


def iter_row_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `size` elements each, without splitting any row."""
    return (
        slice(*endpoints)
        for endpoints in pairwise(run_bounds(bounds[:-1] // size).tolist())
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column of each is small enough for the kernels."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_row_slices(flatten_bytes(batch["text"])[1])
        )


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def bounds_from_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that start wherever `is_run_start` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive elements that are equal in all columns."""
    return bounds_from_mask(run_start_mask(*columns))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are present in `sorted_array`."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def sort_records(records: np.ndarray, *fields: str) -> np.ndarray:
    """Return the records sorted by the given fields."""
    keys = [records[name] for name in reversed(fields)]
    return records.take(np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0]))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)
