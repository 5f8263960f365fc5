"""Flat NumPy views of Arrow string and list arrays, for use in executor-side code."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowArray = pa.Array | pa.ChunkedArray

# Soft limit on the text a task processes at once. A batch may exceed it by up to one document.
BATCH_BYTES = 4 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_range_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element, given the lengths of consecutive ranges."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integers of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each range independently. Empty ranges sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that each fit in ``target_size``, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def combine_chunks(values: ArrowArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_numpy(values: ArrowArray) -> np.ndarray:
    return combine_chunks(values).to_numpy(zero_copy_only=False)


def byte_lengths(texts: ArrowArray) -> np.ndarray:
    return to_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the ``text`` column of each to roughly ``BATCH_BYTES``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), BATCH_BYTES):
            yield batch[row_slice]


def flatten_strings(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets. Nulls are treated as empty."""
    binary = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``binary`` array from bytes and offsets, like ``to_string_array``."""
    return to_string_array(data, offsets).view(pa.large_binary()).cast(pa.binary())


def flatten_lists(lists: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated elements and offsets. Null lists are treated as empty."""
    lengths = to_numpy(pc.list_value_length(lists).fill_null(0))
    return to_numpy(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if not found."""
    return to_numpy(
        pc.index_in(pa.array(values), pa.array(value_set)).fill_null(len(value_set))
    )


def hash_strings(texts: ArrowArray) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_strings(texts)
    positions = expand_ranges(1, np.diff(offsets)).view(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64((positions << 8 | data) * HASH_MULTIPLIER), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given the edge endpoints."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates on the C heap, which releasing Arrow's memory pool does not trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def releases_memory(function: Callable) -> Callable:
    """Decorate a function to release its working memory on return, before later steps run."""

    @wraps(function)
    def wrapper(*args, **kwargs):
        result = function(*args, **kwargs)
        release_memory()
        return result

    return wrapper
