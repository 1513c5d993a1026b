"""Helpers for the Arrow and NumPy arrays that tasks work on."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the positions at which its values start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose values are the raw `items` between neighbouring `bounds`. The items are not copied."""
    offsets = bounds.astype(np.int64) * items.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(items)],
    )


def slices_by_size(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of a binary array, each with less than `size` bytes before its last value."""
    starts = unpack_binary(values)[1][:-1]
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(starts // size)) + 1, len(values)]
    ):
        yield values[start:end]


def find_run_boundaries(ordered: np.ndarray) -> np.ndarray:
    """The positions at which the runs of equal values start, followed by the end of the last."""
    changes = np.ones(len(ordered) + 1, bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library otherwise keep it for as long as a worker lives."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(0)


def iter_with_memory_release(batches: Iterable[Any]) -> Iterator[Any]:
    """`batches`, with a `release_memory` after the work on each."""
    for batch in batches:
        yield batch
        release_memory()
