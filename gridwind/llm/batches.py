"""Helpers for Arrow tasks that read texts: bounded slices and plain values."""

from __future__ import annotations

import functools
import sys
import types
from collections.abc import Iterable, Iterator

import pyarrow as pa

# Text handled at once inside a task. Several NumPy arrays of eight bytes per
# character exist at the same time, so this keeps a task well under 100 MB.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text.

    A single longer text makes a slice of its own; no row is split or dropped.
    """
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def worker_state() -> dict:
    """Values that stay for as long as a Python worker process lives.

    This package's functions travel to the workers by value, so module globals
    start anew in every task; tables and caches that are worth keeping go here.
    """
    return sys.modules.setdefault("_gridwind_worker",
                                  types.ModuleType("_gridwind_worker")).__dict__


def once_per_worker(make):
    """Decorator: compute a function's value for given arguments once per worker process."""
    name = f"{make.__module__}.{make.__qualname__}"

    @functools.wraps(make)
    def kept(*args):
        state = worker_state()
        if (name, args) not in state:
            state[name, args] = make(*args)
        return state[name, args]
    return kept
