"""Arrow batches of bounded size for functions that run in Python tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 1 << 20


def small_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``limit`` bytes, or one longer value.

    Python objects made from a slice then take bounded memory, however many
    rows Spark packs into one Arrow batch.
    """
    for batch in batches:
        start = size = 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def give_back_memory() -> None:
    """Hand memory that Arrow and the C library hold in reserve back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same function for ``mapInArrow``, whose worker gives memory back after each task.

    Python workers outlive their task and wait for the next one, in which another
    stage may need the memory for workers of its own.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return wrapped


def text_or_empty(name: str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
