"""Vectors as numpy matrices inside tasks, and folding a whole table of them into one small value."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")


def all_finite(vector: str) -> Column:
    """True where the vector is there and none of its entries is null, NaN or infinite."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def whole_numbers(vector: str, scale: int, shift: int = 0) -> Column:
    """Every entry c as the whole number floor(scale * c) + shift."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows all have the same length, as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fold(df: DataFrame, partial: Callable[[pa.RecordBatch], T], merge: Callable[[T, T], T]) -> T | None:
    """Merge ``partial`` of every batch of ``df`` into one value; None for an empty table.

    Each task merges its own batches, a few tasks merge those results, and the driver merges
    what is left: about the square root of the number of shuffle partitions.  The value must
    be small at any size of the table, such as sums per dimension.
    """

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (partial(b) for b in batches if b.num_rows)
        return _as_batch(_merged(values, merge))

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (pickle.loads(v.as_py()) for b in batches for v in b.column(0))
        return _as_batch(_merged(values, merge))

    groups = math.isqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    rows = df.mapInArrow(within_task, "value binary").repartition(groups).mapInArrow(across_tasks, "value binary")
    return _merged((pickle.loads(r.value) for r in rows.collect()), merge)


def _merged(values: Iterator[T], merge: Callable[[T, T], T]) -> T | None:
    first = next(values, None)
    return None if first is None else reduce(merge, values, first)


def _as_batch(value: T | None) -> Iterator[pa.RecordBatch]:
    if value is not None:
        yield pa.record_batch([pa.array([pickle.dumps(value)], pa.binary())], names=["value"])


def add_all(a: tuple, b: tuple) -> tuple:
    """Sums of two tuples of numbers or arrays, entry by entry."""
    return tuple(x + y for x, y in zip(a, b))
