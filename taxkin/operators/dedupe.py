"""Repeated deliveries: identical rows count once, and one key may not hold two different rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingRowsError(RuntimeError):
    """A source key holds two different rows."""


def fail_where(df: DataFrame, bad, message: str) -> DataFrame:
    """Keep ``df`` unchanged but fail the job as soon as a row satisfies ``bad``.

    The check is a filter inside the plan, so it runs with the query instead of as a
    separate action and cannot be pruned away.
    """
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def unique_by_key(
    df: DataFrame, keys: Sequence[str], source: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per key, failing the job when a key holds two different rows.

    A single aggregation on the key keeps any one copy and compares a hash of every
    column across the copies, so exact repeats collapse with map-side combining.  Only
    the ``keep`` columns (default: all) are carried through the aggregation; the
    comparison always covers the whole row.
    """
    keys = list(keys)
    out_cols = list(df.columns) if keep is None else keys + [c for c in dict.fromkeys(keep) if c not in keys]
    rest = [c for c in out_cols if c not in keys]
    # Wide expressions are written as SQL text: one parse instead of a call per column.
    quoted = ", ".join(f"`{c}`" for c in rest)
    row_hash = "xxhash64(*)"
    grouped = df.groupBy(*keys).agg(
        F.expr(f"any_value(struct({quoted}))").alias("_row"),
        F.expr(f"min({row_hash}) <> max({row_hash})").alias("_conflict"),
    )
    checked = fail_where(
        grouped,
        F.col("_conflict"),
        f"{source}: a key ({', '.join(keys)}) holds two different rows",
    )
    return checked.selectExpr(*[f"`{k}`" for k in keys], "_row.*")
