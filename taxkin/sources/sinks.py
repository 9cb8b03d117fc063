"""Writers.  Every write replaces earlier output at the same path, so a rerun gives the same files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` in ``fmt`` (parquet or csv), replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header row and ``NA`` for null, the calculator's input form."""
    return write_table(df, path, fmt="csv")


def replace_partitions(df: DataFrame, path: str, by: str) -> str:
    """Write ``df`` as Parquet under one folder per value of ``by``.

    Only the folders of values in ``df`` are replaced; others keep their files.  Rows are
    spread so that a large value gets several files and small ones don't get one per task.
    """
    spread = df.hint("rebalance", by)
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    return path
