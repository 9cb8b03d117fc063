"""Intermediate tables in the shared folder, written so that little else stays on disk."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from taxkin.session import checkpoint_root
from taxkin.sources.files import locate

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside when it ends.

    Otherwise they stay until the driver happens to collect garbage.
    """
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, takes less room, and leaves no shuffle files behind.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    with shuffles_deleted(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` for tables that are no longer needed after the block; it deletes them."""
    made: list[str] = []

    def store(df: DataFrame) -> DataFrame:
        table = stored(df, name)
        made.extend({os.path.dirname(f) for f in table.inputFiles()})
        return table

    try:
        yield store
    finally:
        for path in made:
            fs, hpath = locate(spark, path)
            fs.delete(hpath, True)
