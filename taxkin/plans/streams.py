"""Streaming reports over a data folder's calculator results, each a function of (spark, data_dir).

Each call runs the stream to the end of the available input and reads the maintained table
back.  Progress is kept under the session's checkpoint folder, in a place that depends on
the input only: another call goes on where the last one stopped and reads new files alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taxkin.session import checkpoint_root
from taxkin.sources import tables
from taxkin.streaming import results as stream


def _run_dir(spark: SparkSession, name: str, source: str) -> str:
    return stream.run_folder(spark, os.path.join(checkpoint_root(spark), "taxkin-streams", name), source)


def results_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-results table after the whole results stream has arrived."""
    path = tables.table_path(data_dir, tables.TAX_RESULTS)
    run = _run_dir(spark, "current-results", path)
    source = stream.read_results_stream(spark, path)
    q = stream.start_results_upsert(source, os.path.join(run, "table"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return stream.read_current_table(spark, os.path.join(run, "table"))


def result_rows_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct result rows and units per scenario and hour of computation."""
    path = tables.table_path(data_dir, tables.TAX_RESULTS)
    run = _run_dir(spark, "rows-per-hour", path)
    source = stream.read_results_stream(spark, path)
    q = stream.start_hourly_counts(source, os.path.join(run, "counts"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return stream.read_hourly_counts(spark, os.path.join(run, "counts"))
