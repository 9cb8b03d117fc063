"""Calculator results as a stream: a continuously upserted current-results table and hourly counts.

Both jobs keep their state in Spark's state store under a checkpoint folder, and their
sink writes each micro-batch's changed keys into a folder named for the batch id with
overwrite, so a replayed batch after a restart replaces its own output instead of
doubling it.  The current table is read back as the latest change per key.
"""

from __future__ import annotations

import hashlib
import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxkin.operators.scenarios import RESULT_VALUES, normalize_scenario
from taxkin.sources.files import exists, is_file, list_files

CHANGES = "changes"
SNAPSHOTS = "snapshots"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob of its own name."""
    if is_file(spark, path):
        parent, name = os.path.split(path)
        return os.path.join(parent, "{" + name + "}")
    return path


def read_results_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """tax_results files under ``path`` as a stream, in file order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_folder(spark: SparkSession, root: str, source: str) -> str:
    """The folder under ``root`` that holds the progress of the stream over ``source``.

    It stays the same from call to call, so a stream goes on where it stopped.  If a file that was there
    at an earlier call is gone or has changed, the source was replaced, and a new folder
    starts from the beginning.
    """
    now = {"|".join(map(str, entry)) for entry in list_files(spark, source)}
    base = os.path.join(root, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])
    for number in itertools.count():
        folder = os.path.join(base, str(number))
        known = os.path.join(folder, "source-files")
        before = {r.value for r in spark.read.text(known).collect()} if exists(spark, known) else set()
        if before <= now:
            if now - before:
                spark.createDataFrame([(entry,) for entry in sorted(now - before)], "value string").write.mode("append").text(known)
            return folder


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, CHANGES, f"batch={batch_id}"))
    return write


def _run(query_df: DataFrame, out_dir: str, checkpoint: str, available_now: bool,
         processing_time: str | None) -> StreamingQuery:
    writer = (
        query_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # State grows with the number of units, so it is kept on disk.  A query takes its own
    # copy of the settings when it starts.
    conf = query_df.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ON_DISK)
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, before)


def current_results_updates(results: DataFrame) -> DataFrame:
    """Streaming max of (computed_at, run_id, values) per (scenario, RECID).

    The maximum is order-independent, so a late row older than the stored one never
    replaces it, and re-sent copies change nothing.
    """
    ordered = F.struct("computed_at", "run_id", *RESULT_VALUES)
    return (
        results.withColumn("scenario", normalize_scenario())
        .withColumn("computed_at", F.col("computed_at").cast("timestamp"))
        .groupBy("scenario", "RECID")
        .agg(F.max(ordered).alias("_r"))
    )


def start_results_upsert(
    results: DataFrame, table_dir: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the current-results table at ``table_dir`` from a results stream."""
    return _run(current_results_updates(results), table_dir, checkpoint, available_now, processing_time)


def _latest_snapshot(spark: SparkSession, table_dir: str):
    """(snapshot rows, last batch id they cover), or (None, -1) when there is none."""
    path = os.path.join(table_dir, SNAPSHOTS)
    if not exists(spark, path):
        return None, -1
    snaps = spark.read.parquet(path)
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def _current_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest stored (scenario, RECID, _r) per key: latest snapshot plus later batches."""
    changes = spark.read.parquet(os.path.join(table_dir, CHANGES))
    snapshot, upto = _latest_snapshot(spark, table_dir)
    rows = changes.where(F.col("batch") > upto).drop("batch")
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    return rows.groupBy("scenario", "RECID").agg(F.max("_r").alias("_r"))


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-results table: the newest stored row per (scenario, RECID)."""
    latest = _current_changes(spark, table_dir)
    return latest.select(
        "scenario", "RECID",
        *[F.col(f"_r.{c}").alias(c) for c in ["run_id", "computed_at", *RESULT_VALUES]],
    )


def compact_current_table(spark: SparkSession, table_dir: str) -> int:
    """Fold the change batches into a snapshot so reads skip them; returns the last batch covered.

    Nothing is deleted: later reads take the newest snapshot and only the batches after it.
    """
    changes = spark.read.parquet(os.path.join(table_dir, CHANGES))
    upto = changes.agg(F.max("batch")).first()[0]
    if upto is None:
        return -1
    snapshot, covered = _latest_snapshot(spark, table_dir)
    if covered >= upto:
        return covered
    rows = changes.where(F.col("batch") <= upto).drop("batch")
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    current = rows.groupBy("scenario", "RECID").agg(F.max("_r").alias("_r"))
    current.write.mode("overwrite").parquet(os.path.join(table_dir, SNAPSHOTS, f"upto={int(upto)}"))
    return int(upto)


def hourly_updates(results: DataFrame) -> DataFrame:
    """Streaming count of distinct result rows per (scenario, hour, RECID).

    Rows equal in (RECID, run_id) are copies, so that pair removes repeats.  No
    watermark: a late row still counts in the hour it was computed.
    """
    return (
        results.withColumn("scenario", normalize_scenario())
        .withColumn("hour_start", F.date_trunc("hour", F.col("computed_at")))
        .dropDuplicates(["RECID", "run_id"])
        .groupBy("scenario", "hour_start", "RECID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def start_hourly_counts(
    results: DataFrame, out_dir: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting result rows per scenario and hour into ``out_dir``."""
    return _run(hourly_updates(results), out_dir, checkpoint, available_now, processing_time)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """scenario, hour_start, result_rows, units from the stored per-unit counts."""
    changes = spark.read.parquet(os.path.join(out_dir, CHANGES))
    per_unit = changes.groupBy("scenario", "hour_start", "RECID").agg(F.max("rows").alias("rows"))
    return per_unit.groupBy("scenario", "hour_start").agg(
        F.sum("rows").cast("long").alias("result_rows"),
        F.count(F.lit(1)).alias("units"),
    )
