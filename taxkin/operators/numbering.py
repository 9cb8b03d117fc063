"""Dense row numbers 1..N in a sort order, without moving all rows to one task.

Rows are range-partitioned on the order columns and sorted inside each partition, and
each row is tagged with its partition and its position there.  The tagged rows are
written once with a reliable checkpoint: the per-partition counts and the numbering
must see the very same partitions, and a recomputed range exchange may sample other
bounds.  The row count of every partition (one small row per partition) is turned into
a starting offset and broadcast; each row's number is its partition's offset plus its
position.  The result depends only on the order, not on the partitioning, provided the
order columns identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.session import checkpoint_root


def dense_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    num_partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N in ascending ``order`` (which must be a total order).

    Only the columns in ``keep`` (default: all) are written and returned beside it.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(*(df.columns if keep is None else keep), "_pid", "_mid")
        .checkpoint(eager=True)
    )
    # One row per partition: at most num_partitions rows, so the broadcast is bounded.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + position + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )
