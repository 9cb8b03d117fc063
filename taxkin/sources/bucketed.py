"""Tables stored in buckets of a key: joins and groupings on that key read them without moving rows.

The buckets are known to the catalog, not to the files.  Each folder is entered there under a
name made from its path, again in every session that needs it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from taxkin.sources.files import locate


def _table(spark: SparkSession, path: str) -> tuple[str, str]:
    """Name and full path of the table at ``path``; the catalog would seek a relative one in its warehouse."""
    fs, hpath = locate(spark, path)
    full = fs.makeQualified(hpath).toString()
    return f"taxkin_{hashlib.sha256(full.encode()).hexdigest()[:24]}", full


def bucket_count(spark: SparkSession) -> int:
    """As many as a shuffle has partitions, so tables written in one session fit together."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, one file per bucket of ``key``, replacing what was there."""
    name, full = _table(df.sparkSession, path)
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", full).saveAsTable(name)
    return df.sparkSession.table(name)


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` wrote with these arguments, maybe in another session."""
    name, full = _table(spark, path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        location = full.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
            f"INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(name)
