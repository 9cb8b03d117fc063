"""CSV files handed over as a package: complete and checkable, or not there at all.

Files are written first, under a new name.  Control totals are then taken from the files as they
lie there, and the manifest that holds them and names the files comes last.  A reader goes by the newest
manifest, so a job that stops midway changes nothing, and a later run replaces the whole package at once.
"""

from __future__ import annotations

import json
import math
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxkin.sources.files import exists

MANIFEST_COLUMNS = ["column_name", "records", "nonzero", "lowest", "highest", "weighted_total"]


class PackageRefused(RuntimeError):
    """A package has no manifest, or its files aren't those the manifest describes."""


def control_totals(files: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """One row of totals per numeric column of ``files`` except ``keys``, in one pass."""
    columns = [c for c in files.columns if c not in keys]
    w = F.col(weight)
    totals = [F.count(F.lit(1)).alias("records")]
    for i, c in enumerate(columns):
        value = F.col(c).cast("double")
        weighted = value if c == weight else w * value
        totals += [F.count_if(value != 0).alias(f"n_{i}"), F.min(value).alias(f"low_{i}"), F.max(value).alias(f"high_{i}"),
                   F.coalesce(F.sum(weighted), F.lit(0.0)).alias(f"sum_{i}")]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("records"), F.col(f"n_{i}").alias("nonzero"), F.col(f"low_{i}").alias("lowest"),
                 F.col(f"high_{i}").alias("highest"), F.col(f"sum_{i}").alias("weighted_total"))
        for i, c in enumerate(columns)
    ]
    return files.agg(*totals).select(F.inline(F.array(*rows)).alias(*MANIFEST_COLUMNS))


def _newest(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    manifests = os.path.join(path, "manifest")
    if not exists(spark, manifests):
        return 0, None
    rows = spark.read.parquet(manifests)
    version = rows.agg(F.max("version")).first()[0]
    return (0, None) if version is None else (version, rows.where(F.col("version") == version))


def write_package(records: DataFrame, path: str, keys: list[str], weight: str) -> DataFrame:
    """Write ``records`` as CSV files with a header under ``path``, then their manifest; returns it.

    All columns must be numeric and without nulls.
    """
    spark = records.sparkSession
    files = os.path.join("files", uuid.uuid4().hex)
    records.write.option("header", True).csv(os.path.join(path, files))
    written = spark.read.schema(records.schema).option("header", True).csv(os.path.join(path, files))
    manifest = control_totals(written, keys, weight).select(
        "*", F.lit(files).alias("files"), F.lit(records.schema.json()).alias("schema"), F.lit(",".join(keys)).alias("keys"),
        F.lit(weight).alias("weight"),
    )
    version = _newest(spark, path)[0] + 1
    manifest.coalesce(1).write.parquet(os.path.join(path, "manifest", f"version={version}"))
    return _newest(spark, path)[1].select(*MANIFEST_COLUMNS)


def _same(a: float | None, b: float | None) -> bool:
    """Equal but for the order in which a sum was taken."""
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def read_package(spark: SparkSession, path: str) -> DataFrame:
    """The records of the newest package at ``path``, after comparing its files with the manifest."""
    _, manifest = _newest(spark, path)
    if manifest is None:
        raise PackageRefused(f"no manifest at {path}")
    told = {r.column_name: r for r in manifest.collect()}
    about = next(iter(told.values()))
    try:
        records = spark.read.schema(StructType.fromJson(json.loads(about.schema))).option("header", True).csv(os.path.join(path, about.files))
        found = {r.column_name: r for r in control_totals(records, about["keys"].split(","), about.weight).collect()}
    except AnalysisException as e:
        raise PackageRefused(f"the files of {path} can't be read") from e
    for name, row in told.items():
        if not all(_same(row[c], found[name][c]) for c in MANIFEST_COLUMNS[1:]):
            raise PackageRefused(f"column {name} of {path} isn't as its manifest says")
    return records
