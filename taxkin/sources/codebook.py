"""XML codebooks (DDI) to a layout table: one row per variable with its position.

The XML sits in a column of the codebooks table, so it is parsed in place with
``from_xml``; only the ``var`` elements of ``dataDscr`` are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VAR_SCHEMA = (
    "dataDscr struct<var: array<struct<"
    "_name: string, _dcml: string, "
    "location: struct<_StartPos: string, _EndPos: string, _width: string>, "
    "labl: string>>>"
)

LAYOUT_COLUMNS = ["extract_id", "name", "start_pos", "end_pos", "width", "decimals", "label"]


def codebook_layout(codebooks: DataFrame) -> DataFrame:
    """extract_id, name, start_pos, end_pos (1-based, inclusive), width, decimals, label.

    Missing ``dcml`` means 0 decimals; a missing width or end position is derived from
    the other two.  The label is the variable's own ``labl`` text, trimmed.
    """
    parsed = codebooks.select(
        F.col("extract_id").cast("long").alias("extract_id"),
        F.posexplode(F.from_xml(F.col("xml"), _VAR_SCHEMA)["dataDscr"]["var"]).alias("var_order", "v"),
    )
    start = F.col("v.location._StartPos").try_cast("int")
    end = F.col("v.location._EndPos").try_cast("int")
    width = F.col("v.location._width").try_cast("int")
    return parsed.select(
        "extract_id",
        "var_order",
        F.col("v._name").alias("name"),
        F.coalesce(start, end - width + 1).alias("start_pos"),
        F.coalesce(end, start + width - 1).alias("end_pos"),
        F.coalesce(width, end - start + 1).alias("width"),
        F.coalesce(F.col("v._dcml").try_cast("int"), F.lit(0)).alias("decimals"),
        F.nullif(F.trim(F.col("v.labl")), F.lit("")).alias("label"),
    )


def read_codebook_files(spark, path: str, extract_id: int) -> DataFrame:
    """Layout of an XML codebook file (or folder of them) on disk, one row per ``var``.

    The files are read with Spark's XML source, one row per ``var`` element, so a large
    codebook is split across tasks like any other file.
    """
    schema = (
        "_name string, _dcml string, "
        "location struct<_StartPos: string, _EndPos: string, _width: string>, labl string"
    )
    vars_ = spark.read.option("rowTag", "var").schema(schema).xml(path)
    start = F.col("location._StartPos").try_cast("int")
    end = F.col("location._EndPos").try_cast("int")
    width = F.col("location._width").try_cast("int")
    return vars_.select(
        F.lit(extract_id).cast("long").alias("extract_id"),
        F.monotonically_increasing_id().alias("var_order"),
        F.col("_name").alias("name"),
        F.coalesce(start, end - width + 1).alias("start_pos"),
        F.coalesce(end, start + width - 1).alias("end_pos"),
        F.coalesce(width, end - start + 1).alias("width"),
        F.coalesce(F.col("_dcml").try_cast("int"), F.lit(0)).alias("decimals"),
        F.nullif(F.trim(F.col("labl")), F.lit("")).alias("label"),
    )
