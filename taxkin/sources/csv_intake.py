"""CSV files as they are delivered: typed rows from the good lines, a list of the broken ones.

Every file is read by its own header line, so columns may come in another order in each.
Text is parsed once and written as one Parquet table; later steps read that.  A line that can't be
read in full isn't dropped or half kept: it goes into the same table unchanged, with its file
and the reason, in a partition of its own.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxkin.sources.files import locate

FIELD_COUNT, BAD_VALUE = "field_count", "bad_value"
_LINE = "_broken_line"
_FIELD_END = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'  # a comma outside quotes

# Census columns that hold text, and those too wide for an int; all others are whole numbers.
CENSUS_TEXT = {"SERIALNO", "RT", "OCCP", "SOCP"}
CENSUS_LONG = {"PINCP", "WAGP", "SEMP", "INTP", "SSP", "RETP", "SSIP", "PAP", "PERNP"}
# Columns of the poverty research file that are whole numbers; the others are amounts.
POVERTY_INT = {"sporder", "st", "puma", "age", "race", "hispanic", "SPM_NumPer", "SPM_NumKids", "SPM_Tenmortstatus"}


def census_type(column: str) -> str:
    """Type of a column of the census person file."""
    return "string" if column in CENSUS_TEXT else "bigint" if column in CENSUS_LONG else "int"


def poverty_type(column: str) -> str:
    """Type of a column of the poverty research file."""
    if column in POVERTY_INT:
        return "int"
    return {"serialno": "string", "SPM_ID": "bigint"}.get(column, "double")


def result_type(column: str) -> str:
    """Type of a column of the tax calculator's result files."""
    return "bigint" if column == "RECID" else "double"


@dataclass(frozen=True)
class Intake:
    rows: DataFrame  # typed, with the column ``file``
    broken: DataFrame  # file, line, reason


def _first_line(spark: SparkSession, path: str) -> str | None:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, hpath = locate(spark, path)
    stream = fs.open(hpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files that share a header line.  Only that line of each file is read here."""
    found: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(unquote(f) for f in spark.read.text(path, recursiveFileLookup=True).inputFiles()):
        line = _first_line(spark, file)
        if line:
            names = tuple(n.strip() for n in next(csv.reader([line.lstrip("\ufeff")])))
            found.setdefault(names, []).append(file)
    return found


def _parsed(spark: SparkSession, header: tuple[str, ...], files: list[str], type_of: Callable[[str], str]) -> DataFrame:
    fields = ", ".join(f"`{name}` {type_of(name)}" for name in header)
    rows = (
        spark.read.schema(f"{fields}, `{_LINE}` string")
        .option("header", True).option("nullValue", "NA").option("columnNameOfCorruptRecord", _LINE)
        .csv(files)
    )
    n_fields = F.regexp_count(F.col(_LINE), F.lit(_FIELD_END)) + 1
    return rows.select(
        "*", F.url_decode("_metadata.file_path").alias("file"),
        F.when(F.col(_LINE).isNull(), None).when(n_fields != len(header), FIELD_COUNT).otherwise(BAD_VALUE).alias("reason"),
        F.col(_LINE).isNotNull().alias("broken"),
    )


def take_in_csv(spark: SparkSession, path: str, type_of: Callable[[str], str], out_dir: str) -> Intake:
    """Read the CSV file or folder ``path`` into a table at ``out_dir``, replacing an earlier one.

    ``type_of`` gives a column's type by its name.  ``NA`` and an empty field are null.  A line is broken
    when it has more or fewer fields than its file's header (reason ``field_count``), or a
    field that isn't of its column's type (``bad_value``).  All files must name the same columns.
    """
    parts = [_parsed(spark, header, files, type_of) for header, files in _files_by_header(spark, path).items()]
    if not parts:
        raise ValueError(f"no CSV file with a header line at {path}")
    lines = reduce(DataFrame.unionByName, parts)
    lines.write.mode("overwrite").partitionBy("broken").parquet(out_dir)
    table = spark.read.schema(StructType(lines.schema.fields)).parquet(out_dir)
    return Intake(
        rows=table.where(~F.col("broken")).drop(_LINE, "reason", "broken"),
        broken=table.where("broken").select("file", F.col(_LINE).alias("line"), "reason"),
    )
