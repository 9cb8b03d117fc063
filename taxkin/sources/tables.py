"""Loading the survey inputs from a data folder.

Every loader takes the folder (or file) path as an argument.  Parquet is the default;
CSV copies of the same tables are read with an explicit schema taken from the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACS_PERSONS = "acs_persons"
IPUMS_LINES = "ipums_lines"
CODEBOOKS = "codebooks"
SPM_PERSONS = "spm_persons"
TAX_RESULTS = "tax_results"
HOUSING_BENCHMARK = "housing_benchmark"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file or folder with a header row; ``NA`` is read as null.

    Pass a schema in production: inference scans the data twice and guesses types.
    """
    reader = spark.read.option("header", True).option("nullValue", "NA")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_spm_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The poverty research file from a Parquet or CSV copy."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.parquet(path)
