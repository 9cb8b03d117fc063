"""The simulation from files as they are delivered: surveys and calculator results in CSV."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.operators import scenarios
from taxkin.plans.inputs import SurveyInputs
from taxkin.plans.jobs import JobOutputs, build_tax_units
from taxkin.plans.poverty import SCORED_COLUMNS
from taxkin.sources.calculator_files import read_result_files
from taxkin.sources.csv_intake import Intake, census_type, poverty_type, take_in_csv
from taxkin.sources.sinks import write_table


@dataclass(frozen=True)
class Delivery:
    """Where the files of one delivery lie; each may be a file or a folder."""

    census: str  # CSV
    poverty: str  # CSV
    extract_dir: str  # folder of the tables ipums_lines and codebooks


def take_in_surveys(spark: SparkSession, census: str, poverty: str, out_dir: str) -> dict[str, Intake]:
    """Typed tables and broken lines of the census and poverty files, written to ``out_dir``."""
    return {
        "acs_persons": take_in_csv(spark, census, census_type, os.path.join(out_dir, "acs_persons")),
        "spm_persons": take_in_csv(spark, poverty, poverty_type, os.path.join(out_dir, "spm_persons")),
    }


def build_units_from_files(
    spark: SparkSession, delivery: Delivery, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG
) -> JobOutputs:
    """Take in the surveys and write the tax units; their numbered records go to the calculator."""
    surveys = take_in_surveys(spark, delivery.census, delivery.poverty, os.path.join(out_dir, "delivered"))
    inputs = SurveyInputs(spark, delivery.extract_dir, cfg)
    inputs.use("acs", surveys["acs_persons"].rows.drop("file")).use("spm", surveys["spm_persons"].rows.drop("file"))
    return build_tax_units(spark, delivery.extract_dir, out_dir, cfg, export_format="parquet", inputs=inputs)


def import_results(
    spark: SparkSession, path: str, record_ids: DataFrame, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each line of the result files under ``path``, with the unit it was computed for."""
    results = read_result_files(spark, path, os.path.join(out_dir, "calculator_results"), cfg)
    return scenarios.results_by_unit(results.rows, record_ids)


def score_from_files(
    spark: SparkSession, units: JobOutputs, results: str, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score the persons of ``build_units_from_files`` with the calculator's files, and write them."""
    numbered = spark.read.parquet(units.paths["tax_units_numbered"])
    imported = import_results(spark, results, numbered, units.out_dir, cfg)
    inputs = SurveyInputs(spark, units.out_dir, cfg).use("roles", spark.read.parquet(units.paths["roles"]))
    inputs.use("current", imported.drop("RECID").withColumnRenamed("TAXID", "RECID"))
    path = write_table(inputs.scored.select(*SCORED_COLUMNS), units.path("scored_persons"))
    units.paths["scored_persons"] = path
    return spark.read.parquet(path)
