"""The tax calculator's result files, which tell their scenario by name only.

The calculator names its output ``<input>-<year>-<baseline>-<reform>-<assumptions>.csv`` and writes
``#`` for a part that isn't set, so ``units-18-#-ARP-#.csv`` holds the reform ARP and
``units-18-#-#-#.csv`` current law.  A scenario may also come as a folder of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.operators.scenarios import RESULT_VALUES
from taxkin.sources.csv_intake import Intake, result_type, take_in_csv

_REFORM = r"(?i)-[0-9]{2}-[^-/]*-([^/]*)-[^-/]*\.csv(?:\.gz)?(?:/|$)"
NOT_SET = "#"


def scenario_of_file(file: Column, cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """The scenario a result file's path names, in lower case; a path that names none fails the job."""
    reform = F.lower(F.regexp_extract(file, _REFORM, 1))
    return (
        F.when(reform == NOT_SET, cfg.baseline_scenario)
        .when(reform != "", reform)
        .otherwise(F.raise_error(F.concat(F.lit("the file name tells no scenario: "), file)))
    )


def read_result_files(
    spark: SparkSession, path: str, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG
) -> Intake:
    """Results of all scenarios under ``path``: scenario, RECID (the record's number) and amounts.

    The parsed lines are written to ``out_dir``; broken ones are listed in ``broken``.
    """
    taken = take_in_csv(spark, path, result_type, out_dir)
    scenario = scenario_of_file(F.col("file"), cfg).alias("scenario")
    return Intake(taken.rows.select(scenario, "RECID", *RESULT_VALUES), taken.broken)
