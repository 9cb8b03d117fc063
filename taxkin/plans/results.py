"""Calculator-result reports, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.operators import diagnostics, estimates, records, scenarios
from taxkin.plans.inputs import SurveyInputs


def load_scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current result per scenario and unit (latest computed_at, then larger run_id)."""
    return SurveyInputs(spark, data_dir).current.select(*scenarios.CURRENT_COLUMNS)


def join_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept units with RECID and their reform and Base_ baseline results."""
    inputs = SurveyInputs(spark, data_dir)
    kept = records.record_ids(inputs.unit_records)
    return scenarios.join_scenarios(kept, inputs.current, inputs.cfg)


def attach_units_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with their unit's reform and baseline results (null when none)."""
    inputs = SurveyInputs(spark, data_dir)
    df = scenarios.attach_units_left(inputs.roles, inputs.current, inputs.cfg)
    return df.select("SERIAL", "PERNUM", "TAXID", "SPM_ID", "combined", "aftertax_income",
                     "Base_combined", "Base_aftertax_income")


def attach_units_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons of kept units with their unit's single-scenario result."""
    inputs = SurveyInputs(spark, data_dir)
    df = scenarios.attach_units_right(inputs.roles, inputs.current, cfg=inputs.cfg)
    return df.select("SERIAL", "PERNUM", "TAXID", "combined", "aftertax_income")


def scenario_result_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario: kept units with and without a current result, and orphan results."""
    inputs = SurveyInputs(spark, data_dir)
    return diagnostics.scenario_result_coverage(inputs.unit_records.select("TAXID"), inputs.current)


def reform_winners_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept units by whether each reform cuts, raises or keeps their combined tax."""
    inputs = SurveyInputs(spark, data_dir)
    return estimates.winners_losers(inputs.unit_records, inputs.current, inputs.cfg)
