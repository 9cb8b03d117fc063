"""Frequency tables and checks on units and roles, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import NON_PAYER, RULE_HOUSEHOLDER, SPOUSE
from taxkin.functions.predicates import known
from taxkin.operators import diagnostics, estimates, units
from taxkin.plans.inputs import SurveyInputs


def role_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by filing role and marital status."""
    return diagnostics.counts_by(SurveyInputs(spark, data_dir).roles, ["payer_id", "MAR"])


def unmarried_spouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spouse-role persons who are not married, by relationship to the householder."""
    roles = SurveyInputs(spark, data_dir).roles
    sel = roles.where(known(F.col("payer_id") == SPOUSE) & known(F.col("MAR").between(2, 5)))
    return diagnostics.counts_by(sel, ["RELATE"])


def filers_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units (kept or not) by how many members are not non-payers."""
    roles = SurveyInputs(spark, data_dir).roles
    per_unit = roles.groupBy("SERIAL", "TAXID").agg(
        F.count_if(~known(F.col("payer_id") == NON_PAYER)).alias("filers")
    )
    return diagnostics.counts_by(per_unit, ["filers"], name="units")


def all_dependent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of dependents-only units by the rule that made them dependents."""
    roles = SurveyInputs(spark, data_dir).roles
    return diagnostics.counts_by(roles.where(F.col("DepHH") == 1), ["dependent_rule"])


def dependent_unit_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of provisional unit size for householders of dependents-only units."""
    inputs = SurveyInputs(spark, data_dir)
    sel = inputs.roles.where((F.col("DepHH") == 1) & known(F.col("dependent_rule") == RULE_HOUSEHOLDER))
    return diagnostics.histogram(sel, "TAXSIZE", inputs.cfg.histogram_bins)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of linked persons' ages."""
    inputs = SurveyInputs(spark, data_dir)
    return diagnostics.histogram(inputs.persons, "age", inputs.cfg.histogram_bins)


def unpartnered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons in multi-person families without a spouse present, by family size and overall."""
    return diagnostics.unpartnered_counts(SurveyInputs(spark, data_dir).persons)


def _reattached(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = SurveyInputs(spark, data_dir)
    df = units.provisional_units(units.by_household(inputs.persons), inputs.cfg)
    return units.reattach_students(df, inputs.cfg)


def unit_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by the last five digits of their unit key after students are reattached."""
    df = _reattached(spark, data_dir).select((F.col("TAXID") % F.lit(100000)).alias("suffix"))
    return diagnostics.counts_by(df, ["suffix"])


def subfamily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by subfamily after students are reattached."""
    df = _reattached(spark, data_dir).where(F.col("SUBFAM").isNotNull())
    return diagnostics.counts_by(df, ["SUBFAM"])


def unit_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing unit invariants; no rows means every person is in one unit of one household with one head."""
    inputs = SurveyInputs(spark, data_dir)
    return diagnostics.unit_invariants(inputs.persons, inputs.roles)


def units_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by summed child-unit weight."""
    return estimates.units_with_children(SurveyInputs(spark, data_dir).roles)
