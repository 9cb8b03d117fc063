"""Tax-unit reports, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.operators import records, units
from taxkin.plans.inputs import SurveyInputs

KEY = ["SERIAL", "PERNUM"]


def provisional_tax_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional unit, its size, the stays flag, and independent adults split off."""
    inputs = SurveyInputs(spark, data_dir)
    df = units.provisional_units(units.by_household(inputs.persons), inputs.cfg)
    return df.select(*KEY, "TAXSIZE", "dependent_flag", "TAXID")


def parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subfamily of the mother and father each person's pointers name."""
    df = units.parent_lookup(units.by_household(SurveyInputs(spark, data_dir).persons))
    return df.select(*KEY, "mother_subfam", "father_subfam")


def reattach_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students moved into a parent's subfamily and unit."""
    inputs = SurveyInputs(spark, data_dir)
    df = units.by_household(inputs.persons).transform(lambda d: units.provisional_units(d, inputs.cfg))
    df = units.reattach_students(df, inputs.cfg)
    return df.select(*KEY, "MOM_flag", "POP_flag", "SUBFAM", "TAXID")


def dependent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependent or payer under the dependency rules."""
    inputs = SurveyInputs(spark, data_dir)
    return units.dependent_flags(inputs.persons, inputs.cfg).select(*KEY, "dependent_flag2", "payer")


def dependency_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """First dependency rule met, plus adult and income labels."""
    inputs = SurveyInputs(spark, data_dir)
    return units.dependency_reason(inputs.persons, inputs.cfg).select(*KEY, "dependent_rule", "flag_18", "flag_inc")


def assign_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final unit and filing role of every person."""
    return SurveyInputs(spark, data_dir).roles.select(*KEY, "TAXID", "payer_id", "DepHH", "DSI_eligible")


def check_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons the payer ranking left without a role; no rows means the check passed."""
    return units.role_violations(SurveyInputs(spark, data_dir).roles)


def credit_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying-child flags for the earned income and child credits, and blindness."""
    return SurveyInputs(spark, data_dir).roles.select(*KEY, "EIC_eligible", "CTC_eligible", "Blind")


def valid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final unit's members, spouses and export status."""
    return units.valid_units(SurveyInputs(spark, data_dir).roles)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs(spark, data_dir).unit_records


def spouse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spouse's age, blindness, earnings and weight for units with a spouse."""
    return records.spouse_projection(_records(spark, data_dir))


def unit_head_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head's values carried onto each kept unit."""
    return _records(spark, data_dir).select("TAXID", *records.HEAD_COLUMNS)


def unit_income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income sources and weight summed over each kept unit."""
    return _records(spark, data_dir).select("TAXID", *records.TOTAL_COLUMNS)


def unit_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each kept unit by age band and role."""
    return _records(spark, data_dir).select("TAXID", *records.COUNT_COLUMNS)


def unit_derived_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filer-only earnings, head's share, AGI totals and filer weight per kept unit."""
    return _records(spark, data_dir).select("TAXID", *records.DERIVED_COLUMNS)


def filing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped credit children and filing status per kept unit."""
    return _records(spark, data_dir).select("TAXID", "EIC", "MARS")


def dense_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """RECID 1..N of the kept units in ascending TAXID order."""
    return records.record_ids(_records(spark, data_dir))


def tax_unit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the numbered calculator file: RECID, TAXID, FLPDYR, MARS, XTOT, AGI, s006."""
    columns = ["RECID", "TAXID", "FLPDYR", "MARS", "XTOT", "AGI", "s006"]
    return records.numbered_records(_records(spark, data_dir), columns)


def tax_units_by_filing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept units by filing status with weighted count and weighted gross income."""
    recs = _records(spark, data_dir)
    return recs.groupBy("MARS").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("s006").cast("double").alias("weighted_units"),
        F.sum("AGI").cast("long").alias("agi"),
        F.sum(F.col("s006") * F.col("AGI")).cast("double").alias("weighted_agi"),
    )
