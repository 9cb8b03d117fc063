"""Reports that compare scenarios or check the export, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.operators import calibration, distribution, linkage, reforms, units
from taxkin.plans.inputs import SurveyInputs


def compare_reforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario's poverty, child poverty, persons lifted or pushed, and tax change."""
    inputs = SurveyInputs(spark, data_dir)
    return reforms.compare_reforms(inputs.roles, inputs.unit_records, inputs.current, inputs.cfg)


def poverty_gap_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted shortfall of the reporting area's poor under every scenario."""
    inputs = SurveyInputs(spark, data_dir)
    return reforms.weighted_poverty_gap(inputs.roles, inputs.current, inputs.cfg)


def tax_change_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reform's change in tax by fifth of the units' income distribution."""
    inputs = SurveyInputs(spark, data_dir)
    return reforms.tax_change_by_income(inputs.unit_records, inputs.current, inputs.cfg)


def modelled_tax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled baseline income tax beside the published federal tax, by income band."""
    inputs = SurveyInputs(spark, data_dir)
    roles = units.form_tax_units(inputs.persons_with(amounts=["SPM_FedTax"]), inputs.cfg)
    return reforms.modelled_beside_published(roles, inputs.current, inputs.cfg)


def resource_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient and mean of resources relative to need, under every scenario."""
    inputs = SurveyInputs(spark, data_dir)
    return distribution.resource_inequality(inputs.roles, inputs.current)


def credit_to_halve_child_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly credit per child that halves child poverty on top of each scenario, and its cost."""
    inputs = SurveyInputs(spark, data_dir)
    return distribution.credit_to_halve_child_poverty(inputs.roles, inputs.current, inputs.cfg)


def calibrated_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of people in exported units, raked to the state's population by area, age and sex."""
    inputs = SurveyInputs(spark, data_dir)
    columns = {"area": "PUMA", "census_age": "AGEP", "sex": "SEX", "weight": "PWGTP"}
    kept = units.form_tax_units(inputs.persons_with(carry=columns), inputs.cfg).where(F.col("unit_status") == "kept")
    everyone = linkage.state_housing_acs(inputs.acs, inputs.cfg, keep=list(columns.values()))
    groups = calibration.population_groups("census_age", inputs.cfg)
    population = everyone.select(*[F.col(c).alias(name) for name, c in columns.items()])
    return calibration.rake(kept, population, groups).weights.select(
        "SERIAL", "PERNUM", F.col("weight").cast("double"), "calibrated"
    )


def reform_effect_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reform's effect on area poverty with its sampling error, overall and per race group."""
    inputs = SurveyInputs(spark, data_dir)
    area = inputs.scored_area(carry={"full_weight": "PWGTP"})
    return reforms.effect_error(area, "race_recode", "full_weight", n=inputs.cfg.replicates)


def unit_records_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported units per survey area with weighted counts and mean income."""
    inputs = SurveyInputs(spark, data_dir)
    return reforms.records_by_area(inputs.roles, inputs.unit_records)
