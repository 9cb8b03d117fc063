"""Poverty reports over scored persons, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.operators import diagnostics, estimates, poverty, scenarios
from taxkin.plans.inputs import SurveyInputs

KEY = ["SERIAL", "PERNUM"]
SCORED_COLUMNS = [
    "SERIAL", "PERNUM", "TAXID", "SPM_ID", "puma", "wt", "base_hh_tax", "reform_hh_tax",
    "base_resources", "reform_resources", "base_pov", "base_deeppov", "reform_pov",
    "reform_deeppov", "SPM_deeppov", "local_base_resources", "local_reform_pov",
    "race_recode", "age_recode", "inc_groups",
]


def _long_unit_tax(per_unit: DataFrame, cfg, with_missing: bool) -> DataFrame:
    """Per-unit baseline and reform columns as one row per (SPM_ID, scenario)."""

    def fields(prefix: str) -> list:
        out = [F.col(f"{prefix}_hh_tax").cast("double").alias("hh_tax")]
        if with_missing:
            out.append(F.col(f"{prefix}_missing_tax").alias("missing_tax"))
        return out

    rows = [(cfg.baseline_scenario, "base"), (cfg.reform_scenario, "reform")]
    return per_unit.select("SPM_ID", F.inline(F.array(*[
        F.struct(F.lit(s).alias("scenario"), *fields(p)) for s, p in rows
    ])))


def spm_unit_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's tax over the distinct tax units of every poverty unit, with a missing flag."""
    inputs = SurveyInputs(spark, data_dir)
    attached = scenarios.attach_units_left(inputs.roles, inputs.current, inputs.cfg)
    pooled = poverty.pooled_unit_tax(attached, {"base": "Base_combined", "reform": "combined"})
    per_unit = pooled.groupBy("SPM_ID").agg(*[
        F.first(c).alias(c) for c in ["base_hh_tax", "reform_hh_tax", "base_missing_tax", "reform_missing_tax"]
    ])
    return _long_unit_tax(per_unit, inputs.cfg, with_missing=True)


def spm_unit_tax_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's tax per poverty unit over distinct tax amounts."""
    inputs = SurveyInputs(spark, data_dir)
    attached = scenarios.attach_units_left(inputs.roles, inputs.current, inputs.cfg)
    per_unit = poverty.pooled_unit_tax_by_value(attached, {"base": "Base_combined", "reform": "combined"})
    return _long_unit_tax(per_unit, inputs.cfg, with_missing=False)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs(spark, data_dir).scored


def spm_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty-unit resources of every person under baseline and reform taxes."""
    return _scored(spark, data_dir).select(
        *KEY, "SPM_ID", "base_hh_tax", "reform_hh_tax", "base_resources", "reform_resources"
    )


def poverty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poor and deeply poor under baseline, reform and published resources."""
    return _scored(spark, data_dir).select(
        *KEY, "base_pov", "base_deeppov", "reform_pov", "reform_deeppov", "SPM_deeppov"
    )


def income_haircut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline resources and poverty with cash income cut to 97 percent."""
    return _scored(spark, data_dir).select(*KEY, "local_base_resources", "local_reform_pov")


def closed_gap_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area persons' resources with the gap closed where reform lifts the unit out of poverty."""
    inputs = SurveyInputs(spark, data_dir)
    return poverty.closed_gap_resources(inputs.scored_area(), inputs.cfg).select(
        *KEY, "SPM_ID", "base_resources", "reform_resources", "closedgap_resources", "wt"
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored person file: pooled taxes, resources, poverty flags and recodes."""
    return _scored(spark, data_dir).select(*SCORED_COLUMNS)


def _aftertax(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = SurveyInputs(spark, data_dir)
    single = scenarios.attach_units_right(inputs.roles, inputs.current, cfg=inputs.cfg)
    return poverty.aftertax_resources(single)


def aftertax_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-scenario resources from unit after-tax income, and their poverty flag."""
    return _aftertax(spark, data_dir).select(*KEY, "TAXID", "reform_resources", "reform_pov")


def poverty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of persons in exported units by single-scenario poverty status."""
    return estimates.weighted_share(_aftertax(spark, data_dir), ["reform_pov"], "PERWT")


def _area(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs(spark, data_dir).scored_area()


def replicate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate-weight totals by race group and baseline poverty in the reporting area."""
    inputs = SurveyInputs(spark, data_dir)
    area = inputs.scored_area()
    return estimates.replicate_totals(area, ["race_recode", "base_pov"], "PWGTP", inputs.cfg.replicates)


def replicate_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate totals as shares of each race group, per replicate."""
    totals = replicate_totals(spark, data_dir)
    return estimates.replicate_shares(totals, ["race_recode"], ["base_pov"])


def replicate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline poverty share per race group with the replicate spread (2.5 and 97.5 percent)."""
    inputs = SurveyInputs(spark, data_dir)
    shares = replicate_shares(spark, data_dir).where(F.col("base_pov") == 1)
    out = estimates.replicate_interval(shares, ["race_recode", "base_pov"], inputs.cfg)
    return out.select("race_recode", F.col("base_pov").cast("int"), "ci_low", "est", "ci_high")


def replicate_interval_reform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reform poverty share per race group with the replicate spread, beside the baseline one."""
    inputs = SurveyInputs(spark, data_dir)
    area = inputs.scored_area()
    totals = estimates.replicate_totals(area, ["race_recode", "reform_pov"], "PWGTP", inputs.cfg.replicates)
    shares = estimates.replicate_shares(totals, ["race_recode"], ["reform_pov"]).where(F.col("reform_pov") == 1)
    out = estimates.replicate_interval(shares, ["race_recode", "reform_pov"], inputs.cfg)
    return out.select("race_recode", F.col("reform_pov").cast("int"), "ci_low", "est", "ci_high")


def poverty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net poverty gap in the reporting area under baseline and reform, and its reduction."""
    return estimates.net_poverty_gap(_area(spark, data_dir))


def poverty_gap_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net poverty gap per poverty unit in the reporting area."""
    out = estimates.net_poverty_gap(_area(spark, data_dir), by=["SPM_ID"])
    return out.select("SPM_ID", "Reform_Gap", "Base_Gap", "Difference")


def weighted_resource_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weighted poverty-unit resources in the area under baseline and reform."""
    return estimates.weighted_unit_resources(_area(spark, data_dir))


def housing_subsidy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing-subsidy recipients in the area by income band, beside the benchmark, in band order."""
    inputs = SurveyInputs(spark, data_dir)
    return estimates.subsidy_by_band(inputs.scored_area(), inputs.housing_benchmark)


def poverty_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted baseline and reform poverty rates by race and age group."""
    return estimates.rates_by_group(
        _scored(spark, data_dir), ["race_recode", "age_recode"],
        {"base_rate": "base_pov", "reform_rate": "reform_pov"},
    )


def poverty_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey area: weighted poor under baseline and reform, lifted out and pushed in."""
    return estimates.poverty_change_by_area(_scored(spark, data_dir))


def deep_poverty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted shares below half the threshold under published, baseline and reform resources."""
    return estimates.deep_poverty_rates(
        _scored(spark, data_dir),
        {"published": "SPM_deeppov", "baseline": "base_deeppov", "reform": "reform_deeppov"},
    )


def base_resource_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted deciles of poverty-unit resources in the area under baseline and reform."""
    area = _area(spark, data_dir)
    per_unit = area.groupBy("SPM_ID").agg(
        F.max("base_resources").alias("base"), F.max("reform_resources").alias("reform"),
        F.sum("wt").alias("weight"),
    )
    values = per_unit.select("weight", F.inline(F.array(
        F.struct(F.lit("base").alias("measure"), F.col("base").alias("value")),
        F.struct(F.lit("reform").alias("measure"), F.col("reform").alias("value")),
    )))
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = estimates.weighted_quantiles(values, probs)
    return q.groupBy("quantile").agg(
        F.max(F.when(F.col("measure") == "base", F.col("value"))).cast("double").alias("base_resources"),
        F.max(F.when(F.col("measure") == "reform", F.col("value"))).cast("double").alias("reform_resources"),
    )


def resource_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of published minus reform resources per person."""
    inputs = SurveyInputs(spark, data_dir)
    diff = inputs.scored.select((F.col("SPM_Resources") - F.col("reform_resources")).alias("change"))
    return diagnostics.histogram(diff, "change", inputs.cfg.histogram_bins)
