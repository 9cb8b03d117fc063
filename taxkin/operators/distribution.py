"""How resources are spread over people under every scenario: inequality, and a credit that halves child poverty.

Both need people in order of an amount.  They use the cumulative weights of its distinct values,
which are sorted by ranges, so no scenario is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.predicates import in_area, known
from taxkin.operators.estimates import cumulative_weights, safe_ratio
from taxkin.operators.poverty import poverty_unit_window
from taxkin.operators.reforms import resources_by_scenario, scenario_names

REGIONS = ["state", "area"]


def _one_row_each(df: DataFrame, names: Sequence[str], value, keep: Sequence[str]) -> DataFrame:
    """A narrow row per person and scenario: measure (the scenario), value, and ``keep``."""
    rows = [F.struct(F.lit(s).alias("measure"), value(i).cast("double").alias("value")) for i, s in enumerate(names)]
    wide = df.select(*keep, F.array(*rows).alias("_rows"))
    return wide.select(*wide.drop("_rows").columns, F.inline("_rows").alias("measure", "value"))


def resource_inequality(roles: DataFrame, current: DataFrame) -> DataFrame:
    """Per scenario, the weighted mean and Gini coefficient of resources over the poverty threshold.

    Negative resources count as 0; persons without a positive threshold are left out.
    """
    names = scenario_names(current)
    if not names:
        return current.sparkSession.createDataFrame([], "scenario string, mean_ratio double, gini double")
    people = resources_by_scenario(roles, current, names).where(F.col("SPM_PovThreshold") > 0)
    ratio = _one_row_each(
        people, names, lambda i: F.greatest(F.col(f"resources_{i}"), F.lit(0.0)) / F.col("SPM_PovThreshold"),
        [F.col("wt").alias("weight")],
    )
    # Each value is above the weight below it and below the weight above it.
    above_less_below = 2 * F.col("_cum") - F.col("_w") - F.col("_total")
    amount = F.col("_w") * F.col("value")
    sums = cumulative_weights(ratio).groupBy("measure").agg(
        F.sum("_w").alias("_all"), F.sum(amount).alias("_amount"), F.sum(amount * above_less_below).alias("_apart")
    )
    found = sums.select(
        F.col("measure").alias("scenario"), safe_ratio(F.col("_amount"), F.col("_all")).alias("mean_ratio"),
        safe_ratio(F.col("_apart"), F.col("_all") * F.col("_amount")).alias("gini"),
    )
    everyone = current.sparkSession.createDataFrame([(s,) for s in names], "scenario string")
    return everyone.join(F.broadcast(found), "scenario", "left")


def credit_to_halve_child_poverty(
    roles: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per scenario and region, the smallest credit per child that halves baseline child poverty.

    A child needs the credit that lifts their poverty unit to its threshold: the shortfall over the
    unit's children.  The amount is the smallest need that leaves at most half of the
    region's poor children, as of the baseline, with a larger one.
    """
    present = scenario_names(current)
    names = sorted({*present, cfg.baseline_scenario})
    child = known(F.col("age") < cfg.adult_age)
    people = resources_by_scenario(roles, current, names).withColumn(
        "_children", F.count_if(child).over(poverty_unit_window())
    ).where(child)

    def need(i: int):
        return F.greatest((F.col("SPM_PovThreshold") - F.col(f"resources_{i}")) / F.col("_children"), F.lit(0.0))

    regions = F.when(in_area(cfg), F.array(*map(F.lit, REGIONS))).otherwise(F.array(F.lit(REGIONS[0])))
    needs = _one_row_each(people, names, need, [F.col("wt").alias("weight"), F.explode(regions).alias("region")])
    needs = needs.withColumn("measure", F.struct(F.col("measure").alias("scenario"), "region")).drop("region")
    ordered = cumulative_weights(needs)
    poor = F.coalesce(F.sum(F.when(F.col("value") > 0, F.col("_w"))), F.lit(0.0))
    # One row per scenario and region.
    before = {tuple(r.measure): (r.poor, r.all) for r in
              ordered.groupBy("measure").agg(poor.alias("poor"), F.sum("_w").alias("all")).collect()}
    half = {region: before.get((cfg.baseline_scenario, region), (0.0, 0.0))[0] / 2 for region in REGIONS}
    allowed = F.when(F.col("measure.region") == REGIONS[0], half[REGIONS[0]]).otherwise(half[REGIONS[1]])
    enough = F.min(F.when(F.col("_total") - F.col("_cum") <= allowed, F.col("value")))
    amounts = {tuple(r.measure): r.amount for r in ordered.groupBy("measure").agg(enough.alias("amount")).collect()}
    rows = []
    for scenario in present:
        for region in REGIONS:
            poor_before, children = before.get((scenario, region), (0.0, 0.0))
            amount = amounts.get((scenario, region), 0.0) if poor_before > half[region] else 0.0
            rows.append((scenario, region, float(poor_before), float(amount), float(amount * children)))
    return current.sparkSession.createDataFrame(
        rows, "scenario string, region string, poor_before double, amount double, cost double"
    )
