"""Every scenario side by side: poverty, gaps, tax changes by income, and sampling error.

Scenario names are read from the results first.  They are a few labels that decide the columns
of one wide person table, so persons are never multiplied by scenarios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.predicates import in_area
from taxkin.functions.recodes import income_band_label, income_band_order
from taxkin.operators import poverty
from taxkin.operators.estimates import cumulative_weights, safe_ratio


def scenario_names(current: DataFrame) -> list[str]:
    """The scenarios that have results, in alphabetical order."""
    return sorted(r["scenario"] for r in current.select("scenario").distinct().collect())


def attach_amounts(roles: DataFrame, current: DataFrame, amounts: dict[str, tuple[str, str]]) -> DataFrame:
    """Add {column: (scenario, amount)} of each person's unit; null if it was dropped or has no result."""
    aggs = [F.max(F.when(F.col("scenario") == s, F.col(v))).alias(name) for name, (s, v) in amounts.items()]
    pivot = current.groupBy(F.col("RECID").alias("_result_id")).agg(*aggs)
    joined = roles.join(pivot, F.col("TAXID") == F.col("_result_id"), "left").drop("_result_id")
    return joined.withColumns({name: F.when(F.col("unit_status") == "kept", F.col(name)) for name in amounts})


def resources_by_scenario(roles: DataFrame, current: DataFrame, names: Sequence[str]) -> DataFrame:
    """Persons with ``resources_i`` and ``s_i_missing_tax`` for the i-th of ``names``."""
    attached = attach_amounts(roles, current, {f"_tax_{i}": (s, "combined") for i, s in enumerate(names)})
    pooled = poverty.pooled_unit_tax(attached, {f"s_{i}": f"_tax_{i}" for i in range(len(names))})
    return pooled.withColumns({
        f"resources_{i}": poverty.resources(f"s_{i}_hh_tax").cast("double") for i in range(len(names))
    })


def _weight_where(condition: Column, amount: Column | None = None) -> Column:
    value = F.col("wt") if amount is None else F.col("wt") * amount
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)).cast("double")


def _poor(i: int) -> Column:
    return F.col(f"resources_{i}") < F.col("SPM_PovThreshold")


def compare_reforms(
    roles: DataFrame, units: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per scenario: poverty rates, weight lifted out of and pushed into poverty, missing taxes, tax change."""
    present = scenario_names(current)
    names = sorted({*present, cfg.baseline_scenario})
    base = names.index(cfg.baseline_scenario)
    child = F.col("age") < cfg.adult_age
    sums = [_weight_where(F.lit(True)).alias("_all"), _weight_where(child).alias("_children")]
    for i in range(len(names)):
        sums += [
            _weight_where(_poor(i)).alias(f"_poor_{i}"), _weight_where(_poor(i) & child).alias(f"_child_{i}"),
            _weight_where(_poor(base) & ~_poor(i)).alias(f"_lifted_{i}"),
            _weight_where(~_poor(base) & _poor(i)).alias(f"_pushed_{i}"),
            _weight_where(F.col(f"s_{i}_missing_tax")).alias(f"_missing_{i}"),
        ]
    rows = resources_by_scenario(roles, current, names).agg(*sums).select(F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("scenario"),
            safe_ratio(F.col(f"_poor_{i}"), F.col("_all")).alias("poverty_rate"),
            safe_ratio(F.col(f"_child_{i}"), F.col("_children")).alias("child_poverty_rate"),
            F.col(f"_lifted_{i}").alias("lifted"), F.col(f"_pushed_{i}").alias("pushed"),
            F.col(f"_missing_{i}").alias("missing"),
        ) for i, s in enumerate(names)
    ])))
    change = tax_changes(units, current, cfg).groupBy("scenario").agg(
        F.sum(F.col("s006") * F.col("change")).alias("_change")
    )
    return (
        rows.where(F.col("scenario").isin(present)).join(change, "scenario", "left")
        .withColumn("tax_change", F.coalesce("_change", F.lit(0.0))).drop("_change")
    )


def weighted_poverty_gap(roles: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scenario, the reporting area's weighted persons below the threshold and their shortfall."""
    names = scenario_names(current)
    area = resources_by_scenario(roles, current, names).where(in_area(cfg))
    sums = []
    for i in range(len(names)):
        shortfall = F.col("SPM_PovThreshold") - F.col(f"resources_{i}")
        sums += [_weight_where(_poor(i)).alias(f"_n_{i}"), _weight_where(_poor(i), shortfall).alias(f"_gap_{i}")]
    rows = [
        F.struct(F.lit(s).alias("scenario"), F.col(f"_n_{i}").alias("poor_weighted"),
                 F.col(f"_gap_{i}").alias("weighted_gap"))
        for i, s in enumerate(names)
    ]
    none = F.lit(None).cast("array<struct<scenario: string, poor_weighted: double, weighted_gap: double>>")
    return area.agg(F.count(F.lit(1)), *sums).select(F.inline(F.array(*rows) if rows else none))


def tax_changes(units: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept units with each scenario's combined tax minus the baseline's, where both are there."""
    base = current.where(F.col("scenario") == cfg.baseline_scenario).select("RECID", F.col("combined").alias("_base"))
    kept = units.select(F.col("TAXID").alias("RECID"), "AGI", "s006")
    return (
        current.select("scenario", "RECID", "combined").join(base, "RECID").join(kept, "RECID")
        .select("scenario", "RECID", "AGI", "s006", (F.col("combined") - F.col("_base")).alias("change"))
    )


def income_fifth(units: DataFrame, parts: int = 5) -> Column:
    """Expression that places a unit's AGI in its weighted fifth; equal incomes share one.

    Only the lowest income of each fifth comes to the driver.
    """
    values = units.select(F.lit("AGI").alias("measure"), F.col("AGI").alias("value"), F.col("s006").alias("weight"))
    below = F.col("_cum") - F.col("_w")
    part = F.when(F.col("_total") == 0, 1).otherwise(F.least(F.lit(parts), 1 + F.floor(parts * below / F.col("_total"))))
    lowest = (
        cumulative_weights(values).select("value", part.cast("int").alias("fifth"))
        .groupBy("fifth").agg(F.min("value").alias("low")).orderBy(F.desc("fifth")).collect()
    )
    return F.coalesce(*[F.when(F.col("AGI") >= r["low"], F.lit(r["fifth"])) for r in lowest], F.lit(1))


def tax_change_by_income(units: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per reform and income fifth: units, their weight, and the weighted and mean tax change."""
    changes = tax_changes(units, current, cfg).where(F.col("scenario") != cfg.baseline_scenario)
    return changes.groupBy("scenario", income_fifth(units).alias("fifth")).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("s006").cast("double").alias("weighted_units"),
        F.sum(F.col("s006") * F.col("change")).cast("double").alias("weighted_change"),
    ).withColumn("mean_change", safe_ratio(F.col("weighted_change"), F.col("weighted_units")))


def modelled_beside_published(
    roles: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, published: str = "SPM_FedTax"
) -> DataFrame:
    """Per income band, the mean income tax of persons' poverty units as modelled and as published.

    A poverty unit counts only when the calculator's baseline income tax of all its members is known, and
    so is the published one.
    """
    attached = attach_amounts(roles, current, {"_iitax": (cfg.baseline_scenario, "iitax")})
    pooled = poverty.pooled_unit_tax(attached, {"modelled": "_iitax"})
    unpublished = F.max(F.col(published).isNull()).over(poverty.poverty_unit_window())
    known = pooled.withColumn("_unpublished", unpublished).where(~F.col("modelled_missing_tax") & ~F.col("_unpublished"))
    weight = F.coalesce(F.sum("wt"), F.lit(0.0)).cast("double")
    return known.groupBy(income_band_order(cfg=cfg).alias("band_order"), income_band_label(cfg=cfg).alias("inc_groups")).agg(
        weight.alias("persons_weighted"),
        safe_ratio(F.sum(F.col("wt") * F.col("modelled_hh_tax")), weight).alias("modelled"),
        safe_ratio(F.sum(F.col("wt") * F.col(published)), weight).alias("published"),
    )


def effect_error(scored: DataFrame, group: str, full_weight: str, replicates: str = "PWGTP", n: int = 80) -> DataFrame:
    """The reform's effect on the poverty rate and its successive-difference standard error.

    One row per value of ``group`` and one named All.  ``replicates`` is an array of n weights.
    """
    effect = "try_divide(sum({0} * (reform_pov - base_pov)), sum({0}))"
    effects = ", ".join(effect.format(f"`{replicates}`[{i}]") for i in range(n))
    sums = scored.rollup(group).agg(
        F.grouping(group).alias("_is_all"), F.count(F.lit(1)).alias("persons"),
        F.expr(effect.format(f"`{full_weight}`")).alias("change"), F.expr(f"array({effects})").alias("_effects"),
    )
    squares = "aggregate(_effects, 0D, (total, x) -> total + (x - change) * (x - change))"
    return sums.select(
        F.when(F.col("_is_all") == 1, "All").otherwise(F.col(group)).alias(group),
        "persons", "change", F.expr(f"sqrt(4D / {n} * {squares})").alias("std_error"),
    )


def records_by_area(roles: DataFrame, units: DataFrame) -> DataFrame:
    """Kept units per survey area of their head, with weighted count and weighted mean income."""
    heads = (
        roles.where((F.col("unit_status") == "kept") & F.col("is_head"))
        .groupBy("SERIAL", "TAXID").agg(F.min_by("puma", "PERNUM").alias("puma"))
    )
    weighted = F.sum("s006").cast("double")
    return units.select("SERIAL", "TAXID", "AGI", "s006").join(heads, ["SERIAL", "TAXID"]).groupBy("puma").agg(
        F.count(F.lit(1)).alias("units"), weighted.alias("weighted_units"),
        safe_ratio(F.sum(F.col("s006") * F.col("AGI")), weighted).alias("mean_agi"),
    )
