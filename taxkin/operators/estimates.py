"""Survey-weighted estimates over scored persons.

Estimators take their grouping, value and weight columns as arguments, so they work on
any weighted person table.  Every aggregation is partial-then-final; windows are only
used over already-aggregated tables of a few rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.session import checkpoint_root

from taxkin.config import DEFAULT_CONFIG, SurveyConfig


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def weighted_share(df: DataFrame, by: Sequence[str], weight: str, name: str = "weighted") -> DataFrame:
    """Weighted total per group and its share of the overall total."""
    grouped = df.groupBy(*by).agg(F.sum(weight).cast("double").alias(name))
    total = F.sum(name).over(Window.partitionBy())  # over the grouped rows only
    return grouped.withColumn("share", safe_ratio(F.col(name), total))


def replicate_totals(
    df: DataFrame, by: Sequence[str], replicates: str = "PWGTP", n: int = 80
) -> DataFrame:
    """Per group and replicate i = 1..n, the sum of element i of the replicate array.

    All n sums are taken in one aggregation before the result is turned into long rows,
    so person rows are never multiplied by n.
    """
    by = list(by)
    # Written as SQL text: one parse per expression instead of several calls per column.
    sums = [F.expr(f"CAST(sum(`{replicates}`[{i}]) AS BIGINT)").alias(f"_t{i + 1}") for i in range(n)]
    wide = df.groupBy(*by).agg(*sums)
    structs = ", ".join(f"named_struct('replicate', {i}, 'total', _t{i})" for i in range(1, n + 1))
    return wide.select(*by, F.expr(f"inline(array({structs}))"))


def replicate_shares(totals: DataFrame, within: Sequence[str], others: Sequence[str]) -> DataFrame:
    """Each total divided by the sum over rows with the same ``within`` keys and replicate."""
    w = Window.partitionBy(*within, "replicate")
    return totals.select(
        *within, *others, "replicate",
        safe_ratio(F.col("total").cast("double"), F.sum("total").over(w).cast("double")).alias("share"),
    )


def replicate_interval(
    shares: DataFrame, by: Sequence[str], cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Mean and interpolated quantiles of the replicate shares per group.

    This is the spread of the replicates, not a design-based confidence interval.  A
    group with a null share gets null results.
    """
    complete = F.count("share") == F.count(F.lit(1))
    return shares.groupBy(*by).agg(
        F.when(complete, F.percentile("share", cfg.ci_low_quantile)).alias("ci_low"),
        F.when(complete, F.avg("share")).alias("est"),
        F.when(complete, F.percentile("share", cfg.ci_high_quantile)).alias("ci_high"),
    )


def net_poverty_gap(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summed threshold minus summed resources per scenario, and the reform's reduction.

    Unweighted; unit amounts repeat for every member and surpluses net against
    shortfalls.  With ``by=["SPM_ID"]`` it gives one row per poverty unit.
    """
    t = F.col("SPM_PovThreshold")
    agg = df.groupBy(*by).agg(
        F.sum(t - F.col("reform_resources")).alias("Reform_Gap"),
        F.sum(t - F.col("base_resources")).alias("Base_Gap"),
    ) if by else df.agg(
        (F.sum(t) - F.sum("reform_resources")).alias("Reform_Gap"),
        (F.sum(t) - F.sum("base_resources")).alias("Base_Gap"),
    )
    return agg.withColumn("Difference", F.col("Base_Gap") - F.col("Reform_Gap"))


def weighted_unit_resources(df: DataFrame, as_written: bool = False) -> DataFrame:
    """Sum over poverty units of resources x the unit's summed person weight, per scenario.

    Each unit counts once.  ``as_written=True`` reproduces the original double counting,
    which multiplies each unit by its member count squared.
    """
    per_unit = df.groupBy("SPM_ID").agg(
        F.max("base_resources").alias("_base"),
        F.max("reform_resources").alias("_reform"),
        F.sum("wt").alias("_wt"),
        F.count(F.lit(1)).alias("_n"),
    )
    factor = F.col("_wt") * (F.col("_n") * F.col("_n") if as_written else F.lit(1))
    out = per_unit.agg(
        F.sum(F.col("_base") * factor).cast("double").alias("base"),
        F.sum(F.col("_reform") * factor).cast("double").alias("reform"),
    )
    return out.withColumn("difference", F.col("reform") - F.col("base"))


def subsidy_by_band(
    df: DataFrame, benchmark: DataFrame, weight: str = "wt", as_written: bool = False
) -> DataFrame:
    """Housing-subsidy recipients by income band beside the benchmark shares, in band order.

    mean = weighted mean subsidy / 12 (monthly), income = weighted mean cash income,
    count = summed weight, percent = 100 x count / all recipients.  ``as_written=True``
    repeats the overall means on every band, as the original report did.
    """
    w = F.col(weight)
    recipients = df.where(F.col("SPM_CapHouseSub") > 0)
    mean_sub = F.sum(F.col("SPM_CapHouseSub") * w) / F.sum(w) / F.lit(12)
    mean_inc = F.sum(F.col("SPM_Totval") * w) / F.sum(w)
    grouped = recipients.groupBy("band_order", "inc_groups").agg(
        F.when(F.sum(w) != 0, mean_sub).alias("mean"),
        F.when(F.sum(w) != 0, mean_inc).alias("income"),
        F.sum(w).cast("double").alias("count"),
        F.sum(F.col("SPM_CapHouseSub") * w).alias("_sub_w"),
        F.sum(F.col("SPM_Totval") * w).alias("_inc_w"),
    )
    everything = Window.partitionBy()  # over the few band rows
    total = F.sum("count").over(everything)
    grouped = grouped.withColumn("percent", safe_ratio(F.lit(100.0) * F.col("count"), total))
    if as_written:
        grouped = grouped.withColumns({
            "mean": safe_ratio(F.sum("_sub_w").over(everything), total) / F.lit(12),
            "income": safe_ratio(F.sum("_inc_w").over(everything), total),
        })
    bench = benchmark.select("band_order", F.col("share_pct").cast("double").alias("benchmark_pct"))
    return (
        grouped.join(bench, "band_order", "left")
        .select("band_order", "inc_groups", "mean", "income", "count", "percent", "benchmark_pct")
        .orderBy(F.col("band_order").asc_nulls_last())
    )


def rates_by_group(df: DataFrame, by: Sequence[str], flags: dict[str, str], weight: str = "wt") -> DataFrame:
    """Summed weight per group and the weighted rate of each 0/1 flag."""
    w = F.col(weight)
    aggs = [F.sum(w).cast("double").alias("persons_weighted")]
    aggs += [F.sum(w * F.col(f)).cast("double").alias(f"_{name}") for name, f in flags.items()]
    grouped = df.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by, "persons_weighted",
        *[safe_ratio(F.col(f"_{name}"), F.col("persons_weighted")).alias(name) for name in flags],
    )


def poverty_change_by_area(df: DataFrame, area: str = "puma", weight: str = "wt") -> DataFrame:
    """Weighted persons poor under baseline and reform per area, lifted out and pushed in."""
    w = F.col(weight)

    def wsum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0)).cast("double")

    b, r = F.col("base_pov"), F.col("reform_pov")
    return df.groupBy(area).agg(
        F.sum(w).cast("double").alias("persons_weighted"),
        wsum(b == 1).alias("base_poor"),
        wsum(r == 1).alias("reform_poor"),
        wsum((b == 1) & (r == 0)).alias("lifted"),
        wsum((b == 0) & (r == 1)).alias("pushed"),
    )


def deep_poverty_rates(df: DataFrame, measures: dict[str, str], weight: str = "wt") -> DataFrame:
    """One row per measure: weighted persons with the flag and their share of all weight."""
    w = F.col(weight)
    aggs = [F.sum(w).cast("double").alias("_all")]
    aggs += [F.coalesce(F.sum(F.when(F.col(f) == 1, w)), F.lit(0.0)).cast("double").alias(f"_{m}")
             for m, f in measures.items()]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_{m}").alias("weighted_deep"),
                 safe_ratio(F.col(f"_{m}"), F.col("_all")).alias("rate"))
        for m in measures
    ]))
    return one.select(rows)


def winners_losers(
    units: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per reform and category (tax cut, increase, no change): units, weighted units and change."""
    s = F.col("scenario")
    base = current.where(s == cfg.baseline_scenario).select("RECID", F.col("combined").alias("_base"))
    reform = current.where(s.isin(*cfg.reform_scenarios)).select("scenario", "RECID", "combined")
    kept = units.select(F.col("TAXID").alias("RECID"), "s006")
    change = F.col("combined") - F.col("_base")
    joined = reform.join(base, "RECID").join(kept, "RECID").withColumn("_change", change)
    category = (
        F.when(F.col("_change") < 0, F.lit("tax cut"))
        .when(F.col("_change") > 0, F.lit("tax increase"))
        .otherwise(F.lit("no change"))
    )
    return joined.withColumn("category", category).groupBy("scenario", "category").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("s006").cast("double").alias("weighted_units"),
        F.sum(F.col("s006") * F.col("_change")).cast("double").alias("weighted_change"),
    )


def cumulative_weights(
    values: DataFrame, measure: str = "measure", value: str = "value", weight: str = "weight"
) -> DataFrame:
    """Each distinct value's weight ``_w``, the weight up to and with it ``_cum``, and ``_total``.

    Weights are summed per value first, so a frequent value is one row; the values are
    range-partitioned by (measure, value) and each partition's weight is prefix-summed over the
    small per-partition table (one row per partition, so the broadcast is bounded).
    """
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(values.sparkSession)
    # Written once so that partition totals and cumulative sums see the same partitions.
    ranged = (
        values.groupBy(measure, value).agg(F.sum(weight).alias("_w"))
        .repartitionByRange(n, measure, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_totals = ranged.groupBy(measure, "_pid").agg(F.sum("_w").alias("_pw"))
    prior = Window.partitionBy(measure).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        measure, "_pid",
        F.coalesce(F.sum("_pw").over(prior), F.lit(0.0)).alias("_off"),
        F.sum("_pw").over(Window.partitionBy(measure)).alias("_total"),
    )
    inside = Window.partitionBy(measure, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), [measure, "_pid"])
        .withColumn("_cum", F.col("_off") + F.sum("_w").over(inside))
    )


def weighted_quantiles(
    values: DataFrame, probs: Sequence[float], measure: str = "measure",
    value: str = "value", weight: str = "weight",
) -> DataFrame:
    """Weighted quantiles per measure: the smallest value whose cumulative weight share reaches p.

    Exact and distributed (see ``cumulative_weights``).  Every measure gets one row for each p.
    Output: measure, quantile, value.
    """
    cum = cumulative_weights(values, measure, value, weight)
    reached = [
        F.struct(
            F.lit(float(p)).alias("quantile"),
            F.coalesce(F.min(F.when(F.col("_cum") >= float(p) * F.col("_total"), F.col(value))), F.max(value)).alias("value"),
        )
        for p in probs
    ]
    return cum.groupBy(measure).agg(F.array(*reached).alias("_q")).select(measure, F.inline("_q"))


def units_with_children(roles: DataFrame) -> DataFrame:
    """How many tax units have each summed child-unit weight n (0 for units without a child)."""
    per_unit = roles.groupBy("SERIAL", "TAXID").agg(
        F.when(F.max(F.col("age") < 18), F.coalesce(F.sum("PERWT"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).cast("double").alias("n")
    )
    return per_unit.groupBy("n").agg(F.count(F.lit(1)).alias("units"))
