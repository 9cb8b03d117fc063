"""Data-quality checks and frequency tables over persons, units and raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.functions.predicates import known


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram: bin 1..bins, bin_low, bin_high, count; empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins and the maximum in the
    last bin; when lo = hi every value is in bin 1.  Nulls are left out.  lo and hi come
    from one scalar subquery, so the values are not collected.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("s")).scalar()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    with_guess = vals.withColumn("_k", F.when(hi == lo, F.lit(1)).otherwise(guess).cast("int"))
    # Move a value across an edge when rounding put it on the wrong side.
    k = F.col("_k")
    fixed = (
        F.when((hi != lo) & (k < bins) & (F.col("v") >= lo + k * width), k + 1)
        .when((hi != lo) & (k > 1) & (F.col("v") < lo + (k - 1) * width), k - 1)
        .otherwise(k)
    )
    counts = with_guess.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    scaffold = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = scaffold.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def counts_by(df: DataFrame, by: list[str], name: str = "persons") -> DataFrame:
    """Row counts per group; nulls form their own groups."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def unpartnered_counts(persons: DataFrame) -> DataFrame:
    """Persons in multi-person families with no spouse present, by FAMSIZE plus a total row."""
    sel = persons.where((F.col("FAMSIZE") != 1) & (F.col("SPLOC") == 0))
    return sel.rollup("FAMSIZE").agg(
        F.count(F.lit(1)).alias("n"), F.sum("PERWT").cast("double").alias("m")
    )


class InvariantError(RuntimeError):
    """A tax-unit invariant does not hold."""


def unit_invariants(persons: DataFrame, roles: DataFrame, strict: bool = False) -> DataFrame:
    """Failing cases of the unit invariants: check, TAXID, detail.

    person_count: persons in minus person rows out, when they differ; spans_households:
    a TAXID with members in several households; head_count: a kept unit without exactly
    one head.
    """
    n_out = roles.agg(F.count(F.lit(1))).scalar()
    person_count = persons.agg(F.count(F.lit(1)).alias("_in")).select(
        F.lit("person_count").alias("check"), F.lit(None).cast("long").alias("TAXID"),
        (F.col("_in") - n_out).cast("long").alias("detail"),
    ).where(F.col("detail") != 0)
    spans = roles.groupBy("TAXID").agg(F.count_distinct("SERIAL").alias("_n")).where(F.col("_n") > 1).select(
        F.lit("spans_households").alias("check"), "TAXID", F.col("_n").cast("long").alias("detail")
    )
    heads = (
        roles.where(F.col("unit_status") == "kept")
        .groupBy("SERIAL", "TAXID").agg(F.count_if(F.col("is_head")).alias("_h"))
        .where(F.col("_h") != 1)
        .select(F.lit("head_count").alias("check"), "TAXID", F.col("_h").cast("long").alias("detail"))
    )
    failing = person_count.unionByName(spans).unionByName(heads)
    if strict and not failing.isEmpty():
        raise InvariantError("tax-unit invariants fail; see unit_invariants for the cases")
    return failing


def scenario_result_coverage(kept_units: DataFrame, current: DataFrame) -> DataFrame:
    """Per scenario: kept units with a result, kept units without one, results matching no unit."""
    kept = kept_units.select(F.col("TAXID").alias("RECID"), F.lit(True).alias("_kept"))
    n_kept = kept_units.agg(F.count(F.lit(1))).scalar()
    matched = current.join(kept, "RECID", "left")
    per = matched.groupBy("scenario").agg(
        F.count_if(F.col("_kept").isNotNull()).alias("units_with_result"),
        F.count_if(F.col("_kept").isNull()).alias("orphan_results"),
    )
    return per.select(
        "scenario", "units_with_result",
        (n_kept - F.col("units_with_result")).cast("long").alias("units_without_result"),
        "orphan_results",
    )


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (every column compared exactly) and extra copies."""
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")))
    return reduce(DataFrame.unionByName, parts)


def kinship_pointer_check(extract: DataFrame) -> DataFrame:
    """Spouse, mother and father pointers naming nobody in the household, or not returned by the spouse."""
    household = Window.partitionBy("SERIAL")
    members = F.collect_list(F.struct(F.col("PERNUM").alias("p"), F.col("SPLOC").alias("s"))).over(household)
    with_members = extract.select("SERIAL", "PERNUM", "SPLOC", "MOMLOC", "POPLOC", members.alias("_m"))

    def problem(pointer: str) -> Column:
        target = F.col(pointer)
        named = F.filter(F.col("_m"), lambda m: m["p"] == target)
        missing = known(target != 0) & (F.size(named) == 0)
        expr = F.when(missing, F.lit("missing"))
        if pointer == "SPLOC":
            returned = F.exists(named, lambda m: m["s"] == F.col("PERNUM"))
            expr = expr.when(known(target != 0) & ~returned, F.lit("not_reciprocal"))
        return F.struct(F.lit(pointer).alias("pointer"), target.cast("long").alias("target"), expr.alias("problem"))

    rows = with_members.select("SERIAL", "PERNUM", F.inline(F.array(*[problem(p) for p in ("SPLOC", "MOMLOC", "POPLOC")])))
    return rows.where(F.col("problem").isNotNull()).distinct()
