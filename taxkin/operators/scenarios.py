"""Calculator results: the current row per scenario and unit, and attaching them to units and persons.

Results name a unit by RECID, which equals the unit's TAXID (the calculator is given the
composite unit key).  Baseline and reform results are pivoted into columns with one
aggregation on RECID, so each join below is a single equi-join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig

RESULT_VALUES = ["combined", "iitax", "payrolltax", "aftertax_income"]
CURRENT_COLUMNS = ["scenario", "RECID", "run_id", "computed_at", *RESULT_VALUES]
ATTACHED_VALUES = ["combined", "aftertax_income"]


def normalize_scenario(column: str = "scenario") -> F.Column:
    """Scenario label trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def current_results(results: DataFrame) -> DataFrame:
    """One row per (scenario, RECID): the row with the latest computed_at, ties to the larger run_id.

    Taking the maximum of (computed_at, run_id, values) is order-independent and
    idempotent, so repeated, re-sent and late rows never replace a newer one.  Rows are
    hash-partitioned by RECID first, so this aggregation and the per-unit pivot of
    ``scenario_columns`` share one shuffle.
    """
    ordered = F.struct("computed_at", "run_id", *RESULT_VALUES)
    return (
        results.repartition("RECID")
        .withColumn("scenario", normalize_scenario())
        .withColumn("computed_at", F.col("computed_at").cast("timestamp"))
        .groupBy("scenario", "RECID")
        .agg(F.max(ordered).alias("_r"))
        .select("scenario", "RECID", *[F.col(f"_r.{c}").alias(c) for c in ["run_id", "computed_at", *RESULT_VALUES]])
    )


def results_by_unit(results: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Results named by record number, with the TAXID that ``record_ids`` gives that number.

    Results whose number no exported unit has are left out.
    """
    return results.join(record_ids.select("RECID", "TAXID"), "RECID").select(
        "scenario", "RECID", "TAXID", *RESULT_VALUES
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ("RECID",)) -> DataFrame:
    """Rename every column not in ``keep`` to ``prefix + name``."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def scenario_columns(
    current: DataFrame,
    reform: str,
    baseline: str | None,
    values: Iterable[str] = ATTACHED_VALUES,
) -> DataFrame:
    """Per RECID: reform values unprefixed and baseline values prefixed ``Base_``."""
    values = list(values)
    s = F.col("scenario")
    wanted = [reform] + ([baseline] if baseline else [])
    aggs = [F.max(F.when(s == reform, F.col(v))).alias(v) for v in values]
    if baseline:
        aggs += [F.max(F.when(s == baseline, F.col(v))).alias(f"Base_{v}") for v in values]
    return current.where(s.isin(*wanted)).groupBy("RECID").agg(*aggs)


def join_scenarios(
    kept_units: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Kept units (TAXID, RECID) with reform and ``Base_`` baseline results; null when missing."""
    pivot = scenario_columns(current, cfg.reform_scenario, cfg.baseline_scenario).withColumnRenamed("RECID", "_result_id")
    joined = kept_units.join(pivot, kept_units["TAXID"] == pivot["_result_id"], "left")
    return joined.select(
        "TAXID", "RECID", *ATTACHED_VALUES, *[f"Base_{v}" for v in ATTACHED_VALUES]
    )


def attach_units_left(
    roles: DataFrame, current: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every person with their unit's reform and baseline results.

    Persons whose unit was dropped or has no result keep null values.  ``roles`` must
    carry ``unit_status``.
    """
    pivot = scenario_columns(current, cfg.reform_scenario, cfg.baseline_scenario).withColumnRenamed("RECID", "_result_id")
    joined = roles.join(pivot, roles["TAXID"] == pivot["_result_id"], "left")
    kept = F.col("unit_status") == "kept"
    names = [*ATTACHED_VALUES, *[f"Base_{v}" for v in ATTACHED_VALUES]]
    return joined.withColumns({n: F.when(kept, F.col(n)) for n in names}).drop("_result_id")


def attach_units_right(
    roles: DataFrame, current: DataFrame, scenario: str | None = None,
    cfg: SurveyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Persons of kept units only, with their unit's single-scenario result (null when missing)."""
    scenario = scenario or cfg.single_scenario
    pivot = scenario_columns(current, scenario, None).withColumnRenamed("RECID", "_result_id")
    kept = roles.where(F.col("unit_status") == "kept")
    return kept.join(pivot, kept["TAXID"] == pivot["_result_id"], "left").drop("_result_id")
