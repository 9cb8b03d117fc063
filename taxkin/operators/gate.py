"""The gate before export: what must hold of persons and tax units, counted as they are written.

The counts below are observed in the stage that writes each table.  They prove that nothing is
wrong, or tell that something is; the cases themselves are only looked up in the second case.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.predicates import in_state, known
from taxkin.operators import diagnostics, units

UNIT_CHECKS = ["person_count", "spans_households", "head_count"]


class ExportStopped(RuntimeError):
    """A strict job was stopped because tax units failed a check."""


def extract_counts(cfg: SurveyConfig = DEFAULT_CONFIG) -> list[Column]:
    return [F.count_if(known(in_state("STATEFIP", cfg))).alias("extract_rows")]


def person_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("persons_in")]


def role_counts() -> list[Column]:
    """A unit's key starts with its household's number, so a member from elsewhere shows by itself."""
    return [
        F.count(F.lit(1)).alias("persons_out"),
        F.count_if(F.col("ranked_payer_id").isNull()).alias("without_role"),
        F.count_if(F.expr("TAXID div 100000 <> SERIAL")).alias("in_foreign_unit"),
        F.count_if((F.col("unit_status") == "kept") & (F.col("unit_heads") != 1)).alias("without_one_head"),
    ]


def census_rows(acs: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> int:
    """Distinct census persons of the state, group quarters included."""
    return acs.where(in_state("ST", cfg)).select("SERIALNO", "SPORDER").distinct().count()


def failing_cases(persons: DataFrame, roles: DataFrame, counts: Mapping[str, int]) -> tuple[DataFrame, DataFrame]:
    """Persons without a role, and broken unit invariants; no table is read where the counts are right."""
    none = F.lit(False)
    sound = counts["persons_in"] == counts["persons_out"] and not counts["in_foreign_unit"] + counts["without_one_head"]
    return (
        units.role_violations(roles if counts["without_role"] else roles.where(none)),
        diagnostics.unit_invariants(*[df.where(none) if sound else df for df in (persons, roles)]),
    )


def gate_report(without_role: DataFrame, broken: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """One row per check: failures, and whether it passed."""
    found = {r["check"]: r["failures"] for r in broken.groupBy("check").agg(F.count(F.lit(1)).alias("failures")).collect()}
    failures = {
        "invalid_role": without_role.count(),
        **{check: found.get(check, 0) for check in UNIT_CHECKS},
        "row_count_gap": abs(counts["census_rows"] - counts["extract_rows"]),
    }
    rows = [(check, n, n == 0) for check, n in failures.items()]
    return broken.sparkSession.createDataFrame(rows, "check string, failures long, passed boolean").coalesce(1)


def stop_on_failure(report: DataFrame) -> None:
    """Raise, naming the failed checks, unless all of ``report`` passed."""
    failed = {r["check"]: r["failures"] for r in report.where(~F.col("passed")).collect()}
    if failed:
        named = ", ".join(f"{check} ({n})" for check, n in failed.items())
        raise ExportStopped(f"nothing was exported; these checks failed: {named}")
