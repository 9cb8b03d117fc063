"""One calculator record per kept tax unit.

The head's and the spouse's values, the income totals and the member counts are all
conditional aggregates of one ``groupBy("SERIAL", "TAXID")``, which runs on the
household partitioning the unit rules left behind (no exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, NON_PAYER, SPOUSE, SurveyConfig
from taxkin.functions.predicates import known
from taxkin.functions.recodes import nz, nz_diff, nz_sum
from taxkin.operators.numbering import dense_row_numbers

HEAD_COLUMNS = {
    "MAR_p": "MAR", "widow_p": "MARHW", "wt_p": "PERWT", "age_head": "age",
    "blind_head": "Blind", "e00200p_working": "WAGP", "e00900p_working": "SEMP",
    "f2441": "SPM_ChildCareXpns", "snap_ben": "SPM_SnapSub", "housing_ben": "SPM_CapHouseSub",
}
TOTAL_COLUMNS = {
    "e00200": "WAGP", "e00900": "SEMP", "e00300": "INTP", "e02400": "SSP",
    "e01500": "RETP", "ssi_ben": "SSIP", "tanf_ben": "PAP", "wt": "PERWT",
}
SPOUSE_COLUMNS = {
    "age_spouse": "age", "blind_spouse": "Blind", "e00200s": "WAGP",
    "e00900s": "SEMP", "wt_s": "PERWT",
}
COUNT_COLUMNS = [
    "elderly_dependents", "EIC_working", "n24", "nu06", "nu13", "nu1820", "n21", "XTOT",
    "DSI", "unit_size",
]
DERIVED_COLUMNS = [
    "e00200_working", "e00900_working", "AGI", "AGI_working", "e00200p", "e00900p", "s006",
]
AGI_PARTS = ["e00300", "e02400", "e01500", "ssi_ben", "tanf_ben"]

# The calculator input record, in file order.
EXPORT_COLUMNS = [
    "RECID", "TAXID", "FLPDYR", "MAR_p", "widow_p", "wt_p", "age_head", "blind_head",
    "e00200p_working", "e00900p_working", "e00200", "e00900", "e00300", "e02400", "e01500",
    "ssi_ben", "tanf_ben", "f2441", "elderly_dependents", "EIC_working", "n24", "nu06",
    "nu13", "nu1820", "n21", "wt", "XTOT", "snap_ben", "housing_ben", "DSI", "unit_size",
    "age_spouse", "blind_spouse", "e00200s", "e00900s", "wt_s", "e00200_working",
    "e00900_working", "EIC", "AGI", "AGI_working", "e00200p", "e00900p", "MARS", "s006",
]


def _member_counts(cfg: SurveyConfig) -> dict[str, Column]:
    age = F.col("age")
    non_payer = known(F.col("payer_id") == NON_PAYER)
    return {
        "elderly_dependents": F.count_if(known(age > cfg.senior_age) & non_payer),
        "EIC_working": F.sum("EIC_eligible").cast("long"),
        "n24": F.sum("CTC_eligible").cast("long"),
        "nu06": F.count_if(known(age < 6)),
        "nu13": F.count_if(known(age < 13)),
        "nu1820": F.count_if(known(age.between(18, 20))),
        "n21": F.count_if(known(age >= 21)),
        "XTOT": F.count_if(non_payer),
        "DSI": F.max("DSI_eligible").cast("int"),
        "unit_size": F.count(F.lit(1)),
    }


def unit_aggregates(
    roles: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Per kept unit: head values, spouse values, income totals, member counts, has_spouse.

    ``roles`` must carry ``unit_status`` and ``is_head`` (see ``units.unit_status``).  ``carry``
    names further columns that are the same for all members.
    """
    is_spouse = known(F.col("payer_id") == SPOUSE)
    head = {k: F.max(F.when(F.col("is_head"), F.col(v))).alias(k) for k, v in HEAD_COLUMNS.items()}
    totals = {k: F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in TOTAL_COLUMNS.items()}
    totals["wt"] = F.coalesce(F.sum("PERWT"), F.lit(0.0)).alias("wt")
    spouse = {k: F.max(F.when(is_spouse, F.col(v))).alias(k) for k, v in SPOUSE_COLUMNS.items()}
    counts = {k: v.alias(k) for k, v in _member_counts(cfg).items()}
    return (
        roles.where(F.col("unit_status") == "kept")
        .groupBy("SERIAL", "TAXID")
        .agg(*head.values(), *totals.values(), *counts.values(), *spouse.values(),
             F.max(is_spouse).alias("has_spouse"), *[F.max(c).alias(c) for c in carry])
    )


def derived_income(units: DataFrame) -> DataFrame:
    """Filer-only earnings, the head's share, AGI totals and the filer weight s006."""
    return units.withColumns({
        "e00200_working": nz_sum("e00200p_working", "e00200s"),
        "e00900_working": nz_sum("e00900p_working", "e00900s"),
        "AGI": nz_sum("e00200", "e00900", *AGI_PARTS),
        "AGI_working": nz_sum(nz_sum("e00200p_working", "e00200s"),
                              nz_sum("e00900p_working", "e00900s"), *AGI_PARTS),
        "e00200p": nz_diff("e00200", "e00200s"),
        "e00900p": nz_diff("e00900", "e00900s"),
        "s006": nz_sum("wt_p", "wt_s").cast("double"),
    })


def filing_status(units: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """EIC (credit children capped at 3) and MARS: 5 widow(er), 4 head of household, 1 single, 2 joint."""
    eic = F.least(F.col("EIC_working"), F.lit(cfg.credit_child_cap).cast("long"))
    no_spouse = ~F.col("has_spouse")
    mars = (
        F.when(known((F.col("MAR_p") == 2) & (F.col("widow_p") == 1) & (eic >= 1)), F.lit(5))
        .when(no_spouse & known(F.col("MAR_p").between(2, 5)) & (F.col("XTOT") >= 1), F.lit(4))
        .when(no_spouse, F.lit(1))
        .otherwise(F.lit(2))
    )
    return units.withColumns({"EIC": eic, "MARS": mars})


def unit_records(
    roles: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Calculator-ready records with nulls kept: every export column except RECID, and ``carry``."""
    return (
        unit_aggregates(roles, cfg, carry)
        .transform(derived_income)
        .transform(lambda d: filing_status(d, cfg))
        .withColumn("FLPDYR", F.lit(cfg.tax_year))
    )


def spouse_projection(records: DataFrame) -> DataFrame:
    """The spouse's columns for units that have a spouse."""
    return records.where(F.col("has_spouse")).select("TAXID", *SPOUSE_COLUMNS.keys())


def zero_filled(df: DataFrame) -> DataFrame:
    """Every null numeric value becomes 0 (MARS is decided before this)."""
    return df.na.fill(0)


def numbered_records(records: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Zero-filled records with RECID = rank of TAXID; ``columns`` in export column order."""
    filled = zero_filled(records.select(*[c for c in columns if c != "RECID"]))
    return dense_row_numbers(filled, ["TAXID"], name="RECID").select(*columns)


def numbered_by_group(records: DataFrame, group: str) -> DataFrame:
    """Zero-filled records in export column order after ``group``, numbered from 1 within each group.

    All records are numbered together, in order of the group; a group's first number is then
    taken off, so a large group isn't sorted in one task.
    """
    filled = zero_filled(records.select(group, *[c for c in EXPORT_COLUMNS if c != "RECID"]))
    numbered = dense_row_numbers(filled, [group, "TAXID"], name="_number")
    first = numbered.groupBy(group).agg(F.min("_number").alias("_first"))
    with_first = numbered.join(first, group)
    return with_first.withColumn("RECID", F.col("_number") - F.col("_first") + 1).select(group, *EXPORT_COLUMNS)


def record_ids(units: DataFrame) -> DataFrame:
    """TAXID and its dense RECID (1..N in ascending TAXID order)."""
    return dense_row_numbers(units.select("TAXID"), ["TAXID"], name="RECID").select("TAXID", "RECID")
