"""Poverty-unit (SPM) taxes, resources and poverty status under each scenario.

Taxes are pooled over the tax units represented in a poverty unit.  Persons are
hash-partitioned by SPM_ID once; the "one row per tax unit" marker and the pooled sums
are windows on that partitioning, so nothing is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.predicates import in_area
from taxkin.functions.recodes import nz, nz_sum

INKIND = ["SPM_SnapSub", "SPM_CapHouseSub", "SPM_SchLunch", "SPM_EngVal", "SPM_WICval"]
EXPENSES = ["SPM_CapWkCCXpns", "SPM_MedXpns"]

def poverty_unit_window() -> Window:
    """All persons of a poverty (SPM) unit."""
    return Window.partitionBy("SPM_ID")


def inkind() -> Column:
    return nz_sum(*INKIND)


def expenses() -> Column:
    return nz_sum(*EXPENSES)


def pooled_unit_tax(attached: DataFrame, taxes: dict[str, str], missing: str = "skip",
                    unit: Sequence[str] = ("SPM_ID",)) -> DataFrame:
    """Per person, the poverty unit's total of each tax column over its distinct tax units.

    ``taxes`` maps an output prefix to a tax column, e.g. {"base": "Base_combined"}.
    Adds ``{prefix}_hh_tax`` and ``{prefix}_missing_tax`` (some member's tax is
    unknown).  Each TAXID counts once per poverty unit, even when two units owe the same
    amount.  ``missing="skip"`` sums the known taxes (0 when none is known);
    ``missing="propagate"`` makes the unit's tax null when any is unknown, which the
    resource formula then counts as zero tax.  ``unit`` names the columns that identify a
    poverty unit.
    """
    members = Window.partitionBy(*unit)
    first_member = F.row_number().over(Window.partitionBy(*unit, "TAXID").orderBy("SERIAL", "PERNUM")) == 1
    marked = attached.repartition(*unit).withColumn("_first_of_unit", first_member)
    cols = {}
    for prefix, tax in taxes.items():
        total = F.coalesce(
            F.sum(F.when(F.col("_first_of_unit"), F.col(tax))).over(members), F.lit(0.0)
        )
        any_missing = F.max(F.col(tax).isNull()).over(members)
        cols[f"{prefix}_missing_tax"] = any_missing
        cols[f"{prefix}_hh_tax"] = F.when(~any_missing, total) if missing == "propagate" else total
    return marked.withColumns(cols).drop("_first_of_unit")


def pooled_unit_tax_by_value(attached: DataFrame, taxes: dict[str, str]) -> DataFrame:
    """Per poverty unit, the sum of the distinct known tax amounts (equal amounts count once)."""
    aggs = [F.coalesce(F.sum_distinct(F.col(t)), F.lit(0.0)).alias(f"{p}_hh_tax") for p, t in taxes.items()]
    return attached.groupBy("SPM_ID").agg(*aggs)


def resources(hh_tax: str, income_factor: float = 1.0) -> Column:
    """Cash income x factor - pooled tax + in-kind benefits - state tax - expenses; nulls as 0."""
    income = nz("SPM_Totval") * F.lit(income_factor) if income_factor != 1.0 else nz("SPM_Totval")
    return income - nz(hh_tax) + inkind() - nz("SPM_StTax") - expenses()


def spm_resources(pooled: DataFrame) -> DataFrame:
    """base_resources and reform_resources from the pooled baseline and reform taxes."""
    return pooled.withColumns({
        "base_resources": resources("base_hh_tax").cast("double"),
        "reform_resources": resources("reform_hh_tax").cast("double"),
    })


def below(value: str, threshold: Column) -> Column:
    """1 when value < threshold, 0 otherwise, null when either is null."""
    return (F.col(value) < threshold).cast("int")


def poverty_flags(scored: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Poor and deeply poor under baseline and reform; deeply poor under published resources."""
    t = F.col("SPM_PovThreshold")
    deep = t * F.lit(cfg.deep_poverty_fraction)
    return scored.withColumns({
        "base_pov": below("base_resources", t),
        "base_deeppov": below("base_resources", deep),
        "reform_pov": below("reform_resources", t),
        "reform_deeppov": below("reform_resources", deep),
        "SPM_deeppov": below("SPM_Resources", deep),
    })


def income_haircut(scored: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Baseline resources and poverty with cash income cut by the income factor.

    Uses the baseline tax; the output keeps the historical name local_reform_pov.
    """
    local = resources("base_hh_tax", cfg.income_factor).cast("double")
    return scored.withColumn("local_base_resources", local).withColumn(
        "local_reform_pov",
        F.when(F.col("local_base_resources") < F.col("SPM_PovThreshold"), F.lit(1)).otherwise(F.lit(0)),
    )


def closed_gap_resources(scored: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Area persons: published resources where reform leaves the unit poor, else reform resources.

    ``wt`` becomes the summed weight of the poverty unit's area persons.
    """
    area = scored.where(in_area(cfg))
    return area.withColumns({
        "closedgap_resources": F.when(F.col("reform_pov") == 1, F.col("SPM_Resources"))
        .otherwise(F.col("reform_resources")),
        "wt": F.sum("wt").over(poverty_unit_window()),
    })


def aftertax_resources(attached_single: DataFrame) -> DataFrame:
    """Single-scenario variant: unit after-tax income + in-kind - expenses, no state tax or pooling."""
    res = (nz("aftertax_income") + inkind() - expenses()).cast("double")
    return attached_single.withColumn("reform_resources", res).withColumn(
        "reform_pov",
        F.when(F.col("reform_resources") < F.col("SPM_PovThreshold"), F.lit(1)).otherwise(F.lit(0)),
    )
