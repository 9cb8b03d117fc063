"""Null-safe predicates of the dependency rules.

A null in any tested column makes a condition false (never null), so every predicate is
wrapped in ``coalesce(..., False)`` before it is combined, negated or cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig


def known(cond: Column) -> Column:
    """``cond`` with null read as False."""
    return F.coalesce(cond, F.lit(False))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (null conditions give 0)."""
    return known(cond).cast("int")


def student(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Aged 18-23 and enrolled in a public or private school (SCH 2 or 3)."""
    return known(
        F.col("age").between(cfg.student_age_low, cfg.student_age_high)
        & F.col("SCH").isin(2, 3)
    )


def low_income_partner(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Has a partner present, income 0..limit inclusive, and is not married (MAR 2-5)."""
    return known(
        (F.col("SPLOC") != 0)
        & F.col("PINCP").between(0, cfg.dependent_income_limit)
        & F.col("MAR").between(2, 5)
    )


def disabled_nonworker() -> Column:
    """Disabled (DIS 1) with no usual hours worked."""
    return known((F.col("DIS") == 1) & F.col("WKHP").isNull())


def married_with_spouse() -> Column:
    return known((F.col("SPLOC") != 0) & (F.col("MAR") == 1))


def in_area(cfg: SurveyConfig = DEFAULT_CONFIG, column: str = "puma") -> Column:
    """Inside the reporting area (inclusive range of SPM puma codes)."""
    return known(F.col(column).between(cfg.area_low, cfg.area_high))


def in_state(column: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """In the configured state; true for every row when no state is set."""
    return F.lit(True) if cfg.state is None else F.col(column) == cfg.state


def not_in(column: Column, *values) -> Column:
    """True unless ``column`` is one of ``values``; a null value is not in the set."""
    return ~known(column.isin(*values))
