"""Reporting recodes: race group, age group, income band, and null-safe arithmetic."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, HISPANIC_LABEL, RACE_LABELS, SurveyConfig


def race_recode(race: str = "race", hispanic: str = "hispanic") -> Column:
    """Five reporting groups; other codes or nulls give null."""
    expr = F.when(F.col(hispanic) == 1, F.lit(HISPANIC_LABEL))
    for code, label in RACE_LABELS:
        expr = expr.when((F.col(hispanic) == 0) & (F.col(race) == code), F.lit(label))
    return expr


def age_recode(age: str = "age", cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """'Child' under 18, 'Senior' over 65, otherwise 'Adult' (65 and null included)."""
    return (
        F.when(F.col(age) < cfg.adult_age, F.lit("Child"))
        .when(F.col(age) > cfg.senior_age, F.lit("Senior"))
        .otherwise(F.lit("Adult"))
    )


def _band_condition(value: Column, low, high) -> Column:
    cond = value >= F.lit(low)
    if high is not None:
        cond = cond & (value < F.lit(high))
    return cond


def income_band_label(value: str = "SPM_Totval", cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Half-open income band label; negative or null income gives null."""
    v = F.col(value)
    expr = None
    for band in cfg.bands:
        cond = _band_condition(v, band.low, band.high)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr


def income_band_order(value: str = "SPM_Totval", cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Position of the income band (1 = lowest), null outside every band."""
    v = F.col(value)
    expr = None
    for band in cfg.bands:
        cond = _band_condition(v, band.low, band.high)
        expr = F.when(cond, F.lit(band.order)) if expr is None else expr.when(cond, F.lit(band.order))
    return expr


def nz(column) -> Column:
    """A column with null read as 0."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(0))


def nz_sum(*terms) -> Column:
    """Row-wise sum of terms, each null term counting as 0."""
    return reduce(lambda a, b: a + b, [nz(t) for t in terms])


def nz_diff(first, *subtracted) -> Column:
    """first - sum(subtracted), every null term counting as 0."""
    return reduce(lambda a, b: a - b, [nz(t) for t in subtracted], nz(first))


def percent_label(share, accuracy: float = 1.0) -> Column:
    """A share as a percent label rounded to a multiple of ``accuracy``, e.g. 0.364 -> '36%'."""
    c = F.col(share) if isinstance(share, str) else share
    pct = F.bround(c * F.lit(100.0) / F.lit(accuracy), 0) * F.lit(accuracy)
    digits = max(0, -math.floor(math.log10(accuracy))) if accuracy < 1 else 0
    return F.concat(F.format_number(pct, digits), F.lit("%"))
