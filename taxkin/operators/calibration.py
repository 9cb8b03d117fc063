"""Raking: weights adjusted until their sums per group match known population totals.

A person's factor depends only on the groups they are in, so the rounds run on the summed
weights of group combinations (areas x age groups x sexes), a table that doesn't grow with the
persons.  The factors are then joined back.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.functions.recodes import age_recode

MOST_COMBINATIONS = 1_000_000


@dataclass(frozen=True)
class Raked:
    weights: DataFrame  # the persons, with ``calibrated``
    targets: DataFrame  # dimension, group_value, target, reached; null where no person is left


def population_groups(age: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The dimensions to match, in order: area, age group and sex."""
    return {"area": F.col("area"), "age_group": age_recode(age, cfg), "sex": F.col("sex")}


def rake(
    persons: DataFrame, population: DataFrame, groups: Mapping[str, Column], rounds: int = 20, weight: str = "weight"
) -> Raked:
    """Scale ``weight`` of ``persons`` so that group sums match those of ``population``.

    Each round takes the dimensions in order and multiplies every group's weights by its target over
    its present sum.  A group whose weights sum to 0 stays as it is; a target without
    persons is skipped.
    """
    spark = persons.sparkSession
    named = [expression.cast("string").alias(f"_{name}") for name, expression in groups.items()]
    keys = [f"_{name}" for name in groups]

    def totals(df: DataFrame) -> list:
        sums = df.groupBy(*named).agg(F.sum(weight).cast("double").alias("_sum")).limit(MOST_COMBINATIONS + 1).collect()
        if len(sums) > MOST_COMBINATIONS:
            raise ValueError(f"over {MOST_COMBINATIONS} combinations of groups; use coarser ones")
        return sums

    cells, everyone = totals(persons), totals(population)
    start = np.array([c["_sum"] or 0.0 for c in cells])
    factor = np.ones(len(cells))
    members, goals = {}, {}
    for key in keys:
        goals[key] = {}
        for c in everyone:
            goals[key][c[key]] = goals[key].get(c[key], 0.0) + (c["_sum"] or 0.0)
        members[key] = {value: np.array([c[key] == value for c in cells], dtype=bool) for value in goals[key]}
    for _ in range(rounds):
        for key in keys:
            for value, inside in members[key].items():
                present = (start * factor)[inside].sum()
                if present:
                    factor[inside] *= goals[key][value] / present

    fields = ", ".join(f"{key} string" for key in keys)
    factors = spark.createDataFrame([(*[c[key] for key in keys], float(f)) for c, f in zip(cells, factor)], f"{fields}, _factor double")
    tagged = persons.select("*", *named)
    same = [tagged[key].eqNullSafe(factors[key]) for key in keys]
    weights = tagged.join(F.broadcast(factors), same).select(
        *persons.columns, (F.col(weight) * F.col("_factor")).cast("double").alias("calibrated")
    )
    reached = [
        (key[1:], value, goals[key][value], float((start * factor)[inside].sum()) if inside.any() else None)
        for key in keys for value, inside in members[key].items()
    ]
    return Raked(weights, spark.createDataFrame(reached, "dimension string, group_value string, target double, reached double"))
