"""The simulation for every state at once, with one set of output folders per state.

States are not looped over: all persons go through the same plan, keyed by household, unit
and poverty unit, and each written table is partitioned by state.  Running one state again
replaces its own folders and leaves the others alone.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.operators import records, units
from taxkin.operators.estimates import safe_ratio
from taxkin.plans.inputs import SurveyInputs, score_persons
from taxkin.plans.jobs import JobOutputs
from taxkin.plans.poverty import SCORED_COLUMNS
from taxkin.session import checkpoint_root
from taxkin.sources.sinks import replace_partitions

STATE = "census_state"
EVERY_STATE = replace(DEFAULT_CONFIG, state=None)


def simulate_states(
    spark: SparkSession, data_dir: str, out_dir: str, cfg: SurveyConfig = EVERY_STATE
) -> JobOutputs:
    """Form tax units and score persons of ``cfg.state``, or of every state when it is None.

    Writes roles, tax_units (records numbered from 1 in each state) and scored_persons, each
    partitioned by state.  Taxes are pooled within a state, so its rows don't depend on
    which other states run with it.
    """
    outputs = JobOutputs(out_dir)
    inputs = SurveyInputs(spark, data_dir, cfg)

    def keep(df: DataFrame, name: str) -> DataFrame:
        """Write the states at hand and read back those only."""
        outputs.paths[name] = replace_partitions(df, outputs.path(name), STATE)
        written = spark.read.parquet(outputs.paths[name])
        return written if cfg.state is None else written.where(F.col(STATE) == cfg.state)

    roles = keep(units.form_tax_units(inputs.persons_with(carry={STATE: "ST"}), cfg), "roles")
    keep(records.numbered_by_group(records.unit_records(roles, cfg, carry=[STATE]), STATE), "tax_units")
    scored = score_persons(roles, inputs.current, cfg, poverty_unit=(STATE, "SPM_ID"))
    keep(scored.select(STATE, *SCORED_COLUMNS), "scored_persons")
    return outputs


def poverty_by_state(scored: DataFrame, tax_units: DataFrame) -> DataFrame:
    """Per state: persons, exported tax units, and weighted poverty rates under baseline and reform."""
    weight = F.coalesce(F.sum("wt"), F.lit(0.0)).cast("double")
    people = scored.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("persons"), weight.alias("persons_weighted"),
        safe_ratio(F.sum(F.col("wt") * F.col("base_pov")), weight).alias("base_rate"),
        safe_ratio(F.sum(F.col("wt") * F.col("reform_pov")), weight).alias("reform_rate"),
    )
    exported = tax_units.groupBy(STATE).agg(F.count(F.lit(1)).alias("units"))
    return people.join(exported, STATE, "left").select(
        F.col(STATE).cast("int").alias("st"), "persons", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        "persons_weighted", "base_rate", "reform_rate",
    )


def simulate_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every state into a fresh folder and report poverty per state."""
    out = os.path.join(checkpoint_root(spark), "taxkin-runs", f"states-{uuid.uuid4().hex}")
    paths = simulate_states(spark, data_dir, out).paths
    return poverty_by_state(spark.read.parquet(paths["scored_persons"]), spark.read.parquet(paths["tax_units"]))
