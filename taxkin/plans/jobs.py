"""End-to-end jobs that write their tables.

Each stage is written to the output folder and read back before the next stage uses
it, which cuts the lineage (a lost executor recomputes from the last written table, not
from the raw files) and lets several reports share one computation.  Writes replace
earlier output, so a rerun gives the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG, SurveyConfig
from taxkin.operators import estimates, gate, linkage, records
from taxkin.plans.inputs import SurveyInputs
from taxkin.plans.stages import JobOutputs, input_state
from taxkin.session import checkpoint_root
from taxkin.sources import tables
from taxkin.sources.bucketed import bucket_count, read_bucketed
from taxkin.sources.packages import write_package

SURVEY_TABLES = [tables.ACS_PERSONS, tables.IPUMS_LINES, tables.CODEBOOKS, tables.SPM_PERSONS]
PERSON_FILE_COLUMNS = [
    "SERIAL", "PERNUM", "SERIALNO", "TAXID", "payer_id", "payer", "dependent_flag2",
    "dependent_rule", "DepHH", "DSI_eligible", "EIC_eligible", "CTC_eligible", "Blind",
    "TAXSIZE", "unit_status", "SPM_ID", "age", "MAR", "RELATE", "PERWT",
]


def form_checked_units(
    spark: SparkSession, inputs: SurveyInputs, outputs: JobOutputs, strict: bool = False
) -> DataFrame:
    """Decode, link and form units, and write them with the result of every check before export.

    Writes extract, extract_quarantine, persons, roles, source_coverage, role_violations, unit_violations and
    export_gate.  The checks count while persons and roles are written; only when
    a count is off are the tables read again, to list the cases.  With ``strict``, a failed
    check stops the job here, before anything is exported.  Returns the roles.
    """
    cfg = inputs.cfg
    extract = outputs.materialize(inputs.extract, "extract", count=gate.extract_counts(cfg))
    outputs.materialize(inputs.decoded.quarantine, "extract_quarantine")
    inputs.use("extract", extract).use("extract_rows", extract)
    persons = outputs.materialize(inputs.persons, "persons", count=gate.person_counts())
    inputs.use("persons", persons)
    roles = outputs.materialize(inputs.roles, "roles", count=gate.role_counts(), key="TAXID")
    inputs.use("roles", roles)
    coverage = linkage.source_coverage(inputs.acs, extract, inputs.spm, cfg)
    outputs.materialize(coverage, "source_coverage")
    counts = {**outputs.counts, "census_rows": gate.census_rows(inputs.acs, cfg)}
    without_role, broken = gate.failing_cases(persons, roles, counts)
    without_role = outputs.materialize(without_role, "role_violations")
    broken = outputs.materialize(broken, "unit_violations")
    report = outputs.materialize(gate.gate_report(without_role, broken, counts), "export_gate")
    if strict:
        gate.stop_on_failure(report)
    return roles


def build_tax_units(
    spark: SparkSession, data_dir: str, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG,
    export_format: str = "csv", strict: bool = False, inputs: SurveyInputs | None = None, resume: bool = False,
) -> JobOutputs:
    """Decode and link the surveys, form tax units and write the calculator input.

    Writes the tables of ``form_checked_units``, then raw unit records (nulls kept), zero-filled
    records, numbered records (RECID and TAXID) and the person file with final roles, payers
    first.  With ``strict``, a failed check stops the job before any of these is written.
    ``inputs`` may bring tables from elsewhere.  With ``resume``, a job that was stopped goes on
    behind the last table it finished, unless an input or ``cfg`` has changed since.
    """
    if resume and inputs is not None:
        raise ValueError("only a job that reads its tables from data_dir can resume")
    made_from = input_state(spark, data_dir, SURVEY_TABLES, cfg) if inputs is None else None
    outputs = JobOutputs(out_dir, made_from=made_from, resume=resume)
    roles = form_checked_units(spark, inputs or SurveyInputs(spark, data_dir, cfg), outputs, strict)
    recs = outputs.materialize(records.unit_records(roles, cfg), "unit_records")
    raw = recs.select(*[c for c in records.EXPORT_COLUMNS if c != "RECID"])
    outputs.materialize(raw, "tax_units_raw", fmt=export_format)
    outputs.materialize(records.zero_filled(raw), "tax_units_zero", fmt=export_format)
    outputs.materialize(records.numbered_records(recs), "tax_units_numbered", fmt=export_format)
    person_file = roles.select(*PERSON_FILE_COLUMNS).orderBy(F.desc("payer"), "SERIAL", "PERNUM")
    outputs.materialize(person_file, "person_roles", fmt=export_format)
    return outputs


def run_simulation(
    spark: SparkSession, data_dir: str, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG,
    strict: bool = False, resume: bool = False,
) -> JobOutputs:
    """The whole job: tax units and calculator input, current results, scored persons, reports.

    With ``resume`` as in ``build_tax_units``; new calculator results leave the tax units as they are.
    """
    outputs = build_tax_units(spark, data_dir, out_dir, cfg, strict=strict, resume=resume)
    outputs.made_from = input_state(
        spark, data_dir, [*SURVEY_TABLES, tables.TAX_RESULTS, tables.HOUSING_BENCHMARK], cfg)
    inputs = SurveyInputs(spark, data_dir, cfg)
    inputs.use("roles", read_bucketed(spark, outputs.paths["roles"], "TAXID", bucket_count(spark)))
    inputs.use("unit_records", spark.read.parquet(outputs.paths["unit_records"]))
    current = outputs.materialize(inputs.current, "current_results", key="RECID")
    inputs.use("current", current)
    scored = outputs.materialize(inputs.scored, "scored_persons")
    area = scored.where(F.col("puma").between(cfg.area_low, cfg.area_high))
    totals = estimates.replicate_totals(area, ["race_recode", "base_pov"], "PWGTP", cfg.replicates)
    shares = estimates.replicate_shares(totals, ["race_recode"], ["base_pov"])
    reports = {
        "poverty_gap": estimates.net_poverty_gap(area),
        "weighted_resource_change": estimates.weighted_unit_resources(area),
        "replicate_interval": estimates.replicate_interval(
            shares.where(F.col("base_pov") == 1), ["race_recode", "base_pov"], cfg),
        "poverty_rate_by_group": estimates.rates_by_group(
            scored, ["race_recode", "age_recode"], {"base_rate": "base_pov", "reform_rate": "reform_pov"}),
        "housing_subsidy_report": estimates.subsidy_by_band(area, inputs.housing_benchmark),
    }
    for name, df in reports.items():
        outputs.materialize(df.coalesce(1), f"report_{name}")
    return outputs


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), "taxkin-runs", f"{name}-{uuid.uuid4().hex}")


def build_tax_units_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_tax_units`` into a fresh folder and return the numbered records it wrote."""
    outputs = build_tax_units(spark, data_dir, _fresh_dir(spark, "tax-units"), export_format="parquet")
    return spark.read.parquet(outputs.paths["tax_units_numbered"])


def tax_unit_simulation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job into a fresh folder and return the scored person table it wrote."""
    outputs = run_simulation(spark, data_dir, _fresh_dir(spark, "simulation"))
    return spark.read.parquet(outputs.paths["scored_persons"])


def export_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every check that tax units must pass before they may go to the calculator.

    The run isn't strict: it reports failures, and writes the persons and units concerned.
    """
    outputs = JobOutputs(_fresh_dir(spark, "gate"))
    form_checked_units(spark, SurveyInputs(spark, data_dir), outputs)
    return spark.read.parquet(outputs.paths["export_gate"])


def calculator_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numbered tax units as a package for the calculator and return its manifest."""
    numbered = records.numbered_records(SurveyInputs(spark, data_dir).unit_records)
    return write_package(numbered, _fresh_dir(spark, "package"), keys=["RECID", "TAXID"], weight="s006")
