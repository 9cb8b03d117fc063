"""Checks that stop or report: digits, conflicts, roles, quantiles, row counts."""

import os

import pytest
from pyspark.sql import functions as F

from taxkin.functions.predicates import not_in
from taxkin.operators import estimates, gate, linkage, units
from taxkin.operators.numbering import dense_row_numbers
from taxkin.plans import jobs
from taxkin.plans.inputs import SurveyInputs
from taxkin.sources.fixed_width import Field, decode_fixed_width
from tests.households import persons_df

LAYOUTS = {
    1: [Field("A", 1, 2, 0), Field("B", 3, 1, 0)],
    2: [Field("A", 1, 2, 0), Field("B", 3, 1, 0)],
    3: [Field("C", 1, 3, 1)],
}


def test_a_line_that_ends_in_a_line_feed_is_quarantined(spark):
    lines = spark.createDataFrame([("123", 1), ("12\n", 1), ("456", 2), ("789", 3)], "line string, extract_id long")
    decoded = decode_fixed_width(lines, None, LAYOUTS)
    assert [(r.line, r.reason) for r in decoded.quarantine.collect()] == [("12\n", "non-digit")]
    rows = {(r.A, r.B, r.C) for r in decoded.records.collect()}
    assert rows == {(12, 3, None), (45, 6, None), (None, None, 78.9)}


def test_extracts_with_one_layout_are_read_in_one_pass(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "ipums_lines.parquet"))
    plan = decode_fixed_width(lines, None, {k: LAYOUTS[1] for k in range(50)}).rows._jdf.queryExecution().toString()
    assert "Union" not in plan


@pytest.mark.parametrize("weights", [[0.1] * 20, [10.0] + [0.5] * 20])
def test_each_decile_comes_once_with_fractional_weights(spark, weights):
    rows = [("m", float(i), w) for i, w in enumerate(weights)]
    values = spark.createDataFrame(rows, "measure string, value double, weight double")
    probs = [i / 10 for i in range(1, 10)]
    got = {r.quantile: r.value for r in estimates.weighted_quantiles(values, probs).collect()}
    assert list(sorted(got)) == probs
    total = sum(weights)
    for p, value in got.items():
        assert sum(w for _, v, w in rows if v <= value) >= p * total - 1e-9
        assert sum(w for _, v, w in rows if v < value) <= p * total + 1e-9


def test_numbering_carries_only_the_kept_columns(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    got = dense_row_numbers(df, ["k"], name="n", keep=["v"])
    assert got.columns == ["v", "n"]
    assert {(r.v, r.n) for r in got.collect()} == {("a", 1), ("b", 2), ("c", 3)}


def test_positional_pairing_reports_different_row_counts(spark):
    zipped = spark.createDataFrame([("a", 1), ("b", None)], "SERIALNO string, CBSERIAL long")
    counts = linkage.zip_row_counts(zipped)
    assert (counts.acs_rows, counts.extract_rows, counts.differ) == (2, 1, True)


# Made-up subfamily of three grown-ups who all pay: the third gets no role.
THREE_PAYERS = [
    (1, 1, 1, 1, 0, 0, 0, 0, 50, 3, 1, 30000), (1, 2, 3, 1, 1, 0, 0, 0, 40, 3, 1, 30000),
    (1, 3, 3, 1, 1, 0, 0, 0, 41, 3, 1, 30000), (1, 4, 3, 1, 1, 0, 0, 0, 42, 3, 1, 30000),
]
# Made-up unit of two householders who both count as dependents: both are promoted to head.
TWO_HEADS = [(2, 1, 1, 1, 0, 0, 0, 0, 17, 5, 1, 0), (2, 2, 1, 1, 0, 0, 0, 0, 17, 5, 1, 0)]


@pytest.mark.parametrize("rows, check, table", [
    (THREE_PAYERS, "invalid_role", "role_violations"), (TWO_HEADS, "head_count", "unit_violations"),
])
def test_a_failed_check_stops_a_strict_job_and_is_listed_by_a_normal_one(spark, small_dir, tmp_path, rows, check, table):
    def run(name, strict):
        inputs = SurveyInputs(spark, small_dir).use("persons", persons_df(spark, rows, {}))
        return jobs.build_tax_units(spark, small_dir, str(tmp_path / name), export_format="parquet", strict=strict, inputs=inputs)

    with pytest.raises(gate.ExportStopped, match=check):
        run("strict", True)
    assert (tmp_path / "strict" / "export_gate").exists()
    assert not [p for p in os.listdir(tmp_path / "strict") if p.startswith(("tax_units", "unit_records", "person_roles"))]
    out = run("normal", False)
    report = {r["check"]: (r.failures, r.passed) for r in spark.read.parquet(out.paths["export_gate"]).collect()}
    assert len(report) == 5 and report[check] == (1, False)
    assert spark.read.parquet(out.paths[table]).count() == 1
    assert spark.read.parquet(out.paths["source_coverage"]).count() > 0


def test_units_that_span_households_are_found(spark):
    roles = units.form_tax_units(persons_df(spark)).cache()
    moved = roles.withColumn("TAXID", F.when(F.col("SERIAL") == 3, F.lit(100100)).otherwise(F.col("TAXID")))
    counts = moved.agg(*gate.role_counts()).first().asDict() | {"persons_in": roles.count()}
    assert counts["in_foreign_unit"] == 4
    _, broken = gate.failing_cases(roles, moved, counts)
    assert [(r["check"], r.TAXID, r.detail) for r in broken.where("check = 'spans_households'").collect()] == [("spans_households", 100100, 2)]


def test_counts_that_are_right_spare_the_tables_another_pass(spark, small_dir):
    persons = spark.read.parquet(os.path.join(small_dir, "spm_persons.parquet")).selectExpr("SPM_ID AS SERIAL")
    counts = {"persons_in": 3, "persons_out": 3, "in_foreign_unit": 0, "without_one_head": 0, "without_role": 0}
    roles = units.form_tax_units(persons_df(spark))
    for df in gate.failing_cases(persons, roles, counts):
        assert df.count() == 0
        assert "FileScan" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_strict_check_names_what_is_wrong(spark):
    report = spark.createDataFrame([("a", 0, True), ("b", 2, False)], "check string, failures long, passed boolean")
    with pytest.raises(gate.ExportStopped, match=r"b \(2\)"):
        gate.stop_on_failure(report)
    gate.stop_on_failure(report.where("passed"))


def test_null_is_not_in_a_set(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    assert [r[0] for r in rows.select(not_in(F.col("a"), 1, 3)).collect()] == [False, True, True]
