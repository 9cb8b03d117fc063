"""Numbering, histograms, decoding, dedupe and recodes on small built inputs."""

import pytest
from pyspark.sql import functions as F

from taxkin.functions.recodes import age_recode, income_band_label, income_band_order, race_recode
from taxkin.operators.dedupe import unique_by_key
from taxkin.operators.diagnostics import histogram
from taxkin.operators.numbering import dense_row_numbers
from taxkin.sources.codebook import codebook_layout
from taxkin.sources.fixed_width import decode_fixed_width

CODEBOOK = """<?xml version="1.0"?>
<codeBook xmlns="ddi:codebook:2_5"><dataDscr>
<var ID="A" name="A" dcml="0"><location StartPos="1" EndPos="3" width="3"/><labl> First </labl>
<catgry><catValu>1</catValu><labl>one</labl></catgry></var>
<var ID="W" name="W" dcml="2"><location StartPos="4" EndPos="7" width="4"/><labl>Weight</labl></var>
<var ID="b" name="b"><location StartPos="8" EndPos="8" width="1"/></var>
</dataDscr></codeBook>"""


def test_dense_numbers_are_1_to_n_for_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    for parts in (1, 3, 17):
        got = dense_row_numbers(df.repartition(parts), ["k"], name="n", num_partitions=parts + 2)
        rows = got.collect()
        assert sorted(r.n for r in rows) == list(range(1, 5001))
        by_key = sorted(rows, key=lambda r: r.k)
        assert [r.n for r in by_key] == list(range(1, 5001))


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [0, 1, 2, 3, 10, None]], "x double")
    rows = {r.bin: r for r in histogram(df, "x", bins=10).collect()}
    assert len(rows) == 10
    counts = {b: r["count"] for b, r in rows.items()}
    assert counts == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 1}
    assert rows[1].bin_low == 0.0 and rows[10].bin_high == 10.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = {r.bin: r["count"] for r in histogram(df, "x", bins=30).collect()}
    assert rows[1] == 2 and sum(rows.values()) == 2 and len(rows) == 30


def test_codebook_layout_and_decode_with_quarantine(spark):
    books = spark.createDataFrame([(7, "x.xml", CODEBOOK)], "extract_id long, file_name string, xml string")
    layout = codebook_layout(books)
    rows = layout.orderBy("var_order").collect()
    assert [(r.name, r.start_pos, r.width, r.decimals, r.label) for r in rows] == [
        ("A", 1, 3, 0, "First"), ("W", 4, 4, 2, "Weight"), ("b", 8, 1, 0, None)]
    # made-up extract lines: valid, CR-terminated copy, short, non-digit, empty, unknown extract
    lines = spark.createDataFrame(
        [("00112345", 7), ("00112345\r", 7), ("0011234", 7), ("0011234x", 7), ("   ", 7), ("00112345", 8)],
        "line string, extract_id long")
    decoded = decode_fixed_width(lines, layout)
    recs = decoded.records.collect()
    assert [(r.A, r.W, r.b) for r in recs] == [(1, 12.34, 5)]
    reasons = sorted((r.line, r.reason) for r in decoded.quarantine.collect())
    assert reasons == [("0011234", "length"), ("00112345", "no codebook"), ("0011234x", "non-digit")]


def test_unique_by_key_collapses_copies_and_fails_on_conflict(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("b", 1, None)], "k string, n int, v int")
    assert sorted(tuple(r) for r in unique_by_key(df, ["k", "n"], "t").collect()) == [("a", 1, 5), ("b", 1, None)]
    bad = spark.createDataFrame([("a", 1, 5), ("a", 1, 6)], "k string, n int, v int")
    with pytest.raises(Exception, match="two different rows"):
        unique_by_key(bad, ["k", "n"], "t").collect()


def test_recodes(spark):
    df = spark.createDataFrame(
        [(1, 0, 17, -5.0), (2, 0, 65, 0.0), (3, 0, 66, 4999.5), (4, 0, None, 10000.0),
         (9, 0, 30, 20000.0), (1, 1, 30, None), (None, None, 30, 19999.0)],
        "race int, hispanic int, age int, SPM_Totval double")
    got = df.select(race_recode(), age_recode(), income_band_label(), income_band_order()).collect()
    assert [tuple(r) for r in got] == [
        ("White (Non-Hispanic)", "Child", None, None),
        ("Black (Non-Hispanic)", "Adult", "$1 - $4,999", 1),
        ("Asian (Non-Hispanic)", "Senior", "$1 - $4,999", 1),
        ("Other (Non-Hispanic)", "Adult", "10,000 - $14,999", 3),
        (None, "Adult", "$20,000 or more", 5),
        ("Hispanic (Any Race)", "Adult", None, None),
        (None, "Adult", "$15,000 - $19,999", 4),
    ]


def test_prefix_columns_and_percent_label(spark):
    from taxkin.functions.recodes import percent_label
    from taxkin.operators.scenarios import prefix_columns
    df = spark.createDataFrame([(1, 2.0, 0.364)], "RECID long, combined double, s double")
    assert prefix_columns(df, "Base_").columns == ["RECID", "Base_combined", "Base_s"]
    row = df.select(percent_label("s").alias("a"), percent_label("s", 2).alias("b"),
                    percent_label("s", 0.1).alias("c")).first()
    assert (row.a, row.b, row.c) == ("36%", "36%", "36.4%")


def test_codebook_and_lines_from_files(spark, tmp_path):
    from taxkin.sources.codebook import read_codebook_files
    from taxkin.sources.fixed_width import read_fixed_width_files
    (tmp_path / "book.xml").write_text(CODEBOOK)
    (tmp_path / "lines.dat").write_text("00112345\n0011234x\n")
    layout = read_codebook_files(spark, str(tmp_path / "book.xml"), 7)
    assert [r.name for r in layout.orderBy("var_order").collect()] == ["A", "W", "b"]
    lines = read_fixed_width_files(spark, str(tmp_path / "lines.dat"), 7)
    decoded = decode_fixed_width(lines, layout)
    assert decoded.records.count() == 1 and decoded.quarantine.count() == 1
