"""Jobs, streams and checks on the data folders."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taxkin.operators import scenarios
from taxkin.plans import jobs, linking, poverty
from taxkin.plans.inputs import SurveyInputs
from taxkin.streaming import results as stream
from tests.reference import duck_connection, normalized


def _split_results(src_dir, out_dir, parts):
    """Copy tax_results into ``parts`` files, keeping file order."""
    table = pq.read_table(os.path.join(src_dir, "tax_results.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        paths.append(p)
    return paths


def test_stream_upsert_survives_restart_and_matches_batch(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="taxkin-stream-")
    incoming = os.path.join(work, "incoming")
    staged = os.path.join(work, "staged")
    os.makedirs(incoming)
    os.makedirs(staged)
    paths = _split_results(mid_dir, staged, 4)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    counts, ckpt2 = os.path.join(work, "counts"), os.path.join(work, "ckpt2")
    schema = spark.read.parquet(paths[0]).schema

    def run_once():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        stream.start_results_upsert(src, table, ckpt).awaitTermination()
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        stream.start_hourly_counts(src, counts, ckpt2).awaitTermination()

    for p in paths[:2]:
        shutil.copy(p, incoming)
    run_once()
    stream.compact_current_table(spark, table)  # a snapshot part-way through
    for p in paths[2:]:
        shutil.copy(p, incoming)
    run_once()
    run_once()  # nothing new: the table must not change
    stream.compact_current_table(spark, table)
    got = stream.read_current_table(spark, table)
    want = scenarios.current_results(spark.read.parquet(*paths))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    hourly = stream.read_hourly_counts(spark, counts)
    base = (
        spark.read.parquet(*paths).dropDuplicates()
        .withColumn("scenario", scenarios.normalize_scenario())
        .groupBy("scenario", F.date_trunc("hour", "computed_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("result_rows"), F.count_distinct("RECID").alias("units"))
    )
    assert normalized(hourly.collect()) == normalized(base.select(*hourly.columns).collect())


def test_weighted_deciles_fall_in_band(spark, mid_dir):
    q = {r.quantile: r for r in poverty.base_resource_quantiles(spark, mid_dir).collect()}
    assert sorted(round(k, 1) for k in q) == [round(0.1 * i, 1) for i in range(1, 10)]
    scored = SurveyInputs(spark, mid_dir).scored.where(F.col("puma").between(4203201, 4203211))
    units = scored.groupBy("SPM_ID").agg(F.max("base_resources").alias("b"), F.max("reform_resources").alias("r"),
                                         F.sum("wt").alias("w")).collect()
    total = sum(u.w for u in units)
    for p, row in q.items():
        for attr, v in (("b", row.base_resources), ("r", row.reform_resources)):
            below = sum(u.w for u in units if getattr(u, attr) < v) / total
            at = sum(u.w for u in units if getattr(u, attr) <= v) / total
            assert below <= p + 0.01 and at >= p - 0.01


def test_build_tax_units_writes_all_files_and_rerun_replaces_them(spark, small_dir):
    out = tempfile.mkdtemp(prefix="taxkin-job-")
    first = jobs.build_tax_units(spark, small_dir, out)
    numbered = spark.read.option("header", True).csv(first.paths["tax_units_numbered"])
    rows1 = sorted(tuple(r) for r in numbered.collect())
    assert len(numbered.columns) == 45 and numbered.columns[:2] == ["RECID", "TAXID"]
    second = jobs.build_tax_units(spark, small_dir, out)
    rows2 = sorted(tuple(r) for r in spark.read.option("header", True).csv(second.paths["tax_units_numbered"]).collect())
    assert rows1 == rows2
    assert sorted(int(r[0]) for r in rows1) == list(range(1, len(rows1) + 1))
    for name in ("tax_units_raw", "tax_units_zero", "person_roles", "persons", "extract_quarantine"):
        assert os.path.exists(first.paths[name])
    raw = spark.read.option("header", True).option("nullValue", "NA").csv(first.paths["tax_units_raw"])
    zero = spark.read.option("header", True).csv(first.paths["tax_units_zero"])
    assert raw.where(F.col("age_spouse").isNull()).count() > 0
    assert zero.where(F.col("age_spouse").isNull()).count() == 0


def test_link_fails_when_a_key_holds_two_different_rows(spark, small_dir):
    work = tempfile.mkdtemp(prefix="taxkin-conflict-")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            os.symlink(os.path.join(small_dir, name), os.path.join(work, name))
    os.unlink(os.path.join(work, "acs_persons.parquet"))
    acs = spark.read.parquet(os.path.join(small_dir, "acs_persons.parquet"))
    one = acs.where((F.col("ST") == 42) & F.col("SERIALNO").contains("HU")).limit(1)
    # a made-up second version of one census person with different wages
    changed = one.withColumn("WAGP", F.coalesce(F.col("WAGP"), F.lit(0)) + 1)
    acs.unionByName(changed).write.parquet(os.path.join(work, "acs_persons.parquet"))
    with pytest.raises(Exception, match="two different rows"):
        linking.link_survey_files(spark, work).collect()


def test_quarantine_holds_every_malformed_line(spark, data_root):
    odd = os.path.join(data_root, "odd")
    q = linking.extract_quarantine(spark, odd).collect()
    assert q and all(r.reason in ("length", "non-digit") for r in q)
    con = duck_connection(odd)
    n_valid = con.execute(
        "SELECT count(*) FROM ipums_lines WHERE length(rtrim(line, ' ' || chr(13))) > 0").fetchall()[0][0]
    decoded_lines = linking.decode_ipums_extract(spark, odd).count()
    assert decoded_lines <= n_valid - len(q)
