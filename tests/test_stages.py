"""A stopped job goes on behind its last finished table, and only while its inputs stay the same."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from taxkin.operators import scenarios, units
from taxkin.plans import jobs
from taxkin.plans.inputs import SurveyInputs
from taxkin.plans.stages import JobOutputs
from taxkin.sources.bucketed import read_bucketed, write_bucketed
from taxkin.sources.files import list_files
from tests.reference import normalized


def test_a_stopped_job_goes_on_from_the_person_table(spark, small_dir, tmp_path, monkeypatch):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    os.mkdir(data)
    for name in jobs.SURVEY_TABLES:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)

    def files(name):
        return list_files(spark, os.path.join(out, name))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(units, "form_tax_units", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.build_tax_units(spark, data, out, export_format="parquet")
    before = files("persons")
    resumed = jobs.build_tax_units(spark, data, out, export_format="parquet", resume=True)
    assert files("persons") == before
    whole = jobs.build_tax_units(spark, small_dir, str(tmp_path / "whole"), export_format="parquet")
    for name in ("tax_units_numbered", "export_gate"):
        got, want = (spark.read.parquet(o.paths[name]).collect() for o in (resumed, whole))
        assert normalized(got) == normalized(want)


def test_tables_are_made_again_when_inputs_change_or_a_record_is_broken(spark, tmp_path):
    def run(made_from, value, resume=True):
        outputs = JobOutputs(str(tmp_path), made_from=made_from, resume=resume)
        table = outputs.materialize(spark.range(3).withColumn("v", F.lit(value)), "t", count=[F.count(F.lit(1)).alias("n")])
        assert outputs.counts == {"n": 3}
        return table.first().v

    assert run("a", 1) == 1
    assert run("a", 2) == 1
    assert run("b", 3) == 3
    assert run("b", 4, resume=False) == 4
    (tmp_path / "stages" / ".t.json.crc").unlink()
    (tmp_path / "stages" / "t.json").write_text('{"made_from": "b", "cou')  # cut off, as by a stop
    assert run("b", 5) == 5


def test_results_join_written_persons_without_moving_either(spark, small_dir, tmp_path):
    """The second session's catalog doesn't know the tables yet."""
    inputs = SurveyInputs(spark, small_dir)
    paths = {"TAXID": str(tmp_path / "it's roles"), "RECID": str(tmp_path / "results")}
    want = scenarios.attach_units_left(inputs.roles, inputs.current)
    write_bucketed(inputs.roles, paths["TAXID"], "TAXID", 8)
    write_bucketed(inputs.current, paths["RECID"], "RECID", 8)
    for (name,) in spark.sql("SHOW TABLES LIKE 'taxkin_*'").select("tableName").collect():
        spark.sql(f"DROP TABLE {name}")
    roles, current = (read_bucketed(spark, path, key, 8) for key, path in paths.items())
    small_joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        attached = scenarios.attach_units_left(roles, current)
        assert "Exchange" not in attached._jdf.queryExecution().executedPlan().toString()
        columns = ["SERIAL", "PERNUM", "TAXID", "combined", "Base_combined"]
        assert normalized(attached.select(columns).collect()) == normalized(want.select(columns).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small_joins)
