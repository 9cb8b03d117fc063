"""CSV files in and out: intake, result files, packages, states and resumed streams."""

import gzip
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taxkin.config import DEFAULT_CONFIG
from taxkin.plans import delivered, jobs, states, streams
from taxkin.sources import packages
from taxkin.sources.calculator_files import read_result_files
from taxkin.sources.csv_intake import take_in_csv
from tests.reference import normalized

TYPES = {"id": "int", "name": "string", "amount": "double"}.get


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    """Made-up files: columns in another order, a gzip copy, quotes, a byte-order mark, an empty file."""
    folder = tmp_path / "in" / "more"
    folder.mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text('id,name,amount\n1,"x, y",1.5\n2,NA,NA\n3,,\n', encoding="utf-8")
    (folder / "b#1.csv").write_text("\ufeffamount,id,name\n-2,4,NAN\n", encoding="utf-8")
    with gzip.open(tmp_path / "in" / "c.csv.gz", "wt") as f:
        f.write("name,amount,id\nz,7,5\n")
    (tmp_path / "in" / "empty.csv").write_text("")
    taken = take_in_csv(spark, str(tmp_path / "in"), TYPES, str(tmp_path / "out"))
    assert _rows(taken.rows, "id", "name", "amount") == [
        (1, "x, y", 1.5), (2, None, None), (3, None, None), (4, "NAN", -2.0), (5, "z", 7.0)]
    assert taken.broken.count() == 0
    assert any(r.file.endswith("more/b#1.csv") for r in taken.rows.collect())


def test_broken_lines_are_kept_unchanged_with_their_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,amount\n1,a,1\n2,b\nx,c,3\n4,d,4,5\n4,"d, e",f\n5.0,,\n')
    taken = take_in_csv(spark, str(tmp_path / "a.csv"), TYPES, str(tmp_path / "out"))
    assert _rows(taken.rows, "id") == [(1,)]
    assert _rows(taken.broken, "line", "reason") == sorted([
        ("2,b", "field_count"), ("x,c,3", "bad_value"), ("4,d,4,5", "field_count"), ('4,"d, e",f', "bad_value"), ("5.0,,", "bad_value")])
    with pytest.raises(ValueError, match="no CSV file"):
        (tmp_path / "none").mkdir()
        (tmp_path / "none" / "a.csv").write_text("")
        take_in_csv(spark, str(tmp_path / "none"), TYPES, str(tmp_path / "out2"))


def test_result_files_tell_their_scenario_by_name(spark, tmp_path):
    """Made-up results: names in any case, columns in any order, a scenario delivered as a folder."""
    files = {
        "data_tax_nums-18-#-ARP-#.csv": "RECID,combined,iitax,payrolltax,aftertax_income\n1,5,NA,2,3\n9,1,1,1,1\n",
        "DATA_TAX_NUMS-18-#-#-#.CSV": "iitax,RECID,payrolltax,combined,aftertax_income\n3,2,2,5,0\n",
        "x-19-#-new-plan-#.csv/part-0.csv": "RECID,combined,iitax,payrolltax,aftertax_income\n2,-5,1,2,3\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    units = spark.createDataFrame([(1, 100), (2, 200)], "RECID long, TAXID long")
    got = delivered.import_results(spark, str(tmp_path / "in"), units, str(tmp_path / "out"))
    assert _rows(got, "*") == sorted([
        ("arp", 1, 100, 5.0, None, 2.0, 3.0), ("baseline", 2, 200, 5.0, 3.0, 2.0, 0.0), ("new-plan", 2, 200, -5.0, 1.0, 2.0, 3.0)], key=str)
    (tmp_path / "unnamed.csv").write_text("RECID,combined,iitax,payrolltax,aftertax_income\n1,5,NA,2,3\n")
    with pytest.raises(Exception, match="tells no scenario"):
        read_result_files(spark, str(tmp_path / "unnamed.csv"), str(tmp_path / "out2")).rows.collect()


def test_a_package_counts_once_its_manifest_is_there(spark, tmp_path):
    path = str(tmp_path / "package")
    first = spark.createDataFrame([(1, 2.0, 3), (2, 0.5, 0)], "id long, w double, v int")
    manifest = packages.write_package(first, path, keys=["id"], weight="w")
    assert _rows(manifest, "*") == [("v", 2, 1, 0.0, 3.0, 6.0), ("w", 2, 2, 0.5, 2.0, 2.5)]
    # A job that stopped before its manifest: the package stays as it was.
    first.write.option("header", True).csv(os.path.join(path, "files", "stopped"))
    assert packages.read_package(spark, path).count() == 2
    packages.write_package(first.where("id = 1"), path, keys=["id"], weight="w")
    assert _rows(packages.read_package(spark, path), "*") == [(1, 2.0, 3)]


def test_a_package_with_other_files_or_no_manifest_is_refused(spark, tmp_path):
    records = spark.createDataFrame([(i, 1.0, i) for i in range(20)], "id long, w double, v int")
    path = str(tmp_path / "package")
    with pytest.raises(packages.PackageRefused, match="no manifest"):
        packages.read_package(spark, path)
    packages.write_package(records.repartition(4), path, keys=["id"], weight="w")
    [folder] = os.listdir(os.path.join(path, "files"))
    part = next(n for n in os.listdir(os.path.join(path, "files", folder)) if n.endswith(".csv"))
    os.remove(os.path.join(path, "files", folder, part))
    with pytest.raises(packages.PackageRefused):
        packages.read_package(spark, path)
    empty = packages.write_package(records.limit(0), str(tmp_path / "empty"), keys=["id"], weight="w")
    assert _rows(empty, "*") == [("v", 0, 0, None, None, 0.0), ("w", 0, 0, None, None, 0.0)]


def test_one_state_run_again_leaves_the_others_files_alone(spark, small_dir, tmp_path):
    together = states.simulate_states(spark, small_dir, str(tmp_path / "all"))
    scored = spark.read.parquet(together.paths["scored_persons"]).orderBy("SERIAL", "PERNUM").collect()

    def files(state):
        folder = os.path.join(together.paths["tax_units"], f"{states.STATE}={state}")
        return {n for n in os.listdir(folder) if n.endswith(".parquet")}

    before = {s: files(s) for s in (42, 6)}
    one = replace(DEFAULT_CONFIG, state=42)
    states.simulate_states(spark, small_dir, str(tmp_path / "all"), one)
    assert files(6) == before[6] and not files(42) & before[42]
    assert spark.read.parquet(together.paths["scored_persons"]).orderBy("SERIAL", "PERNUM").collect() == scored
    alone = spark.read.parquet(states.simulate_states(spark, small_dir, str(tmp_path / "one"), one).paths["tax_units"])
    numbers = [r.RECID for r in alone.orderBy("TAXID").collect()]
    assert numbers == list(range(1, len(numbers) + 1))
    both = spark.read.parquet(together.paths["tax_units"]).where(F.col(states.STATE) == 42)
    assert normalized(both.collect()) == normalized(alone.select(both.columns).collect())


def test_a_stream_goes_on_with_new_files_and_starts_anew_when_its_source_is_replaced(spark, small_dir, tmp_path):
    source = tmp_path / "data" / "tax_results.parquet"
    source.mkdir(parents=True)
    table = pq.read_table(os.path.join(small_dir, "tax_results.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), source / "part-0.parquet")
    data_dir = str(tmp_path / "data")
    first = streams.results_stream_upsert(spark, data_dir)
    changes = os.path.join(os.path.dirname(first.inputFiles()[0].removeprefix("file://")), "..")
    assert len([n for n in os.listdir(changes) if n.startswith("batch=")]) == 1
    streams.results_stream_upsert(spark, data_dir)
    assert len([n for n in os.listdir(changes) if n.startswith("batch=")]) == 1  # nothing new, nothing read
    pq.write_table(table.slice(half), source / "part-1.parquet")
    whole = streams.results_stream_upsert(spark, data_dir)
    assert len([n for n in os.listdir(changes) if n.startswith("batch=")]) == 2
    os.remove(source / "part-0.parquet")
    replaced = streams.results_stream_upsert(spark, data_dir)
    assert replaced.count() < whole.count()


def test_the_package_for_the_calculator_reads_back(spark, small_dir):
    manifest = jobs.calculator_package(spark, small_dir)
    assert manifest.count() == 43
    assert {r.lowest for r in manifest.where("column_name = 'FLPDYR'").collect()} == {2018.0}
