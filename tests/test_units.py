"""Unit formation and unit records on hand-worked households."""

import pytest
from pyspark.sql import functions as F

from taxkin.operators import records, units
from tests.households import EXPECTED_RECORDS, HOUSEHOLDS, persons_df


@pytest.fixture(scope="module")
def roles(spark):
    return units.form_tax_units(persons_df(spark)).cache()


def test_every_person_gets_expected_unit_and_role(roles):
    got = {(r.SERIAL, r.PERNUM): (r.TAXID, r.payer_id) for r in roles.collect()}
    want = {(h[0], h[1]): (h[12], h[13]) for h in HOUSEHOLDS}
    assert got == want


def test_unit_records_match_hand_worked_values(roles):
    recs = records.numbered_records(records.unit_records(roles))
    cols = ["RECID", "TAXID", "MARS", "XTOT", "EIC", "n24", "nu06", "nu13",
            "elderly_dependents", "DSI", "unit_size", "e00200", "e00200p", "e00200s", "s006"]
    got = sorted(tuple(r) for r in recs.select(*cols).collect())
    assert got == sorted(EXPECTED_RECORDS)


def test_dropped_unit_reports_all_dependents(roles):
    status = {r.TAXID: r.status for r in units.valid_units(roles).collect()}
    assert status[800200] == "dropped_all_dependents"
    assert sum(1 for s in status.values() if s == "kept") == len(EXPECTED_RECORDS)


def test_raw_records_keep_nulls_and_zero_fill_replaces_them(roles):
    recs = records.unit_records(roles)
    raw = recs.where(F.col("TAXID") == 200100).first()
    assert raw.age_spouse is None and raw.wt_s is None
    filled = records.zero_filled(recs.select("TAXID", "age_spouse", "wt_s")).where(F.col("TAXID") == 200100).first()
    assert filled.age_spouse == 0 and filled.wt_s == 0.0


def test_third_payer_gets_no_role_and_is_reported(spark):
    # three working adults aged 30 sharing one subfamily (made up for the test)
    rows = [(9, p, 1 if p == 1 else 11, 1, 1, 0, 0, 0, 30, 5, 1, 30000, None, None) for p in (1, 2, 3)]
    roles = units.form_tax_units(persons_df(spark, rows, {}))
    bad = units.check_roles(roles).collect()
    assert [(r.PERNUM, r.payer_rank, r.TAXID) for r in bad] == [(3, 3, 900101)]
    with pytest.raises(units.RoleCheckError):
        units.check_roles(roles, strict=True)
    status = {r.TAXID: r.status for r in units.valid_units(roles).collect()}
    assert status == {900101: "dropped_null_role"}


def test_dangling_parent_pointer_keeps_subfamily(spark):
    # a student whose mother pointer names nobody in the household (made up for the test)
    rows = [
        (10, 1, 1, 1, 0, 0, 0, 0, 50, 3, 1, 40000, None, None),
        (10, 2, 3, 1, 0, 0, 7, 0, 20, 5, 2, 0, None, None),
    ]
    df = units.provisional_units(units.by_household(persons_df(spark, rows, {})))
    looked = units.parent_lookup(df).orderBy("PERNUM").collect()
    assert looked[1].mother_subfam is None
    moved = units.reattach_students(df).orderBy("PERNUM").collect()
    assert moved[1].MOM_flag == 1 and moved[1].SUBFAM == 0 and moved[1].TAXID == 1000100


def test_result_does_not_depend_on_partitioning(spark, roles):
    base = sorted(tuple(r) for r in records.numbered_records(records.unit_records(roles)).collect())
    shuffled = units.form_tax_units(persons_df(spark).repartition(5).orderBy(F.rand(7)))
    again = sorted(tuple(r) for r in records.numbered_records(records.unit_records(shuffled), ).collect())
    assert again == base


def test_claimed_dependents_can_be_dropped(spark):
    roles = units.form_tax_units(persons_df(spark), keep_claimed=False)
    status = {r.TAXID: r.status for r in units.valid_units(roles, keep_claimed=False).collect()}
    assert status[410202] == "dropped_claimed_dependent"
    kept = {r.TAXID for r in records.unit_records(roles).collect()}
    assert 410202 not in kept and len(kept) == len(EXPECTED_RECORDS) - 1
