"""Pooled taxes, resources, poverty flags and estimates on a hand-worked poverty unit."""

import pytest
from pyspark.sql import functions as F

from taxkin.operators import calibration, distribution, estimates, poverty, reforms, units

# One poverty unit of four persons in three tax units (made-up amounts).  Baseline taxes
# -1000, 900, 900; reform -4000, 900, 900.
UNIT = dict(SPM_ID=2, wt=10.0, SPM_Totval=42000.0, SPM_SnapSub=1200.0, SPM_CapHouseSub=0.0,
            SPM_SchLunch=300.0, SPM_EngVal=0.0, SPM_WICval=None, SPM_StTax=1300.0,
            SPM_CapWkCCXpns=4000.0, SPM_MedXpns=3400.0, SPM_PovThreshold=34500.0,
            SPM_Resources=33000.0, puma=4203201)
MEMBERS = [(1, 200100, -1000.0, -4000.0), (4, 200100, -1000.0, -4000.0),
           (2, 210102, 900.0, 900.0), (3, 210103, 900.0, 900.0)]


@pytest.fixture(scope="module")
def attached(spark):
    rows = [dict(UNIT, SERIAL=2, PERNUM=p, TAXID=t, Base_combined=b, combined=r) for p, t, b, r in MEMBERS]
    schema = ("SERIAL long, PERNUM long, TAXID long, Base_combined double, combined double, SPM_ID long, "
              "wt double, SPM_Totval double, SPM_SnapSub double, SPM_CapHouseSub double, "
              "SPM_SchLunch double, SPM_EngVal double, SPM_WICval double, SPM_StTax double, "
              "SPM_CapWkCCXpns double, SPM_MedXpns double, SPM_PovThreshold double, "
              "SPM_Resources double, puma int")
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def scored(attached):
    pooled = poverty.pooled_unit_tax(attached, {"base": "Base_combined", "reform": "combined"})
    return poverty.income_haircut(poverty.poverty_flags(poverty.spm_resources(pooled))).cache()


def test_each_tax_unit_counts_once(scored):
    r = scored.first()
    assert (r.base_hh_tax, r.base_resources, r.base_pov) == (800.0, 34000.0, 1)
    assert (r.reform_hh_tax, r.reform_resources, r.reform_pov) == (-2200.0, 37000.0, 0)
    assert r.base_missing_tax is False


def test_distinct_amounts_variant(attached):
    by_value = poverty.pooled_unit_tax_by_value(attached, {"base": "Base_combined"}).first()
    assert by_value.base_hh_tax == -100.0


def test_income_haircut_uses_baseline_tax(scored):
    r = scored.first()
    assert r.local_base_resources == pytest.approx(32740.0)
    assert r.local_reform_pov == 1


def test_missing_result_is_flagged_and_skipped(attached):
    one_missing = attached.withColumn(
        "Base_combined", F.when(F.col("PERNUM") == 3, F.lit(None)).otherwise(F.col("Base_combined")))
    r = poverty.pooled_unit_tax(one_missing, {"base": "Base_combined"}).first()
    assert r.base_hh_tax == -100.0 and r.base_missing_tax is True


def test_gap_and_weighted_change(scored):
    gap = estimates.net_poverty_gap(scored).first()
    assert (gap.Base_Gap, gap.Reform_Gap, gap.Difference) == (2000.0, -10000.0, 12000.0)
    by_unit = estimates.net_poverty_gap(scored, by=["SPM_ID"]).first()
    assert (by_unit.Base_Gap, by_unit.Reform_Gap) == (2000.0, -10000.0)
    assert estimates.weighted_unit_resources(scored).first().difference == 120000.0
    assert estimates.weighted_unit_resources(scored, as_written=True).first().difference == 1920000.0


def test_closed_gap_and_unit_weight(scored):
    rows = poverty.closed_gap_resources(scored).collect()
    assert {r.wt for r in rows} == {40.0}
    assert {r.closedgap_resources for r in rows} == {37000.0}


def test_replicate_interval_example(spark):
    # two made-up persons of one race: the poor one has replicate i = i, the other 100 - i
    df = spark.createDataFrame(
        [("A", 1, list(range(1, 81))), ("A", 0, [100 - i for i in range(1, 81)])],
        "race_recode string, base_pov int, PWGTP array<int>")
    totals = estimates.replicate_totals(df, ["race_recode", "base_pov"], "PWGTP", 80)
    shares = estimates.replicate_shares(totals, ["race_recode"], ["base_pov"])
    sums = shares.groupBy("replicate").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    out = estimates.replicate_interval(shares.where(F.col("base_pov") == 1), ["race_recode"]).first()
    assert out.ci_low == pytest.approx(0.02975)
    assert out.est == pytest.approx(0.405)
    assert out.ci_high == pytest.approx(0.78025)


def test_weighted_quantiles_fall_in_band(spark):
    import random
    rnd = random.Random(3)
    rows = [("m", float(rnd.randint(-500, 5000)), float(rnd.randint(1, 50))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "measure string, value double, weight double")
    probs = [0.1 * i for i in range(1, 10)]
    got = {round(r.quantile, 6): r.value for r in estimates.weighted_quantiles(df, probs).collect()}
    total = sum(w for _, _, w in rows)
    for p in probs:
        q = got[round(p, 6)]
        below = sum(w for _, v, w in rows if v < q) / total
        at_or_below = sum(w for _, v, w in rows if v <= q) / total
        assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_missing_result_can_propagate(attached):
    one_missing = attached.withColumn(
        "Base_combined", F.when(F.col("PERNUM") == 3, F.lit(None)).otherwise(F.col("Base_combined")))
    pooled = poverty.pooled_unit_tax(one_missing, {"base": "Base_combined"}, missing="propagate")
    r = poverty.resources("base_hh_tax")
    row = pooled.select("base_hh_tax", r.alias("res")).first()
    assert row.base_hh_tax is None and row.res == 42000.0 + 1500.0 - 1300.0 - 7400.0


def _two_families(spark, weights=(10.0, 10.0, 30.0)):
    """Made up: a parent with a child in one poverty unit, and a single person in another."""
    from tests.households import persons_df

    rows = [(1, 1, 1, 1, 0, 0, 0, 0, 40, 3, 1, 30000), (1, 2, 3, 1, 0, 0, 1, 0, 8, 5, 2, None), (2, 1, 1, 1, 0, 0, 0, 0, 50, 5, 1, 9000)]
    money = {(1, 1): 10000.0, (1, 2): 10000.0, (2, 1): 30000.0}
    overrides = {k: {"SPM_Totval": money[k], "SPM_PovThreshold": 20000.0, "wt": w} for k, w in zip(money, weights)}
    return units.form_tax_units(persons_df(spark, rows, overrides))


def _results(spark, rows):
    return spark.createDataFrame(rows, "scenario string, RECID long, combined double, iitax double")


def test_gini_and_credit_by_hand(spark):
    current = _results(spark, [("baseline", 100100, 0.0, 0.0), ("plan", 100100, -10000.0, 0.0)])
    roles = _two_families(spark)
    # Ratios 0.5 and 0.5 with weight 20, 1.5 with weight 30; mean 55 / 50, gini 20 * 30 * 1 / (50 * 55).
    rows = {r.scenario: r for r in distribution.resource_inequality(roles, current).collect()}
    assert rows["baseline"].mean_ratio == pytest.approx(1.1) and rows["baseline"].gini == pytest.approx(600 / 2750)
    assert rows["plan"].mean_ratio == pytest.approx(1.3) and rows["plan"].gini == pytest.approx(20 * 30 * 0.5 / (50 * 65))
    credit = {(r.scenario, r.region): (r.poor_before, r.amount, r.cost)
              for r in distribution.credit_to_halve_child_poverty(roles, current).collect()}
    assert credit[("baseline", "area")] == credit[("baseline", "state")] == (10.0, 10000.0, 100000.0)
    assert credit[("plan", "state")] == (0.0, 0.0, 0.0)


def test_reports_without_weight_or_results(spark):
    current = _results(spark, [("baseline", 100100, 0.0, 0.0)])
    roles = _two_families(spark, (0.0, 0.0, 0.0))
    [row] = distribution.resource_inequality(roles, current).collect()
    assert (row.mean_ratio, row.gini) == (None, None)
    assert distribution.resource_inequality(roles, current.limit(0)).count() == 0
    assert distribution.credit_to_halve_child_poverty(roles, current.limit(0)).count() == 0
    [check] = reforms.modelled_beside_published(roles.withColumn("SPM_FedTax", F.lit(5.0)), current).collect()
    assert (check.band_order, check.persons_weighted, check.modelled, check.published) == (3, 0.0, None, None)


def test_income_fifths_keep_ties_together(spark):
    """Made-up units of equal weight; three share the income at the edge of the first fifth."""
    incomes = [1, 2, 2, 2, 5, 6, 7, 8, 9, 10]
    kept = spark.createDataFrame([(i, a, 1.0) for i, a in enumerate(incomes)], "TAXID long, AGI long, s006 double")
    results = [(s, i, 100.0 - 10 * (s == "plan") * i, 0.0) for s in ("baseline", "plan") for i in range(10)]
    got = {r.fifth: (r.units, r.weighted_change) for r in reforms.tax_change_by_income(kept, _results(spark, results)).collect()}
    assert got == {1: (4, -60.0), 3: (2, -90.0), 4: (2, -130.0), 5: (2, -170.0)}


def test_raked_weights_meet_their_targets(spark):
    people = [(1, "a", "f", 10.0), (2, "a", "m", 20.0), (3, "b", "f", 30.0), (4, "b", "m", 40.0), (5, "c", "m", 0.0), (6, None, "f", 5.0)]
    schema = "id int, area string, sex string, weight double"
    population = [*people, (7, "a", "f", 50.0), (8, "d", "m", 9.0)]
    groups = {"area": F.col("area"), "sex": F.col("sex")}
    raked = calibration.rake(spark.createDataFrame(people, schema), spark.createDataFrame(population, schema), groups)
    got = {r.id: r.calibrated for r in raked.weights.collect()}
    expected = {p[0]: p[3] for p in people}
    for _ in range(20):
        for k in (1, 2):
            for value in {p[k] for p in population}:
                inside = [p[0] for p in people if p[k] == value]
                present = sum(expected[i] for i in inside)
                goal = sum(p[3] for p in population if p[k] == value)
                expected |= {i: expected[i] * goal / present for i in inside if present}
    assert got == pytest.approx(expected)
    reached = {(r.dimension, r.group_value): (r.target, r.reached) for r in raked.targets.collect()}
    assert reached[("sex", "f")] == pytest.approx((95.0, 95.0)) and reached[("area", "d")] == (9.0, None)
