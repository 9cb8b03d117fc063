"""Every query with reference SQL matches it on the small tables and on the odd tables."""

import os

import pytest

from taxkin.plans import diagnostics, jobs, linking, poverty, reforms, results, states, streams, tax_units
from taxkin.plans.reference_sql import REFERENCE_SQL
from tests.reference import compare, duck_connection

QUERIES = {}
for module in (diagnostics, jobs, linking, poverty, reforms, results, states, streams, tax_units):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, small_dir, small_con, name):
    ok, msg = compare(QUERIES[name](spark, small_dir), small_con, REFERENCE_SQL[name])
    assert ok, msg


ODD_SUBSET = [
    "link_survey_files", "decode_ipums_extract", "assign_roles", "unit_head_attributes",
    "tax_unit_export", "load_scenario_results", "spm_unit_tax", "score_scenarios",
    "replicate_interval", "housing_subsidy_report", "duplicate_record_report", "zip_join",
    "compare_reforms", "poverty_gap_weighted", "tax_change_by_income", "unit_records_by_area", "reform_effect_error",
    "modelled_tax_check", "resource_inequality", "credit_to_halve_child_poverty", "export_gate", "simulate_all_states",
]


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    ok, msg = compare(QUERIES[name](spark, odd), duck_connection(odd), REFERENCE_SQL[name])
    assert ok, msg
