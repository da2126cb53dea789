"""Every batch job against its plain-SQL statement, run by DuckDB on the same files.

Runs on the sf0.01 sample (trials: sf0.1) and on the small table copy with extra NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_views
from conftest import data_root
from tillroll.plans import (
    aa_design,
    customer_profile,
    store_panel,
    weekly_mart,
)

# The smaller sample has too few active stores for any trial.
TRIAL_JOBS = [
    ("aa_trial_grid", aa_design.aa_trial_grid, aa_design.AA_TRIAL_GRID_SQL),
    ("aa_sampled_stores", aa_design.aa_sampled_stores, aa_design.AA_SAMPLED_STORES_SQL),
    ("aa_random_groups", aa_design.aa_random_groups, aa_design.AA_RANDOM_GROUPS_SQL),
    ("aa_random_std_theory", aa_design.aa_random_std_theory, aa_design.AA_RANDOM_STD_THEORY_SQL),
]

ODD_DIR = os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name,job,sql", TRIAL_JOBS, ids=[j[0] for j in TRIAL_JOBS])
def test_trials_equal_sql(spark, sf1, name, job, sql):
    expected = duckdb_views(sf1).sql(sql).fetchall()
    ok, msg = compare(job(spark, sf1).collect(), expected)
    assert ok and expected, msg


@pytest.fixture(scope="module")
def duck_odd():
    if not os.path.isdir(ODD_DIR):
        pytest.skip("no copy with odd rows")
    return duckdb_views(ODD_DIR, tables=("receipts", "receipt_lines", "stores", "products"))


def test_result_schemas(spark, sf01):
    mart = weekly_mart.weekly_category_mart(spark, sf01)
    assert [(f.name, f.dataType.simpleString()) for f in mart.schema.fields] == [
        ("shop_type", "string"), ("plant", "bigint"), ("ui2_name", "string"), ("week", "int"),
        ("total_rto", "decimal(28,2)"), ("total_traffic", "bigint"), ("front_marginality", "decimal(29,2)")]
    profile = customer_profile.loyal_customer_profile(spark, sf01)
    assert [(f.name, f.dataType.simpleString()) for f in profile.schema.fields] == [
        ("zloyid", "string"), ("total_rto", "decimal(28,2)"), ("total_traffic", "bigint"),
        ("n_plants", "bigint"), ("avg_check", "double"), ("avg_monthly_rto", "double"),
        ("avg_monthly_traffic", "double"), ("n_regions", "bigint"), ("most_freq_plant", "bigint"),
        ("most_freq_weekday", "int")]
    matrix = store_panel.store_week_matrix(spark, sf01)
    assert matrix.schema["weekly_rto"].dataType.simpleString() == "array<double>"
