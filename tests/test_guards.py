"""Stored state, incomplete panels, repeated sizes and odd input are handled instead of giving wrong rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tillroll.operators.matching import pair_distances, panel_matrix, require_complete
from tillroll.operators.sampling import feasible_sizes, trial_grid
from tillroll.plans import incremental
from tillroll.plans.aa_design import AADesign, AATrials
from tillroll.session import get_session
from tillroll.sources import STORES, read_from_folder
from tillroll.sources.tables import conform
from tillroll.streaming.panel_stream import start_store_week_panel_stream

CUTOFF = dt.datetime(2020, 9, 1)


def test_state_refuses_other_parameters(spark, sf001, scratch):
    lines, receipts, stores, products = (read_from_folder(spark, sf001, t) for t in
                                         ("receipt_lines", "receipts", "stores", "products"))
    receipts.write.parquet(f"{scratch}/arrivals")
    runs = [
        lambda **p: incremental.update_weekly_category_mart(lines, receipts, stores, products, f"{scratch}/mart", CUTOFF, **p),
        lambda **p: incremental.update_loyal_customer_profile(receipts, stores, f"{scratch}/profile", CUTOFF, **p),
        lambda **p: incremental.update_store_week_panel(receipts, stores, f"{scratch}/panel", CUTOFF, **p),
        lambda **p: start_store_week_panel_stream(spark, f"{scratch}/arrivals", stores, f"{scratch}/stream",
                                                  **p).awaitTermination(),
    ]
    for run, other in zip(runs, ({"keyword": "чипсы"}, {"month_num": 3}, {"subject": None}, {"weeks_num": 3})):
        run()
        run()
        with pytest.raises(ValueError, match="another state folder"):
            run(**other)


def test_incomplete_panel_fails_whatever_is_read(spark):
    panel = spark.createDataFrame([(1, 9, 5), (1, 10, 5), (2, 9, 5), (2, 10, None)], "store_id long, week int, r int")
    panel = panel.selectExpr("store_id", "week", "cast(r as decimal(28,2)) as total_rto")
    distances = pair_distances(require_complete(panel_matrix(panel, [9, 10])))
    for action in (distances.collect, distances.count):
        with pytest.raises(PySparkException):
            action()
    with pytest.raises(PySparkException):
        AATrials(panel, AADesign(), check_complete=True)


def test_repeated_group_sizes_count_once(spark):
    assert feasible_sizes(20, [5, 5, 3, 30]) == [5, 3]
    assert trial_grid(spark.range(20), ["random"], [5, 5], 7).count() == 7


def test_session_settings_are_kept(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Omsk")
        assert get_session().conf.get("spark.sql.session.timeZone") == "Asia/Omsk"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_malformed_subject_code_is_null(spark):
    stores = spark.createDataFrame([(1, "D", "x", "77"), (2, "D", "x", "n/a")],
                                   "store_id long, financial_unit_format_dk string, region_nm string, federal_subject_dk string")
    assert [r.federal_subject_dk for r in conform(stores, STORES).orderBy("store_id").collect()] == [77, None]
