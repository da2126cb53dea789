"""The several-keyword mart, the A/A comparison pooled over subjects and the
minimum detectable effect.

The several-keyword mart must equal, keyword by keyword, the single-keyword
mart; the pooled comparison must run the same design on the format's stores of
every subject.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from compare import compare
from tillroll.operators.filters import products_by_keywords
from tillroll.operators.experiments import aa_summary, minimum_detectable_effect
from tillroll.plans import aa_design, weekly_mart
from tillroll.plans.weekly_mart import build_weekly_category_mart, build_weekly_category_mart_keywords
from tillroll.sources import PRODUCTS, RECEIPT_LINES, RECEIPTS, STORES, read_from_folder

D = dt.date.fromisoformat
TS = dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)


def test_products_match_each_keyword_they_contain(spark):
    products = spark.createDataFrame([
        (1, "a", "Попкорн с ЧИПСАМИ"), (2, "a", "чипсы"), (3, "a", None), (4, "a", "Поп-корн"),
        (5, "b", "  ПОПКОРН  ")], PRODUCTS)
    got = sorted(tuple(r) for r in products_by_keywords(products, ["попкорн", "ЧИПС", "попкорн"]).collect())
    assert got == [("ЧИПС", 1, "a"), ("ЧИПС", 2, "a"), ("попкорн", 1, "a"), ("попкорн", 5, "b")]
    with pytest.raises(ValueError):
        products_by_keywords(products, [])


def test_keywords_mart_by_hand(spark):
    stores = spark.createDataFrame([(1, "S", "North", 77), (2, "O", "North", 77), (3, "D", "North", 77)],
                                   STORES)
    products = spark.createDataFrame([
        (10, "Snacks", "Попкорн"), (11, "Snacks", "Чипсы и попкорн"), (12, "Snacks", "Чипсы"),
        (13, "Drinks", "Сок")], PRODUCTS)
    receipts = spark.createDataFrame([
        (100, 1, D("2019-11-04"), "A", Decimal("0"), TS), (101, 2, D("2019-11-11"), "B", Decimal("0"), TS),
        (102, 1, D("2019-11-05"), "", Decimal("0"), TS)], RECEIPTS)
    lines = spark.createDataFrame([
        (t, s, p, D(d), Decimal(r), None if c is None else Decimal(c), TS) for t, s, p, d, r, c in [
            (100, 1, 10, "2019-11-04", "10", "4"), (100, 1, 11, "2019-11-04", "20", None),
            (100, 1, 12, "2019-11-04", "30", "10"), (100, 1, 13, "2019-11-04", "40", "1"),
            (101, 2, 11, "2019-11-11", "5", "1"), (102, 1, 10, "2019-11-05", "99", "1")]], RECEIPT_LINES)
    mart = build_weekly_category_mart_keywords(lines, receipts, stores, products, ["попкорн", "чипсы"],
                                               "2019-11-04", "2019-12-08")
    assert sorted(tuple(r) for r in mart.collect()) == [
        ("попкорн", "Offline", 1, "Snacks", 45, Decimal("30.00"), 2, Decimal("6.00")),
        ("попкорн", "Online", 2, "Snacks", 46, Decimal("5.00"), 1, Decimal("4.00")),
        ("чипсы", "Offline", 1, "Snacks", 45, Decimal("50.00"), 2, Decimal("20.00")),
        ("чипсы", "Online", 2, "Snacks", 46, Decimal("5.00"), 1, Decimal("4.00"))]


def test_keywords_mart_equals_single_keyword_marts(spark, sf01):
    tables = [read_from_folder(spark, sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")]
    several = weekly_mart.weekly_category_mart_keywords(spark, sf01).collect()
    assert {r.keyword for r in several} == set(weekly_mart.SNACK_KEYWORDS)
    for keyword in weekly_mart.SNACK_KEYWORDS:
        single = build_weekly_category_mart(*tables, keyword=keyword).collect()
        ok, msg = compare([tuple(r)[1:] for r in several if r.keyword == keyword], single)
        assert ok, f"{keyword}: {msg}"


def test_pooled_design_uses_every_subject(spark, sf01):
    design = aa_design.AADesign(subject=None, sizes=(2, 4, 5), iterations=30)
    trials = aa_design.trials_from_tables(read_from_folder(spark, sf01, "receipts"),
                                          read_from_folder(spark, sf01, "stores"), design)
    expected_units = duckdb.sql(f"""
        WITH r AS (SELECT h.store_id, weekofyear(h.rtl_txn_dt) AS w
                   FROM '{sf01}/receipts.parquet' h JOIN '{sf01}/stores.parquet' s USING (store_id)
                   WHERE s.financial_unit_format_dk = 'D'
                     AND h.rtl_txn_dt >= DATE '2020-02-24' AND h.rtl_txn_dt < DATE '2020-05-03')
        SELECT count(*) FROM (SELECT store_id FROM r GROUP BY 1 HAVING count(DISTINCT w) = 10)
    """).fetchall()[0][0]
    assert trials.n_units == expected_units
    assert trials.sizes == [k for k in (2, 4, 5) if 2 * k <= expected_units]
    outcomes = trials.outcomes().collect()
    assert len(outcomes) == 2 * len(trials.sizes) * 30
    summary = {(r.method, r.group_size): r for r in aa_summary(trials.outcomes()).collect()}
    for (method, k), row in summary.items():
        values = np.array([o.mean_diff for o in outcomes if o.method == method and o.group_size == k])
        assert row.mean == pytest.approx(values.mean(), rel=1e-9, abs=1e-6)
        assert row.std == pytest.approx(values.std(), rel=1e-9, abs=1e-6)


def test_pooled_comparison_leaves_out_stores_with_an_unknown_week(spark, scratch):
    weeks = [dt.date(2020, 2, 24) + dt.timedelta(weeks=w) for w in range(10)]
    receipts = [(s * 100 + w, s, day, None, Decimal(s * s + w), TS) for s in range(1, 12) for w, day in enumerate(weeks)]
    unknown = [(1200 + w, 12, day, None, Decimal(5) if w else None, TS) for w, day in enumerate(weeks)]
    found = []
    for name, rows in (("known", receipts), ("all", receipts + unknown)):
        spark.createDataFrame(rows, RECEIPTS).write.parquet(f"{scratch}/{name}/receipts.parquet")
        spark.createDataFrame([(s, "D", "North", s) for s in range(1, 13)], STORES).write.parquet(f"{scratch}/{name}/stores.parquet")
        found.append(sorted(tuple(r) for r in aa_design.aa_design_comparison_by_format(spark, f"{scratch}/{name}").collect()))
    assert [r[:2] for r in found[0]] == [("nearest", 5), ("random", 5)]
    assert found[1] == [pytest.approx(r) for r in found[0]]


def test_minimum_detectable_effect_by_hand(spark):
    """z(0.975) + z(0.8) = 1.959964 + 0.841621 = 2.801585 times the population std."""
    outcomes = spark.createDataFrame(
        [("random", 5, i, [], [], v) for i, v in enumerate([-30.0, 10.0, 20.0, 0.0])]
        + [("nearest", 5, i, [], [], v) for i, v in enumerate([-3.0, 1.0, 2.0, 0.0])],
        "method string, group_size int, iteration int, arm1 array<bigint>, arm2 array<bigint>, mean_diff double")
    panel = spark.createDataFrame([(1, 9, Decimal("100.00")), (1, 10, Decimal("300.00")), (2, 9, None)],
                                  "store_id bigint, week int, total_rto decimal(28,2)")
    rows = {r.method: r for r in minimum_detectable_effect(aa_summary(outcomes), panel).collect()}
    for method, values in (("random", [-30.0, 10.0, 20.0, 0.0]), ("nearest", [-3.0, 1.0, 2.0, 0.0])):
        std = np.array(values).std()
        assert rows[method].std == pytest.approx(std)
        assert rows[method].mde == pytest.approx(2.801585 * std, rel=1e-6)
        assert rows[method].mde_share == pytest.approx(2.801585 * std / 200.0, rel=1e-6)
    assert rows["nearest"].mde < rows["random"].mde
    with pytest.raises(ValueError):
        minimum_detectable_effect(aa_summary(outcomes), panel, alpha=0)


def test_minimum_detectable_effect_query_on_sample(spark, sf1):
    rows = aa_design.aa_minimum_detectable_effect(spark, sf1).collect()
    summary = {(r.method, r.group_size): r.std for r in aa_design.aa_design_comparison(spark, sf1).collect()}
    assert {(r.method, r.group_size) for r in rows} == set(summary) and rows
    for r in rows:
        assert r.mde == pytest.approx(2.801585 * summary[(r.method, r.group_size)], rel=1e-6)
        assert 0 < r.mde_share
