"""Small hand-built tables with exact expected answers.

They cover what generated data rarely pins down: both range bounds, missing and
blank cards, case-folded Cyrillic, NULL costs, negative margins, NULL receipt
ids, ties between favourites, the greedy matching order and histogram edges.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.experiments import aa_histogram, aa_summary, arm_membership, mean_diffs
from tillroll.operators.filters import products_by_keyword
from tillroll.operators.matching import (
    greedy_matching,
    neighbour_lists,
    pair_distances,
    panel_matrix,
    require_complete,
)
from tillroll.operators.sampling import feasible_sizes
from tillroll.plans.customer_profile import build_loyal_customer_profile
from tillroll.plans.store_panel import build_store_week_panel
from tillroll.plans.weekly_mart import build_weekly_category_mart
from tillroll.sources import PRODUCTS, RECEIPT_LINES, RECEIPTS, STORES

D = dt.date.fromisoformat
TS = dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)


def _dec(v):
    return None if v is None else Decimal(str(v))


@pytest.fixture(scope="module")
def stores(spark):
    rows = [(1, "S", "North", 77), (2, "O", "North", 77), (3, "D", "North", 77),
            (4, "D", "South", 50), (5, "D", "North", 77)]
    return spark.createDataFrame(rows, STORES)


def receipts_df(spark, rows):
    return spark.createDataFrame(
        [(i, s, D(d), c, _dec(t), TS) for i, s, d, c, t in rows], RECEIPTS)


def test_weekly_mart_bounds_cards_case_and_null_cost(spark, stores):
    products = spark.createDataFrame([
        (10, "Snacks", "ПОПКОРН солёный"), (11, "Snacks", "Карамельный попкорн"),
        (12, "Drinks", "Сок"), (13, "Snacks", None)], PRODUCTS)
    receipts = receipts_df(spark, [
        (100, 1, "2019-11-04", "A", 185), (101, 1, "2019-11-10", "B", 20),
        (102, 2, "2019-12-08", "A", 70), (103, 1, "2019-11-05", "", 999),
        (104, 1, "2019-11-05", None, 999), (105, 1, "2019-12-09", "A", 999),
        (106, 3, "2019-11-05", "A", 999)])
    lines = spark.createDataFrame([
        (t, s, p, D(d), _dec(r), _dec(c), TS) for t, s, p, d, r, c in [
            (100, 1, 10, "2019-11-04", 100, 60), (100, 1, 11, "2019-11-04", 50, None),
            (100, 1, 12, "2019-11-04", 30, 10), (100, 1, 13, "2019-11-04", 5, 1),
            (101, 1, 10, "2019-11-10", 20, 25), (102, 2, 11, "2019-12-08", 70, 40),
            (103, 1, 10, "2019-11-05", 999, 1), (104, 1, 10, "2019-11-05", 999, 1),
            (105, 1, 10, "2019-12-09", 999, 1), (106, 3, 10, "2019-11-05", 999, 1)]], RECEIPT_LINES)
    mart = build_weekly_category_mart(lines, receipts, stores, products, "2019-11-04", "2019-12-08",
                                      "попкорн")
    assert sorted(tuple(r) for r in mart.collect()) == [
        ("Offline", 1, "Snacks", 45, Decimal("170.00"), 2, Decimal("35.00")),
        ("Online", 2, "Snacks", 49, Decimal("70.00"), 1, Decimal("30.00"))]


def test_keyword_is_case_folded_but_not_normalised(spark, stores):
    products = spark.createDataFrame([
        (1, "a", "  ПОПКОРН  "), (2, "a", "попкорна"), (3, "a", "Поп-корн"),
        (4, "a", "Пoпкорн"), (5, "a", None), (6, "a", "попкорн сладкий")], PRODUCTS)
    got = sorted(r.plu_id for r in products_by_keyword(products, "ПопКорн").collect())
    assert got == [1, 2, 6]


def test_profile_ties_and_null_receipt_ids(spark, stores):
    receipts = receipts_df(spark, [
        (1, 3, "2019-01-06", "A", 10), (2, 4, "2019-01-07", "A", 20), (3, 4, "2019-02-03", "A", 30),
        (4, 3, "2019-02-04", "A", None), (None, 4, "2019-02-04", "A", 40),
        (6, 3, "2019-01-08", "B", 5), (7, 1, "2019-02-08", "B", 5), (8, 3, "2019-03-01", "B", 5)])
    profile = build_loyal_customer_profile(receipts, stores, "2019-01-01", "2019-03-01", "D", 2)
    assert [tuple(r) for r in profile.collect()] == [
        ("A", Decimal("100.00"), 4, 2, 25.0, 50.0, 2.0, 2, 3, 1)]


def test_card_of_spaces_is_a_card_and_cards_compare_as_stored(spark, stores):
    receipts = receipts_df(spark, [
        (1, 3, "2019-01-06", " ", 10), (2, 3, "2019-02-06", " ", 10),
        (3, 3, "2019-01-06", "C", 10), (4, 3, "2019-02-06", "C ", 10)])
    profile = build_loyal_customer_profile(receipts, stores, "2019-01-01", "2019-03-01", "D", 2)
    assert [r.zloyid for r in profile.collect()] == [" "]


def test_store_panel_half_open_range_and_subject(spark, stores):
    receipts = receipts_df(spark, [
        (1, 3, "2020-02-24", None, 10), (2, 3, "2020-03-01", "A", 5), (3, 3, "2020-03-02", None, 7),
        (4, 4, "2020-02-25", "A", 9), (5, 4, "2020-03-03", "A", 9), (6, 5, "2020-02-26", "A", 9),
        (7, 5, "2020-03-08", "A", 9)])
    panel = build_store_week_panel(receipts, stores, "2020-02-24", "2020-03-08", "D", 77, 2)
    assert sorted(tuple(r) for r in panel.collect()) == [(3, 9, Decimal("15.00")), (3, 10, Decimal("7.00"))]


def test_null_only_week_counts_as_active_and_stays_null(spark, stores):
    receipts = receipts_df(spark, [(1, 3, "2020-02-24", None, None), (2, 3, "2020-03-02", None, 7)])
    panel = build_store_week_panel(receipts, stores, "2020-02-24", "2020-03-08", "D", 77, 2)
    assert sorted(tuple(r) for r in panel.collect()) == [(3, 9, None), (3, 10, Decimal("7.00"))]


@pytest.fixture(scope="module")
def wide_panel(spark):
    wide = {1: (10, 10), 2: (13, 10), 3: (12, 10), 4: (20, 10), 5: (6, 10), 6: (100, 100)}
    rows = [(s, w, Decimal(v)) for s, vals in wide.items() for w, v in zip((9, 10), vals)]
    return spark.createDataFrame(rows, "store_id bigint, week int, total_rto decimal(28,2)")


def test_greedy_matching_follows_id_order_and_breaks_ties_low(spark, wide_panel):
    neighbours = neighbour_lists(pair_distances(panel_matrix(wide_panel, [9, 10])), 3)
    arm1 = spark.createDataFrame([(2, 0, 2), (2, 0, 1)], "group_size int, iteration int, store_id bigint")
    matches = greedy_matching(arm1, neighbours)
    assert sorted((r.arm1_store, r.matched_store, r.distance) for r in matches.collect()) == [
        (1, 3, 2.0), (2, 4, 7.0)]
    diffs = mean_diffs(arm_membership(spark.createDataFrame(
        [], "group_size int, iteration int, arm int, store_id bigint"), matches), wide_panel)
    row = diffs.collect()[0]
    assert (row.method, row.arm1, row.arm2, row.mean_diff) == ("nearest", [1, 2], [3, 4], -2.25)
    assert feasible_sizes(6, [2, 4]) == [2]


def test_summary_and_histogram_edges(spark):
    diffs = spark.createDataFrame(
        [("random", 1, i, float(v)) for i, v in enumerate([0, 1, 2, 3, 4])]
        + [("nearest", 1, i, 3.0) for i in range(3)],
        "method string, group_size int, iteration int, mean_diff double")
    summary = {r.method: (r.mean, r.std) for r in aa_summary(diffs).collect()}
    assert summary["random"] == pytest.approx((2.0, 2 ** 0.5))
    assert summary["nearest"] == (3.0, 0.0)
    hist = {(r.method, r.bin): (r.bin_lo, r.bin_hi, r.n, r.density)
            for r in aa_histogram(diffs, bins=2).collect()}
    assert hist[("random", 0)] == pytest.approx((0.0, 2.0, 2, 0.2))
    assert hist[("random", 1)] == pytest.approx((2.0, 4.0, 3, 0.3))
    assert hist[("nearest", 0)] == pytest.approx((2.5, 3.0, 0, 0.0))
    assert hist[("nearest", 1)] == pytest.approx((3.0, 3.5, 3, 2.0))


def test_incomplete_panel_fails_distances(spark):
    panel = spark.createDataFrame([(1, 9, Decimal(1)), (1, 10, None), (2, 9, Decimal(2)), (2, 10, Decimal(3))],
                                  "store_id bigint, week int, total_rto decimal(28,2)")
    with pytest.raises(Exception, match="incomplete store panel"):
        pair_distances(require_complete(panel_matrix(panel, [9, 10]))).collect()


def test_missing_week_is_null_not_zero(spark):
    panel = spark.createDataFrame([(1, 9, Decimal(1)), (1, 11, Decimal(4))],
                                  "store_id bigint, week int, total_rto decimal(28,2)")
    row = panel_matrix(panel, [9, 10, 11]).collect()[0]
    assert row.weekly_rto == [1.0, None, 4.0]
