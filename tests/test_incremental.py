"""Incremental runs at rising cutoffs equal a full recomputation over the loaded rows.

Also: rerunning a cutoff changes nothing, a run interrupted before its commit
leaves the previous state, and the rerun gives the uninterrupted result.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import compare
from tillroll.plans import incremental as inc
from tillroll.plans.customer_profile import build_loyal_customer_profile
from tillroll.plans.store_panel import build_store_week_panel
from tillroll.plans.state import CommitLog, epoch_micros
from tillroll.plans.weekly_mart import build_weekly_category_mart
from tillroll.sources import RECEIPTS, read_from_folder

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return {t: read_from_folder(spark, sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")}


def batch_mart(tables, cutoff):
    us = epoch_micros(cutoff)
    return build_weekly_category_mart(inc.loaded_by(tables["receipt_lines"], us),
                                      inc.loaded_by(tables["receipts"], us),
                                      tables["stores"], tables["products"])


def test_mart_runs_equal_full_recomputation(spark, tables, scratch):
    cutoffs = [dt.datetime(2019, 12, 9, 6, tzinfo=UTC), dt.datetime(2019, 12, 20, tzinfo=UTC),
               dt.datetime(2020, 2, 1, tzinfo=UTC), dt.datetime(2021, 6, 1, tzinfo=UTC)]
    for cutoff in cutoffs:
        stored = inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"],
                                                 tables["stores"], tables["products"], scratch, cutoff)
        ok, msg = compare(stored.collect(), batch_mart(tables, cutoff).collect())
        assert ok, f"{cutoff}: {msg}"
    log = CommitLog(spark, scratch)
    versions = len(log.records())
    again = inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                            tables["products"], scratch, cutoffs[-1])
    earlier = inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                              tables["products"], scratch, cutoffs[0])
    assert len(log.records()) == versions
    assert compare(again.collect(), earlier.collect())[0]


def test_interrupted_mart_run_is_redone(spark, tables, scratch, monkeypatch):
    first, second = dt.datetime(2019, 12, 10, tzinfo=UTC), dt.datetime(2021, 6, 1, tzinfo=UTC)
    inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                    tables["products"], scratch, first)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(CommitLog, "commit", stop)
    with pytest.raises(RuntimeError):
        inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                        tables["products"], scratch, second)
    monkeypatch.undo()
    log = CommitLog(spark, scratch)
    assert log.last()["cutoff_us"] == epoch_micros(first)
    stored = inc.update_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                             tables["products"], scratch, second)
    ok, msg = compare(stored.collect(), batch_mart(tables, second).collect())
    assert ok, msg


@pytest.mark.parametrize("compact_every", [8, 2])
def test_profile_runs_equal_full_recomputation(spark, tables, scratch, compact_every):
    receipts, stores = tables["receipts"], tables["stores"]
    for cutoff in [dt.datetime(2019, 3, 1, tzinfo=UTC), dt.datetime(2019, 6, 1, tzinfo=UTC),
                   dt.datetime(2019, 10, 1, tzinfo=UTC), dt.datetime(2020, 1, 3, tzinfo=UTC),
                   dt.datetime(2021, 6, 1, tzinfo=UTC)]:
        stored = inc.update_loyal_customer_profile(receipts, stores, scratch, cutoff,
                                                   compact_every=compact_every)
        expected = build_loyal_customer_profile(inc.loaded_by(receipts, epoch_micros(cutoff)), stores)
        ok, msg = compare(stored.collect(), expected.collect())
        assert ok, f"{cutoff}: {msg}"
    records = CommitLog(spark, scratch).records()
    compacted = any("card_partials@base" in r["tables"] for r in records)
    assert compacted == (compact_every == 2)
    # A run never lists more than compact_every folders of partials.
    assert len(CommitLog(spark, scratch).slice_paths("card_partials")) <= compact_every


def test_profile_runs_over_a_quarter_equal_full_recomputation(spark, tables, scratch):
    """A quarter with three active months keeps many cards, so every figure is exercised."""
    receipts, stores = tables["receipts"], tables["stores"]
    period = ("2019-04-01", "2019-07-01", "D", 3)
    for cutoff in [dt.datetime(2019, 5, 1, tzinfo=UTC), dt.datetime(2019, 6, 15, tzinfo=UTC),
                   dt.datetime(2019, 7, 2, tzinfo=UTC), dt.datetime(2019, 8, 1, tzinfo=UTC),
                   dt.datetime(2021, 6, 1, tzinfo=UTC)]:
        stored = inc.update_loyal_customer_profile(receipts, stores, scratch, cutoff, *period, compact_every=3)
        expected = build_loyal_customer_profile(inc.loaded_by(receipts, epoch_micros(cutoff)), stores, *period)
        expected_rows = expected.collect()
        ok, msg = compare(stored.collect(), expected_rows)
        assert ok, f"{cutoff}: {msg}"
    assert len(expected_rows) >= 20


def test_panel_runs_equal_full_recomputation(spark, tables, scratch):
    """Runs during and after the period; pooled over subjects so that many stores take part."""
    receipts, stores = tables["receipts"], tables["stores"]
    params = ("2020-02-24", "2020-05-03", "D", None, 10)
    seen = set()
    for cutoff in [dt.datetime(2020, 3, 20, tzinfo=UTC), dt.datetime(2020, 5, 4, tzinfo=UTC),
                   dt.datetime(2020, 5, 11, tzinfo=UTC), dt.datetime(2020, 9, 1, tzinfo=UTC),
                   dt.datetime(2021, 6, 1, tzinfo=UTC)]:
        stored = inc.update_store_week_panel(receipts, stores, scratch, cutoff, *params).collect()
        expected = build_store_week_panel(inc.loaded_by(receipts, epoch_micros(cutoff)), stores, *params)
        ok, msg = compare(stored, expected.collect())
        assert ok, f"{cutoff}: {msg}"
        seen |= {r.store_id for r in stored}
    assert len(seen) >= 5
    again = inc.update_store_week_panel(receipts, stores, scratch, dt.datetime(2021, 6, 1, tzinfo=UTC), *params)
    assert compare(again.collect(), stored)[0]


def test_delivery_rewrites_only_the_id_ranges_it_touches(spark, scratch):
    def delivery(*rows):
        loaded = dt.datetime(2020, 1, 1, tzinfo=UTC)
        return spark.createDataFrame([(i, 1, dt.date(2019, 12, 31), "c", Decimal(total), loaded + dt.timedelta(hours=h))
                                      for i, total, h in rows], RECEIPTS)

    inc.merge_receipt_delivery(delivery((1, 10, 0), (2, 20, 0), (15, 30, 0), (27, 40, 0)), scratch, 0, range_ids=10)
    before = CommitLog(spark, scratch).last()["tables"]
    stored = inc.merge_receipt_delivery(delivery((15, 31, 1), (16, 50, 1), (None, 60, 1)), scratch, 1, range_ids=10)
    after = CommitLog(spark, scratch).last()["tables"]
    assert {r["rtl_txn_id"]: int(r["turnover_no_vat_amt"]) for r in stored.collect()} == {1: 10, 2: 20, 15: 31, 16: 50, 27: 40}
    assert [name for name in sorted(before) if name != "rejected" and before[name] != after[name]] == ["current/1"]
    assert inc.merge_receipt_delivery(delivery((None, 1, 2)), scratch, 2, range_ids=10).count() == 5
