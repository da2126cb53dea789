"""Churn scores and revenue forecasts against what happened later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import churn, revenue_forecast
from tillroll.sources import read_from_folder


@pytest.fixture(scope="module")
def receipts(spark, sf1):
    return read_from_folder(spark, sf1, "receipts").cache()


def ranking_quality(scores):
    """Chance that a lost card scores above a kept one, from (score, lost) pairs; ties count half."""
    lost = sum(y for _, y in scores)
    above, kept_below = 0.0, 0
    by_score = {}
    for s, y in scores:
        by_score.setdefault(s, [0, 0])[y] += 1
    for s in sorted(by_score):
        kept, gone = by_score[s]
        above += gone * (kept_below + kept / 2)
        kept_below += kept
    return above / (lost * (len(scores) - lost))


def test_churn_scores_rank_better_than_recency(receipts):
    later = (receipts.where("rtl_txn_dt >= '2020-04-01' AND rtl_txn_dt < '2020-07-01'")
             .select(F.col("loyalty_card_no").alias("zloyid"), F.lit(0).alias("lost")).distinct())
    last = (receipts.where("loyalty_card_no <> '' AND rtl_txn_dt >= '2019-04-01' AND rtl_txn_dt < '2020-04-01'")
            .groupBy(F.col("loyalty_card_no").alias("zloyid")).agg(F.datediff(F.lit("2020-04-01"), F.max("rtl_txn_dt")).alias("ago")))
    rows = churn.churn_scores(receipts).join(last, "zloyid", "full").join(later, "zloyid", "left").fillna(1, "lost").collect()
    assert len(rows) >= 1000 and all(0 <= r.churn_prob <= 1 for r in rows)
    by_model, by_recency = (ranking_quality([(r[c], r.lost) for r in rows]) for c in ("churn_prob", "ago"))
    assert by_model >= by_recency + 0.02
    assert abs(sum(r.churn_prob - r.lost for r in rows)) <= 0.08 * len(rows)


def test_later_rows_change_no_score(receipts):
    cut = churn.churn_scores(receipts.where("rtl_txn_dt < '2020-04-01'"))
    assert churn.churn_scores(receipts).exceptAll(cut).count() == 0
    with pytest.raises(ValueError):
        churn.churn_scores(receipts, "2020-04-02")
    assert churn.churn_scores(receipts.where("rtl_txn_dt >= '2020-02-01'")).where("churn_prob <> 0.5").count() == 0


def test_forecasts_beat_repeating_the_last_week(receipts):
    rows = revenue_forecast.forecast_revenue(receipts).collect()
    actual = {(r.store_id, r.week): float(r.rto or 0) for r in
              receipts.where("rtl_txn_dt >= '2020-04-27' AND rtl_txn_dt < '2020-06-29'")
              .groupBy("store_id", F.weekofyear("rtl_txn_dt").alias("week")).agg(F.sum("turnover_no_vat_amt").alias("rto")).collect()}
    stores = {r.store_id for r in receipts.where("rtl_txn_dt >= '2020-02-24' AND rtl_txn_dt < '2020-05-04'")
              .select("store_id").distinct().collect()}
    assert len(stores) >= 100
    assert sorted((r.store_id, r.week) for r in rows) == sorted((s, w) for s in stores for w in range(19, 27))
    error = sum(abs(r.forecast_rto - actual.get((r.store_id, r.week), 0)) for r in rows)
    repeated = sum(abs(actual.get((s, 18), 0) - actual.get((s, w), 0)) for s in stores for w in range(19, 27))
    assert error <= 0.9 * repeated
    cut = revenue_forecast.forecast_revenue(receipts.where("rtl_txn_dt < '2020-05-04'")).collect()
    assert {(r.store_id, r.week): round(r.forecast_rto, 3) for r in cut} == {(r.store_id, r.week): round(r.forecast_rto, 3) for r in rows}


def test_forecasts_of_a_new_store_and_of_a_steady_one(spark):
    # Invented receipts: one store has sold for 100 a week for long, one has only just opened.
    rows = [(1, dt.date(2020, 1, 8) + dt.timedelta(weeks=k), 100) for k in range(17)] + [(2, dt.date(2020, 4, 30), 50)]
    receipts = spark.createDataFrame(rows, "store_id long, rtl_txn_dt date, turnover_no_vat_amt int")
    found = revenue_forecast.forecast_revenue(receipts).collect()
    assert len(found) == 16
    assert all(r.forecast_rto == pytest.approx(100 if r.store_id == 1 else 50) for r in found)
