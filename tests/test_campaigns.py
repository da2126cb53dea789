"""RFM scores with ties and NULLs, and offers whose effect is known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.plans import campaigns

COLUMNS = "rtl_txn_id long, store_id long, rtl_txn_dt date, loyalty_card_no string, turnover_no_vat_amt decimal(18,2)"


@pytest.mark.parametrize("n", [1, 3, 7, 500])
def test_places_and_scores_with_ties_and_nulls(spark, n):
    rng = random.Random(n)
    values = [rng.choice([None, *range(n // 3 + 1)]) for _ in range(n)]
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    ordered = sorted(values, key=lambda v: -1 if v is None else v)
    assert campaigns.values_at(rows, "v", [1, n]) == ({1: ordered[0], n: ordered[-1]})
    lower = {v: ordered.index(v) for v in values}
    scored = rows.select("v", campaigns.fifth(rows, "v", n).alias("score")).collect()
    assert all(r.score == 1 + 5 * lower[r.v] // n for r in scored) and len(scored) == n


def test_no_receipts_give_no_scores(spark):
    assert campaigns.rfm_scores(spark.createDataFrame([], COLUMNS)).count() == 0


def test_offer_effect_is_found_and_adjustment_narrows_its_error(spark):
    # Invented cards: each spends as before, and 5 more if it is in the test group.
    rng, rows, groups = random.Random(1), [], []
    for card in range(400):
        usual, in_test = rng.randint(10, 1000), card % 3 == 0
        groups.append((f"c{card}", in_test))
        rows += [(card, 1, dt.date(2020, 3, 1), f"c{card}", usual),
                 (card + 1000, 1, dt.date(2020, 5, 10), f"c{card}", usual + rng.randint(-3, 3) + 5 * in_test)]
    # A card at eleven stores, one in no group and one first seen during the offer take no part.
    rows += [(5000 + s, s, dt.date(2020, 3, 1), "shared", 10 ** 6) for s in range(11)]
    rows += [(6000, 1, dt.date(2020, 3, 1), "unassigned", 10 ** 6), (6001, 1, dt.date(2020, 5, 5), "new", 10 ** 6)]
    groups += [("shared", True), ("new", False)]
    receipts = (spark.createDataFrame(rows, COLUMNS.replace("decimal(18,2)", "int"))
                .withColumn("turnover_no_vat_amt", F.col("turnover_no_vat_amt").cast("decimal(18,2)")))
    found = {r.metric: r for r in campaigns.offer_effects(receipts, spark.createDataFrame(groups, "zloyid string, in_test boolean")).collect()}
    rto, traffic = found["rto"], found["traffic"]
    assert (rto.n_test, rto.n_control) == (134, 266)
    assert rto.adjusted_effect == pytest.approx(5, abs=1) and rto.adjusted_std_error < 0.5 < 10 < rto.std_error
    # Everybody came once before the offer and once during it.
    assert tuple(traffic)[3:] == (0, 0, 0, 0)
