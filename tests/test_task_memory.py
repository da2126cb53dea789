"""Rows whose keys seldom repeat are dealt out before they are grouped, so reading tasks keep none of them."""

from __future__ import annotations

from compare import plan_of
from tillroll.operators.aggregates import deal_out
from tillroll.plans.store_events import missing_sales
from tillroll.sources import RECEIPT_LINES


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(10)
    tasks = {n: deal_out(rows, n, "id", most=10).rdd.getNumPartitions() for n in (0, 10, 11, 5_000, 40_000)}
    assert tasks == {0: 1, 10: 1, 11: 2, 5_000: 200, 40_000: 500}


def test_daily_sales_are_summed_after_the_shuffle(spark):
    plan = plan_of(missing_sales(spark.createDataFrame([], RECEIPT_LINES)))
    below = plan[plan.index("partial_sum("):]
    assert below.index("Exchange") < below.index("Scan")
