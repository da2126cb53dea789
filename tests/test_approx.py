"""The sketch-based mart: same rows and exact sums as the exact mart; product
counts exact for small groups and within 10% otherwise; repeats change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.aggregates import approx_distinct_products
from tillroll.plans.weekly_mart import (
    MART_KEY,
    build_weekly_category_mart,
    weekly_category_mart,
    weekly_category_mart_approx,
)
from tillroll.sources import read_from_folder


def test_approx_mart_matches_exact(spark, sf1):
    exact = weekly_category_mart(spark, sf1).alias("x")
    approx = weekly_category_mart_approx(spark, sf1).alias("e")
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in MART_KEY], "full_outer")
    rows = joined.select(F.col("x.total_rto").alias("xr"), F.col("e.total_rto").alias("er"),
                         F.col("x.front_marginality").alias("xm"), F.col("e.front_marginality").alias("em"),
                         F.col("x.total_traffic").alias("xt"), F.col("e.total_traffic").alias("et")).collect()
    assert rows and all(r.xr == r.er and r.xm == r.em for r in rows)
    assert all(r.et == r.xt for r in rows if r.xt <= 50)
    assert all(r.et >= 1 and abs(r.et - r.xt) <= 0.1 * r.xt for r in rows)


def test_sketch_on_large_groups_and_repeats(spark):
    values = spark.range(1, 2001).select((F.col("id") % 20).alias("g"), (F.col("id") * 7919).alias("v"))
    doubled = values.unionByName(values)
    once = {r.g: r.e for r in values.groupBy("g").agg(approx_distinct_products("v").alias("e")).collect()}
    twice = {r.g: r.e for r in doubled.groupBy("g").agg(approx_distinct_products("v").alias("e")).collect()}
    assert once == twice and all(e == 100 for e in once.values())
    wide = spark.range(200_000).select(F.lit(1).alias("g"), "id")
    estimate = wide.groupBy("g").agg(approx_distinct_products("id").alias("e")).first().e
    assert abs(estimate - 200_000) <= 0.1 * 200_000


def test_all_product_sketch_mart_on_sample(spark, sf01):
    tables = [read_from_folder(spark, sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")]
    exact = build_weekly_category_mart(*tables, keyword=None).collect()
    approx = build_weekly_category_mart(*tables, keyword=None, exact_distinct=False).collect()
    def key(r):
        return tuple(repr(r[k]) for k in MART_KEY)
    assert {key(r): r.total_traffic for r in exact} == {key(r): r.total_traffic for r in approx}
