"""Comparisons over time: like-for-like sales against last year, and how many new
loyalty customers of each month come back.

Both reduce the receipts to one row per store and week, or per card and month,
before anything is compared, so a busy store or a shared card costs a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_date, has_loyalty_card, in_half_open_range, iso_week, safe_ratio
from tillroll.sources import read_from_folder

# ISO weeks 1 to 26 of 2019 and 2020.
LAST_YEAR, THIS_YEAR = ("2018-12-31", "2019-07-01"), ("2019-12-30", "2020-06-29")
COHORTS_START, COHORTS_END = "2019-01-01", "2020-07-01"


def like_for_like(receipts: DataFrame, stores: DataFrame, last_year=LAST_YEAR, this_year=THIS_YEAR) -> DataFrame:
    """Revenue, traffic and average receipt by format and ISO week against the same week a year earlier.

    A store counts in a week if it has receipts in that week of both years. The two
    half-open ranges must hold the same ISO weeks, each once.
    """
    this, last = (in_half_open_range("rtl_txn_dt", *year) for year in (this_year, last_year))
    measures = {"rto": "turnover_no_vat_amt", "traffic": "rtl_txn_id"}
    store_weeks = (receipts.where(this | last).withColumn("this", this).groupBy("store_id", iso_week("rtl_txn_dt").alias("week")).agg(
        F.bool_or("this").alias("trades"), F.bool_or(~F.col("this")).alias("traded"),
        *[F.sum(F.when(F.col("this") == now, F.col(measures["rto"]))).alias(f"rto_{year}")
          for now, year in ((False, "last_year"), (True, "this_year"))],
        *[F.count(F.when(F.col("this") == now, F.col(measures["traffic"]))).alias(f"traffic_{year}")
          for now, year in ((False, "last_year"), (True, "this_year"))]).where("trades AND traded"))
    formats = (store_weeks.join(stores.select("store_id", "financial_unit_format_dk"), "store_id")
               .groupBy("financial_unit_format_dk", "week").agg(
                   F.count("*").alias("n_stores"),
                   *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("rto_last_year", "rto_this_year")],
                   *[F.sum(c).alias(c) for c in ("traffic_last_year", "traffic_this_year")]))
    check = [safe_ratio(F.col(f"rto_{year}"), F.col(f"traffic_{year}")) for year in ("this_year", "last_year")]
    return formats.select("*", safe_ratio(F.col("rto_this_year"), F.col("rto_last_year")).alias("rto_ratio"),
                          safe_ratio(F.col("traffic_this_year"), F.col("traffic_last_year")).alias("traffic_ratio"),
                          safe_ratio(*check).alias("check_ratio"))


def cohort_retention(receipts: DataFrame, start=COHORTS_START, end=COHORTS_END) -> DataFrame:
    """Of the cards first seen in each month of ``[start, end)``, how many are seen in each later one, and their spend.

    Months in which nobody came back have a row too. ``end`` is the first of a month.
    """
    card_months = (receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", start, end))
                   .groupBy("loyalty_card_no", F.trunc("rtl_txn_dt", "month").alias("month"))
                   .agg(F.sum("turnover_no_vat_amt").alias("rto")))
    # A card has at most one row a month.
    first = F.min("month").over(Window.partitionBy("loyalty_card_no"))
    number = F.months_between("month", "cohort_month").cast("int")
    seen = (card_months.withColumn("cohort_month", first).groupBy("cohort_month", number.alias("month_no"))
            .agg(F.count("*").alias("n_active"), F.sum("rto").cast("decimal(28,2)").alias("total_rto")))
    last = F.lit(as_date(end) - dt.timedelta(days=1))
    later = F.explode(F.sequence(F.lit(0), F.months_between(F.trunc(last, "month"), "cohort_month").cast("int")))
    grid = seen.where("month_no = 0").select("cohort_month", F.col("n_active").alias("cohort_size"), later.alias("month_no"))
    active = F.coalesce("n_active", F.lit(0))
    return grid.join(seen, ["cohort_month", "month_no"], "left").select(
        "cohort_month", "month_no", "cohort_size", active.alias("n_active"),
        safe_ratio(active, F.col("cohort_size")).alias("retention"), "total_rto")


def like_for_like_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first half of 2020 against that of 2019."""
    return like_for_like(read_from_folder(spark, tables_dir, "receipts"), read_from_folder(spark, tables_dir, "stores"))


def loyalty_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of January 2019 to June 2020."""
    return cohort_retention(read_from_folder(spark, tables_dir, "receipts"))


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the tables.
LIKE_FOR_LIKE_SALES_SQL = """
WITH r AS (
  SELECT store_id, week(rtl_txn_dt) AS week, rtl_txn_dt >= DATE '2019-12-30' AS now, rtl_txn_id, turnover_no_vat_amt AS rto
  FROM receipts WHERE (rtl_txn_dt >= DATE '2018-12-31' AND rtl_txn_dt < DATE '2019-07-01')
                   OR (rtl_txn_dt >= DATE '2019-12-30' AND rtl_txn_dt < DATE '2020-06-29')),
c AS (SELECT store_id, week FROM r GROUP BY 1, 2 HAVING count(DISTINCT now) = 2),
f AS (
  SELECT financial_unit_format_dk, CAST(week AS INTEGER) AS week, count(DISTINCT store_id) AS n_stores,
         CAST(sum(rto) FILTER (NOT now) AS DECIMAL(28,2)) AS rto_last, CAST(sum(rto) FILTER (now) AS DECIMAL(28,2)) AS rto_this,
         count(rtl_txn_id) FILTER (NOT now) AS n_last, count(rtl_txn_id) FILTER (now) AS n_this
  FROM r JOIN c USING (store_id, week) JOIN stores USING (store_id) GROUP BY 1, 2)
SELECT *, rto_this::DOUBLE / nullif(rto_last, 0)::DOUBLE, n_this / nullif(n_last, 0),
       (rto_this::DOUBLE / nullif(n_this, 0)) / nullif(rto_last::DOUBLE / nullif(n_last, 0), 0)
FROM f
"""

LOYALTY_COHORT_RETENTION_SQL = """
WITH r AS (
  SELECT loyalty_card_no AS card, date_trunc('month', rtl_txn_dt)::DATE AS month, turnover_no_vat_amt AS rto FROM receipts
  WHERE loyalty_card_no <> '' AND rtl_txn_dt >= DATE '2019-01-01' AND rtl_txn_dt < DATE '2020-07-01'),
c AS (SELECT card, min(month) AS cohort FROM r GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1),
g AS (SELECT cohort, size, unnest(generate_series(0, date_diff('month', cohort, DATE '2020-06-01'))) AS no FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS no, count(DISTINCT card) AS n, CAST(sum(rto) AS DECIMAL(28,2)) AS rto
      FROM r JOIN c USING (card) GROUP BY 1, 2)
SELECT cohort, CAST(no AS INTEGER), size, coalesce(n, 0), coalesce(n, 0) / size, rto FROM g LEFT JOIN a USING (cohort, no)
"""
