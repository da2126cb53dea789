"""How each month's reported revenue changed from one monthly closing to the next.

A delivered receipt counts from the first closing after it was loaded until a later
version of the receipt replaces it. Receipts are therefore counted by month and by the closings
at which they enter and leave; only these few counts are spread over the closings between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_date, date_lit, utc_date
from tillroll.operators.quality import version_order
from tillroll.sources import read_from_folder

FIRST_MONTH, MONTHS, CLOSINGS = "2019-01-01", 18, 12
# Closings happen as this day of a month begins, in UTC.
CLOSING_DAY = 10


def month_number(date: Column) -> Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def next_closing(loaded: str) -> Column:
    """Number of the month whose closing is the first to know what was loaded at ``loaded``."""
    date = utc_date(loaded)
    return month_number(date) + (F.dayofmonth(date) >= CLOSING_DAY).cast("int")


def restatements(receipts: DataFrame, first_month=FIRST_MONTH, months: int = MONTHS, closings: int = CLOSINGS) -> DataFrame:
    """Receipts and revenue of each month as each of its closings knew them, and the change since the closing before.

    Closing 1 is in the month after. A receipt belongs to the month of its current version.
    Months without receipts have rows too. Receipts without an id or load time are not counted.
    """
    first = as_date(first_month)
    start = first.year * 12 + first.month - 1
    versions = Window.partitionBy("rtl_txn_id").orderBy(version_order())
    # A version that another one of the same load time outranks leaves as it enters.
    known = (receipts.where("rtl_txn_id IS NOT NULL AND load_ts IS NOT NULL")
             .withColumn("replaced", F.lead("load_ts").over(versions))
             .withColumn("month_no", month_number(F.col("rtl_txn_dt")) - start).where(F.col("month_no").between(0, months - 1)))
    own = F.col("month_no") + start
    spans = (known.groupBy("month_no", F.greatest(next_closing("load_ts") - own, F.lit(1)).alias("enters"),
                           F.least(next_closing("replaced") - own, F.lit(closings + 1)).alias("leaves"))
             .agg(F.count("*").alias("n"), F.sum("turnover_no_vat_amt").alias("rto")).where("enters < leaves"))
    closing = F.explode(F.sequence("enters", F.col("leaves") - 1)).alias("closing_no")
    totals = (spans.select("month_no", closing, "n", "rto").groupBy("month_no", "closing_no")
              .agg(F.sum("n").alias("n"), F.sum("rto").alias("rto")))
    grid = receipts.sparkSession.range(months * closings).select(
        F.floor(F.col("id") / closings).cast("int").alias("month_no"), (F.col("id") % closings + 1).cast("int").alias("closing_no"))
    total = F.col("total_rto")
    return (grid.join(totals, ["month_no", "closing_no"], "left")
            .select(F.add_months(date_lit(first), F.col("month_no")).alias("month"), "closing_no",
                    F.coalesce("n", F.lit(0)).alias("n_receipts"),
                    F.coalesce("rto", F.lit(0)).cast("decimal(28,2)").alias("total_rto"))
            .withColumn("restated_rto", (total - F.lag(total).over(Window.partitionBy("month").orderBy("closing_no")))
                        .cast("decimal(29,2)")))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve closings of each month from January 2019 to June 2020."""
    return restatements(read_from_folder(spark, tables_dir, "receipts"))


# The same result in plain SQL (DuckDB dialect) over views named after the tables.
REVENUE_RESTATEMENTS_SQL = """
WITH g AS (
  SELECT (DATE '2019-01-01' + to_months(CAST(m AS INTEGER)))::DATE AS month, CAST(c AS INTEGER) AS closing_no,
         timezone('UTC', DATE '2019-01-10' + to_months(CAST(m + c AS INTEGER))) AS moment
  FROM range(18) a(m), range(1, 13) b(c)),
k AS (
  SELECT moment, rtl_txn_dt, turnover_no_vat_amt AS rto, row_number() OVER (
    PARTITION BY moment, rtl_txn_id
    ORDER BY load_ts DESC, turnover_no_vat_amt DESC NULLS LAST, loyalty_card_no DESC NULLS LAST,
             store_id DESC NULLS LAST, rtl_txn_dt DESC NULLS LAST) AS place
  FROM (SELECT DISTINCT moment FROM g) JOIN receipts ON load_ts < moment WHERE rtl_txn_id IS NOT NULL),
t AS (
  SELECT moment, date_trunc('month', rtl_txn_dt)::DATE AS month, count(*) AS n, sum(rto) AS rto FROM k WHERE place = 1 GROUP BY 1, 2),
f AS (SELECT month, closing_no, coalesce(n, 0) AS n, CAST(coalesce(rto, 0) AS DECIMAL(28,2)) AS rto FROM g LEFT JOIN t USING (moment, month))
SELECT *, rto - lag(rto) OVER (PARTITION BY month ORDER BY closing_no) FROM f
"""
