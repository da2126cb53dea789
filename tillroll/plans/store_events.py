"""What happens at stores: products that stop selling for a while, and stores that close.

**Stockouts.** Every store's trading days are numbered, so the days between two sales
of a product are a difference of two numbers.

**Closures.** Receipts are reduced to cards, stores and dates before they are compared,
so a card that tills share costs no more than its dates and stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import date_lit, has_loyalty_card, in_half_open_range
from tillroll.operators.aggregates import deal_out
from tillroll.sources import read_from_folder

START, END = "2018-12-03", "2020-06-29"
# Sale days that a product must probably have missed.
MISSED_DAYS = 5
# A store without receipts since then is closed; its customers are followed for so many days before and after.
CLOSED_BEFORE, FOLLOWED_DAYS = "2020-04-06", 84


def missing_sales(lines: DataFrame, start=START, end=END, missed_days: int = MISSED_DAYS) -> DataFrame:
    """Spells in ``[start, end)`` without a sale of a product in which its store would have sold it on ``missed_days`` days.

    A product's rate is the share of its store's trading days, from its first sale on, on which it
    sold. Returns store_id, plu_id, last_sale, next_sale (NULL if it has not come back), n_days
    (trading days between them), expected_days (n_days times the rate) and lost_rto (expected_days
    times its mean revenue on a day with sales).
    """
    sold = (lines.where(in_half_open_range("rtl_txn_dt", start, end) & (F.col("turnover_no_vat_amt") > 0) & F.col("store_id").isNotNull())
            .select("store_id", "plu_id", F.col("rtl_txn_dt").alias("last_sale"), "turnover_no_vat_amt"))
    # A store seldom sells a product twice a day, so sums before the shuffle would only fill the reading tasks' memory.
    key = ["store_id", "plu_id", "last_sale"]
    sales = deal_out(sold, lines.count(), *key).groupBy(*key).agg(F.sum("turnover_no_vat_amt").alias("rto"))
    by_date, store = Window.partitionBy("store_id").orderBy("last_sale"), Window.partitionBy("store_id")
    days = (sold.select("store_id", "last_sale").distinct().withColumn("day", F.row_number().over(by_date))
            .withColumn("days", F.count("*").over(store)))
    product = Window.partitionBy("store_id", "plu_id")
    following = product.orderBy("last_sale")
    spells = sales.join(days, ["store_id", "last_sale"]).select(
        "store_id", "plu_id", "last_sale", F.lead("last_sale").over(following).alias("next_sale"),
        (F.coalesce(F.lead("day").over(following), F.col("days") + 1) - F.col("day") - 1).alias("n_days"),
        F.count("*").over(product).alias("sold"), (F.col("days") - F.min("day").over(product) + 1).alias("offered"),
        F.sum("rto").over(product).cast("double").alias("rto"))
    expected = F.col("n_days") * F.col("sold") / F.col("offered")
    return (spells.where(F.col("n_days") * F.col("sold") >= missed_days * F.col("offered"))
            .select("store_id", "plu_id", "last_sale", "next_sale", "n_days", expected.alias("expected_days"),
                    (expected * F.col("rto") / F.col("sold")).alias("lost_rto")))


def customers_of_closed_stores(receipts: DataFrame, start=START, end=END, closed_before=CLOSED_BEFORE,
                               days: int = FOLLOWED_DAYS) -> DataFrame:
    """Where the regular customers of each closed store shopped in the ``days`` up to its last one, and after it.

    A card is a regular if more than half of its receipts of those days are from the store.
    One row per closed store and store with a receipt of a regular, the closed store itself included.
    """
    receipts = receipts.where(in_half_open_range("rtl_txn_dt", start, end))
    closed = (receipts.groupBy(F.col("store_id").alias("closed_store")).agg(F.max("rtl_txn_dt").alias("closed_dt"))
              .where(F.col("closed_dt") < date_lit(closed_before)))
    visits = (receipts.where(has_loyalty_card()).groupBy("loyalty_card_no", "store_id", "rtl_txn_dt")
              .agg(F.count("*").alias("n"), F.sum("turnover_no_vat_amt").alias("rto")))
    after = F.datediff("rtl_txn_dt", "closed_dt")
    before = after.between(1 - days, 0)

    here = (visits.join(closed, F.col("store_id") == F.col("closed_store")).where(before)
            .groupBy("closed_store", "closed_dt", "loyalty_card_no").agg(F.sum("n").alias("here")))
    card_days = visits.groupBy("loyalty_card_no", "rtl_txn_dt").agg(F.sum("n").alias("n"))
    regulars = (here.join(card_days, "loyalty_card_no").where(before).groupBy("closed_store", "closed_dt", "loyalty_card_no")
                .agg(F.max("here").alias("here"), F.sum("n").alias("n")).where("2 * here > n").drop("here", "n"))

    cards = (regulars.join(visits, "loyalty_card_no").where(after.between(1 - days, days)).withColumn("before", before)
             .groupBy("closed_store", "store_id", "closed_dt", "loyalty_card_no").agg(
                 F.bool_or("before").alias("seen_before"), F.bool_or(~F.col("before")).alias("seen_after"),
                 F.sum(F.when(F.col("before"), F.col("rto"))).alias("rto_before"),
                 F.sum(F.when(~F.col("before"), F.col("rto"))).alias("rto_after")))
    return cards.groupBy("closed_store", "store_id", "closed_dt").agg(
        *[F.count_if(f"seen_{when}").alias(f"n_cards_{when}") for when in ("before", "after")],
        *[F.coalesce(F.sum(f"rto_{when}"), F.lit(0)).cast("decimal(28,2)").alias(f"rto_{when}") for when in ("before", "after")])


def suspected_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells without sales from December 2018 to June 2020."""
    return missing_sales(read_from_folder(spark, tables_dir, "receipt_lines"))


def closed_store_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the stores that closed before April 2020."""
    return customers_of_closed_stores(read_from_folder(spark, tables_dir, "receipts"))


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the tables.
SUSPECTED_STOCKOUTS_SQL = """
WITH s AS (
  SELECT store_id, plu_id, rtl_txn_dt AS dt, sum(turnover_no_vat_amt) AS rto FROM receipt_lines
  WHERE turnover_no_vat_amt > 0 AND store_id IS NOT NULL AND rtl_txn_dt >= DATE '2018-12-03' AND rtl_txn_dt < DATE '2020-06-29'
  GROUP BY ALL),
t AS (SELECT DISTINCT store_id, dt FROM s),
p AS (SELECT store_id, plu_id, count(*) AS sold, min(dt) AS first_dt, sum(rto)::DOUBLE / count(*) AS mean FROM s GROUP BY 1, 2),
o AS (SELECT store_id, plu_id, any_value(sold) AS sold, any_value(mean) AS mean, count(*) AS offered
      FROM p JOIN t USING (store_id) WHERE dt >= first_dt GROUP BY 1, 2),
n AS (SELECT store_id, plu_id, dt, lead(dt) OVER (PARTITION BY store_id, plu_id ORDER BY dt) AS next_dt FROM s),
c AS (SELECT n.store_id, plu_id, n.dt, next_dt, count(t.dt) AS n_days FROM n LEFT JOIN t
      ON n.store_id = t.store_id AND t.dt > n.dt AND (next_dt IS NULL OR t.dt < next_dt) GROUP BY ALL)
SELECT store_id, plu_id, dt, next_dt, n_days, n_days * sold / offered, n_days * sold / offered * mean
FROM c JOIN o USING (store_id, plu_id) WHERE n_days * sold >= 5 * offered
"""

CLOSED_STORE_MIGRATION_SQL = """
WITH r AS (SELECT store_id, rtl_txn_dt AS dt, loyalty_card_no AS card, turnover_no_vat_amt AS rto FROM receipts
           WHERE rtl_txn_dt >= DATE '2018-12-03' AND rtl_txn_dt < DATE '2020-06-29'),
c AS (SELECT store_id AS closed_store, max(dt) AS closed_dt FROM r GROUP BY 1 HAVING max(dt) < DATE '2020-04-06'),
v AS (SELECT c.*, r.*, dt <= closed_dt AS before FROM c JOIN r ON card <> '' AND dt > closed_dt - 84 AND dt <= closed_dt + 84),
g AS (SELECT closed_store, card FROM v WHERE before GROUP BY 1, 2 HAVING 2 * count(*) FILTER (store_id = closed_store) > count(*))
SELECT closed_store, store_id, closed_dt, count(DISTINCT card) FILTER (before), count(DISTINCT card) FILTER (NOT before),
       CAST(coalesce(sum(rto) FILTER (before), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(rto) FILTER (NOT before), 0) AS DECIMAL(28,2))
FROM v JOIN g USING (closed_store, card) GROUP BY 1, 2, 3
"""
