"""Jobs for loyalty campaigns: whom to address, which product to remind of, and
whether an offer worked.

**RFM scores.** A score says in which fifth of all cards a card lies. The bounds of
the fifths are exact order statistics, found range by range, so no task sorts all cards.

**Reminders.** How often a product is rebought is the median of whole days, so the
days are counted before the median is taken.

**Offers.** Each card's behaviour before the offer explains part of its behaviour
during it. Taking that part out leaves the effect as it is and narrows its error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import has_loyalty_card, in_closed_range, in_half_open_range
from tillroll.session import checkpoint_root
from tillroll.sources import read_from_folder

SCORES = 5
SCORED_YEAR = ("2019-01-01", "2020-01-01")
PURCHASES, REMINDED_WEEK = ("2018-12-03", "2020-06-29"), ("2020-06-29", "2020-07-05")
MIN_GAPS = 20
BEFORE_OFFER, OFFER = ("2020-02-24", "2020-05-04"), ("2020-05-04", "2020-06-29")
# A card seen at more stores within the weeks before an offer is one that tills share.
MOST_STORES = 10


def values_at(rows: DataFrame, column: str, places: list[int]) -> dict[int, object]:
    """The values of ``column`` at some places, from 1, of all rows in ascending order, NULLs first."""
    checkpoint_root(rows.sparkSession)
    # The range of a value must not change between reads, so it is written down.
    values = (rows.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(F.asc(column))
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (values.groupBy("_range").agg(F.sum("n").alias("size"))
              .withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
              .withColumn("place", F.explode(F.array(*map(F.lit, sorted(set(places))))))
              .where("place > ahead AND place <= ahead + size"))
    running = Window.partitionBy("_range", "place").orderBy(F.asc(column))
    found = (values.join(ranges, "_range").withColumn("upto", F.col("ahead") + F.sum("n").over(running))
             .where("place > upto - n AND place <= upto"))
    return {r["place"]: r[column] for r in found.select("place", column).collect()}


def fifth(cards: DataFrame, column: str, n: int) -> Column:
    """1 + floor(5 * b / n), where b of the n cards have a lower value; NULL is the lowest.

    At least m cards are lower exactly if the m-th lowest value is.
    """
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    values = values_at(cards, column, places) if n else {}
    score = F.lit(1)
    for place in places if n else []:
        bound = values[place]
        higher = F.col(column).isNotNull() if bound is None else F.coalesce(F.col(column) > F.lit(bound), F.lit(False))
        score += higher.cast("int")
    return score


def rfm_scores(receipts: DataFrame, start=SCORED_YEAR[0], end=SCORED_YEAR[1]) -> DataFrame:
    """Every card of ``[start, end)`` with its latest date, receipts and spend, each scored from 1 to 5.

    Cards with equal values score alike, so a score can hold more or less than a fifth of the cards.
    """
    checkpoint_root(receipts.sparkSession)
    cards = (receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", start, end))
             .groupBy(F.col("loyalty_card_no").alias("zloyid"))
             .agg(F.max("rtl_txn_dt").alias("last_dt"), F.count("rtl_txn_id").alias("total_traffic"),
                  F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("total_rto")).checkpoint())
    n = cards.count()
    scored = {"r_score": "last_dt", "f_score": "total_traffic", "m_score": "total_rto"}
    return cards.select("*", *[fifth(cards, column, n).alias(score) for score, column in scored.items()])


def rebuy_reminders(lines: DataFrame, receipts: DataFrame, purchases=PURCHASES, reminded=REMINDED_WEEK,
                    min_gaps: int = MIN_GAPS) -> DataFrame:
    """Cards and products whose next purchase is due from the first to the last day of ``reminded``.

    ``purchases`` is half-open. A product's cycle is the median number of days between two
    purchases by one card; products with fewer than ``min_gaps`` such gaps have none.
    Several purchases on one date count once.
    """
    checkpoint_root(lines.sparkSession)
    headers = receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", *purchases)).select(
        "rtl_txn_id", F.col("loyalty_card_no").alias("zloyid"), "rtl_txn_dt")
    # One card and product have at most one date for each day of the period.
    habits = (lines.where(F.col("turnover_no_vat_amt") > 0).select("rtl_txn_id", "plu_id").join(headers, "rtl_txn_id")
              .groupBy("zloyid", "plu_id").agg(F.sort_array(F.collect_set("rtl_txn_dt")).alias("dates"))
              .where(F.size("dates") > 1).checkpoint())
    later = F.slice("dates", F.lit(2), F.size("dates") - 1)
    earlier = F.slice("dates", F.lit(1), F.size("dates") - 1)
    cycles = (habits.select("plu_id", F.explode(F.zip_with(later, earlier, F.datediff)).alias("gap"))
              .groupBy("plu_id", "gap").agg(F.count("*").alias("n"))
              .groupBy("plu_id").agg(F.sum("n").alias("gaps"), F.percentile("gap", F.lit(0.5), F.col("n")).alias("cycle_days"))
              .where(F.col("gaps") >= min_gaps).drop("gaps"))
    last = F.element_at("dates", -1)
    return (habits.join(cycles, "plu_id")
            .select("zloyid", "plu_id", F.size("dates").cast("long").alias("n_dates"), last.alias("last_dt"), "cycle_days",
                    F.date_add(last, F.ceil("cycle_days").cast("int")).alias("due_dt"))
            .where(in_closed_range("due_dt", *reminded)))


def offer_effects(receipts: DataFrame, groups: DataFrame, before=BEFORE_OFFER, offer=OFFER,
                  most_stores: int = MOST_STORES) -> DataFrame:
    """Effect of an offer on spend (``rto``) and visits (``traffic``) per card, plain and adjusted, with standard errors.

    ``groups`` assigns cards (``zloyid``, once each) to test (``in_test`` true) or control. Cards
    seen in the half-open period ``before`` at no more than ``most_stores`` stores take
    part; those that then stay away count with zeros. The adjusted effect compares what
    each card did beyond what its earlier behaviour predicts. Errors are NULL for groups
    of fewer than two cards, effects for empty ones.
    """
    earlier, during = (in_half_open_range("rtl_txn_dt", *period) for period in (before, offer))
    periods = {"x": F.col("earlier"), "y": ~F.col("earlier")}
    sums = [f"{p}_{metric}" for p in periods for metric in ("rto", "traffic")]
    # By store first: a card that tills share then costs no more rows than there are stores.
    by_store = (receipts.where(has_loyalty_card() & (earlier | during)).withColumn("earlier", earlier)
                .groupBy(F.col("loyalty_card_no").alias("zloyid"), "store_id").agg(
                    F.bool_or("earlier").alias("earlier"),
                    *[F.sum(F.when(when, F.col("turnover_no_vat_amt"))).alias(f"{p}_rto") for p, when in periods.items()],
                    *[F.count(F.when(when, F.col("rtl_txn_id"))).alias(f"{p}_traffic") for p, when in periods.items()]))
    cards = (by_store.groupBy("zloyid").agg(F.count_if("earlier").alias("stores"), *[F.sum(c).alias(c) for c in sums])
             .where(F.col("stores").between(1, most_stores)).join(groups.select("zloyid", "in_test"), "zloyid")
             .select("in_test", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in sums]))

    metrics = ("rto", "traffic")
    moments = cards.agg(*[
        measure.alias(f"{name}_{metric}_{group}")
        for metric in metrics for group, member in (("t", F.col("in_test")), ("c", ~F.col("in_test")))
        for x, y in [(F.when(member, F.col(f"x_{metric}")), F.when(member, F.col(f"y_{metric}")))]
        for name, measure in (("n", F.count(x)), ("mx", F.avg(x)), ("my", F.avg(y)), ("vx", F.var_samp(x)),
                              ("vy", F.var_samp(y)), ("cov", F.covar_samp(x, y)))])

    def effect(metric: str) -> Column:
        test, control = ({name: F.col(f"{name}_{metric}_{group}") for name in ("n", "mx", "my", "vx", "vy", "cov")}
                         for group in "tc")
        dx, dy = test["mx"] - control["mx"], test["my"] - control["my"]

        def pooled(moment: str, difference: Column) -> Column:
            """Sum of squares or products over both groups, from those within each and the distance of their means."""
            within = [F.coalesce((g["n"] - 1) * g[moment], F.lit(0.0)) for g in (test, control)]
            between = test["n"] * control["n"] / (test["n"] + control["n"]) * dx * difference
            return within[0] + within[1] + F.coalesce(between, F.lit(0.0))

        slope = F.coalesce(F.try_divide(pooled("cov", dy), pooled("vx", dx)), F.lit(0.0))

        def error(b: Column) -> Column:
            parts = [F.try_divide(g["vy"] + b * b * g["vx"] - 2 * b * g["cov"], g["n"]) for g in (test, control)]
            return F.sqrt(F.greatest(parts[0] + parts[1], F.when((parts[0] + parts[1]).isNotNull(), 0.0)))

        return F.struct(F.lit(metric).alias("metric"), test["n"].alias("n_test"), control["n"].alias("n_control"),
                        dy.alias("effect"), error(F.lit(0.0)).alias("std_error"), (dy - slope * dx).alias("adjusted_effect"),
                        error(slope).alias("adjusted_std_error"))

    return moments.select(F.inline(F.array(*map(effect, metrics))))


def loyalty_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores of all cards of 2019."""
    return rfm_scores(read_from_folder(spark, tables_dir, "receipts"))


def product_rebuy_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases due in the week from 29 June 2020."""
    return rebuy_reminders(read_from_folder(spark, tables_dir, "receipt_lines"), read_from_folder(spark, tables_dir, "receipts"))


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the tables.
LOYALTY_RFM_SCORES_SQL = """
WITH c AS (
  SELECT loyalty_card_no AS card, max(rtl_txn_dt) AS last_dt, count(rtl_txn_id) AS n,
         CAST(sum(turnover_no_vat_amt) AS DECIMAL(28,2)) AS rto
  FROM receipts WHERE loyalty_card_no <> '' AND rtl_txn_dt >= DATE '2019-01-01' AND rtl_txn_dt < DATE '2020-01-01' GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_dt) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY rto NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
FROM c
"""

PRODUCT_REBUY_REMINDERS_SQL = """
WITH p AS (
  SELECT DISTINCT loyalty_card_no AS card, plu_id, r.rtl_txn_dt AS dt FROM receipt_lines l JOIN receipts r USING (rtl_txn_id)
  WHERE l.turnover_no_vat_amt > 0 AND loyalty_card_no <> ''
    AND r.rtl_txn_dt >= DATE '2018-12-03' AND r.rtl_txn_dt < DATE '2020-06-29'),
g AS (SELECT *, dt - lag(dt) OVER (PARTITION BY card, plu_id ORDER BY dt) AS gap FROM p),
m AS (SELECT plu_id, median(gap) AS cycle FROM g GROUP BY 1 HAVING count(gap) >= 20),
h AS (SELECT card, plu_id, count(*) AS n, max(dt) AS last_dt FROM p GROUP BY 1, 2 HAVING count(*) > 1),
d AS (SELECT *, last_dt + CAST(ceil(cycle) AS INTEGER) AS due FROM h JOIN m USING (plu_id))
SELECT card, plu_id, n, last_dt, cycle, due FROM d WHERE due BETWEEN DATE '2020-06-29' AND DATE '2020-07-05'
"""
