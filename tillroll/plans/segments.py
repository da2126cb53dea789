"""Segments of loyalty customers by what they buy.

A card's profile is the share of its yearly spend in each product category. K-means
groups the profiles. It can end in a poor grouping, so it starts several times,
and the start that is cheapest after a few rounds is carried through. Cards of equal profiles enter as one weighted row:
the many cards that buy from one category only cost next to nothing, and they cannot part.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import has_loyalty_card, in_half_open_range
from tillroll.operators.joins import star_join
from tillroll.session import checkpoint_root
from tillroll.sources import read_from_folder
from tillroll.sources.sinks import write_parquet

SEGMENT_START, SEGMENT_END = "2019-01-01", "2020-01-01"
SEGMENTS = 8
# K-means runs, half of them from spread-out starts and half from random cards.
STARTS = 8
# Rounds of each run; only the cheapest goes on until nothing moves.
TRIAL_ROUNDS = 8


def category_spend(lines: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame,
                   start=SEGMENT_START, end=SEGMENT_END) -> DataFrame:
    """``zloyid``, ``category`` and ``spend`` (in hundredths) of lines with positive revenue on loyalty receipts of ``[start, end)``.

    Every joined row counts, repeats included; products without a category form a category of their own.
    """
    headers = receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", start, end)).select(
        "rtl_txn_id", F.col("loyalty_card_no").alias("zloyid"))
    sold = lines.where(F.col("turnover_no_vat_amt") > 0).select("rtl_txn_id", "store_id", "plu_id", "turnover_no_vat_amt")
    rows = star_join(sold, headers, stores.select("store_id"),
                     products.select("plu_id", F.col("plu_hierarchy_lvl_2_desc").alias("category")))
    return rows.groupBy("zloyid", "category").agg((F.sum("turnover_no_vat_amt") * 100).cast("bigint").alias("spend"))


def card_segments(spend: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``zloyid`` and its ``segment``, from 1 to ``segments``, for every card of ``spend``.

    With no more different profiles than segments, each profile is a segment.
    """
    checkpoint_root(spend.sparkSession)
    categories = spend.select("category").distinct()
    if not categories.head(1):
        return spend.select("zloyid", F.lit(None).cast("int").alias("segment"))
    index = StringIndexer(inputCol="category", outputCol="place", handleInvalid="keep").fit(categories)
    places = F.sequence(F.lit(0), F.lit(len(index.labels)))
    # Whole hundredths divide to the same double wherever two shares are equal.
    amounts = F.map_from_entries(F.collect_list(F.struct(F.col("place").cast("int"), "spend")))
    cards = (index.transform(spend).groupBy("zloyid").agg(amounts.alias("amounts"), F.sum("spend").alias("total"))
             .select("zloyid", F.transform(places, lambda i: F.coalesce(F.try_element_at("amounts", i), F.lit(0))
                                           / F.col("total")).alias("profile")).checkpoint())
    profiles = cards.groupBy("profile").agg(F.count("*").cast("double").alias("cards")).checkpoint()

    few = profiles.select("profile").limit(segments + 1).collect()
    if len(few) <= segments:
        numbers = spend.sparkSession.createDataFrame([(r.profile, n) for n, r in enumerate(few, 1)],
                                                     "profile array<double>, segment int")
        return cards.join(numbers, "profile").select("zloyid", "segment")

    points = profiles.withColumn("features", array_to_vector("profile"))
    def fit(seed: int, rounds: int):
        return KMeans(k=segments, weightCol="cards", maxIter=rounds, seed=seed,
                      initMode="random" if seed % 2 else "k-means||").fit(points)

    def rank(model):
        # A run may leave a segment empty; the others come first.
        return np.count_nonzero(model.summary.clusterSizes) < segments, model.summary.trainingCost

    best = fit(min(range(starts), key=lambda seed: rank(fit(seed, TRIAL_ROUNDS))), 100)
    return best.transform(cards.withColumn("features", array_to_vector("profile"))).select(
        "zloyid", (F.col("prediction") + 1).cast("int").alias("segment"))


def segment_report(spend: DataFrame, members: DataFrame) -> DataFrame:
    """What each segment of ``members`` buys: segment, n_cards, category and mean_share, which adds up to 1 in a segment."""
    sizes = members.groupBy("segment").agg(F.count("*").alias("n_cards"))
    totals = spend.groupBy("zloyid").agg(F.sum("spend").alias("total"))
    shares = (spend.join(totals.join(members, "zloyid"), "zloyid").groupBy("segment", "category")
              .agg(F.sum(F.col("spend") / F.col("total")).alias("shares")))
    return shares.join(sizes, "segment").select("segment", "n_cards", "category", (F.col("shares") / F.col("n_cards")).alias("mean_share"))


def save_shopper_segments(lines: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame,
                          segments_path: str, report_path: str, start=SEGMENT_START, end=SEGMENT_END) -> None:
    """Write every card's segment and the report of what the segments buy, replacing earlier output."""
    checkpoint_root(lines.sparkSession)
    spend = category_spend(lines, receipts, stores, products, start, end).checkpoint()
    write_parquet(card_segments(spend), segments_path)
    write_parquet(segment_report(spend, lines.sparkSession.read.parquet(segments_path)), report_path)


def shopper_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight segments of the cards that shopped in 2019."""
    tables = (read_from_folder(spark, tables_dir, t) for t in ("receipt_lines", "receipts", "stores", "products"))
    checkpoint_root(spark)
    return card_segments(category_spend(*tables).checkpoint())


# Plain-SQL statement of category_spend (DuckDB dialect) over views named after the tables.
CATEGORY_SPEND_SQL = """
SELECT h.loyalty_card_no AS zloyid, p.plu_hierarchy_lvl_2_desc AS category,
       CAST(sum(l.turnover_no_vat_amt) * 100 AS BIGINT) AS spend
FROM receipt_lines l JOIN receipts h USING (rtl_txn_id) JOIN stores s ON s.store_id = l.store_id
     JOIN products p ON p.plu_id = l.plu_id
WHERE h.rtl_txn_dt >= DATE '2019-01-01' AND h.rtl_txn_dt < DATE '2020-01-01' AND h.loyalty_card_no <> ''
      AND l.turnover_no_vat_amt > 0
GROUP BY ALL
"""
