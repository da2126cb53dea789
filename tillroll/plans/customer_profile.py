"""Loyal-customer profile: spend, visits, stores, regions, favourite store and
weekday for loyalty cards used in every month of a year in one store format.

Plan shape: the enriched receipts are scanned and joined to the (broadcast)
stores once. ``card_summary`` combines them map-side to one row per card and store,
with months and weekdays as bit masks and counters, and computes every card
figure from those rows: two shuffles in all, each of at most about one row per
receipt. A cashier card swiped for thousands of shoppers costs one row per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import (
    CARD,
    active_cards,
    card_base,
    card_month_activity,
    card_summary,
    most_frequent_value,
    visit_counts,
)
from tillroll.operators.joins import enrich_loyalty_receipts, semi_join_keys
from tillroll.sources import read_from_folder, read_table, write_parquet

# Default parameters: one calendar year, half-open, at format D stores.
PROFILE_START = "2019-01-01"
PROFILE_END = "2020-01-01"
PROFILE_FORMAT = "D"
PROFILE_MONTHS = 12

METRIC_COLUMNS = ["zloyid", "total_rto", "total_traffic", "n_plants", "avg_check", "avg_monthly_rto",
                  "avg_monthly_traffic", "n_regions"]
PROFILE_COLUMNS = ["zloyid", "total_rto", "total_traffic", "n_plants", "avg_check",
                   "avg_monthly_rto", "avg_monthly_traffic", "n_regions", "most_freq_plant",
                   "most_freq_weekday"]


def build_profile(enriched: DataFrame, month_num: int = PROFILE_MONTHS) -> DataFrame:
    """The profile of the cards active in exactly ``month_num`` months."""
    return card_summary(enriched, month_num).where(
        F.col("active_month_num") == F.lit(month_num)).select(*PROFILE_COLUMNS)


def build_loyal_customer_profile(receipts: DataFrame, stores: DataFrame, start=PROFILE_START,
                                 end=PROFILE_END, unit_format: str = PROFILE_FORMAT,
                                 month_num: int = PROFILE_MONTHS) -> DataFrame:
    """The profile from the receipts and stores tables."""
    return build_profile(enrich_loyalty_receipts(receipts, stores, start, end, unit_format), month_num)


def run_loyal_customer_profile(spark: SparkSession, receipts: str, stores: str, output_path: str,
                               start=PROFILE_START, end=PROFILE_END,
                               unit_format: str = PROFILE_FORMAT,
                               month_num: int = PROFILE_MONTHS) -> DataFrame:
    """Entry point: read the tables by name or path, build the profile, overwrite ``output_path``."""
    profile = build_loyal_customer_profile(
        read_table(spark, receipts, "receipts"), read_table(spark, stores, "stores"),
        start, end, unit_format, month_num)
    write_parquet(profile, output_path)
    return spark.read.parquet(output_path)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_loyalty_receipts(read_from_folder(spark, tables_dir, "receipts"),
                                   read_from_folder(spark, tables_dir, "stores"),
                                   PROFILE_START, PROFILE_END, PROFILE_FORMAT)


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_base(_enriched(spark, tables_dir))


def loyal_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the cards active in every month of the default year."""
    return build_profile(_enriched(spark, tables_dir))


def enriched_loyalty_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty receipts of the default year at format D stores, with region, month, weekday."""
    return _enriched(spark, tables_dir)


def active_loyalty_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with receipts in all twelve months."""
    return active_cards(_base(spark, tables_dir), PROFILE_MONTHS)


def active_card_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched receipt of an active card.

    A semi-join on the card: the key side is unique per card, so it never
    multiplies rows, and adaptive skew handling splits the hot cashier cards.
    """
    enriched = _enriched(spark, tables_dir)
    keys = active_cards(card_base(enriched), PROFILE_MONTHS).withColumnRenamed("zloyid", CARD)
    return semi_join_keys(enriched, keys, CARD)


def card_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct months with receipts per card."""
    return card_month_activity(_base(spark, tables_dir))


def loyalty_card_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, visits, stores, regions and monthly averages of every card."""
    return card_summary(_enriched(spark, tables_dir), PROFILE_MONTHS).select(*METRIC_COLUMNS)


def card_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per card and store."""
    return visit_counts(_base(spark, tables_dir), "plant")


def card_weekday_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per card and weekday."""
    return visit_counts(_base(spark, tables_dir), "weekday")


def card_favourite_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's most visited store, ties to the smallest id."""
    return most_frequent_value(card_store_visits(spark, tables_dir), "plant")


def card_favourite_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's most frequent weekday, ties to the smallest number."""
    return most_frequent_value(card_weekday_visits(spark, tables_dir), "weekday")


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the
# tables. DuckDB numbers weekdays from Sunday = 0, hence the + 1.
ENRICHED_LOYALTY_RECEIPTS_SQL = """
SELECT h.loyalty_card_no, h.rtl_txn_dt, h.rtl_txn_id,
       CAST(month(h.rtl_txn_dt) AS INTEGER) AS month,
       CAST(dayofweek(h.rtl_txn_dt) + 1 AS INTEGER) AS weekday,
       h.turnover_no_vat_amt, s.region_nm, h.store_id AS plant
FROM receipts h JOIN stores s ON h.store_id = s.store_id
WHERE h.rtl_txn_dt >= DATE '2019-01-01' AND h.rtl_txn_dt < DATE '2020-01-01'
  AND h.loyalty_card_no IS NOT NULL AND h.loyalty_card_no <> ''
  AND s.financial_unit_format_dk = 'D'
"""

_ENRICHED_CTE = "WITH e AS (" + ENRICHED_LOYALTY_RECEIPTS_SQL + ")\n"

CARD_MONTH_ACTIVITY_SQL = _ENRICHED_CTE + """
SELECT loyalty_card_no AS zloyid, CAST(count(DISTINCT month) AS BIGINT) AS active_month_num
FROM e GROUP BY 1
"""

ACTIVE_LOYALTY_CARDS_SQL = _ENRICHED_CTE + """
SELECT loyalty_card_no AS zloyid FROM e GROUP BY 1 HAVING count(DISTINCT month) = 12
"""

ACTIVE_CARD_RECEIPTS_SQL = _ENRICHED_CTE + """
SELECT * FROM e WHERE loyalty_card_no IN (
  SELECT loyalty_card_no FROM e GROUP BY 1 HAVING count(DISTINCT month) = 12)
"""

_METRICS_SELECT = """
SELECT loyalty_card_no AS zloyid,
       CAST(sum(turnover_no_vat_amt) AS DECIMAL(28,2)) AS total_rto,
       CAST(count(rtl_txn_id) AS BIGINT) AS total_traffic,
       CAST(count(DISTINCT plant) AS BIGINT) AS n_plants,
       CASE WHEN count(rtl_txn_id) = 0 THEN NULL
            ELSE CAST(sum(turnover_no_vat_amt) AS DOUBLE) / count(rtl_txn_id) END AS avg_check,
       CAST(sum(turnover_no_vat_amt) AS DOUBLE) / 12 AS avg_monthly_rto,
       CAST(count(rtl_txn_id) AS DOUBLE) / 12 AS avg_monthly_traffic,
       CAST(count(DISTINCT region_nm) AS BIGINT) AS n_regions
FROM e GROUP BY 1
"""

LOYALTY_CARD_METRICS_SQL = _ENRICHED_CTE + _METRICS_SELECT

CARD_STORE_VISITS_SQL = _ENRICHED_CTE + """
SELECT loyalty_card_no AS zloyid, plant, CAST(count(rtl_txn_id) AS BIGINT) AS visit_cnt
FROM e GROUP BY 1, 2
"""

CARD_WEEKDAY_VISITS_SQL = _ENRICHED_CTE + """
SELECT loyalty_card_no AS zloyid, weekday, CAST(count(rtl_txn_id) AS BIGINT) AS visit_cnt
FROM e GROUP BY 1, 2
"""

_FAVOURITES = """,
plant_visits AS (
  SELECT loyalty_card_no AS zloyid, plant, count(rtl_txn_id) AS n FROM e GROUP BY 1, 2),
weekday_visits AS (
  SELECT loyalty_card_no AS zloyid, weekday, count(rtl_txn_id) AS n FROM e GROUP BY 1, 2),
fav_plant AS (
  SELECT zloyid, plant AS most_freq_plant FROM (
    SELECT *, row_number() OVER (PARTITION BY zloyid ORDER BY n DESC, plant) AS rn
    FROM plant_visits) WHERE rn = 1),
fav_weekday AS (
  SELECT zloyid, weekday AS most_freq_weekday FROM (
    SELECT *, row_number() OVER (PARTITION BY zloyid ORDER BY n DESC, weekday) AS rn
    FROM weekday_visits) WHERE rn = 1)
"""

CARD_FAVOURITE_STORE_SQL = _ENRICHED_CTE.rstrip("\n") + _FAVOURITES + "SELECT * FROM fav_plant"

CARD_FAVOURITE_WEEKDAY_SQL = _ENRICHED_CTE.rstrip("\n") + _FAVOURITES + "SELECT * FROM fav_weekday"

LOYAL_CUSTOMER_PROFILE_SQL = _ENRICHED_CTE.rstrip("\n") + _FAVOURITES + """,
metrics AS (""" + _METRICS_SELECT + """ HAVING count(DISTINCT month) = 12)
SELECT m.zloyid, m.total_rto, m.total_traffic, m.n_plants, m.avg_check, m.avg_monthly_rto,
       m.avg_monthly_traffic, m.n_regions, p.most_freq_plant, w.most_freq_weekday
FROM metrics m JOIN fav_plant p ON m.zloyid = p.zloyid JOIN fav_weekday w ON m.zloyid = w.zloyid
"""
