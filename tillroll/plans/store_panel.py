"""Store-by-week revenue panel: the population and outcome table of store
experiments, in long and wide form, with distances between stores.

A store of one format and subject is *active* when its receipts of the period
fall in exactly the requested number of distinct ISO weeks (a receipt counts even
with a NULL total). The panel holds one revenue cell per active store and week;
a cell whose receipts all have NULL totals stays NULL, it is never filled in.

Plan shape: the receipts are filtered by date at the scan, joined to the few
stores of the format and subject (a small, broadcastable side), and combined
map-side to store-week sums; the activity test is a window count over that
small table, so the receipts are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.aggregates import active_store_weeks, store_week_activity, store_week_revenue
from tillroll.operators.filters import receipts_in_period_with_week, stores_by_format_subject
from tillroll.operators.matching import (
    nearest_neighbours,
    pair_distances,
    panel_matrix,
    period_weeks,
    require_complete,
)
from tillroll.sources import read_from_folder

# Default parameters: ten ISO weeks (9 to 18 of 2020) at format D stores of subject 77.
PANEL_START = "2020-02-24"
PANEL_END = "2020-05-03"
PANEL_FORMAT = "D"
PANEL_SUBJECT = 77
PANEL_WEEKS = 10

# The panel's rows: revenue per store and ISO week.
PANEL_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("total_rto", T.DecimalType(28, 2)),
])
NEIGHBOURS = 5


def panel_rows(receipts: DataFrame, stores: DataFrame, start=PANEL_START, end=PANEL_END,
               unit_format: str = PANEL_FORMAT, subject: int | None = PANEL_SUBJECT) -> DataFrame:
    """Receipts of ``[start, end)`` at stores of the format and subject (``None``: any), with their week."""
    return receipts_in_period_with_week(receipts, start, end).join(
        stores_by_format_subject(stores, unit_format, subject), "store_id")


def build_store_week_revenue(receipts: DataFrame, stores: DataFrame, start=PANEL_START,
                             end=PANEL_END, unit_format: str = PANEL_FORMAT,
                             subject: int | None = PANEL_SUBJECT) -> DataFrame:
    """Revenue per store and week, before the activity filter."""
    return store_week_revenue(panel_rows(receipts, stores, start, end, unit_format, subject))


def build_store_week_panel(receipts: DataFrame, stores: DataFrame, start=PANEL_START,
                           end=PANEL_END, unit_format: str = PANEL_FORMAT,
                           subject: int | None = PANEL_SUBJECT, weeks_num: int = PANEL_WEEKS) -> DataFrame:
    """The long panel ``store_id, week, total_rto`` of the active stores."""
    revenue = build_store_week_revenue(receipts, stores, start, end, unit_format, subject)
    return active_store_weeks(revenue, weeks_num)


def build_store_week_matrix(panel: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """The wide panel: one vector per active store over the period's weeks."""
    return panel_matrix(panel, period_weeks(start, end))


def build_pair_distances(panel: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Distances of all ordered store pairs; fails on an incomplete panel."""
    return pair_distances(require_complete(build_store_week_matrix(panel, start, end)))


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_store_week_panel(read_from_folder(spark, tables_dir, "receipts"),
                                  read_from_folder(spark, tables_dir, "stores"))


def receipts_in_period_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt headers of the default panel period with their ISO week."""
    return receipts_in_period_with_week(read_from_folder(spark, tables_dir, "receipts"),
                                        PANEL_START, PANEL_END)


def panel_format_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores of the default panel format and subject."""
    return stores_by_format_subject(read_from_folder(spark, tables_dir, "stores"),
                                    PANEL_FORMAT, PANEL_SUBJECT)


def store_week_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store and week of the default panel, before the activity filter."""
    return build_store_week_revenue(read_from_folder(spark, tables_dir, "receipts"),
                                    read_from_folder(spark, tables_dir, "stores"))


def store_week_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct weeks with receipts per store of the default panel."""
    return store_week_activity(store_week_revenue_report(spark, tables_dir))


def active_panel_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with receipts in every week of the default panel period."""
    return store_week_activity_report(spark, tables_dir).where(
        F.col("active_weeks_cnt") == F.lit(PANEL_WEEKS)).select("store_id")


def store_week_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long panel of the active stores."""
    return _panel(spark, tables_dir)


def store_week_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide panel of the active stores."""
    return build_store_week_matrix(_panel(spark, tables_dir)).select("store_id", "weekly_rto")


def incomplete_panel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active store-weeks whose revenue is NULL; distances are undefined while any exist."""
    return _panel(spark, tables_dir).where(F.col("total_rto").isNull()).select("store_id", "week")


def store_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all ordered pairs of active stores."""
    return build_pair_distances(_panel(spark, tables_dir)).select("store_id", "other_id", "distance")


def store_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other stores of each active store."""
    return nearest_neighbours(build_pair_distances(_panel(spark, tables_dir)), NEIGHBOURS).select(
        "store_id", "rank", "other_id", "distance")


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the tables.
RECEIPTS_IN_PERIOD_WITH_WEEK_SQL = """
SELECT store_id, rtl_txn_dt, CAST(weekofyear(rtl_txn_dt) AS INTEGER) AS week, turnover_no_vat_amt
FROM receipts
WHERE rtl_txn_dt >= DATE '2020-02-24' AND rtl_txn_dt < DATE '2020-05-03'
"""

STORES_BY_FORMAT_SUBJECT_SQL = """
SELECT store_id FROM stores WHERE financial_unit_format_dk = 'D' AND federal_subject_dk = 77
"""

_REVENUE_CTE = """
WITH revenue AS (
  SELECT h.store_id, CAST(weekofyear(h.rtl_txn_dt) AS INTEGER) AS week,
         CAST(sum(h.turnover_no_vat_amt) AS DECIMAL(28,2)) AS total_rto
  FROM receipts h JOIN stores s ON h.store_id = s.store_id
  WHERE h.rtl_txn_dt >= DATE '2020-02-24' AND h.rtl_txn_dt < DATE '2020-05-03'
    AND s.financial_unit_format_dk = 'D' AND s.federal_subject_dk = 77
  GROUP BY 1, 2),
active AS (SELECT store_id FROM revenue GROUP BY 1 HAVING count(*) = 10),
panel AS (SELECT * FROM revenue WHERE store_id IN (SELECT store_id FROM active))
"""

STORE_WEEK_REVENUE_SQL = _REVENUE_CTE + "SELECT store_id, week, total_rto FROM revenue"

STORE_WEEK_ACTIVITY_SQL = _REVENUE_CTE + """
SELECT store_id, CAST(count(*) AS BIGINT) AS active_weeks_cnt FROM revenue GROUP BY 1
"""

ACTIVE_PANEL_STORES_SQL = _REVENUE_CTE + "SELECT store_id FROM active"

STORE_WEEK_PANEL_SQL = _REVENUE_CTE + "SELECT store_id, week, total_rto FROM panel"

INCOMPLETE_PANEL_CELLS_SQL = _REVENUE_CTE + """
SELECT store_id, week FROM panel WHERE total_rto IS NULL
"""

STORE_WEEK_MATRIX_SQL = _REVENUE_CTE + """
SELECT store_id, list(CAST(total_rto AS DOUBLE) ORDER BY week) AS weekly_rto
FROM panel GROUP BY 1
"""

_DISTANCES_CTE = _REVENUE_CTE + """,
pairs AS (
  SELECT a.store_id, b.store_id AS other_id,
         sum((a.total_rto - b.total_rto) * (a.total_rto - b.total_rto)) AS sq
  FROM panel a JOIN panel b ON a.week = b.week AND a.store_id <> b.store_id
  GROUP BY 1, 2)
"""

STORE_PAIR_DISTANCES_SQL = _DISTANCES_CTE + """
SELECT store_id, other_id, sqrt(CAST(sq AS DOUBLE)) AS distance FROM pairs
"""

STORE_NEAREST_NEIGHBOURS_SQL = _DISTANCES_CTE + """
SELECT store_id, CAST(rank AS INTEGER) AS rank, other_id, distance FROM (
  SELECT store_id, other_id, sqrt(CAST(sq AS DOUBLE)) AS distance,
         row_number() OVER (PARTITION BY store_id ORDER BY sq, other_id) AS rank
  FROM pairs) WHERE rank <= 5
"""
