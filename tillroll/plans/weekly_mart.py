"""Weekly category mart: revenue, distinct products and margin by channel, store,
category and ISO week, for loyalty-card purchases.

A line counts when its own date and its receipt's date are both in the closed
range, the receipt carries a loyalty card, the line's store is an offline or
online store, and (for the keyword mart) the product description contains the
keyword. The mart's week comes from the receipt date.

Plan shape: the keyword and format filters make both dimensions small, so they
are joined first (broadcast when their measured size allows it) and shrink the
lines map-side; the only fact-to-fact join is lines to headers on
``rtl_txn_id``, a shuffle join that adaptive execution may turn into a broadcast
once it sees the filtered sizes. The distinct product count is planned by Spark
as a two-level aggregation keyed first on (group, product), which spreads a
heavy group over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.aggregates import weekly_sales_agg
from tillroll.operators.filters import (
    lines_in_period,
    loyalty_receipts,
    products_by_keyword,
    products_by_keywords,
    stores_by_format,
)
from tillroll.operators.joins import star_join
from tillroll.sources import read_from_folder, read_table, write_parquet

# Default parameters of the mart: a five-week promotion window and its keyword.
MART_START = "2019-11-04"
MART_END = "2019-12-08"
MART_KEYWORD = "попкорн"
CHANNEL_FORMATS = ("O", "S")
# Default keywords of the several-keyword mart: the snack lines followed together.
SNACK_KEYWORDS = ("попкорн", "чипсы", "сухарики", "кукуруз")

MART_COLUMNS = ["shop_type", "plant", "ui2_name", "week", "total_rto", "total_traffic",
                "front_marginality"]
MART_KEY = ["shop_type", "plant", "ui2_name", "week"]


def build_weekly_category_mart(lines: DataFrame, receipts: DataFrame, stores: DataFrame,
                               products: DataFrame, start=MART_START, end=MART_END,
                               keyword: str | None = MART_KEYWORD,
                               formats: Iterable[str] = CHANNEL_FORMATS,
                               exact_distinct: bool = True) -> DataFrame:
    """The mart from the four tables; ``keyword=None`` keeps every product."""
    positions = lines_in_period(lines, start, end)
    headers = loyalty_receipts(receipts, start, end)
    shops = stores_by_format(stores, formats)
    if keyword is None:
        plues = products.select("plu_id", "plu_hierarchy_lvl_2_desc")
    else:
        plues = products_by_keyword(products, keyword)
    star = star_join(positions, headers, shops, plues)
    return weekly_sales_agg(star, exact_distinct=exact_distinct).select(*MART_COLUMNS)


def build_weekly_category_mart_keywords(lines: DataFrame, receipts: DataFrame, stores: DataFrame,
                                        products: DataFrame, keywords: Sequence[str] = SNACK_KEYWORDS,
                                        start=MART_START, end=MART_END,
                                        formats: Iterable[str] = CHANNEL_FORMATS) -> DataFrame:
    """The keyword mart for several keywords from one scan of the facts.

    One row per keyword and mart group: a product that matches two keywords
    counts in both, and every keyword's rows equal the single-keyword mart.
    The keyword list only multiplies the product dimension (keywords x
    products), which is broadcast when its size allows; the lines are read,
    filtered and joined to their headers once for all keywords, and the
    aggregation groups by keyword too.
    """
    positions = lines_in_period(lines, start, end)
    headers = loyalty_receipts(receipts, start, end)
    shops = stores_by_format(stores, formats)
    plues = products_by_keywords(products, keywords)
    star = star_join(positions, headers, shops, plues)
    return weekly_sales_agg(star, extra_keys=["keyword"]).select("keyword", *MART_COLUMNS)


def build_enriched_receipt_lines(lines: DataFrame, receipts: DataFrame, stores: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Every line joined to its header, store and product, over the whole history.

    The wide fact the mart is built from: the receipt's date and card, the line's
    store, revenue and cost, the store format and the product category.
    """
    headers = receipts.select("rtl_txn_id", "rtl_txn_dt", "loyalty_card_no")
    positions = lines.select("rtl_txn_id", "store_id", "plu_id", "turnover_no_vat_amt",
                             "prime_cost_no_vat_amt")
    shops = stores.select("store_id", "financial_unit_format_dk")
    plues = products.select("plu_id", "plu_hierarchy_lvl_2_desc")
    return star_join(positions, headers, shops, plues).select(
        "rtl_txn_id", "store_id", "plu_id", "rtl_txn_dt", "loyalty_card_no",
        "turnover_no_vat_amt", "prime_cost_no_vat_amt", "financial_unit_format_dk",
        "plu_hierarchy_lvl_2_desc")


def run_weekly_category_mart(spark: SparkSession, receipt_lines: str, receipts: str,
                             stores: str, products: str, output_path: str,
                             start=MART_START, end=MART_END, keyword: str = MART_KEYWORD,
                             formats: Iterable[str] = CHANNEL_FORMATS) -> DataFrame:
    """Entry point: read the tables by name or path, build the mart, overwrite ``output_path``."""
    mart = build_weekly_category_mart(
        read_table(spark, receipt_lines, "receipt_lines"),
        read_table(spark, receipts, "receipts"),
        read_table(spark, stores, "stores"),
        read_table(spark, products, "products"),
        start, end, keyword, formats)
    write_parquet(mart, output_path)
    return spark.read.parquet(output_path)


def run_weekly_category_mart_keywords(spark: SparkSession, receipt_lines: str, receipts: str,
                                      stores: str, products: str, output_path: str,
                                      keywords: Sequence[str] = SNACK_KEYWORDS,
                                      start=MART_START, end=MART_END,
                                      formats: Iterable[str] = CHANNEL_FORMATS) -> DataFrame:
    """Entry point of the several-keyword mart; overwrites ``output_path``."""
    mart = build_weekly_category_mart_keywords(
        read_table(spark, receipt_lines, "receipt_lines"),
        read_table(spark, receipts, "receipts"),
        read_table(spark, stores, "stores"),
        read_table(spark, products, "products"),
        keywords, start, end, formats)
    write_parquet(mart, output_path)
    return spark.read.parquet(output_path)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    return tuple(read_from_folder(spark, folder, t)
                 for t in ("receipt_lines", "receipts", "stores", "products"))


def weekly_category_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword mart with the default window and keyword."""
    return build_weekly_category_mart(*_tables(spark, tables_dir))


def weekly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart for every product, with the default window."""
    return build_weekly_category_mart(*_tables(spark, tables_dir), keyword=None)


def weekly_category_mart_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart for the default snack keywords at once, with the default window."""
    return build_weekly_category_mart_keywords(*_tables(spark, tables_dir))


def weekly_category_mart_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword mart with a sketch-based distinct product count."""
    return build_weekly_category_mart(*_tables(spark, tables_dir), exact_distinct=False)


def enriched_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide line fact over the whole history."""
    return build_enriched_receipt_lines(*_tables(spark, tables_dir))


def receipt_lines_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated in the default mart window."""
    return lines_in_period(read_from_folder(spark, tables_dir, "receipt_lines"),
                           MART_START, MART_END)


def loyalty_receipts_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty receipt headers dated in the default mart window."""
    return loyalty_receipts(read_from_folder(spark, tables_dir, "receipts"), MART_START, MART_END)


def products_matching_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose description contains the default keyword."""
    return products_by_keyword(read_from_folder(spark, tables_dir, "products"), MART_KEYWORD)


def channel_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline and online stores."""
    return stores_by_format(read_from_folder(spark, tables_dir, "stores"), CHANNEL_FORMATS)


# Plain-SQL statements of the same results (DuckDB dialect), over
# views named after the tables; the tests compare the jobs with them.
_MART_SELECT = """
SELECT CASE s.financial_unit_format_dk WHEN 'S' THEN 'Offline' WHEN 'O' THEN 'Online' END AS shop_type,
       l.store_id AS plant,
       p.plu_hierarchy_lvl_2_desc AS ui2_name,
       CAST(weekofyear(h.rtl_txn_dt) AS INTEGER) AS week,
       CAST(sum(l.turnover_no_vat_amt) AS DECIMAL(28,2)) AS total_rto,
       CAST(count(DISTINCT l.plu_id) AS BIGINT) AS total_traffic,
       CAST(sum(l.turnover_no_vat_amt - l.prime_cost_no_vat_amt) AS DECIMAL(29,2)) AS front_marginality
FROM receipt_lines l
JOIN receipts h ON l.rtl_txn_id = h.rtl_txn_id
JOIN stores s ON l.store_id = s.store_id
JOIN products p ON l.plu_id = p.plu_id
WHERE l.rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
  AND h.rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
  AND h.loyalty_card_no IS NOT NULL AND h.loyalty_card_no <> ''
  AND s.financial_unit_format_dk IN ('O', 'S')
"""

WEEKLY_CATEGORY_MART_SQL = _MART_SELECT + """
  AND contains(lower(p.plu_hierarchy_lvl_4_desc), 'попкорн')
GROUP BY 1, 2, 3, 4
"""

WEEKLY_CATEGORY_MART_KEYWORDS_SQL = """
SELECT k.keyword,
       CASE s.financial_unit_format_dk WHEN 'S' THEN 'Offline' WHEN 'O' THEN 'Online' END AS shop_type,
       l.store_id AS plant,
       p.plu_hierarchy_lvl_2_desc AS ui2_name,
       CAST(weekofyear(h.rtl_txn_dt) AS INTEGER) AS week,
       CAST(sum(l.turnover_no_vat_amt) AS DECIMAL(28,2)) AS total_rto,
       CAST(count(DISTINCT l.plu_id) AS BIGINT) AS total_traffic,
       CAST(sum(l.turnover_no_vat_amt - l.prime_cost_no_vat_amt) AS DECIMAL(29,2)) AS front_marginality
FROM receipt_lines l
JOIN receipts h ON l.rtl_txn_id = h.rtl_txn_id
JOIN stores s ON l.store_id = s.store_id
JOIN products p ON l.plu_id = p.plu_id
JOIN (VALUES ('попкорн'), ('чипсы'), ('сухарики'), ('кукуруз')) k(keyword)
  ON contains(lower(p.plu_hierarchy_lvl_4_desc), k.keyword)
WHERE l.rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
  AND h.rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
  AND h.loyalty_card_no IS NOT NULL AND h.loyalty_card_no <> ''
  AND s.financial_unit_format_dk IN ('O', 'S')
GROUP BY 1, 2, 3, 4, 5
"""

WEEKLY_CATEGORY_SALES_SQL = _MART_SELECT + """
GROUP BY 1, 2, 3, 4
"""

ENRICHED_RECEIPT_LINES_SQL = """
SELECT l.rtl_txn_id, l.store_id, l.plu_id, h.rtl_txn_dt, h.loyalty_card_no,
       l.turnover_no_vat_amt, l.prime_cost_no_vat_amt,
       s.financial_unit_format_dk, p.plu_hierarchy_lvl_2_desc
FROM receipt_lines l
JOIN receipts h ON l.rtl_txn_id = h.rtl_txn_id
JOIN stores s ON l.store_id = s.store_id
JOIN products p ON l.plu_id = p.plu_id
"""

RECEIPT_LINES_IN_PERIOD_SQL = """
SELECT rtl_txn_id, store_id, plu_id, turnover_no_vat_amt, prime_cost_no_vat_amt
FROM receipt_lines
WHERE rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
"""

LOYALTY_RECEIPTS_IN_PERIOD_SQL = """
SELECT rtl_txn_id, rtl_txn_dt
FROM receipts
WHERE rtl_txn_dt BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
  AND loyalty_card_no IS NOT NULL AND loyalty_card_no <> ''
"""

PRODUCTS_BY_KEYWORD_SQL = """
SELECT plu_id, plu_hierarchy_lvl_2_desc
FROM products
WHERE contains(lower(plu_hierarchy_lvl_4_desc), 'попкорн')
"""

STORES_BY_FORMAT_SQL = """
SELECT store_id, financial_unit_format_dk
FROM stores
WHERE financial_unit_format_dk IN ('O', 'S')
"""
