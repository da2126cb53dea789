"""Data-quality reports over the delivered receipt tables.

They answer the questions the marts depend on: which receipt version is current,
which headers were delivered twice, which receipts do not add up, how late rows
arrive, which line keys the inner joins silently drop, and which line rows
repeat exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.quality import (
    duplicate_headers,
    latest_versions,
    lateness_by_date,
    orphan_keys,
    reconcile_lines,
    repeated_rows,
)
from tillroll.sources import read_from_folder


def receipts_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current header per receipt id."""
    return latest_versions(read_from_folder(spark, tables_dir, "receipts"))


def duplicate_receipt_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt ids delivered on more than one header row."""
    return duplicate_headers(read_from_folder(spark, tables_dir, "receipts"))


def receipt_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose header and lines disagree or miss a side."""
    return reconcile_lines(read_from_folder(spark, tables_dir, "receipts"),
                           read_from_folder(spark, tables_dir, "receipt_lines"))


def late_rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per table and business date."""
    headers = lateness_by_date(read_from_folder(spark, tables_dir, "receipts"), "receipts")
    lines = lateness_by_date(read_from_folder(spark, tables_dir, "receipt_lines"), "receipt_lines")
    return headers.unionByName(lines)


def orphan_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys without a receipt, store or product."""
    return orphan_keys(*(read_from_folder(spark, tables_dir, t)
                         for t in ("receipt_lines", "receipts", "stores", "products")))


def repeated_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows delivered more than once as exact copies."""
    return repeated_rows(read_from_folder(spark, tables_dir, "receipt_lines"))


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the tables.
RECEIPTS_LATEST_VERSION_SQL = """
SELECT rtl_txn_id, store_id, rtl_txn_dt, loyalty_card_no, turnover_no_vat_amt, load_ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY rtl_txn_id
    ORDER BY load_ts DESC, turnover_no_vat_amt DESC NULLS LAST, loyalty_card_no DESC NULLS LAST,
             store_id DESC NULLS LAST, rtl_txn_dt DESC NULLS LAST) AS rn
  FROM receipts WHERE rtl_txn_id IS NOT NULL) WHERE rn = 1
"""

DUPLICATE_RECEIPT_HEADERS_SQL = """
SELECT rtl_txn_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions FROM (
  SELECT rtl_txn_id, store_id, rtl_txn_dt, loyalty_card_no, turnover_no_vat_amt, load_ts, count(*) AS c
  FROM receipts WHERE rtl_txn_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(c) >= 2
"""

RECEIPT_LINE_RECONCILIATION_SQL = """
WITH h AS (""" + RECEIPTS_LATEST_VERSION_SQL + """),
l AS (SELECT rtl_txn_id, CAST(sum(turnover_no_vat_amt) AS DECIMAL(28,2)) AS lines_total
      FROM receipt_lines WHERE rtl_txn_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(h.rtl_txn_id, l.rtl_txn_id) AS rtl_txn_id, h.turnover_no_vat_amt AS header_total,
         l.lines_total,
         CASE WHEN h.rtl_txn_id IS NULL THEN 'no_header'
              WHEN l.rtl_txn_id IS NULL THEN 'no_lines'
              WHEN h.turnover_no_vat_amt IS NULL THEN 'null_total'
              WHEN h.turnover_no_vat_amt <> l.lines_total THEN 'mismatch'
              ELSE 'match' END AS status
  FROM h FULL OUTER JOIN l ON h.rtl_txn_id = l.rtl_txn_id)
SELECT * FROM j WHERE status <> 'match'
"""

LATE_ROWS_BY_DATE_SQL = """
WITH d AS (
  SELECT 'receipts' AS table_name, rtl_txn_dt,
         date_diff('day', rtl_txn_dt, CAST(timezone('UTC', load_ts) AS DATE)) AS delay
  FROM receipts WHERE rtl_txn_dt IS NOT NULL
  UNION ALL
  SELECT 'receipt_lines', rtl_txn_dt,
         date_diff('day', rtl_txn_dt, CAST(timezone('UTC', load_ts) AS DATE))
  FROM receipt_lines WHERE rtl_txn_dt IS NOT NULL)
SELECT table_name, rtl_txn_dt, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE delay >= 2) AS BIGINT) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1, 2
"""

ORPHAN_LINE_KEYS_SQL = """
SELECT kind, key_value, CAST(count(*) AS BIGINT) AS n_lines FROM (
  SELECT 'receipt' AS kind, l.rtl_txn_id AS key_value FROM receipt_lines l
  WHERE NOT EXISTS (SELECT 1 FROM receipts h WHERE h.rtl_txn_id = l.rtl_txn_id)
  UNION ALL
  SELECT 'store', l.store_id FROM receipt_lines l
  WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = l.store_id)
  UNION ALL
  SELECT 'product', l.plu_id FROM receipt_lines l
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.plu_id = l.plu_id))
GROUP BY 1, 2
"""

REPEATED_LINE_ROWS_SQL = """
SELECT rtl_txn_id, store_id, plu_id, rtl_txn_dt, turnover_no_vat_amt, prime_cost_no_vat_amt, load_ts,
       CAST(count(*) AS BIGINT) AS n_copies
FROM receipt_lines GROUP BY ALL HAVING count(*) >= 2
"""
