"""Loading delivered receipt lines into a trusted sales table.

Every line is joined to its current header, its store and its product and comes out
exactly once, either trusted or with the reason why it can't be used. A load writes
trusted lines into a table partitioned by business date, the others into a
quarantine table, and reports rows and revenue per reason, which add up to what was
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import latest_versions
from tillroll.session import checkpoint_root
from tillroll.sources import read_from_folder

# Business dates that stand for a missing one.
PLACEHOLDER_DATES = ("1900-01-01", "2099-12-31")


def classify_lines(lines: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One row per row of ``lines`` with header, store and product columns and ``reject_reason``.

    The reason is the first that applies: ``no_header``, ``placeholder_date``,
    ``unknown_store``, ``unknown_product``; NULL for trusted lines. The other sides have one
    row for each key, so no line is multiplied; if a store or product id is repeated, its
    smallest row counts.
    """
    headers = latest_versions(receipts).select("rtl_txn_id", "rtl_txn_dt", "loyalty_card_no", F.lit(True).alias("_header"))

    def one_each(table: DataFrame, key: str, column: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(column).alias(column)).withColumn(f"_{key}", F.lit(True))

    joined = (lines.select("rtl_txn_id", "store_id", "plu_id", "turnover_no_vat_amt", "prime_cost_no_vat_amt")
              .join(headers, "rtl_txn_id", "left")
              .join(one_each(stores, "store_id", "financial_unit_format_dk"), "store_id", "left")
              .join(one_each(products, "plu_id", "plu_hierarchy_lvl_2_desc"), "plu_id", "left"))
    placeholder = F.col("rtl_txn_dt").isin([F.to_date(F.lit(d)) for d in PLACEHOLDER_DATES])
    reason = (F.when(F.col("_header").isNull(), "no_header").when(placeholder, "placeholder_date")
              .when(F.col("_store_id").isNull(), "unknown_store").when(F.col("_plu_id").isNull(), "unknown_product"))
    return joined.select("rtl_txn_id", "store_id", "plu_id", "rtl_txn_dt", "loyalty_card_no", "turnover_no_vat_amt",
                         "prime_cost_no_vat_amt", "financial_unit_format_dk", "plu_hierarchy_lvl_2_desc",
                         reason.alias("reject_reason"))


def rejection_report(classified: DataFrame) -> DataFrame:
    """Rows and revenue per ``reject_reason``, NULL being the trusted lines."""
    return classified.groupBy("reject_reason").agg(
        F.count("*").alias("n_rows"), F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("total_rto"))


def load_trusted_sales(lines: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame,
                       trusted_path: str, quarantine_path: str) -> DataFrame:
    """Write both tables, neither of which may exist yet, and return the rejection report.

    The lines are joined once; both tables and the report come from the same written
    rows. Trusted lines are partitioned by ``rtl_txn_dt``, so that later jobs read only
    the dates they need; a header without a date goes to Hive's default partition.
    """
    checkpoint_root(lines.sparkSession)
    classified = classify_lines(lines, receipts, stores, products).checkpoint()
    trusted = classified.where("reject_reason IS NULL").drop("reject_reason")
    # Rebalancing keeps files few and splits the dates that outgrow a task.
    trusted.hint("rebalance", "rtl_txn_dt").write.partitionBy("rtl_txn_dt").parquet(trusted_path)
    classified.where("reject_reason IS NOT NULL").write.parquet(quarantine_path)
    return rejection_report(classified)


def trusted_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered receipt lines, trusted or with the reason why not."""
    return classify_lines(*(read_from_folder(spark, tables_dir, t) for t in ("receipt_lines", "receipts", "stores", "products")))


# Plain-SQL statement of the same result (DuckDB dialect) over views named after the tables.
TRUSTED_SALES_LINES_SQL = """
WITH h AS (
  SELECT * FROM receipts WHERE rtl_txn_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY rtl_txn_id ORDER BY load_ts DESC, turnover_no_vat_amt DESC NULLS LAST, loyalty_card_no DESC NULLS LAST,
    store_id DESC NULLS LAST, rtl_txn_dt DESC NULLS LAST) = 1)
SELECT l.rtl_txn_id, l.store_id, l.plu_id, h.rtl_txn_dt, h.loyalty_card_no, l.turnover_no_vat_amt, l.prime_cost_no_vat_amt,
       s.financial_unit_format_dk, p.plu_hierarchy_lvl_2_desc,
       CASE WHEN h.rtl_txn_id IS NULL THEN 'no_header'
            WHEN h.rtl_txn_dt IN (DATE '1900-01-01', DATE '2099-12-31') THEN 'placeholder_date'
            WHEN s.store_id IS NULL THEN 'unknown_store' WHEN p.plu_id IS NULL THEN 'unknown_product' END AS reject_reason
FROM receipt_lines l LEFT JOIN h USING (rtl_txn_id) LEFT JOIN stores s ON s.store_id = l.store_id
     LEFT JOIN products p ON p.plu_id = l.plu_id
"""
