"""Reading the warehouse tables with their declared column types.

A table is named either by a catalog name (``db.table``) or by a path to a
Parquet folder or file. Columns are selected by name and cast to the declared
types, so a job sees the same schema whatever the storage delivers; a cast that
is already satisfied is removed by the optimizer. Selecting only the declared
columns also lets the Parquet scan prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPTS = T.StructType([
    T.StructField("rtl_txn_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("rtl_txn_dt", T.DateType()),
    T.StructField("loyalty_card_no", T.StringType()),
    T.StructField("turnover_no_vat_amt", T.DecimalType(18, 2)),
    T.StructField("load_ts", T.TimestampType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("rtl_txn_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("plu_id", T.LongType()),
    T.StructField("rtl_txn_dt", T.DateType()),
    T.StructField("turnover_no_vat_amt", T.DecimalType(18, 2)),
    T.StructField("prime_cost_no_vat_amt", T.DecimalType(18, 2)),
    T.StructField("load_ts", T.TimestampType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("financial_unit_format_dk", T.StringType()),
    T.StructField("region_nm", T.StringType()),
    T.StructField("federal_subject_dk", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("plu_id", T.LongType()),
    T.StructField("plu_hierarchy_lvl_2_desc", T.StringType()),
    T.StructField("plu_hierarchy_lvl_4_desc", T.StringType()),
])

SCHEMAS = {
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "stores": STORES,
    "products": PRODUCTS,
}


def _is_path(source: str) -> bool:
    return "/" in source or "\\" in source or source.endswith(".parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    A subject code that is no number becomes NULL; other malformed values are errors.
    """
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name == "federal_subject_dk"
                        else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one of the four retail tables from a catalog name or a Parquet path.

    ``table`` is the logical table (``receipts``, ``receipt_lines``, ``stores``
    or ``products``) and decides the declared schema.
    """
    schema = SCHEMAS[table]
    raw = spark.read.parquet(source) if _is_path(source) else spark.table(source)
    return conform(raw, schema)


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` in a folder holding one ``<table>.parquet`` per table."""
    return os.path.join(folder, f"{table}.parquet")


def read_from_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a retail table stored as ``<folder>/<table>.parquet``."""
    return read_table(spark, table_path(folder, table), table)


def read_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read any table stored as ``<folder>/<table>.parquet`` as it is."""
    return spark.read.parquet(table_path(folder, table))
