"""Table sources and result sinks."""

from tillroll.sources.sinks import save_bucketed_facts, write_json, write_parquet
from tillroll.sources.tables import (
    PRODUCTS,
    RECEIPT_LINES,
    RECEIPTS,
    SCHEMAS,
    STORES,
    conform,
    read_from_folder,
    read_parquet_table,
    read_table,
    table_path,
)

__all__ = [
    "PRODUCTS", "RECEIPT_LINES", "RECEIPTS", "SCHEMAS", "STORES", "conform",
    "read_from_folder", "read_parquet_table", "read_table", "table_path",
    "save_bucketed_facts", "write_json", "write_parquet",
]
