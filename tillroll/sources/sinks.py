"""Writing results.

Outputs replace earlier output in their folder. Writes are parallel by default:
funnelling a large mart through one task (``single_file=True``) is available for
small hand-off files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines (small summaries)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def save_bucketed_facts(receipts: DataFrame, lines: DataFrame, receipts_table: str, lines_table: str,
                        buckets: int) -> None:
    """Save both fact tables as catalog tables bucketed and sorted by ``rtl_txn_id``.

    With the same bucket count on both sides, Spark joins lines to their
    headers bucket by bucket: the largest join of the marts, the enriched line
    fact and the reconciliation needs no shuffle of either fact table, and
    filters and column selections before the join keep the layout. Choose
    ``buckets`` so that one bucket file of the lines is a few hundred MB.
    Replaces the tables if they exist.
    """
    for df, table in ((receipts, receipts_table), (lines, lines_table)):
        (df.write.mode("overwrite").bucketBy(buckets, "rtl_txn_id").sortBy("rtl_txn_id")
         .format("parquet").saveAsTable(table))
