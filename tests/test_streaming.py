"""Streaming jobs: after the streams are drained, the stored result equals the
batch job over the whole tables, also when the stream is stopped and restarted
from its saved progress halfway through."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare
from tillroll.plans.state import CommitLog
from tillroll.plans.store_panel import build_store_week_panel
from tillroll.plans.weekly_mart import build_weekly_category_mart
from tillroll.sources import read_from_folder
from tillroll.streaming.mart_stream import read_mart_changes, read_weekly_mart, start_weekly_mart_stream
from tillroll.streaming.panel_stream import STATE_PARTITIONS, read_store_week_panel, start_store_week_panel_stream


def deliver(df, landing, quarters):
    """Append the rows of the given load quarters to a landing folder, oldest first."""
    quarter = F.date_trunc("quarter", F.col("load_ts"))
    for q in quarters:
        df.where(quarter == F.lit(q)).write.mode("append").parquet(landing)


def load_quarters(*dfs):
    quarter = F.date_trunc("quarter", F.col("load_ts")).alias("q")
    found = set()
    for df in dfs:
        found |= {r.q for r in df.select(quarter).distinct().collect()}
    return sorted(found)


def test_panel_stream_with_restart(spark, sf01, scratch):
    receipts, stores = read_from_folder(spark, sf01, "receipts"), read_from_folder(spark, sf01, "stores")
    quarters = load_quarters(receipts)
    half = len(quarters) // 2
    landing = f"{scratch}/landing/receipts"
    deliver(receipts, landing, quarters[:half])
    start_store_week_panel_stream(spark, landing, stores, f"{scratch}/stream").awaitTermination()
    deliver(receipts, landing, quarters[half:])
    start_store_week_panel_stream(spark, landing, stores, f"{scratch}/stream").awaitTermination()
    ok, msg = compare(read_store_week_panel(spark, f"{scratch}/stream").collect(),
                      build_store_week_panel(receipts, stores).collect())
    assert ok, msg


def test_panel_state_has_few_partitions(spark, sf01, scratch):
    read_from_folder(spark, sf01, "receipts").limit(100).write.parquet(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    try:
        start_store_week_panel_stream(spark, f"{scratch}/landing", read_from_folder(spark, sf01, "stores"),
                                      f"{scratch}/stream").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in Path(f"{scratch}/stream/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert 0 < len(partitions) <= STATE_PARTITIONS


def test_mart_stream_with_restart(spark, sf01, scratch):
    tables = {t: read_from_folder(spark, sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")}
    quarters = load_quarters(tables["receipts"], tables["receipt_lines"])
    half = len(quarters) // 2
    heads, lines = f"{scratch}/landing/receipts", f"{scratch}/landing/receipt_lines"
    # The lines of the first half arrive before any header of the second half.
    deliver(tables["receipt_lines"], lines, quarters[:half])
    deliver(tables["receipts"], heads, quarters[:half])
    start_weekly_mart_stream(spark, heads, lines, tables["stores"], tables["products"],
                             f"{scratch}/stream", max_files_per_trigger=2, compact_every=2).awaitTermination()
    deliver(tables["receipts"], heads, quarters[half:])
    deliver(tables["receipt_lines"], lines, quarters[half:])
    start_weekly_mart_stream(spark, heads, lines, tables["stores"], tables["products"],
                             f"{scratch}/stream", max_files_per_trigger=8).awaitTermination()
    expected = build_weekly_category_mart(tables["receipt_lines"], tables["receipts"], tables["stores"],
                                          tables["products"])
    ok, msg = compare(read_weekly_mart(spark, f"{scratch}/stream").collect(), expected.collect())
    assert ok, msg
    records = CommitLog(spark, f"{scratch}/stream/mart").records()
    assert any("seen_lines@base" in r["tables"] for r in records)
    # The last emission of every group is its final row.
    changes = read_mart_changes(spark, f"{scratch}/stream")
    latest = changes.withColumn("_last", F.max("batch_id").over(
        Window.partitionBy(*[F.col(k) for k in ("shop_type", "plant", "ui2_name", "week")])))
    final = latest.where("batch_id = _last").drop("batch_id", "_last")
    ok, msg = compare(final.collect(), expected.collect())
    assert ok, msg
