"""Incremental maintenance of the marts as late rows keep arriving.

Each run sees the fact rows loaded up to its cutoff (``load_ts <= cutoff``) and
updates the stored result from the rows loaded since the previous run's cutoff.
State is kept with ``CommitLog``: snapshots in fresh folders, then one commit
record, so an interrupted run leaves the previous state in force and a rerun of
a committed cutoff changes nothing.

Weekly mart. The join of lines and headers is bilinear, so the rows a run adds
to it are (new lines x all loaded headers) + (previously loaded lines x new
headers): a late header makes its old lines count, a late line joins its old
header, and repeated rows still multiply. The store keeps exact partial sums per
mart group *and product*, which makes the distinct product count maintainable;
only groups touched by the new rows are recomputed from the partials and merged
into the stored mart, the rest keep their rows. Both fact tables are scanned
with load-time predicates, which prune files on a table partitioned or sorted
by load time.

Customer profile. A new receipt can change every figure of its card (months,
favourites, distinct stores), but all of them derive from additive sums and
bit masks per card and store. Each run adds the new receipts'
sums as a slice of stored partials and recomputes the touched cards from their
partial rows, which replace their stored profile rows. Activity only grows, so
cards enter the profile and never leave it.

Store panel. The panel's revenue cells are additive and bounded by stores x
weeks of the period, so each run adds the sums of its new receipts to the stored
cells and applies the activity test again.

Receipt versions. Each delivery is upserted by receipt id: ids in the delivery
take the greatest version over their stored and delivered rows, others keep
theirs. Rows with a NULL id are set aside as rejected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import as_date, iso_week, line_margin, recode_channel
from tillroll.operators.aggregates import (
    CARD,
    WEEKDAY_VISITS,
    active_store_weeks,
    card_figures,
    card_store_partials,
    merge_card_store_partials,
    store_week_revenue,
)
from tillroll.operators.filters import (
    lines_in_period,
    loyalty_receipts,
    products_by_keyword,
    stores_by_format,
)
from tillroll.operators.joins import enrich_loyalty_receipts, star_join
from tillroll.operators.quality import latest_versions, rejected_receipts
from tillroll.plans.customer_profile import (
    PROFILE_COLUMNS,
    PROFILE_END,
    PROFILE_FORMAT,
    PROFILE_MONTHS,
    PROFILE_START,
)
from tillroll.plans.state import EPOCH, CommitLog, epoch_micros
from tillroll.plans.store_panel import (
    PANEL_END,
    PANEL_FORMAT,
    PANEL_SCHEMA,
    PANEL_START,
    PANEL_SUBJECT,
    PANEL_WEEKS,
    panel_rows,
)
from tillroll.plans.weekly_mart import (
    CHANNEL_FORMATS,
    MART_COLUMNS,
    MART_END,
    MART_KEY,
    MART_KEYWORD,
    MART_START,
)
from tillroll.session import new_state_folder
from tillroll.sources import RECEIPTS, read_from_folder

PARTIAL_KEY = MART_KEY + ["plu_id"]

PARTIALS_SCHEMA = T.StructType([
    T.StructField("shop_type", T.StringType()),
    T.StructField("plant", T.LongType()),
    T.StructField("ui2_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("plu_id", T.LongType()),
    T.StructField("rto", T.DecimalType(28, 2)),
    T.StructField("marg", T.DecimalType(29, 2)),
    T.StructField("n_lines", T.LongType()),
])

MART_SCHEMA = T.StructType([
    T.StructField("shop_type", T.StringType()),
    T.StructField("plant", T.LongType()),
    T.StructField("ui2_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("total_rto", T.DecimalType(28, 2)),
    T.StructField("total_traffic", T.LongType()),
    T.StructField("front_marginality", T.DecimalType(29, 2)),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("zloyid", T.StringType()),
    T.StructField("total_rto", T.DecimalType(28, 2)),
    T.StructField("total_traffic", T.LongType()),
    T.StructField("n_plants", T.LongType()),
    T.StructField("avg_check", T.DoubleType()),
    T.StructField("avg_monthly_rto", T.DoubleType()),
    T.StructField("avg_monthly_traffic", T.DoubleType()),
    T.StructField("n_regions", T.LongType()),
    T.StructField("most_freq_plant", T.LongType()),
    T.StructField("most_freq_weekday", T.IntegerType()),
])


def loaded_by(df: DataFrame, cutoff_us: int) -> DataFrame:
    """Rows loaded at or before the cutoff."""
    return df.where(F.col("load_ts") <= F.timestamp_micros(F.lit(cutoff_us)))


def loaded_between(df: DataFrame, after_us: int | None, cutoff_us: int) -> DataFrame:
    """Rows loaded after ``after_us`` (exclusive; None = from the start) up to the cutoff."""
    rows = loaded_by(df, cutoff_us)
    if after_us is None:
        return rows
    return rows.where(F.col("load_ts") > F.timestamp_micros(F.lit(after_us)))


def _keys_match(keys: list[str], prefix: str) -> list[F.Column]:
    return [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys]


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi- or anti-join on ``keys`` with NULL matching NULL (a NULL category is a group)."""
    renamed = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    return df.join(renamed, _keys_match(keys, "_k_"), how)


def mart_partials(star: DataFrame) -> DataFrame:
    """Exact partial sums per mart group and product from star-joined lines."""
    rows = star.select(
        recode_channel().alias("shop_type"),
        F.col("store_id").alias("plant"),
        F.col("plu_hierarchy_lvl_2_desc").alias("ui2_name"),
        iso_week("rtl_txn_dt").alias("week"),
        "plu_id", "turnover_no_vat_amt", line_margin().alias("marg"))
    return rows.groupBy(*PARTIAL_KEY).agg(
        F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("rto"),
        F.sum("marg").cast("decimal(29,2)").alias("marg"),
        F.count(F.lit(1)).alias("n_lines"))


def merge_partials(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add new partial sums to the stored ones."""
    return stored.unionByName(delta).groupBy(*PARTIAL_KEY).agg(
        F.sum("rto").cast("decimal(28,2)").alias("rto"),
        F.sum("marg").cast("decimal(29,2)").alias("marg"),
        F.sum("n_lines").cast("bigint").alias("n_lines"))


def mart_from_partials(partials: DataFrame) -> DataFrame:
    """Mart rows from partials: one partial row per distinct product of a group."""
    return partials.groupBy(*MART_KEY).agg(
        F.sum("rto").cast("decimal(28,2)").alias("total_rto"),
        F.count(F.lit(1)).alias("total_traffic"),
        F.sum("marg").cast("decimal(29,2)").alias("front_marginality")).select(*MART_COLUMNS)


def apply_mart_delta(log: CommitLog, delta_star: DataFrame, cutoff_us: int | None = None,
                     batch_id: int | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """Merge the partial sums of newly joined lines and recompute the touched groups.

    Writes the new partials, the rebuilt groups (``changes``: the mart rows this
    run updated or added) and the new mart to fresh folders, then commits them.
    """
    spark = log.spark
    last = log.last()
    version = (last["version"] + 1) if last else 1
    delta_path = log.new_location("delta")
    mart_partials(delta_star).write.parquet(delta_path)
    delta = spark.read.schema(PARTIALS_SCHEMA).parquet(delta_path)

    partials_path = log.new_location("partials")
    merge_partials(log.read("partials", PARTIALS_SCHEMA), delta).write.parquet(partials_path)
    partials = spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path)

    changed = delta.select(*MART_KEY).distinct()
    changes_path = log.new_location("changes")
    mart_from_partials(restrict_to_keys(partials, changed, MART_KEY, "left_semi")).write.parquet(changes_path)
    rebuilt = spark.read.schema(MART_SCHEMA).parquet(changes_path)
    kept = restrict_to_keys(log.read("mart", MART_SCHEMA), rebuilt, MART_KEY, "left_anti")
    mart_path = log.new_location("mart")
    kept.unionByName(rebuilt).write.parquet(mart_path)

    tables = {"partials": partials_path, "mart": mart_path, "changes": changes_path, **(extra or {})}
    log.commit(version, tables, cutoff_us=cutoff_us, batch_id=batch_id)
    return spark.read.schema(MART_SCHEMA).parquet(mart_path)


def _mart_dimensions(stores: DataFrame, products: DataFrame, keyword: str | None,
                     formats: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    shops = stores_by_format(stores, formats)
    plues = (products_by_keyword(products, keyword) if keyword
             else products.select("plu_id", "plu_hierarchy_lvl_2_desc"))
    return shops, plues


def mart_parameters(start, end, keyword: str | None, formats: Iterable[str]) -> dict:
    """What a stored weekly mart depends on besides its input rows."""
    return {"start": start, "end": end, "keyword": keyword, "formats": list(formats)}


def update_weekly_category_mart(lines: DataFrame, receipts: DataFrame, stores: DataFrame,
                                products: DataFrame, state_path: str, cutoff,
                                start=MART_START, end=MART_END, keyword: str | None = MART_KEYWORD,
                                formats: Iterable[str] = CHANNEL_FORMATS) -> DataFrame:
    """One incremental run of the weekly mart up to ``cutoff``; returns the stored mart."""
    spark = lines.sparkSession
    log = CommitLog(spark, state_path, mart_parameters(start, end, keyword, formats))
    last = log.last()
    cut = epoch_micros(cutoff)
    if last is not None and cut <= last["cutoff_us"]:
        return log.read("mart", MART_SCHEMA)
    prev = last["cutoff_us"] if last else None
    shops, plues = _mart_dimensions(stores, products, keyword, formats)
    new_lines = lines_in_period(loaded_between(lines, prev, cut), start, end)
    all_headers = loyalty_receipts(loaded_by(receipts, cut), start, end)
    delta_star = star_join(new_lines, all_headers, shops, plues)
    if prev is not None:
        old_lines = lines_in_period(loaded_by(lines, prev), start, end)
        new_headers = loyalty_receipts(loaded_between(receipts, prev, cut), start, end)
        delta_star = delta_star.unionByName(star_join(old_lines, new_headers, shops, plues))
    return apply_mart_delta(log, delta_star, cutoff_us=cut)


CARD_PARTIALS_SCHEMA = T.StructType([
    T.StructField(CARD, T.StringType()),
    T.StructField("plant", T.LongType()),
    T.StructField("region_nm", T.StringType()),
    T.StructField("rto", T.DecimalType(28, 2)),
    T.StructField("visits", T.LongType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("weekdays", T.IntegerType()),
    *[T.StructField(name, T.LongType()) for name in WEEKDAY_VISITS],
])


def update_loyal_customer_profile(receipts: DataFrame, stores: DataFrame, state_path: str, cutoff,
                                  start=PROFILE_START, end=PROFILE_END,
                                  unit_format: str = PROFILE_FORMAT,
                                  month_num: int = PROFILE_MONTHS,
                                  compact_every: int = 8) -> DataFrame:
    """One incremental run of the customer profile up to ``cutoff``; returns the stored profile.

    Only the receipts loaded since the previous cutoff are read. They become
    partial sums per card and store, appended to the stored partials as a new
    slice; the touched cards are recomputed from their partial rows, at most one
    per store and slice however many receipts a card has, and replace their
    profile rows. Every ``compact_every`` slices the partials are
    folded into one base, committed with the run.
    """
    spark = receipts.sparkSession
    log = CommitLog(spark, state_path, {"start": start, "end": end, "format": unit_format, "months": month_num,
                                        "partials": "card and store"})
    last = log.last()
    cut = epoch_micros(cutoff)
    if last is not None and cut <= last["cutoff_us"]:
        return log.read("profile", PROFILE_SCHEMA)
    prev = last["cutoff_us"] if last else None
    version = (last["version"] + 1) if last else 1

    delta_path = log.new_location("card_partials")
    new_receipts = enrich_loyalty_receipts(loaded_between(receipts, prev, cut), stores, start, end, unit_format)
    card_store_partials(new_receipts).write.parquet(delta_path)
    delta = spark.read.schema(CARD_PARTIALS_SCHEMA).parquet(delta_path)
    touched = delta.select(CARD).distinct()

    partials = log.read_all("card_partials", CARD_PARTIALS_SCHEMA).unionByName(delta)
    tables = {}
    if len(log.slice_paths("card_partials")) + 1 >= compact_every:
        base_path = log.new_location("card_partials_base")
        merge_card_store_partials(partials).write.parquet(base_path)
        partials = spark.read.schema(CARD_PARTIALS_SCHEMA).parquet(base_path)
        tables["card_partials@base"] = base_path
    else:
        tables["card_partials"] = delta_path

    recomputed = card_figures(partials.join(touched, CARD, "left_semi"), month_num).where(
        F.col("active_month_num") == F.lit(month_num)).select(*PROFILE_COLUMNS)
    kept = log.read("profile", PROFILE_SCHEMA).join(
        touched.withColumnRenamed(CARD, "zloyid"), "zloyid", "left_anti")
    profile_path = log.new_location("profile")
    kept.unionByName(recomputed).write.parquet(profile_path)
    log.commit(version, {"profile": profile_path, **tables}, cutoff_us=cut)
    return spark.read.schema(PROFILE_SCHEMA).parquet(profile_path)


def update_store_week_panel(receipts: DataFrame, stores: DataFrame, state_path: str, cutoff,
                            start=PANEL_START, end=PANEL_END, unit_format: str = PANEL_FORMAT,
                            subject: int | None = PANEL_SUBJECT,
                            weeks_num: int = PANEL_WEEKS) -> DataFrame:
    """One incremental run of the active-store panel up to ``cutoff``; returns the panel.

    The stored cells are revenue sums per store and week of every store of the
    format and subject, active or not, so they are bounded by stores x weeks of
    the period. A run sums only the receipts loaded since the previous cutoff,
    adds them to the cells (a week with only NULL totals stays a NULL cell that
    counts as a week with receipts) and applies the activity test again, so a
    store enters or leaves the panel as late receipts fill or add weeks.
    """
    spark = receipts.sparkSession
    log = CommitLog(spark, state_path, {"start": start, "end": end, "format": unit_format, "subject": subject,
                                        "weeks": weeks_num})
    last = log.last()
    cut = epoch_micros(cutoff)
    if last is not None and cut <= last["cutoff_us"]:
        return log.read("panel", PANEL_SCHEMA)
    prev = last["cutoff_us"] if last else None
    version = (last["version"] + 1) if last else 1
    delta = store_week_revenue(panel_rows(loaded_between(receipts, prev, cut), stores, start, end,
                                          unit_format, subject))
    cells_path = log.new_location("cells")
    (log.read("cells", PANEL_SCHEMA).unionByName(delta).groupBy("store_id", "week")
     .agg(F.sum("total_rto").cast("decimal(28,2)").alias("total_rto"))
     .write.parquet(cells_path))
    cells = spark.read.schema(PANEL_SCHEMA).parquet(cells_path)
    panel_path = log.new_location("panel")
    active_store_weeks(cells, weeks_num).write.parquet(panel_path)
    log.commit(version, {"cells": cells_path, "panel": panel_path}, cutoff_us=cut)
    return spark.read.schema(PANEL_SCHEMA).parquet(panel_path)


def current_receipts(log: CommitLog) -> DataFrame:
    """The stored current receipts, whatever ranges they lie in."""
    last = log.last()
    paths = [path for name, path in last["tables"].items() if name.startswith("current/")] if last else []
    return log.spark.read.schema(RECEIPTS).parquet(*paths) if paths else log.spark.createDataFrame([], RECEIPTS)


def merge_receipt_delivery(delivery: DataFrame, state_path: str, delivery_id: int,
                           range_ids: int = 50_000_000) -> DataFrame:
    """Upsert one delivery of receipt headers by id; returns the stored current table.

    Deliveries are numbered in arrival order; a delivery whose number is already
    committed is skipped, so repeating or restarting a merge leaves the table as
    it is. The table is stored in ranges of ``range_ids`` receipt ids. Ids rise
    with the date, so a delivery touches few ranges, and only those are rewritten.
    """
    spark = delivery.sparkSession
    log = CommitLog(spark, state_path, {"range_ids": range_ids})
    last = log.last()
    if last is not None and delivery_id <= last["batch_id"]:
        return current_receipts(log)
    version = (last["version"] + 1) if last else 1
    rejected_path = log.new_location("rejected")
    rejected_receipts(delivery).write.parquet(rejected_path)
    keyed = delivery.where(F.col("rtl_txn_id").isNotNull())
    id_range = F.floor(F.col("rtl_txn_id") / F.lit(range_ids)).cast("bigint")
    # One number per range of the delivery.
    touched = sorted(r["id_range"] for r in keyed.select(id_range.alias("id_range")).distinct().collect())
    tables = {name: path for name, path in last["tables"].items() if name.startswith("current/")} if last else {}
    stored = [tables[f"current/{n}"] for n in touched if f"current/{n}" in tables]
    rows = keyed.unionByName(spark.read.schema(RECEIPTS).parquet(*stored)) if stored else keyed
    current_path = log.new_location("current")
    # Dealt out by id, so that each range is written by few tasks.
    (latest_versions(rows).repartitionByRange("rtl_txn_id").withColumn("id_range", id_range)
     .write.partitionBy("id_range").parquet(current_path))
    tables |= {f"current/{n}": f"{current_path}/id_range={n}" for n in touched}
    log.commit(version, {**tables, "rejected": rejected_path}, batch_id=delivery_id)
    return current_receipts(log)


def cutoff_schedule(period_end, facts: Iterable[DataFrame],
                    offsets_days: Iterable[int] = (1, 8, 31, 91, 211)) -> list[int]:
    """Run cutoffs after a reporting period: a few days, then months after its end,
    and finally the latest load time in the facts (one small aggregate per table)."""
    end = dt.datetime.combine(as_date(period_end), dt.time(), tzinfo=dt.timezone.utc)
    cutoffs = {epoch_micros(end + dt.timedelta(days=d)) for d in offsets_days}
    for fact in facts:
        latest = fact.agg(F.max(F.unix_micros("load_ts")).alias("m")).first()["m"]
        if latest is not None:
            cutoffs.add(int(latest))
    return sorted(cutoffs)


def weekly_category_mart_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly mart kept by runs at rising cutoffs; equals the mart over all loaded rows."""
    lines, receipts, stores, products = (read_from_folder(spark, tables_dir, t) for t in
                                         ("receipt_lines", "receipts", "stores", "products"))
    state = new_state_folder(spark, "weekly_category_mart")
    mart = None
    for cutoff in cutoff_schedule(MART_END, [lines, receipts]):
        mart = update_weekly_category_mart(lines, receipts, stores, products, state,
                                           EPOCH + dt.timedelta(microseconds=cutoff))
    return mart


def loyal_customer_profile_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer profile kept by runs at rising cutoffs during and after the year."""
    receipts, stores = (read_from_folder(spark, tables_dir, t) for t in ("receipts", "stores"))
    state = new_state_folder(spark, "loyal_customer_profile")
    profile = None
    schedule = cutoff_schedule(PROFILE_END, [receipts], offsets_days=(-275, -184, -92, 1, 31, 91, 211))
    for cutoff in schedule:
        profile = update_loyal_customer_profile(receipts, stores, state,
                                                EPOCH + dt.timedelta(microseconds=cutoff))
    return profile


def store_week_panel_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store panel kept by runs at rising cutoffs after the panel period."""
    receipts, stores = (read_from_folder(spark, tables_dir, t) for t in ("receipts", "stores"))
    state = new_state_folder(spark, "store_week_panel")
    panel = None
    for cutoff in cutoff_schedule(PANEL_END, [receipts], offsets_days=(-35, 1, 8, 31, 91, 211)):
        panel = update_store_week_panel(receipts, stores, state, EPOCH + dt.timedelta(microseconds=cutoff))
    return panel
