"""The weekly category mart maintained from receipt headers and lines read as
streams in arrival order, with stores and products as static tables.

Headers and lines arrive independently, in any order, up to months late, and a
header may come before or after its lines; no row may be dropped for being late.
A stream-stream join would have to keep every row of the reporting window in
state for as long as a partner might still arrive. Instead each micro-batch is
handled as an incremental update (see ``tillroll.plans.incremental``): the
batch's rows are kept in an append-only store of seen rows, reduced to what the
mart can use (its dates, loyalty headers, matching products and stores), and
the batch's contribution is (new lines x all seen headers) + (earlier lines x
new headers). Partial sums per group and product are merged and only the
touched groups are rebuilt, so the emitted mart is exact after every batch.

Every batch also emits the groups it changed (``read_mart_changes``). The
seen-row store is a base snapshot plus one slice per batch; every
``compact_every`` slices the writer folds them into a new base, committed with
the batch, so a batch never lists more than that many folders.

Progress: Structured Streaming checkpoints the source offsets; every batch
commits its snapshots in the job's ``CommitLog`` under its batch id, and a batch
that is replayed after a restart finds its id committed and is skipped. A batch
that failed before committing is rerun in full.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.filters import lines_in_period, loyalty_receipts
from tillroll.operators.joins import star_join
from tillroll.plans.incremental import MART_SCHEMA, _mart_dimensions, mart_parameters, apply_mart_delta
from tillroll.plans.state import CommitLog
from tillroll.plans.weekly_mart import CHANNEL_FORMATS, MART_END, MART_KEYWORD, MART_START
from tillroll.sources import RECEIPT_LINES, RECEIPTS

SEEN_LINES = T.StructType([
    T.StructField("rtl_txn_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("plu_id", T.LongType()),
    T.StructField("turnover_no_vat_amt", T.DecimalType(18, 2)),
    T.StructField("prime_cost_no_vat_amt", T.DecimalType(18, 2)),
])
SEEN_HEADERS = T.StructType([
    T.StructField("rtl_txn_id", T.LongType()),
    T.StructField("rtl_txn_dt", T.DateType()),
])


def arrivals(spark: SparkSession, receipts_path: str, lines_path: str,
             max_files_per_trigger: int = 4) -> DataFrame:
    """Headers and lines read as file streams and unioned, tagged by ``source``."""
    headers = (spark.readStream.schema(RECEIPTS).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(receipts_path).withColumn("source", F.lit("receipts")))
    lines = (spark.readStream.schema(RECEIPT_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(lines_path).withColumn("source", F.lit("receipt_lines")))
    return headers.unionByName(lines, allowMissingColumns=True)


class WeeklyMartBatchWriter:
    """``foreachBatch`` handler that folds each micro-batch into the stored mart."""

    def __init__(self, stores: DataFrame, products: DataFrame, state_path: str,
                 start=MART_START, end=MART_END, keyword: str | None = MART_KEYWORD,
                 formats: Iterable[str] = CHANNEL_FORMATS, compact_every: int = 16):
        self.compact_every = compact_every
        self.stores, self.products = stores, products
        self.state_path = state_path
        self.start, self.end, self.keyword, self.formats = start, end, keyword, tuple(formats)

    def log(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, self.state_path, mart_parameters(self.start, self.end, self.keyword, self.formats))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = self.log(spark)
        last = log.last()
        if last is not None and last["batch_id"] is not None and batch_id <= last["batch_id"]:
            return
        shops, plues = _mart_dimensions(self.stores, self.products, self.keyword, self.formats)
        batch.persist()
        # Keep only the rows that can ever reach the mart, as the seen-row store.
        headers_path = log.new_location("seen_headers")
        loyalty_receipts(batch.where(F.col("source") == "receipts"), self.start, self.end) \
            .write.parquet(headers_path)
        lines_path = log.new_location("seen_lines")
        (lines_in_period(batch.where(F.col("source") == "receipt_lines"), self.start, self.end)
         .join(plues.select("plu_id"), "plu_id", "left_semi")
         .join(shops.select("store_id"), "store_id", "left_semi")
         .write.parquet(lines_path))
        batch.unpersist()
        new_headers = spark.read.schema(SEEN_HEADERS).parquet(headers_path)
        new_lines = spark.read.schema(SEEN_LINES).parquet(lines_path)
        old_headers = log.read_all("seen_headers", SEEN_HEADERS)
        old_lines = log.read_all("seen_lines", SEEN_LINES)
        delta_star = star_join(new_lines, old_headers.unionByName(new_headers), shops, plues) \
            .unionByName(star_join(old_lines, new_headers, shops, plues))
        extra = {}
        for table, old, new, path in (("seen_headers", old_headers, new_headers, headers_path),
                                      ("seen_lines", old_lines, new_lines, lines_path)):
            if len(log.slice_paths(table)) + 1 >= self.compact_every:
                base = log.new_location(f"{table}_base")
                old.unionByName(new).write.parquet(base)
                extra[f"{table}@base"] = base
            else:
                extra[table] = path
        apply_mart_delta(log, delta_star, batch_id=batch_id, extra=extra)


def start_weekly_mart_stream(spark: SparkSession, receipts_path: str, lines_path: str,
                             stores: DataFrame, products: DataFrame, state_path: str,
                             available_now: bool = True, max_files_per_trigger: int = 4,
                             **params) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the sources are drained."""
    writer = WeeklyMartBatchWriter(stores, products, f"{state_path}/mart", **params)
    writer.log(spark).records()  # refuses state of other parameters before the stream starts
    stream = arrivals(spark, receipts_path, lines_path, max_files_per_trigger).writeStream \
        .foreachBatch(writer).option("checkpointLocation", f"{state_path}/checkpoint")
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def read_weekly_mart(spark: SparkSession, state_path: str) -> DataFrame:
    """The mart as of the last committed micro-batch."""
    return CommitLog(spark, f"{state_path}/mart").read("mart", MART_SCHEMA)


def read_mart_changes(spark: SparkSession, state_path: str) -> DataFrame:
    """Every mart row emitted so far, with the micro-batch that emitted it.

    Each batch emits the groups its rows touched, with their new values; the
    latest emission of a group is its current row.
    """
    log = CommitLog(spark, f"{state_path}/mart")
    frames = [spark.read.schema(MART_SCHEMA).parquet(r["tables"]["changes"]).withColumn(
        "batch_id", F.lit(r["batch_id"])) for r in log.records() if "changes" in (r["tables"] or {})]
    if not frames:
        return spark.createDataFrame([], MART_SCHEMA.add("batch_id", T.LongType()))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
