"""The active-store weekly revenue panel maintained from receipt headers read as a
stream in arrival order; stores are a static table.

The receipts are filtered to the panel period and the stores of the format and
subject, then summed per store and week by a Structured Streaming aggregation.
There is no watermark, so no late row is ever dropped; the state holds one cell
per store and week of the fixed period, so it is bounded by the store dimension
however long the stream runs. Each trigger hands the complete cell table to
``foreachBatch``, which applies the activity test (exactly the requested number
of weeks) and commits a snapshot of the panel; stores enter or leave the panel
as late rows change their weeks. Progress and state are checkpointed, and a
replayed batch id that is already committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.aggregates import active_store_weeks, store_week_revenue
from tillroll.plans.state import CommitLog
from tillroll.plans.store_panel import (
    PANEL_END,
    PANEL_FORMAT,
    PANEL_SCHEMA,
    PANEL_START,
    PANEL_SUBJECT,
    PANEL_WEEKS,
    panel_rows,
)
from tillroll.sources import RECEIPTS

# Most partitions of the stream's state, which is small. In every trigger each one sends
# metrics to Spark's driver, the more the more partitions there are.
STATE_PARTITIONS = 8


class PanelBatchWriter:
    """``foreachBatch`` handler committing the panel snapshot of each trigger."""

    def __init__(self, state_path: str, weeks_num: int = PANEL_WEEKS, parameters: dict | None = None):
        self.state_path = state_path
        self.parameters = {**(parameters or {}), "weeks": weeks_num}
        self.weeks_num = weeks_num

    def __call__(self, cells: DataFrame, batch_id: int) -> None:
        log = CommitLog(cells.sparkSession, self.state_path, self.parameters)
        last = log.last()
        if last is not None and batch_id <= last["batch_id"]:
            return
        path = log.new_location("panel")
        active_store_weeks(cells, self.weeks_num).write.parquet(path)
        log.commit((last["version"] + 1) if last else 1, {"panel": path}, batch_id=batch_id)


def start_store_week_panel_stream(spark: SparkSession, receipts_path: str, stores: DataFrame,
                                  state_path: str, start=PANEL_START, end=PANEL_END,
                                  unit_format: str = PANEL_FORMAT, subject: int = PANEL_SUBJECT,
                                  weeks_num: int = PANEL_WEEKS, available_now: bool = True,
                                  max_files_per_trigger: int = 4) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the source is drained."""
    receipts = (spark.readStream.schema(RECEIPTS).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(receipts_path))
    cells = store_week_revenue(panel_rows(receipts, F.broadcast(stores), start, end, unit_format, subject))
    writer = PanelBatchWriter(f"{state_path}/panel", weeks_num,
                              {"start": start, "end": end, "format": unit_format, "subject": subject})
    CommitLog(spark, writer.state_path, writer.parameters).records()  # refuses state of other parameters
    stream = (cells.writeStream.outputMode("complete")
              .foreachBatch(writer)
              .option("checkpointLocation", f"{state_path}/checkpoint"))
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        return stream.start()  # the stream keeps the settings it starts with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def read_store_week_panel(spark: SparkSession, state_path: str) -> DataFrame:
    """The panel as of the last committed trigger."""
    return CommitLog(spark, f"{state_path}/panel").read("panel", PANEL_SCHEMA)
