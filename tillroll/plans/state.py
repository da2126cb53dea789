"""Versioned job state on a shared file system.

Incremental and streaming jobs keep their stored tables as immutable Parquet
snapshots: every run writes its new tables to fresh folders and only then
appends one commit record naming them. Readers follow the last record, so a run
that stops halfway leaves the previous state in force, and rerunning it writes
new folders and commits them. A run that finds its cutoff or micro-batch already
committed does nothing, which makes reruns idempotent.

The records are a small JSON dataset written with Spark itself; an append
becomes visible only when its write job commits.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("cutoff_us", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("parameters", T.StringType()),
])


class CommitLog:
    """The commit records of one job's state folder.

    A job passes the ``parameters`` its stored tables depend on. They are kept with
    every commit, and a run with others is refused, since its rows would be merged
    with rows of another result. Readers pass none.
    """

    def __init__(self, spark: SparkSession, root: str, parameters: dict | None = None):
        self.spark = spark
        self.parameters = None if parameters is None else json.dumps(
            {k: sorted(v) if isinstance(v, (list, tuple, set)) else v for k, v in parameters.items()},
            sort_keys=True, ensure_ascii=False, default=str)
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"
        self._records: list[Row] | None = None

    def records(self) -> list[Row]:
        """All commit records in version order (one small row per run).

        Read once per ``CommitLog`` object and again after each commit, so a
        run makes one metadata read however many snapshots it consults.
        """
        if self._records is None:
            try:
                df = self.spark.read.schema(COMMIT_SCHEMA).json(self.path)
                self._records = sorted(df.collect(), key=lambda r: r["version"])
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._records = []
            stored = self._records[-1]["parameters"] if self._records else None
            if self.parameters and stored and stored != self.parameters:
                raise ValueError(f"the state in {self.root} was built with {stored}, not {self.parameters}; "
                                 "use another state folder")
        return self._records

    def last(self) -> Row | None:
        records = self.records()
        return records[-1] if records else None

    def new_location(self, table: str) -> str:
        """A fresh folder for a new snapshot of ``table``."""
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def commit(self, version: int, tables: dict[str, str], cutoff_us: int | None = None,
               batch_id: int | None = None) -> None:
        """Make ``tables`` the current state; ``cutoff_us`` is in epoch microseconds."""
        record = [(version, cutoff_us, batch_id, tables, dt.datetime.now(dt.timezone.utc), self.parameters)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.path)
        self._records = None

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The current snapshot of ``table``, or an empty frame before the first commit."""
        last = self.last()
        if last is None or table not in (last["tables"] or {}):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(last["tables"][table])

    def slice_paths(self, table: str) -> list[str]:
        """Folders holding an append-only ``table``: its last compacted base
        (committed as ``<table>@base``) and the slices committed after it."""
        paths: list[str] = []
        for record in self.records():
            tables = record["tables"] or {}
            if f"{table}@base" in tables:
                paths = [tables[f"{table}@base"]]
            elif table in tables:
                paths.append(tables[table])
        return paths

    def read_all(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The union of every committed slice of an append-only ``table``."""
        paths = self.slice_paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def epoch_micros(value) -> int:
    """A cutoff (datetime, date or ISO string; naive means UTC) in epoch microseconds."""
    return (as_timestamp(value) - EPOCH) // dt.timedelta(microseconds=1)


def as_timestamp(value) -> dt.datetime:
    """A cutoff as a UTC datetime; strings are ISO timestamps or dates."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime.combine(value, dt.time())
    else:
        ts = dt.datetime.fromisoformat(str(value))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)
