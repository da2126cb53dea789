"""Spark session settings and shared state folders.

The jobs are written for large clusters: adaptive query execution re-plans
joins and coalesces shuffle partitions from runtime statistics, and its skew-join
handling splits the partitions of hot keys (for example the cashier loyalty cards
that hold a few percent of all receipts). Callers that already own a session keep
it with its settings.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "tillroll", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session with its settings, or build one with the recommended settings.

    ``conf`` is applied in both cases.
    """
    active = SparkSession.getActiveSession()
    if active:
        for key, value in (conf or {}).items():
            active.conf.set(key, value)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that survives executor
    loss. When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh folder is created and registered; on a cluster a missing
    setting is an error, since a machine-local folder would be lost.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="tillroll-state-")
        sc.setCheckpointDir(root)
    return root


def new_state_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's state."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}tillroll/{purpose}/{uuid.uuid4().hex}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once as Parquet to a new state folder, and read from there.

    Takes a fraction of the disk that ``checkpoint`` takes, which does not compress.
    """
    path = f"{new_state_folder(rows.sparkSession, purpose)}/rows.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
