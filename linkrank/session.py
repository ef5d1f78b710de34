"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session.

    Iterative jobs cut their lineage there and keep their restart state there.
    On a cluster it must be a folder every executor can reach (HDFS, an object
    store or a shared mount), so it is read from ``spark.checkpoint.dir`` and
    never invented. Only a session with a ``local`` master, where driver and
    executors share one machine, gets a fresh local folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="linkrank-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work folder for one run's output."""
    return f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame``, computed once and read back from Parquet files under the work folder.

    Long tables whose values repeat, such as postings, take far less room there than in a checkpoint."""
    path = scratch_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.parquet(path)


#: Up to this many short rows are sent whole to every task; more are joined by a shuffle.
FEW_ROWS = 500_000


def shared_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and marked to be sent to every task if they are few, so that a join leaves the longer side in place."""
    work_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def build_session(app_name: str = "linkrank", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on, for command-line use."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
