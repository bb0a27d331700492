"""Session settings and the shared work folder of the jobs.

Jobs that land files (streams, archives, the serving store) write below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. A session without
that setting (a laptop, a test) gets a fresh folder of its own; a cluster must
name a folder every executor can reach.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every stamp and date part is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Read from ``spark.checkpoint.dir``, else from the checkpoint folder already
    set on the SparkContext. When there is neither, a session that runs on one
    machine gets a new local folder, set as the context's checkpoint folder, and
    a cluster an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="isobar-")
        log.warning("no %s set; using the local folder %s", CHECKPOINT_SETTING, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint below the shared root and read it from there.

    For small intermediate tables that several actions reuse: the plan above
    it runs once, and an executor lost later costs a re-read, not a re-run.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, below the shared root."""
    path = f"{shared_root(spark)}/isobar/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a folder of its own below the shared root and read it from there.

    For large intermediate tables with more than one reader: each reads only the
    columns it needs. The folder stays, since the returned rows are read lazily.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, at: str | None) -> str:
    """Where ``job`` keeps its tables and checkpoints: below ``at``, where the next run
    continues, or in a new folder when ``at`` is None."""
    return f"{at.rstrip('/')}/{job}" if at else new_work_dir(spark, job)


# Settings for long-running live jobs on a cluster; each applies only where the
# session does not set its own value.
STREAMING_SETTINGS = {
    # Open-window state in RocksDB: many cities do not fit the heap-backed store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit state changes incrementally instead of full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stamp every row of a micro-batch with one UTC clock reading.
    "spark.sql.session.timeZone": "UTC",
}


def configure_streaming(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply ``STREAMING_SETTINGS`` where unset, and optionally the shuffle width.

    Call before a live query first starts: its checkpoint then fixes the number
    of state partitions for good.
    """
    for key, value in STREAMING_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
