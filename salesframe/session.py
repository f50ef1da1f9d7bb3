"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Work folders chosen for sessions whose cluster names no checkpoint folder.
_LOCAL_WORK: dict[int, str] = {}


def get_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one tuned for these jobs.

    Adaptive execution is left on so that shuffle partition counts coalesce
    at run time and skewed join partitions are split; the UI stays off.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName("salesframe")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Shared folder for staged tables, checkpoints and published outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the other executors.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        key = id(spark.sparkContext)
        base = _LOCAL_WORK.get(key)
        if base is None:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="salesframe-")
            _LOCAL_WORK[key] = base
            spark.sparkContext.setCheckpointDir(os.path.join(base, "_checkpoints"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex[:12])
