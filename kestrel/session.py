"""Session defaults and shared folders.

Every job assumes a UTC session so that epoch milliseconds, dates and timestamps agree
between Spark and external systems. Shared folders for checkpoints and written tables come
from the cluster's ``spark.checkpoint.dir``; a folder is only chosen here when the session
names none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    STATE_STORE: STATE_ON_DISK,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "kestrel", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; an existing session is reused."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Have streams started from now on keep their state in RocksDB, so that it may exceed memory.

    A state store that the session names is left as it is.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, STATE_ON_DISK)


def use_small_pieces(spark: SparkSession) -> None:
    """Have a session read and shuffle in pieces of 16 MB from now on.

    Files of a log are packed: 16 MB may hold two million rows, which take many times that size once a task
    counts or sorts them. Meant for the session of a micro-batch, which belongs to its stream alone.
    """
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set(name, "16m")


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when unset in a local session, one fresh folder under the
    system temp directory is used for the life of the process. A cluster must name its folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = _LOCAL_FALLBACK.setdefault("dir", tempfile.mkdtemp(prefix="kestrel-shared-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/kestrel/{name}/{uuid.uuid4().hex}"
