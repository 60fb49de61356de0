"""Session helpers: building a session and finding the shared working folder.

Jobs that persist state (models, history tables, stream progress) write below the
folder named by the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  On a cluster that folder is shared storage, so
every executor and a restarted job see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tablewright", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming de-duplication keeps every seen id; RocksDB holds that state on
        # local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster it must be configured (a shared folder every executor can reach).
    Only a local-mode session without one gets a fresh folder of its own, which is
    then set as the session's checkpoint directory.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory is configured: set spark.checkpoint.dir to a shared folder"
            )
        found = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` below the shared folder.

    Nothing is created here; Spark writers create the folder on first write.  Each
    run gets its own name, so one run never removes another run's files.
    """
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
