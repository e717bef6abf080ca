"""Session settings and the shared work folder.

Jobs that write (landing files, the fact table, marts, stream state) put their
output under a folder the caller names. When the caller names none, the jobs
use a fresh folder under the cluster's ``spark.checkpoint.dir``, which on a
cluster is shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Invoice times carry no zone; date and weekday parts are read in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; use a private folder.
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output "
            "or set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "tillroll", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine (the UI stays off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
