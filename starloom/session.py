"""Session helpers: the shared checkpoint folder and fresh scratch folders under it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster this is a shared folder that every executor can reach; lineage cuts and intermediate
    tables go there. A local session without the setting gets a fresh temporary folder; any other
    session without it is an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for tables written during one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/starloom-{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "starloom", partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects: AQE on, zoneless UTC session, no web UI."""
    return (
        SparkSession.builder.master(f"local[{partitions}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
