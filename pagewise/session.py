"""Spark session settings the library relies on.

Every job assumes a UTC session (all landed times are UTC), adaptive query
execution (runtime coalescing and skew-join splitting) and Variant parsing that
keeps the last value of a repeated JSON key, as the APIs we load emit them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

# Settings applied to any session handed to the library.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "pagewise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster the caller's own builder normally sets master and memory; this
    helper is for local runs and tests. The Spark UI stays off.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.speculation", "false"))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """The shared folder for checkpoints and landed intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when that is unset
    (local runs and tests) a fresh folder under ``fallback_parent`` (or the
    system temporary folder) is created and registered; on a cluster that is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    parent = fallback_parent or os.environ.get("TMPDIR", "/tmp")
    path = os.path.join(parent, f"pagewise-ckpt-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def version_stamp() -> str:
    """A sortable, unique folder label for one write attempt (nanosecond time, then a random part)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
