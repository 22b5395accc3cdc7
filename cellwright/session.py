"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change query results, not just speed. A repeated JSON key keeps
# its last occurrence, as JSON readers commonly do.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings a fresh session should carry for these jobs (sizes are cluster choices).
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def ensure_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on; cheap to call repeatedly."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "cellwright", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session for the command-line jobs; on a cluster, spark-submit supplies master and sizes."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SQL_CONF, **REQUIRED_SQL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return ensure_settings(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session. Where it is unset, a local run
    makes a private folder, which later calls find again; a cluster has no folder
    that its machines are known to share, so there it raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="cellwright-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts) if "://" not in root else "/".join([root.rstrip("/"), *parts])
