"""Session helpers: a tuned SparkSession and the shared folders jobs write to.

Jobs never invent machine-local scratch space. Lineage is cut with reliable
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``;
tables a job writes for its own use go under the work root (the session
setting ``parcelstar.work.dir``, else a folder inside
``spark.sql.warehouse.dir``). Both are read from the session and only set
when the session leaves them unset.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_DIR_CONF = "parcelstar.work.dir"

# Settings a batch job on this library should run with. Shuffle partitions are
# sized by the caller; AQE coalesces small ones and splits skewed join inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelstar", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def work_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write for later steps (staging, runs)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "parcelstar")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(work_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def dataset_slug(path: str) -> str:
    """A short stable folder name for a dataset path (tables of one input)."""
    norm = os.path.normpath(path)
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def dataset_root(spark: SparkSession, raw_dir: str) -> str:
    """Work folder holding everything derived from one raw input folder."""
    return _join(work_root(spark), dataset_slug(raw_dir))


def join_path(root: str, *parts: str) -> str:
    return _join(root, *parts)
