"""Session helpers: a tuned SparkSession and the shared work folder.

Intermediate and persisted tables (clean bars, feature tables, saved
pipelines, stream checkpoints) live under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that is shared storage visible to
every executor, so a lost executor never loses a written table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_SUBDIR = "candlewick"


def build_session(
    app_name: str = "candlewick",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    AQE coalesces small shuffle partitions, splits skewed ones in joins and
    switches sort-merge joins to broadcast when a side turns out small at
    run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/candlewick``."""
    return "/".join([checkpoint_root(spark), WORK_SUBDIR, *parts])


# Raise it when stored tables of earlier versions can't be read or continued any more.
STORAGE_FORMAT = 2


def dataset_key(data_dir: str) -> str:
    """Stable key for an input folder, naming derived tables."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}-v{STORAGE_FORMAT}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``fallback`` as checkpoint folder only when none is configured."""
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current
