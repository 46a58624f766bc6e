"""Session defaults and the shared storage folder for written results."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the library relies on: UTC wall clock, adaptive execution (runtime
# broadcast choice, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "vigil", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``).
    When neither is set, uses a folder below the session's warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) and registers it as
    the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/vigil_storage"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a result table below the shared storage folder."""
    return "/".join([storage_root(spark), "vigil", *parts])


def dataset_key(data_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1((data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a result table derived from the tables in ``data_dir``."""
    return output_path(spark, dataset_key(data_dir), *parts)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
