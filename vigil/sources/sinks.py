"""Writers for result tables and histories.

Histories hold one folder for each run. Other runs never touch it, and a re-run of the
same run (after a lost executor or a retried job) replaces its own rows instead of
appending a second copy.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write df as the whole table at ``path`` (an overwrite replaces every partition)."""
    writer = df.write.mode(mode).format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_run(df: DataFrame, path: str, **run: str) -> None:
    """Write df as the rows of one run of the history at ``path``; an empty df clears that run's earlier rows.

    ``run`` names the run, such as ``job="audit", stamp="2026-01-01"``; readers see these as columns.
    """
    folder = "/".join(f"{name}={re.sub('[^A-Za-z0-9._]+', '-', value)}" for name, value in run.items())
    write_table(df, f"{path}/{folder}")


def run_id() -> str:
    """A new name for a run: its time in UTC and a random part."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in any store that Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if there is no such path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in store.listStatus(place) if s.isDirectory()] if store.exists(place) else []


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df and return it read back; the written table cuts the lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
