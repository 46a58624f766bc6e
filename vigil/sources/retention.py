"""Retention: delete logged predictions older than the retention period.

The log is stored anew, partitioned by day, with exactly the rows that are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import count_if
from vigil.sources.sinks import materialize, write_table


def expired(as_of: str, retention_days: int):
    return F.col("ts") < F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(retention_days))


def retention_counts(log: DataFrame, as_of: str, retention_days: int = 90) -> DataFrame:
    """Per tenant with log rows: rows expiring (deleted) and rows kept."""
    gone = expired(as_of, retention_days)
    return log.groupBy("client_id").agg(
        count_if(gone).alias("deleted"), count_if(~gone).alias("kept")
    )


def apply_retention(log: DataFrame, path: str, as_of: str, retention_days: int = 90) -> DataFrame:
    """Store the log at ``path``, by day, without expired rows. Returns ``retention_counts``.

    Days that hold only expired rows have no folder. The counts are written next to the
    log, so they never change with it.
    """
    counts = materialize(log.sparkSession, retention_counts(log, as_of, retention_days), path.rstrip("/") + "_counts")
    order = ["day", "client_id", "ts"]
    # Contiguous day ranges per task: a few large files per day instead of one per task and day.
    kept = log.filter(~expired(as_of, retention_days)).withColumn("day", F.to_date("ts"))
    write_table(kept.repartitionByRange(*order).sortWithinPartitions(*order), path, ["day"])
    return counts
