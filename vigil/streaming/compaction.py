"""Compaction of change logs: a snapshot and a tail of newer batches in place of all batches.

A change log is a folder with a sub-folder for each batch, which holds what the batch adds
to each key's counter. Compaction adds up batches into the snapshot and notes which it
folded. Both are switched to at once, so a reader sees the log before or after, and a stop
midway changes nothing. Only the batches that compaction itself has read are folded: one
that arrives meanwhile stays in the tail, whatever its name.

Folded batches are no longer read. Their files stay until the owner of the folder deletes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.sinks import exists, folders
from vigil.sources.stored import StoredTables

SCHEMA = "client_id string, calls bigint, last_ts timestamp"


class UsageLog:
    """Calls and latest call by tenant, added by batches at ``path`` (``batch=<name>``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.stored = StoredTables(spark, f"{self.path}_compacted")

    def _contents(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """Snapshot, names of the folded batches, and names of the others that are complete."""
        tables = self.stored.read_all()
        empty = self.spark.createDataFrame([], SCHEMA), self.spark.createDataFrame([], "batch string")
        snapshot, folded = tables.get("snapshot", empty[0]), tables.get("folded", empty[1])
        names = {r["batch"] for r in folded.collect()}
        new = sorted({name for name in folders(self.spark, self.path) if name.startswith("batch=")} - names)
        return snapshot, folded, [name for name in new if not exists(self.spark, f"{self.path}/{name}/_temporary")]  # still being written

    def _batches(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[f"{self.path}/{name}" for name in names])

    def compact(self, is_old: Callable[[str], bool]) -> int:
        """Fold the batches whose name is old into the snapshot, and return how many there were."""
        snapshot, folded, names = self._contents()
        old = [name for name in names if is_old(name.removeprefix("batch="))]
        if old:
            added = snapshot.unionByName(self._batches(old)).groupBy("client_id").agg(F.sum("calls").alias("calls"), F.max("last_ts").alias("last_ts"))
            more = self.spark.createDataFrame([(name,) for name in old], "batch string")
            self.stored.replace({"snapshot": added, "folded": folded.unionByName(more).coalesce(1)})
        return len(old)

    def read(self) -> DataFrame:
        """Per tenant: snapshot_calls, tail_calls, tail_batches, calls (the sum) and last_ts."""
        snapshot, _, names = self._contents()
        nothing = F.lit(0).cast("bigint")
        parts = snapshot.select("client_id", F.col("calls").alias("old"), nothing.alias("new"), F.lit(0).alias("batches"), "last_ts").unionByName(
            self._batches(names).select("client_id", nothing.alias("old"), F.col("calls").alias("new"), F.lit(1).alias("batches"), "last_ts")
        )
        return parts.groupBy("client_id").agg(
            F.sum("old").alias("snapshot_calls"),
            F.sum("new").alias("tail_calls"),
            F.sum("batches").cast("int").alias("tail_batches"),
            F.sum(F.col("old") + F.col("new")).alias("calls"),
            F.max("last_ts").alias("last_ts"),
        )
