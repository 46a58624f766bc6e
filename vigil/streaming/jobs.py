"""Structured Streaming jobs over the prediction log.

Every stream is checkpointed and restartable:

* the ingest stream writes each micro-batch into its own folder (``batch=<id>``) with
  overwrite, so a batch replayed after a failure replaces its own output;
* the counters keep their keyed state in the checkpoint and append the changed rows
  of every micro-batch to a change log (``batch=<id>``); the current value of a key
  is its row from the latest batch, folded on read;
* rate limiting keeps (window start, count) per tenant in ``applyInPandasWithState``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.bands import NEGATIVE_CLASSES
from vigil.functions.executor import ship_by_value
from vigil.functions.jsonx import map_get, parse_object
from vigil.operators.models import score_subjects
from vigil.sources import ingest
from vigil.sources.sinks import write_run, write_table

ship_by_value(sys.modules[__name__])


def log_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files at ``path``: a folder, a glob, or a single file."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file: watch it through a one-file glob in its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.load(path)


def _run(query, wait: bool = True):
    if wait:
        query.awaitTermination()
    return query


# Ingest -----------------------------------------------------------------------------


def start_ingest(stream: DataFrame, log_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Ingest a stream of raw log rows with the batch rules; one folder per micro-batch.

    A batch is parsed and written once, and its quarantined rows are then copied out.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{log_path}/batch={batch_id}"
        rows = ingest.stored_rows(ingest.prepare_log(batch))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status", "day").parquet(folder)
        written = batch.sparkSession.read.schema(rows.schema).parquet(folder)
        write_table(ingest.quarantined(written), f"{quarantine_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).where("status = 'ok'").select(*ingest.LOG_COLUMNS)


# Scoring ------------------------------------------------------------------------------


def start_scoring(stream: DataFrame, champion: Callable[[], tuple[PipelineModel, str]], results_path: str, log_path: str, checkpoint: str, name: str, available_now: bool = True):
    """Score a stream of raw subjects with the model and version that ``champion`` gives for each micro-batch.

    Results, errors included, go to ``results_path``, and scored rows to the log at
    ``log_path``, each in a folder for the micro-batch, so a replayed one replaces its own.
    ``name`` tells this stream's batches in the log from others.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        model, version = champion()
        scored = score_subjects(model, batch.persist(), version)
        write_table(scored.results, f"{results_path}/batch={batch_id}")
        write_run(scored.log_rows, log_path, batch=f"{name}-{batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, results_path: str) -> DataFrame:
    return spark.read.parquet(results_path).drop("batch")


# Counters folded from a change log ----------------------------------------------------


def _start_changelog(agg: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def fold_changelog(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key: its row from the latest micro-batch."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def usage_counts(stream: DataFrame) -> DataFrame:
    """Running calls and latest ts per tenant (keyed state in the checkpoint)."""
    return stream.groupBy("client_id").agg(F.count(F.lit(1)).alias("calls"), F.max("ts").alias("last_ts"))


def start_usage_meter(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    return _start_changelog(usage_counts(stream), path, checkpoint, available_now)


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    return fold_changelog(spark, path, ["client_id"], ["calls", "last_ts"])


def daily_activity(stream: DataFrame) -> DataFrame:
    """Per (tenant, model, UTC day): calls and positive predictions.

    Every row counts, however late it arrives, so the result is the same for any split
    into micro-batches. The state is one small row for each tenant, model and day.
    """
    cls = F.lower(map_get(parse_object("prediction"), "class"))
    positive = cls.isNotNull() & ~cls.isin(*NEGATIVE_CLASSES)
    return (
        stream.groupBy("client_id", "model_name", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(positive, 1).otherwise(0)).cast("bigint").alias("positive"))
    )


def start_daily_activity(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    return _start_changelog(daily_activity(stream), path, checkpoint, available_now)


def read_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    return fold_changelog(spark, path, ["client_id", "model_name", "day"], ["n", "positive"])


# Rate limiting with keyed state -----------------------------------------------------------

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("allowed", T.BooleanType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("start_us", T.LongType()), T.StructField("count", T.LongType())])


def _micros(ts: pd.Series) -> np.ndarray:
    values = ts.dt.tz_localize(None) if getattr(ts.dt, "tz", None) is not None else ts
    return values.astype("datetime64[us]").astype(np.int64).to_numpy()


def flag_group(limit: int, window_seconds: int):
    window_us = window_seconds * 1_000_000

    def flag(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        calls = pd.concat(list(pdfs), ignore_index=True).sort_values(["ts", "id"], kind="mergesort").reset_index(drop=True)
        start, count = state.get if state.exists else (None, 0)
        micros = _micros(calls["ts"])
        starts = np.empty(len(calls), dtype=np.int64)
        allowed = np.empty(len(calls), dtype=bool)
        for i, t in enumerate(micros):
            t = int(t)
            if start is None or t - start >= window_us:
                start, count = t, 0
            count += 1
            starts[i] = start
            allowed[i] = count <= limit
        state.update((int(start), int(count)))
        yield pd.DataFrame(
            {
                "id": calls["id"].to_numpy(),
                "client_id": calls["client_id"].to_numpy(),
                "ts": calls["ts"],
                "window_start": pd.Series(starts.astype("datetime64[us]")),
                "allowed": allowed,
            }
        )

    return flag


def rate_limit_stream(stream: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Flags per call; calls must arrive in (ts, id) order across micro-batches."""
    return stream.select("id", "client_id", "ts").groupBy("client_id").applyInPandasWithState(
        flag_group(limit, window_seconds), FLAG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_rate_limit(stream: DataFrame, path: str, checkpoint: str, limit: int = 100, window_seconds: int = 60, available_now: bool = True):
    writer = (
        rate_limit_stream(stream, limit, window_seconds)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
