"""Streaming jobs: read the prediction log as a stream, run to the end of the
available input, restart once from the checkpoint (which must add nothing), and
return the resulting table.

Outputs and checkpoints live below the shared storage folder, keyed by the input
folder, so a later run over the same input resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from vigil.plans import model_jobs
from vigil.session import dataset_path, table_path
from vigil.sources.tables import SCREENING_FEATURES
from vigil.streaming import jobs


# Changes whenever a stream's output rules change, so outputs and checkpoints written
# under earlier rules are never resumed.
STREAM_SPEC = "spec-4"


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = dataset_path(spark, data_dir, "streams", STREAM_SPEC, name)
    return base, base + "/_checkpoint"


def _source(spark: SparkSession, data_dir: str, table: str = "tracked_predictions") -> tuple[str, object]:
    path = table_path(data_dir, table)
    return path, spark.read.parquet(path).schema


def _twice(start) -> None:
    """Run to the end of the input, then restart from the checkpoint."""
    for _ in range(2):
        start().awaitTermination()


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest with the batch rules; exactly one row per ingested id."""
    base, checkpoint = _paths(spark, data_dir, "predictions")
    path, schema = _source(spark, data_dir)
    _twice(lambda: jobs.start_ingest(jobs.log_stream(spark, path, schema), f"{base}/log", f"{base}/quarantine", checkpoint))
    return jobs.read_ingested(spark, f"{base}/log")


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects scored as they arrive, by the champion that the registry names at that time; one row a subject."""
    base, checkpoint = _paths(spark, data_dir, "scores")
    path, schema = _source(spark, data_dir, "scored_subjects")
    subjects = jobs.log_stream(spark, path, schema).select("id", "patient_id", *SCREENING_FEATURES)
    loaded: dict[str, PipelineModel] = {}

    def champion() -> tuple[PipelineModel, str]:
        chosen = model_jobs.champion(spark, data_dir)
        if chosen.version not in loaded:
            loaded[chosen.version] = chosen.load()
        return loaded[chosen.version], chosen.version

    _twice(lambda: jobs.start_scoring(subjects, champion, f"{base}/results", model_jobs.scoring_log(spark, data_dir), checkpoint, "stream"))
    return jobs.read_scores(spark, f"{base}/results")


def stream_usage_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tenant calls and latest call time, kept up to date by a stateful stream."""
    base, checkpoint = _paths(spark, data_dir, "usage")
    path, schema = _source(spark, data_dir)
    _twice(lambda: jobs.start_usage_meter(jobs.log_stream(spark, path, schema), f"{base}/changes", checkpoint))
    return jobs.read_usage(spark, f"{base}/changes")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model daily calls and positives from a stateful stream."""
    base, checkpoint = _paths(spark, data_dir, "daily_activity")
    path, schema = _source(spark, data_dir)
    _twice(lambda: jobs.start_daily_activity(jobs.log_stream(spark, path, schema), f"{base}/changes", checkpoint))
    return jobs.read_daily_activity(spark, f"{base}/changes")


def stream_rate_limit(spark: SparkSession, data_dir: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Per-call rate-limit flags from keyed streaming state (window start, count)."""
    base, checkpoint = _paths(spark, data_dir, "rate_limit")
    path, schema = _source(spark, data_dir)
    _twice(lambda: jobs.start_rate_limit(jobs.log_stream(spark, path, schema), f"{base}/flags", checkpoint, limit, window_seconds))
    return spark.read.parquet(f"{base}/flags").select("id", "client_id", "ts", "window_start", "allowed")
