"""Performance jobs: confusion counts, metrics, snapshots and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.operators import performance as perf
from vigil.session import dataset_path
from vigil.sources.outcomes import attach_outcomes, usable
from vigil.sources.sinks import materialize, write_run
from vigil.sources.tables import read_log, read_table


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_outcomes(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports")).labelled


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.pair_counts(usable(labelled(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.confusion_matrix(_counts(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.binary_metrics(_counts(spark, data_dir))


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.multiclass_metrics(_counts(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's stated confidence can be trusted."""
    return perf.calibration(usable(labelled(spark, data_dir)))


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.daily_performance(usable(labelled(spark, data_dir)))


def current_performance(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return perf.current_performance(labelled(spark, data_dir), as_of)


def baseline_degradation(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return perf.baseline_degradation(perf.current_performance(labelled(spark, data_dir), as_of))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.threshold_alerts(read_table(spark, data_dir, "perf_snapshots"))


def previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.previous_snapshot(read_table(spark, data_dir, "perf_snapshots"))


def performance_snapshot_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF, period_days: int = 30) -> DataFrame:
    """Snapshot every model's last-30-day performance, store it and raise alerts.

    The snapshot is appended (per run) to the performance history; alerts carry the
    value of the latest snapshot before ``as_of``, from the given table or an earlier run.
    """
    result = perf.period_performance(labelled(spark, data_dir), as_of, period_days)
    stored = materialize(spark, result, dataset_path(spark, data_dir, "runs", "performance_snapshot_run"))
    stamp = F.lit(as_of).cast("timestamp")
    end = stamp
    start = stamp - F.make_dt_interval(F.lit(period_days))
    snapshot_rows = stored.select(
        F.xxhash64("client_id", "model_name", stamp).alias("id"),
        "client_id",
        "model_name",
        start.alias("period_start"),
        end.alias("period_end"),
        "total_predictions",
        F.col("with_outcomes").alias("predictions_with_outcomes"),
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        stamp.alias("calculated_at"),
    )
    history = dataset_path(spark, data_dir, "performance_history")
    write_run(snapshot_rows, history, run=f"at {as_of}")
    known = read_table(spark, data_dir, "perf_snapshots")
    compared = ["id", "client_id", "model_name", "accuracy", "precision_score", "recall_score", "f1_score", "calculated_at"]
    earlier = known.select(*compared).unionByName(spark.read.parquet(history).select(*compared)).filter(F.col("calculated_at") < stamp)
    alerts = perf.snapshot_alerts(stored.filter(F.col("status") == "ok"), earlier)
    alert_rows = alerts.select(
        F.xxhash64("client_id", "model_name", "metric_name", stamp).alias("id"),
        "*",
        F.lit("active").alias("status"),
        stamp.alias("triggered_at"),
    )
    write_run(alert_rows, dataset_path(spark, data_dir, "performance_alerts"), run=f"at {as_of}")
    return stored
