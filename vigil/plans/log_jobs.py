"""Jobs over the multi-tenant prediction log: ingest, labels, metering, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.operators import log_ops
from vigil.operators.ratelimit import rate_limit_flags as flag_calls
from vigil.operators.sequence import top_n_per_key
from vigil.session import dataset_path
from vigil.sources import ingest, retention
from vigil.sources.outcomes import LABELLED_COLUMNS, attach_outcomes as attach
from vigil.sources.sinks import materialize, write_table
from vigil.sources.tables import parse_log, read_log, read_table


def ingest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, day-partitioned prediction log with a quarantine of unparseable rows.

    One pass writes both (``status=ok`` and ``status=quarantined``); a re-run or a
    retried job replaces the whole written table, so every id is stored exactly once.
    """
    path = dataset_path(spark, data_dir, "ingest", "prediction_log")
    ingest.write_ingested(read_log(spark, data_dir), path)
    return ingest.read_ingested_log(spark, path)


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled log (first report wins, lowest id receives it) plus rejected reports."""
    log = read_log(spark, data_dir)
    result = attach(log, read_table(spark, data_dir, "outcome_reports"))
    labelled = materialize(spark, result.labelled.select(*LABELLED_COLUMNS), dataset_path(spark, data_dir, "outcomes", "labelled_log"))
    write_table(result.duplicates, dataset_path(spark, data_dir, "outcomes", "rejected_duplicates"))
    write_table(result.not_found, dataset_path(spark, data_dir, "outcomes", "rejected_not_found"))
    return labelled


def outcome_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: outcome reports set aside as duplicates or as matching no prediction.

    A data-feedback view for tenants: how many of their ground-truth reports were
    not used, and why.
    """
    result = attach(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports"))
    rejected = result.duplicates.select("client_id", "reason").unionByName(result.not_found.select("client_id", "reason"))
    return rejected.groupBy("client_id").agg(
        F.sum(F.when(F.col("reason") == "duplicate", 1).otherwise(0)).cast("bigint").alias("duplicates"),
        F.sum(F.when(F.col("reason") == "not_found", 1).otherwise(0)).cast("bigint").alias("not_found"),
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and reason: rows of the prediction log that ingest quarantines."""
    return (
        ingest.rejected_rows(read_log(spark, data_dir))
        .groupBy("client_id", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("id").alias("first_id"))
    )


def labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled log without writing side outputs (input of performance jobs)."""
    return attach(parse_log(read_log(spark, data_dir)), read_table(spark, data_dir, "outcome_reports")).labelled


def extract_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.extract_class(parse_log(read_log(spark, data_dir)))


def extract_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.extract_feature(parse_log(read_log(spark, data_dir)))


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.validate_required(parse_log(read_log(spark, data_dir)))


def bucketize_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.bucketize_age(parse_log(read_log(spark, data_dir)))


def scope_period(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return log_ops.scope_period(read_log(spark, data_dir), as_of)


def last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.last_n(read_log(spark, data_dir), 50)


def retention_cleanup(spark: SparkSession, data_dir: str, as_of: str = AS_OF, retention_days: int = 90) -> DataFrame:
    """Store the log by day without rows older than the retention period.

    Returns per tenant the rows deleted and kept.
    """
    log_path = dataset_path(spark, data_dir, "retention", "prediction_log")
    counts = retention.apply_retention(read_log(spark, data_dir), log_path, as_of, retention_days)
    return counts.select("client_id", "deleted", "kept")


def meter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.meter_usage(read_log(spark, data_dir))


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.admit_requests(read_log(spark, data_dir), read_table(spark, data_dir, "tenants"))


def rate_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_calls(read_log(spark, data_dir), limit=100, window_seconds=60)


def tenant_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return log_ops.tenant_summary(read_log(spark, data_dir), read_table(spark, data_dir, "tenants"), as_of)


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.usage_report(read_log(spark, data_dir), read_table(spark, data_dir, "tenants"))


def outcome_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = attach(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports")).labelled
    return log_ops.outcome_coverage(labelled)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.latest_per_key(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "perf_snapshots"),
        read_table(spark, data_dir, "fairness_audits"),
        read_table(spark, data_dir, "drift_alerts"),
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.recent_history(
        read_table(spark, data_dir, "fairness_audits"),
        read_table(spark, data_dir, "drift_alerts"),
        read_table(spark, data_dir, "perf_snapshots"),
        10,
    )


def confidence_trend_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.confidence_trend(read_log(spark, data_dir), 50)


def feature_profile_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.feature_profile(parse_log(read_log(spark, data_dir)), 100, 5)


def append_capped_log(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """Keep the newest ``cap`` drift alerts per tenant and rewrite the capped log."""
    alerts = read_table(spark, data_dir, "drift_alerts")
    kept = top_n_per_key(alerts, ["client_id"], [F.col("timestamp").desc(), F.col("id").desc()], cap).drop("rank")
    return materialize(spark, kept, dataset_path(spark, data_dir, "capped_logs", "drift_alerts")).select(*alerts.columns)
