"""Alert and registry jobs: folded alert status, alert lists, portfolio, model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import alerts, erasure, registry
from vigil.operators.log_ops import synced_usage
from vigil.session import dataset_path, table_path
from vigil.sources.outcomes import attach_outcomes
from vigil.sources.sinks import write_table
from vigil.sources.stored import StoredTables
from vigil.sources.tables import read_log, read_table


def _folded(spark: SparkSession, data_dir: str) -> alerts.FoldedAlerts:
    return alerts.fold_alert_updates(read_table(spark, data_dir, "perf_alerts"), read_table(spark, data_dir, "alert_updates"))


def update_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every alert; rejected updates are written aside with a reason."""
    folded = _folded(spark, data_dir)
    write_table(folded.rejected, dataset_path(spark, data_dir, "alerts", "rejected_updates"))
    return folded.alerts.select(
        "alert_id", "client_id", "model_name", "status", "acknowledged_at", "acknowledged_by", "resolved_at", "n_rejected"
    )


def list_alerts(spark: SparkSession, data_dir: str, status: str = "active", limit: int = 20) -> DataFrame:
    return alerts.list_alerts(_folded(spark, data_dir).alerts, status, limit)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = attach_outcomes(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports")).labelled
    return alerts.portfolio_summary(labelled, read_table(spark, data_dir, "perf_snapshots"), _folded(spark, data_dir).alerts)


def model_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    state = registry.registry_state(read_table(spark, data_dir, "model_events"))
    return state.select("client_id", "model_name", "version", "model_type", "registered_at", "status")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.compare_models(registry.registry_state(read_table(spark, data_dir, "model_events")))


def erase(store: StoredTables, tables: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """Store the tables without the erased tenants (client_id), all at once, and count rows: table_name, deleted, kept."""
    kept = store.replace(erasure.without_tenants(tables, erased))
    counts = [(name, df.count(), kept[name].count()) for name, df in tables.items()]  # from the files' row counts
    return store.spark.createDataFrame([(name, before - after, after) for name, before, after in counts], "table_name string, deleted long, kept long")


def erase_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the closed tenants from every table that holds rows of tenants."""
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in erasure.TENANT_TABLES}
    closed = tables["tenants"].where("NOT is_active")
    return erase(StoredTables(spark, dataset_path(spark, data_dir, "without_closed_tenants")), tables, closed)


def sync_usage(store: StoredTables, tenants: DataFrame, log: DataFrame) -> DataFrame:
    """Store the tenants with their usage counters brought up to date: client_id, stored_count, calls, usage_count."""
    counted = synced_usage(tenants, log)
    counter = F.col("usage_count")
    new = store.replace({"counted": counted, "tenants": counted.select(*[counter if c == "usage_count" else F.col(c) for c in tenants.columns])})
    return new["counted"].select("client_id", "stored_count", "calls", "usage_count")


def sync_usage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every tenant's stored usage counter up to date with its logged calls."""
    tenants, log = (spark.read.parquet(table_path(data_dir, name)) for name in ("tenants", "tracked_predictions"))
    return sync_usage(StoredTables(spark, dataset_path(spark, data_dir, "metered_tenants")), tenants, log)
