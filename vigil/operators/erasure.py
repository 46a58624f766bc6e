"""Erase tenants with everything that is logged, reported or stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables that hold rows of tenants.
TENANT_TABLES = (
    "tenants",
    "tracked_predictions",
    "outcome_reports",
    "model_events",
    "fairness_audits",
    "drift_alerts",
    "perf_snapshots",
    "perf_alerts",
    "alert_updates",
    "model_use_cases",
)


def without_tenants(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The tables without rows of the erased tenants (column client_id), compared by exact text.

    Updates of an erased tenant's alerts go too, whoever asked for them. Rows without a
    client_id stay.
    """
    gone = erased.select("client_id").distinct()
    kept = {name: df.join(gone, "client_id", "left_anti").select(*df.columns) for name, df in tables.items()}
    if "perf_alerts" in tables and "alert_updates" in tables:
        alerts = tables["perf_alerts"].join(gone, "client_id", "left_semi").select(F.col("id").alias("alert_id")).distinct()
        updates = kept["alert_updates"]
        kept["alert_updates"] = updates.join(alerts, "alert_id", "left_anti").select(*updates.columns)
    return kept
