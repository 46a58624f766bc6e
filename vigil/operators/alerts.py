"""Performance alerts: status changes folded from a change log, lists and portfolio view.

Alerts are immutable rows; status changes arrive as an append-only update log and are
folded on read. Only the owning tenant may change an alert, only to 'acknowledged'
or 'resolved'; valid updates apply in (ts, update_id) order and a later update of
one kind never clears the stamps of the other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import count_if, rnd
from vigil.operators.log_ops import latest_by
from vigil.operators.sequence import top_n_per_key

KEYS = ["client_id", "model_name"]
VALID_STATUSES = ("acknowledged", "resolved")


class FoldedAlerts(NamedTuple):
    alerts: DataFrame
    rejected: DataFrame


def fold_alert_updates(alerts: DataFrame, updates: DataFrame) -> FoldedAlerts:
    owners = alerts.select(F.col("id").alias("alert_id"), F.col("client_id").alias("owner"))
    checked = updates.join(owners, "alert_id", "left").withColumn(
        "reason",
        F.when(F.col("owner").isNull(), F.lit("unknown alert"))
        .when(F.col("client_id") != F.col("owner"), F.lit("other tenant"))
        .when(~F.col("status").isin(*VALID_STATUSES), F.lit("invalid status")),
    )
    valid = F.col("reason").isNull()
    order = F.struct("ts", "update_id")
    is_ack = valid & (F.col("status") == "acknowledged")
    is_res = valid & (F.col("status") == "resolved")
    folded = checked.filter(F.col("owner").isNotNull()).groupBy("alert_id").agg(
        F.max_by(F.when(valid, F.col("status")), F.when(valid, order)).alias("new_status"),
        F.max_by(F.when(is_ack, F.struct("ts", "actor")), F.when(is_ack, order)).alias("ack"),
        F.max_by(F.when(is_res, F.col("ts")), F.when(is_res, order)).alias("resolved_at"),
        count_if(~valid).alias("n_rejected"),
    )
    out = alerts.join(folded, alerts["id"] == folded["alert_id"], "left").select(
        alerts["id"].alias("alert_id"),
        "client_id",
        "model_name",
        F.coalesce(F.col("new_status"), F.col("status")).alias("status"),
        F.col("ack.ts").alias("acknowledged_at"),
        F.col("ack.actor").alias("acknowledged_by"),
        "resolved_at",
        F.coalesce(F.col("n_rejected"), F.lit(0)).cast("bigint").alias("n_rejected"),
        "alert_type",
        "severity",
        "current_value",
        "triggered_at",
    )
    rejected = checked.filter(~valid).drop("owner")
    return FoldedAlerts(out, rejected)


def list_alerts(folded: DataFrame, status: str = "active", limit: int = 20) -> DataFrame:
    rows = folded if status == "all" else folded.filter(F.col("status") == status)
    ranked = top_n_per_key(rows, ["client_id"], [F.col("triggered_at").desc(), F.col("alert_id").desc()], limit)
    return ranked.select(
        "client_id", F.col("rank").cast("int"), "alert_id", "model_name", "alert_type", "severity", "current_value", "triggered_at"
    )


def portfolio_summary(labelled: DataFrame, snapshots: DataFrame, folded: DataFrame) -> DataFrame:
    """Per model and per tenant: volumes, coverage, latest accuracy and active alerts."""
    vols = labelled.filter(F.col("model_name").isNotNull()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("predictions"), count_if(F.col("has_outcome")).alias("outcomes")
    )
    latest = latest_by(snapshots, KEYS, "calculated_at", ["accuracy"], "latest_")
    active = folded.filter(F.col("status") == "active").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("active_alerts"))
    per_model = vols.join(latest, KEYS, "left").join(active, KEYS, "left").select(
        *KEYS,
        F.lit(1).cast("bigint").alias("n_models"),
        "predictions",
        "outcomes",
        F.col("latest_accuracy"),
        F.coalesce("active_alerts", F.lit(0)).cast("bigint").alias("active_alerts"),
    )
    per_tenant = per_model.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_models"),
        F.sum("predictions").cast("bigint").alias("predictions"),
        F.sum("outcomes").cast("bigint").alias("outcomes"),
        F.sum("active_alerts").cast("bigint").alias("active_alerts"),
    ).select(
        "client_id",
        F.lit(None).cast("string").alias("model_name"),
        "n_models",
        "predictions",
        "outcomes",
        F.lit(None).cast("double").alias("latest_accuracy"),
        "active_alerts",
    )
    both = per_model.unionByName(per_tenant)
    coverage = F.when(F.col("predictions") == 0, F.lit(0.0)).otherwise(rnd(F.col("outcomes") * F.lit(100.0) / F.col("predictions"), 2))
    return both.select(*KEYS, "n_models", "predictions", "outcomes", coverage.alias("coverage"), "latest_accuracy", "active_alerts")
