"""Model registry state folded from an append-only change log.

Events are 'register' (a version, with metrics, optionally asking to be champion)
and 'promote' (make a registered version champion). The current state keeps every
registered version once; per model the latest champion candidate wins, so there is
at most one champion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["client_id", "model_name"]
VERSION_KEYS = [*KEYS, "version"]
METRICS_SCHEMA = (
    "struct<accuracy: double, precision: double, recall: double, f1_score: double, roc_auc: double, "
    "confusion_matrix: array<array<bigint>>>"
)


def registered_versions(events: DataFrame) -> DataFrame:
    """One row per registered version with its earliest register event."""
    regs = events.filter(F.col("event") == "register")
    return regs.groupBy(*VERSION_KEYS).agg(
        F.min_by(F.struct("model_type", "ts", "metrics", "event_id"), F.struct("ts", "event_id")).alias("first")
    ).select(
        *VERSION_KEYS,
        F.col("first.model_type").alias("model_type"),
        F.col("first.ts").alias("registered_at"),
        F.col("first.metrics").alias("metrics"),
    )


def registry_state(events: DataFrame) -> DataFrame:
    versions = registered_versions(events)
    asked = events.filter((F.col("event") == "register") & F.coalesce(F.col("is_champion"), F.lit(False))).select(
        *VERSION_KEYS, "ts", "event_id"
    )
    promotes = (
        events.filter(F.col("event") == "promote")
        .select(*VERSION_KEYS, "ts", "event_id")
        .join(versions.select(*VERSION_KEYS, "registered_at"), VERSION_KEYS)
        .filter(F.col("registered_at") <= F.col("ts"))
        .drop("registered_at")
    )
    champions = asked.unionByName(promotes).groupBy(*KEYS).agg(
        F.max_by(F.col("version"), F.struct("ts", "event_id")).alias("champion_version")
    )
    return versions.join(champions, KEYS, "left").select(
        *VERSION_KEYS,
        "model_type",
        "registered_at",
        F.when(F.col("version") == F.col("champion_version"), F.lit("champion")).otherwise(F.lit("challenger")).alias("status"),
        "metrics",
    )


def compare_models(state: DataFrame) -> DataFrame:
    m = F.from_json("metrics", METRICS_SCHEMA)
    parsed = state.withColumn("_m", m)
    cm = F.col("_m.confusion_matrix")
    square = (F.size(cm) == 2) & (F.size(cm[0]) == 2) & (F.size(cm[1]) == 2)
    square = F.coalesce(square, F.lit(False))
    return parsed.select(
        *VERSION_KEYS,
        "model_type",
        "status",
        F.col("_m.accuracy").alias("accuracy"),
        F.col("_m.precision").alias("precision"),
        F.col("_m.recall").alias("recall"),
        F.col("_m.f1_score").alias("f1_score"),
        F.col("_m.roc_auc").alias("roc_auc"),
        F.when(square, cm[0][0]).alias("tn"),
        F.when(square, cm[0][1]).alias("fp"),
        F.when(square, cm[1][0]).alias("fn"),
        F.when(square, cm[1][1]).alias("tp"),
    )
