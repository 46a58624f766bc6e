"""Operators over the multi-tenant prediction log.

Inputs are the raw log (``tracked_predictions`` schema) or its parsed form from
:func:`vigil.sources.tables.parse_log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.bands import dashboard_band, fairness_band
from vigil.functions.jsonx import map_get, number_of
from vigil.functions.numeric import count_if, rnd, size_or_zero
from vigil.operators.sequence import join_small, running_count, top_n_per_key

KEYS = ["client_id", "model_name"]
DEFAULT_LIMIT = 1000
# Monthly call limits by plan name (exact text); other plans get the default.
PLAN_LIMITS = {"free": 1000, "pro": 50000, "enterprise": 100000}


def _ts(as_of: str):
    return F.lit(as_of).cast("timestamp")


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


def extract_class(parsed: DataFrame) -> DataFrame:
    return parsed.select("id", "predicted_class")


def extract_feature(parsed: DataFrame) -> DataFrame:
    """One row per log row and feature key whose value is not JSON null."""
    # explode() would first filter by the map's size, and parse the features again for that.
    return (
        parsed.select("id", *KEYS, F.explode_outer("features_map").alias("feature", "value_text"))
        .filter(F.col("value_text").isNotNull())
        .withColumn("value_number", number_of(F.col("value_text")))
    )


def validate_required(parsed: DataFrame, required=("age", "region")) -> DataFrame:
    """Required feature keys absent from each row, in parameter order."""
    req = F.array(*[F.lit(k) for k in required])
    m = F.col("features_map")
    missing = F.when(m.isNull(), req).otherwise(F.filter(req, lambda k: ~F.map_contains_key(m, k)))
    return parsed.select("id", missing.alias("missing")).withColumn("valid", F.size("missing") == 0)


def bucketize_age(parsed: DataFrame) -> DataFrame:
    age = number_of(map_get(F.col("features_map"), "age"))
    return parsed.select("id", age.alias("age")).select(
        "id", "age", fairness_band(F.col("age")).alias("fairness_band"), dashboard_band(F.col("age")).alias("dashboard_band")
    )


def scope_period(log: DataFrame, as_of: str, lookback_days: int = 7, reference_days: int = 30, performance_days: int = 30) -> DataFrame:
    """Each row once per monitoring period that contains it."""
    t = F.col("ts")
    recent_start = _ts(as_of) - _days(lookback_days)
    periods = F.array_compact(
        F.array(
            F.when(t >= recent_start, F.lit("recent")),
            F.when((t >= recent_start - _days(reference_days)) & (t < recent_start), F.lit("reference")),
            F.when((t >= _ts(as_of) - _days(performance_days)) & (t <= _ts(as_of)), F.lit("performance")),
        )
    )
    return log.select("id", *KEYS, "ts", F.explode(periods).alias("period"))


def last_n(log: DataFrame, n: int | None = 50) -> DataFrame:
    """Newest n rows per (client_id, model_name) by ts then id, ranked from 1."""
    ranked = top_n_per_key(log.select(*KEYS, "id", "ts"), KEYS, [F.col("ts").desc(), F.col("id").desc()], n)
    return ranked.select(*KEYS, "id", "ts", F.col("rank").cast("int").alias("rank"))


def meter_usage(log: DataFrame) -> DataFrame:
    """Per-tenant call counter after each call, ordered by ts then id."""
    counted = running_count(log.select("id", "client_id", "ts"), "client_id", ["ts", "id"], name="usage_after")
    return counted.select("id", "client_id", "ts", "usage_after")


def synced_usage(tenants: DataFrame, log: DataFrame) -> DataFrame:
    """The tenants with ``usage_count`` set to their logged calls, and the columns calls and stored_count (the old counter).

    A tenant without calls keeps its counter. Calls of unknown tenants change nothing.
    """
    calls = log.groupBy("client_id").agg(F.count("*").alias("calls"))
    joined = tenants.withColumn("stored_count", F.col("usage_count").cast("bigint")).join(calls, "client_id", "left")
    return joined.select(
        *[c for c in tenants.columns if c != "usage_count"],
        "stored_count",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("calls", "stored_count").alias("usage_count"),
    )


def admit_requests(log: DataFrame, tenants: DataFrame, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Accept or refuse each call: unknown tenant, inactive, over limit, accepted.

    Refused calls never add to usage, so the k-th call of an active tenant has
    min(k - 1, limit) accepted calls before it.
    """
    calls = running_count(log.select("id", "client_id", "ts"), "client_id", ["ts", "id"], name="k")
    dims = tenants.select("client_id", "is_active", "usage_limit", F.lit(True).alias("_known"))
    joined = join_small(calls, dims, "client_id", "left")
    limit = F.coalesce(F.col("usage_limit"), F.lit(default_limit)).cast("bigint")
    earlier = F.col("k") - 1
    active = F.col("_known").isNotNull() & F.coalesce(F.col("is_active"), F.lit(False))
    prior = F.when(active, F.greatest(F.least(earlier, limit), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    decision = (
        F.when(F.col("_known").isNull(), F.lit("unknown_tenant"))
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("inactive"))
        .when(earlier >= limit, F.lit("over_limit"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select("id", "client_id", prior.alias("prior_usage"), decision.alias("decision"))


def tenant_summary(log: DataFrame, tenants: DataFrame, as_of: str, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per tenant: total and last-week calls, sorted distinct models, usage percent."""
    per_tenant = log.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("ts") >= _ts(as_of) - _days(7)).alias("last_7d"),
        F.array_sort(F.collect_set("model_name")).alias("models"),
    )
    limit = F.coalesce(F.col("usage_limit"), F.lit(default_limit))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return tenants.select("client_id", "usage_limit").join(per_tenant, "client_id", "left").select(
        "client_id",
        total.alias("total"),
        F.coalesce(F.col("last_7d"), F.lit(0)).cast("bigint").alias("last_7d"),
        F.coalesce(F.col("models"), F.array().cast("array<string>")).alias("models"),
        size_or_zero(F.col("models")).alias("n_models"),
        rnd(F.try_divide(total * F.lit(100.0), limit), 1).alias("usage_percent"),
    )


def plan_limit(plan, usage_limit):
    by_plan = F.when(plan == "free", PLAN_LIMITS["free"])
    by_plan = by_plan.when(plan == "pro", PLAN_LIMITS["pro"]).when(plan == "enterprise", PLAN_LIMITS["enterprise"])
    return F.coalesce(usage_limit, by_plan.otherwise(DEFAULT_LIMIT)).cast("int")


def usage_report(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant: calls used against the limit of its plan or its own limit."""
    used = log.groupBy("client_id").agg(F.count(F.lit(1)).alias("used"))
    joined = tenants.select("client_id", "plan", "usage_limit").join(used, "client_id", "left")
    u = F.coalesce(F.col("used"), F.lit(0)).cast("bigint")
    lim = plan_limit(F.col("plan"), F.col("usage_limit"))
    return joined.select(
        "client_id",
        "plan",
        u.alias("used"),
        lim.alias("limit"),
        F.greatest(F.lit(0).cast("bigint"), lim.cast("bigint") - u).alias("remaining"),
        rnd(F.try_divide(u * F.lit(100.0), lim), 2).alias("percent"),
    )


def outcome_coverage(labelled: DataFrame) -> DataFrame:
    """Per (client_id, model_name), NULL model included: predictions with an outcome."""
    agg = labelled.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("predictions"), count_if(F.col("has_outcome")).alias("with_outcome")
    )
    return agg.select(
        *KEYS,
        F.col("predictions").cast("bigint").alias("predictions"),
        "with_outcome",
        rnd(F.try_divide(F.col("with_outcome") * F.lit(100.0), F.col("predictions")), 2).alias("percent"),
    )


def latest_by(df: DataFrame, keys: list[str], time_col: str, payload: list[str], prefix: str) -> DataFrame:
    """Latest row per key by (time, id), payload columns renamed with ``prefix``."""
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(F.col(time_col), F.col("id"))).alias("_l")
    ).select(*keys, *[F.col(f"_l.{c}").alias(f"{prefix}{c}") for c in payload])


def latest_per_key(log: DataFrame, snapshots: DataFrame, audits: DataFrame, drift: DataFrame) -> DataFrame:
    models = log.filter(F.col("model_name").isNotNull()).select(*KEYS).distinct()
    snap = latest_by(snapshots, KEYS, "calculated_at", ["id", "accuracy"], "snap_")
    aud = latest_by(audits, KEYS, "timestamp", ["id", "status"], "audit_")
    dr = latest_by(drift, KEYS, "timestamp", ["severity"], "drift_")
    return (
        models.join(snap, KEYS, "left")
        .join(aud, KEYS, "left")
        .join(dr, KEYS, "left")
        .select(
            *KEYS,
            F.col("snap_id").alias("latest_snapshot_id"),
            F.col("snap_accuracy").alias("latest_accuracy"),
            F.col("audit_id").alias("latest_audit_id"),
            F.col("audit_status").alias("latest_audit_status"),
            F.coalesce(F.col("drift_severity"), F.lit("OK")).alias("drift_status"),
        )
    )


def recent_history(audits: DataFrame, drift: DataFrame, snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Newest n audits and drift alerts per tenant, newest n snapshots per model."""
    def ranked(df, kind, keys, time_col):
        out = top_n_per_key(df, keys, [F.col(time_col).desc(), F.col("id").desc()], n)
        return out.select(
            F.lit(kind).alias("kind"), "id", "client_id", "model_name", F.col(time_col).alias("at"), F.col("rank").cast("int")
        )

    return (
        ranked(audits, "audit", ["client_id"], "timestamp")
        .unionByName(ranked(drift, "drift", ["client_id"], "timestamp"))
        .unionByName(ranked(snapshots, "snapshot", KEYS, "calculated_at"))
    )


def confidence_trend(log: DataFrame, n: int = 50, band: float = 0.05) -> DataFrame:
    """Mean confidence of each model's newest n rows against its overall mean."""
    rows = log.filter(F.col("model_name").isNotNull() & F.col("confidence").isNotNull()).select(*KEYS, "id", "ts", "confidence")
    overall = rows.groupBy(*KEYS).agg(F.avg("confidence").alias("overall_mean"))
    recent = (
        top_n_per_key(rows, KEYS, [F.col("ts").desc(), F.col("id").desc()], n)
        .groupBy(*KEYS)
        .agg(F.avg("confidence").alias("recent_mean"))
    )
    r, o = F.col("recent_mean"), F.col("overall_mean")
    return recent.join(overall, KEYS).select(
        *KEYS,
        "recent_mean",
        "overall_mean",
        F.when(r < o - F.lit(band), F.lit("DECREASING")).when(r > o + F.lit(band), F.lit("INCREASING")).otherwise(F.lit("STABLE")).alias("trend"),
    )


def feature_profile(parsed: DataFrame, n: int = 100, min_rows: int = 5) -> DataFrame:
    """Missing share, mean and sample deviation of every numeric input per model.

    Over each model's newest n rows; a feature is profiled when any of those rows
    holds a numeric value for it.
    """
    newest = top_n_per_key(
        parsed.filter(F.col("model_name").isNotNull()).select(*KEYS, "id", "ts", "features_map"),
        KEYS,
        [F.col("ts").desc(), F.col("id").desc()],
        n,
    ).cache()
    sizes = newest.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= min_rows)
    values = newest.select(*KEYS, F.explode("features_map").alias("feature", "text")).select(
        *KEYS, "feature", number_of(F.col("text")).alias("v")
    )
    stats = values.groupBy(*KEYS, "feature").agg(
        F.count("v").alias("present"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std")
    ).filter(F.col("present") > 0)
    joined = stats.join(sizes, KEYS)
    missing = F.col("rows") - F.col("present")
    return joined.select(
        *KEYS,
        "feature",
        F.col("rows").cast("bigint").alias("rows"),
        missing.cast("bigint").alias("missing"),
        rnd(missing / F.col("rows"), 4).alias("missing_share"),
        rnd(F.col("mean"), 2).alias("mean"),
        rnd(F.col("std"), 2).alias("std"),
    )
