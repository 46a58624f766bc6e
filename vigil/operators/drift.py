"""Feature drift: two-sample Kolmogorov-Smirnov tests and distribution comparisons.

Input to the tests is a long table of (group..., side, value) with side 'current'
or 'reference'. The statistic is computed on counts per distinct value (which also
handles ties), accumulated in value order with :func:`cumulative_sums` over quantile
buckets, so no single task holds all the distinct values of a feature.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.executor import ship_by_value
from vigil.functions.ks import p_value
from vigil.functions.numeric import count_if
from vigil.operators.sequence import cumulative_sums, join_small, quantile_bucket

ship_by_value(sys.modules[__name__])

CURRENT, REFERENCE = "current", "reference"
WIDE = "decimal(38,0)"


def present(value) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def long_values(df: DataFrame, features, keep: list[str], side: str | None = None) -> DataFrame:
    """Unpivot feature columns to (keep..., [side], feature, value), dropping NULL and NaN."""
    items = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    out = df.select(*keep, items.alias("_kv")).select(*keep, "_kv.feature", "_kv.value")
    if side is not None:
        out = out.withColumn("side", F.lit(side))
    return out.filter(present(F.col("value")))


def ks_statistic(values: DataFrame, group: list[str]) -> DataFrame:
    """Per group: n (current), m (reference), integer h and D = h / (n*m)."""
    counts = values.groupBy(*group, "value").agg(
        count_if(F.col("side") == CURRENT).alias("ca"), count_if(F.col("side") == REFERENCE).alias("cb")
    )
    bucketed = quantile_bucket(counts, group, "value")
    cum = cumulative_sums(bucketed, group, "_bucket", ["value"], ["ca", "cb"])
    totals = counts.groupBy(*group).agg(F.sum("ca").alias("n"), F.sum("cb").alias("m"))
    joined = join_small(cum, totals, group)
    gap = F.abs(
        F.col("cum_ca").cast(WIDE) * F.col("m").cast(WIDE) - F.col("cum_cb").cast(WIDE) * F.col("n").cast(WIDE)
    )
    stat = joined.groupBy(*group).agg(F.max(gap).alias("h"), F.first("n").alias("n"), F.first("m").alias("m"))
    return stat.select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        F.col("m").cast("bigint").alias("m"),
        "h",
        F.try_divide(F.col("h").cast("double"), F.col("n").cast("double") * F.col("m").cast("double")).alias("statistic"),
    )


def ks_test(values: DataFrame, group: list[str], exact_limit: int = 10_000) -> DataFrame:
    """KS statistic and two-sided p-value per group; groups need both sides."""
    stat = ks_statistic(values, group).filter((F.col("n") > 0) & (F.col("m") > 0))
    return stat.withColumn("p_value", p_value(F.col("h"), F.col("n"), F.col("m"), exact_limit))


def severity(p) -> F.Column:
    return F.when(p < F.lit(0.01), F.lit("HIGH")).when(p < F.lit(0.05), F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def window_drift(parsed_log: DataFrame, as_of: str, recent_days: int = 7, reference_days: int = 30, min_values: int = 5) -> DataFrame:
    """Every numeric feature of every model: last week against the 30 days before."""
    from vigil.functions.jsonx import number_of

    end = F.lit(as_of).cast("timestamp")
    recent_start = end - F.make_dt_interval(F.lit(recent_days))
    ref_start = recent_start - F.make_dt_interval(F.lit(reference_days))
    t = F.col("ts")
    side = F.when(t >= recent_start, F.lit(CURRENT)).when((t >= ref_start) & (t < recent_start), F.lit(REFERENCE))
    # explode() would first filter by the map's size, and parse the features again for that.
    rows = parsed_log.filter(F.col("model_name").isNotNull() & (t >= ref_start)).select(
        "client_id", "model_name", side.alias("side"), F.explode_outer("features_map").alias("feature", "text")
    )
    values = rows.select("client_id", "model_name", "side", "feature", number_of(F.col("text")).alias("value")).filter(
        F.col("side").isNotNull() & present(F.col("value"))
    )
    group = ["client_id", "model_name", "feature"]
    tested = ks_test(values, group).filter((F.col("n") >= min_values) & (F.col("m") >= min_values))
    p = F.col("p_value")
    return tested.select(
        *group,
        F.col("n").alias("n_recent"),
        F.col("m").alias("n_reference"),
        F.col("statistic").alias("ks_statistic"),
        "p_value",
        (p < F.lit(0.05)).alias("drift"),
        severity(p).alias("severity"),
    )


# Approximate drift in one bounded pass ------------------------------------------------

GRID = 1000


@F.pandas_udf(T.DoubleType())
def _sketch_gap(qa: pd.Series, qb: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(qa, qb):
        a = np.asarray(a, dtype=float)
        b = np.asarray(b, dtype=float)
        xs = np.union1d(a, b)
        fa = np.searchsorted(a, xs, side="right") / len(a)
        fb = np.searchsorted(b, xs, side="right") / len(b)
        out.append(float(np.max(np.abs(fa - fb))) if len(xs) else 0.0)
    return pd.Series(out, dtype="float64")


def approx_drift(parsed_log: DataFrame, as_of: str, recent_days: int = 7, reference_days: int = 30, accuracy: int = 10000) -> DataFrame:
    """KS statistic estimated from per-side quantile sketches (error well under 0.01).

    Each (model, feature, side) keeps an approximate-percentile sketch of bounded
    size; the empirical CDFs are read off a grid of GRID + 1 quantiles per side,
    which bounds the error by about 2/GRID plus the sketch's rank error 1/accuracy.
    """
    from vigil.functions.jsonx import number_of

    end = F.lit(as_of).cast("timestamp")
    recent_start = end - F.make_dt_interval(F.lit(recent_days))
    ref_start = recent_start - F.make_dt_interval(F.lit(reference_days))
    t = F.col("ts")
    side = F.when(t >= recent_start, F.lit(CURRENT)).when((t >= ref_start) & (t < recent_start), F.lit(REFERENCE))
    values = (
        parsed_log.filter(F.col("model_name").isNotNull() & (t >= ref_start))
        .select("client_id", "model_name", side.alias("side"), F.explode_outer("features_map").alias("feature", "text"))
        .select("client_id", "model_name", "side", "feature", number_of(F.col("text")).alias("value"))
        .filter(F.col("side").isNotNull() & present(F.col("value")))
    )
    probs = [i / GRID for i in range(GRID + 1)]
    group = ["client_id", "model_name", "feature"]
    sketches = values.groupBy(*group).agg(
        count_if(F.col("side") == CURRENT).alias("n_recent"),
        count_if(F.col("side") == REFERENCE).alias("n_reference"),
        F.percentile_approx(F.when(F.col("side") == CURRENT, F.col("value")), probs, accuracy).alias("qa"),
        F.percentile_approx(F.when(F.col("side") == REFERENCE, F.col("value")), probs, accuracy).alias("qb"),
    ).filter((F.col("n_recent") > 0) & (F.col("n_reference") > 0))
    return sketches.select(
        *group, "n_recent", "n_reference", F.least(F.lit(1.0), F.greatest(F.lit(0.0), _sketch_gap("qa", "qb"))).alias("ks_estimate")
    )


# Histograms ------------------------------------------------------------------------------


def density_histograms(values: DataFrame, group: list[str], bins: int = 20) -> DataFrame:
    """Equal-width densities over each group's own [min, max], all bins listed.

    A constant group gives one row: bin 1 with count n and NULL density.
    """
    ranges = values.groupBy(*group).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"))
    joined = join_small(values, ranges, group)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    counted = (
        joined.filter(F.col("hi") > F.col("lo"))
        .groupBy(*group, idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.filter(F.col("hi") > F.col("lo")).select(
        *group, "lo", "hi", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    full = grid.join(counted, [*group, "bin"], "left").select(
        *group,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * w)).alias("density"),
    )
    constant = ranges.filter(F.col("hi") == F.col("lo")).select(
        *group,
        F.lit(1).alias("bin"),
        F.col("lo").alias("lower"),
        F.col("hi").alias("upper"),
        F.col("n").cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("density"),
    )
    return full.unionByName(constant)
