"""Order-dependent building blocks that stay safe under key skew.

A per-key window (``Window.partitionBy(key)``) puts a whole key on one task; with
one tenant holding a third of the log that task becomes the job. The helpers here
split every key into ordered buckets defined by the data (an hour of ``ts``, a
quantile range of a value), compute within buckets in parallel, and add per-bucket
offsets from a small (key, bucket) table. Bucket boundaries depend only on the data,
never on physical partition ids, so results are the same under any partitioning,
adaptive re-planning or task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Small tables joined back to a large one are broadcast only below this row count;
# above it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a derived table that is usually small, broadcasting it only when it is.

    With adaptive execution on, the join is planned normally and Spark switches it to
    a broadcast at run time from the measured size of the small side (falling back to
    a shuffle join when it is large). Without it, the row count is checked first.
    """
    if big.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return big.join(small, on, how)
    small = small.cache()
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def cumulative_sums(df: DataFrame, group: list[str], bucket: str, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: running sum of each column c within ``group`` by (bucket, order).

    ``bucket`` must be monotone in ``order`` within a group, and ``order`` must make
    rows unique within a (group, bucket).
    """
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[F.sum(c).over(within).alias(f"_cum_{c}") for c in cols])
    seg = df.groupBy(*group, bucket).agg(*[F.sum(c).alias(f"_seg_{c}") for c in cols])
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg.select(
        *group, bucket, *[F.coalesce(F.sum(f"_seg_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    joined = join_small(local, offsets, [*group, bucket])
    return joined.select(*df.columns, *[(F.col(f"_cum_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])


def running_count(df: DataFrame, key: str, order: list[str], name: str = "running", time_col: str = "ts", unit: str = "hour") -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``key`` by ``order``.

    ``order`` must start with ``time_col`` and end with a unique id. Rows are bucketed
    by ``date_trunc(unit, time_col)``; a hot key spreads over its buckets.
    """
    with_bucket = df.withColumn("_bucket", F.date_trunc(unit, F.col(time_col))).withColumn("_one", F.lit(1).cast("bigint"))
    counted = cumulative_sums(with_bucket, [key], "_bucket", order, ["_one"])
    return counted.withColumnRenamed("cum__one", name).drop("_bucket", "_one")


# Groups with more rows than this are split into quantile buckets; smaller groups
# fit one task comfortably and keep a single bucket.
BUCKET_MIN_ROWS = 100_000


def quantile_bucket(
    df: DataFrame, group: list[str], value: str, buckets: int = 256, accuracy: int = 10000, min_rows: int = BUCKET_MIN_ROWS
) -> DataFrame:
    """Add ``_bucket``: quantile range of ``value`` within ``group`` (monotone in value).

    Only groups with more than ``min_rows`` rows are split; their boundaries come from
    one approximate-percentile pass (bounded memory). Equal values share a bucket.
    """
    probs = [i / buckets for i in range(1, buckets)]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    big = sizes.filter(F.col("_rows") > min_rows).select(*group)
    bounds = (
        df.join(big, group, "left_semi")
        .groupBy(*group)
        .agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    )
    joined = join_small(df, bounds, group, "left")
    v = F.col(value)
    bucket = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(F.size(F.filter("_bounds", lambda b: b < v)))
    return joined.withColumn("_bucket", bucket).drop("_bounds")


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within keys by ``order``; all rows when n is None.

    Written as ``row_number() <= n`` so the planner applies a per-partition group
    limit before the shuffle, keeping at most n rows per key and task.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked if n is None else ranked.filter(F.col(name) <= n)
