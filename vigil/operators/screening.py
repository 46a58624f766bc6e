"""Analytics over the fixed-schema scoring log and the labelled training records.

The scoring log has one row per scored subject with eight raw features, the class,
its label and confidence. Its timestamp is text; readers parse it into ``t``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.bands import dashboard_band, risk_level as risk_expr
from vigil.functions.jsonx import is_object, read_object
from vigil.functions.numeric import count_if, r4, rnd, size_or_zero
from vigil.operators.sequence import cumulative_sums, join_small, quantile_bucket, top_n_per_key
from vigil.sources.tables import SCREENING_FEATURES, ZERO_MEANS_MISSING

# Plausible ranges of screening features; values strictly outside are violations.
VALID_RANGES = {"glucose": (40, 300), "blood_pressure": (30, 200), "bmi": (10, 70), "age": (18, 100)}
CORRELATION_VARIABLES = (*SCREENING_FEATURES, "prediction")


def present(col: str):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def clean(col: str):
    """NaN as NULL."""
    return F.when(present(col), F.col(col).cast("double"))


def risk_level(scored: DataFrame) -> DataFrame:
    return scored.select("id", risk_expr(F.col("prediction"), F.col("confidence")).alias("risk_level"))


def search_log(scored: DataFrame, label: str | None = "Positive", min_conf: float = 0.7, pattern: str = "pt-0") -> DataFrame:
    cond = (F.col("confidence") >= F.lit(min_conf)) & F.col("patient_id").rlike("(?i)" + pattern)
    if label is not None:
        cond = cond & (F.col("prediction_label") == F.lit(label))
    return scored.filter(cond).select("id", "patient_id", "prediction_label", "confidence")


def log_overview(scored: DataFrame) -> DataFrame:
    per_label = scored.groupBy("prediction_label").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("prediction") == 1).alias("pos"),
        count_if(F.col("prediction") == 0).alias("neg"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
    )
    return per_label.agg(
        F.sum("n").cast("bigint").alias("total"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.try_divide(F.sum("conf_sum"), F.sum("conf_n")).alias("mean_confidence"),
        F.map_from_entries(F.collect_list(F.struct("prediction_label", F.col("n").cast("bigint")))).alias("label_counts"),
    )


def prediction_timeline(scored_t: DataFrame) -> DataFrame:
    return scored_t.groupBy(F.to_date("t").alias("day"), "prediction_label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def confidence_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Equal bins on [0, 1]; bin k holds (k-1)/bins <= c < k/bins, and 1.0 is in the last."""
    c = F.col("confidence")
    guess = F.floor(c * bins).cast("int") + 1

    def lower_of(k):
        return (k - 1).cast("double") / F.lit(float(bins))

    fixed = F.when(c < lower_of(guess), guess - 1).when(c >= lower_of(guess + 1), guess + 1).otherwise(guess)
    counts = (
        scored.filter(c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1))
        .select(F.least(fixed, F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def risk_by_band(scored: DataFrame) -> DataFrame:
    banded = scored.select(dashboard_band(F.col("age")).alias("band"), "prediction_label").filter(F.col("band").isNotNull())
    agg = banded.groupBy("band").agg(
        count_if(F.col("prediction_label") == "Positive").alias("positive"),
        count_if(F.col("prediction_label") == "Negative").alias("negative"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    return agg.withColumn("positive_percent", rnd(F.col("positive") * F.lit(100.0) / F.col("total"), 1))


def correlation_matrix(scored: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one pass.

    Uses centred co-moments (regr_sxy, regr_sxx, regr_syy), which stay accurate for
    large values; a constant variable or fewer than 2 rows gives NULL.
    """
    cols = [clean(v).alias(v) for v in variables]
    base = scored.select(*cols)
    aggs = []
    pairs = list(combinations(variables, 2))
    for x, y in pairs:
        aggs += [
            F.regr_count(F.col(y), F.col(x)).alias(f"n|{x}|{y}"),
            F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy|{x}|{y}"),
            F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx|{x}|{y}"),
            F.regr_syy(F.col(y), F.col(x)).alias(f"syy|{x}|{y}"),
        ]
    for v in variables:
        aggs += [F.count(F.col(v)).alias(f"n|{v}|{v}"), F.var_pop(F.col(v)).alias(f"var|{v}")]
    wide = base.agg(*aggs)
    rows = []
    for x, y in pairs:
        n = F.col(f"`n|{x}|{y}`")
        r = F.try_divide(F.col(f"`sxy|{x}|{y}`"), F.sqrt(F.col(f"`sxx|{x}|{y}`") * F.col(f"`syy|{x}|{y}`")))
        r = F.when(n >= 2, r)
        for a, b in ((x, y), (y, x)):
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.cast("bigint").alias("n"), r.alias("r")))
    for v in variables:
        n = F.col(f"`n|{v}|{v}`")
        r = F.when((n >= 2) & (F.col(f"`var|{v}`") > 0), F.lit(1.0))
        rows.append(F.struct(F.lit(v).alias("x"), F.lit(v).alias("y"), n.cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def top_correlated(correlations: DataFrame, target: str = "prediction", k: int = 3, features=SCREENING_FEATURES) -> DataFrame:
    order = F.create_map(*[item for i, f in enumerate(features) for item in (F.lit(f), F.lit(i))])
    cand = correlations.filter((F.col("y") == target) & F.col("x").isin(*features)).withColumn("_pos", order[F.col("x")])
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("_pos"))
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"), F.col("x").alias("feature"), "r"
    )


def system_health(scored_t: DataFrame, as_of: str, recent: int = 50, band: float = 0.05) -> DataFrame:
    """One health row: recent counts, rates, status, uptime and confidence trend."""
    end = F.lit(as_of).cast("timestamp")
    t = F.col("t")
    totals = scored_t.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(t > end - F.make_dt_interval(F.lit(0), F.lit(1))).alias("last_hour"),
        count_if(t > end - F.make_dt_interval(F.lit(0), F.lit(24))).alias("last_24h"),
        count_if(t > end - F.make_dt_interval(F.lit(7))).alias("last_7d"),
        F.count_distinct(F.hour(t)).alias("hours"),
        F.min(t).alias("first"),
        F.max(t).alias("last"),
        F.avg("confidence").alias("overall_confidence"),
    )
    newest = scored_t.orderBy(t.desc(), F.col("id").desc()).limit(recent).agg(F.avg("confidence")).scalar()
    span_hours = (F.unix_micros(F.col("last")) - F.unix_micros(F.col("first"))) / F.lit(3_600_000_000.0)
    rc, oc = F.col("recent_confidence"), F.col("overall_confidence")
    return totals.withColumn("recent_confidence", newest).select(
        F.col("total").cast("bigint").alias("total"),
        "last_hour",
        "last_24h",
        "last_7d",
        F.try_divide(F.col("total").cast("double"), F.col("hours")).alias("avg_per_hour"),
        F.when(span_hours > 0, F.col("total") / span_hours).otherwise(F.lit(0.0)).alias("rate_per_hour"),
        F.when(F.col("last_24h") > 0, F.lit("HEALTHY")).otherwise(F.lit("INACTIVE")).alias("status"),
        F.floor((F.unix_micros(end) - F.unix_micros(F.col("first"))) / F.lit(86_400_000_000)).cast("bigint").alias("uptime_days"),
        "recent_confidence",
        "overall_confidence",
        F.when(rc < oc - F.lit(band), F.lit("DECREASING")).when(rc > oc + F.lit(band), F.lit("INCREASING")).otherwise(F.lit("STABLE")).alias("trend"),
    )


# Data quality ----------------------------------------------------------------------


def _long(df: DataFrame, features=SCREENING_FEATURES) -> DataFrame:
    items = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), clean(f).alias("value")) for f in features]))
    return df.select(items.alias("kv")).select("kv.feature", "kv.value")


def quality_profile(sample: DataFrame, features=SCREENING_FEATURES) -> DataFrame:
    """Missing, outlier and range checks per feature of a sample, with the overall score."""
    values = _long(sample, features)
    size = sample.count()
    stats = values.groupBy("feature").agg(
        count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
    )
    rules = sample.sparkSession.createDataFrame(
        [(f, float(lo), float(hi)) for f, (lo, hi) in VALID_RANGES.items()], "feature string, lo double, hi double"
    )
    bounds = stats.select(
        "feature",
        (F.col("q")[0] - F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("low_fence"),
        (F.col("q")[1] + F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("high_fence"),
    ).join(F.broadcast(rules), "feature", "left")
    v = F.col("value")
    counts = values.join(F.broadcast(bounds), "feature").groupBy("feature").agg(
        count_if((v < F.col("low_fence")) | (v > F.col("high_fence"))).alias("outliers"),
        count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("range_violations"),
    )
    rows = F.lit(size).cast("double")
    prof = stats.join(counts, "feature").select(
        "feature",
        F.col("missing").cast("bigint"),
        r4(F.col("missing") / rows).alias("missing_share"),
        rnd(F.col("mean"), 2).alias("mean"),
        rnd(F.col("std"), 2).alias("std"),
        F.col("outliers").cast("bigint"),
        r4(F.col("outliers") / rows).alias("outlier_share"),
        F.col("range_violations").cast("bigint"),
    )
    penalties = (
        F.when(F.col("missing_share") > F.lit(0.05), 1).otherwise(0)
        + F.when(F.col("outlier_share") > F.lit(0.15), 1).otherwise(0)
        + F.when(F.col("range_violations") > 0, 1).otherwise(0)
    )
    prof = prof.withColumn("penalties", penalties.cast("int"))
    total = F.sum("penalties").over(Window.partitionBy())
    score = r4(F.lit(1.0) - total / F.lit(3.0 * len(features)))
    return prof.withColumn("quality_score", score).withColumn("alert", F.col("quality_score") < F.lit(0.8))


def approx_outlier_bounds(scored: DataFrame, features=SCREENING_FEATURES, accuracy: int = 10000) -> DataFrame:
    """Interquartile fences from approximate quartiles (rank error 1/accuracy), exact counts."""
    values = _long(scored, features).filter(F.col("value").isNotNull())
    q = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
    )
    bounds = q.select(
        "feature",
        F.col("n_present").cast("bigint"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
    ).select(
        "*",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    v = F.col("value")
    counts = values.join(F.broadcast(bounds.select("feature", "lower", "upper")), "feature").groupBy("feature").agg(
        count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers")
    )
    return bounds.join(counts, "feature", "left").select(
        "feature", "n_present", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


# Training records --------------------------------------------------------------------

TRAINING_SCHEMA = (
    "record_id bigint, pregnancies double, glucose double, blood_pressure double, skin_thickness double, "
    "insulin double, bmi double, diabetes_pedigree double, age double, outcome int"
)


def validate_training(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (outcome 0/1, every feature present and >= 0) and a quarantine with the first broken rule."""
    reason = F.when(~F.col("outcome").isin(0, 1) | F.col("outcome").isNull(), F.lit("outcome is not 0 or 1"))
    for f in SCREENING_FEATURES:
        c = F.col(f)
        reason = reason.when(c.isNull() | F.isnan(c), F.lit(f"{f} is missing")).when(c < 0, F.lit(f"{f} is negative"))
    checked = records.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    return valid, checked.filter(F.col("reason").isNotNull())


def missing_mask(f: str):
    c = F.col(f)
    miss = c.isNull() | F.isnan(c)
    if f in ZERO_MEANS_MISSING:
        miss = miss | (c == 0)
    return miss


def medians(records: DataFrame) -> DataFrame:
    """One row of exact medians of present values per feature.

    Values are counted, and bucketed running sums of the counts find the middle ranks, so
    no task holds all distinct values of a feature.
    """
    present_values = records.select(*[F.when(~missing_mask(f), F.col(f)).alias(f) for f in SCREENING_FEATURES])
    counts = _long(present_values).filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_sums(quantile_bucket(counts, ["feature"], "value"), ["feature"], "_bucket", ["value"], ["n"])
    ranked = join_small(cum, counts.groupBy("feature").agg(F.sum("n").alias("total")), "feature")

    def at_rank(f: str, rank):
        holds = (F.col("feature") == f) & (F.col("cum_n") >= rank) & (F.col("cum_n") - F.col("n") < rank)
        return F.max(F.when(holds, F.col("value")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    found = ranked.agg(*[(at_rank(f, lower) * 0.5 + at_rank(f, upper) * 0.5).alias(f) for f in SCREENING_FEATURES]).first()
    # Found once, as callers use each median in several places of a plan.
    return records.sparkSession.range(1).select(*[F.lit(found[f]).cast("double").alias(f) for f in SCREENING_FEATURES])


def impute_with(records: DataFrame, meds: DataFrame) -> DataFrame:
    """Missing values (NULL, NaN, sentinel zeros) replaced by the given medians."""
    m = meds.select(F.struct(*SCREENING_FEATURES)).scalar()
    joined = records.select("*", *[m.getField(f).alias(f"_med_{f}") for f in SCREENING_FEATURES])
    return joined.select(
        *[c for c in records.columns if c not in SCREENING_FEATURES and c != "outcome"],
        *[F.when(missing_mask(f), F.col(f"_med_{f}")).otherwise(F.col(f)).alias(f) for f in SCREENING_FEATURES],
        *([F.col("outcome")] if "outcome" in records.columns else []),
    )


def impute_median(records: DataFrame) -> DataFrame:
    return impute_with(records, medians(records))


def stratified_split(records: DataFrame, label: str = "outcome", test_share_tenths: int = 2, seed: int = 42) -> DataFrame:
    """Exactly round(share x class count) test rows per class, chosen by a seeded hash.

    Rows are ranked within their class by (hash(record_id, seed), record_id); the
    rank uses hash-prefix buckets, so a large class is ranked in parallel.
    """
    hashed = records.select(
        "*",
        F.xxhash64(F.col("record_id"), F.lit(seed)).alias("_h"),
    ).withColumn("_hb", F.shiftright(F.col("_h"), 52)).withColumn("_one", F.lit(1).cast("bigint"))
    ranked = cumulative_sums(hashed, [label], "_hb", ["_h", "record_id"], ["_one"])
    sizes = records.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    n_test = F.floor((F.col("_c") * F.lit(2 * test_share_tenths) + F.lit(10)) / F.lit(20))
    joined = join_small(ranked, sizes, label)
    split = F.when(F.col("cum__one") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return joined.select(*records.columns, split.alias("split"))


def standardize_with(imputed: DataFrame, stats: DataFrame) -> DataFrame:
    """z = (v - mean) / population sd, 0 for a constant column."""
    names = [f"mean_{f}" for f in SCREENING_FEATURES] + [f"sd_{f}" for f in SCREENING_FEATURES]
    s = stats.select(F.struct(*names)).scalar()
    joined = imputed.select("*", *[s.getField(n).alias(n) for n in names])
    return joined.select(
        *[c for c in imputed.columns if c not in SCREENING_FEATURES and c != "outcome"],
        *[
            F.when(F.col(f"sd_{f}") > 0, (F.col(f) - F.col(f"mean_{f}")) / F.col(f"sd_{f}")).otherwise(F.lit(0.0)).alias(f)
            for f in SCREENING_FEATURES
        ],
        *([F.col("outcome")] if "outcome" in imputed.columns else []),
    )


def scaling_stats(imputed: DataFrame) -> DataFrame:
    return imputed.agg(
        *[F.avg(f).alias(f"mean_{f}") for f in SCREENING_FEATURES],
        *[F.stddev_pop(f).alias(f"sd_{f}") for f in SCREENING_FEATURES],
    )


def standardize(imputed: DataFrame) -> DataFrame:
    return standardize_with(imputed, scaling_stats(imputed))


# Stored fairness audits --------------------------------------------------------------

AUDIT_METRICS_SCHEMA = (
    "struct<groups: map<string, struct<sample_size: bigint, positive_rate: double, avg_confidence: double>>, "
    "disparate_impact: double, passes_80_rule: boolean>"
)


def load_report_history(audits: DataFrame) -> DataFrame:
    """Stored audits with their JSON metrics parsed into typed fields."""
    parsed = audits.select(
        "*",
        is_object("metrics").alias("parse_ok"),
        read_object("metrics", AUDIT_METRICS_SCHEMA).alias("_m"),
    )
    ok = F.col("parse_ok")
    return parsed.select(
        "id",
        "client_id",
        "timestamp",
        "model_name",
        "protected_attribute",
        "status",
        ok.alias("parse_ok"),
        F.when(ok, F.col("_m.disparate_impact")).alias("disparate_impact"),
        F.when(ok, F.col("_m.passes_80_rule")).alias("passes_80_rule"),
        F.when(ok, F.col("_m.groups")).alias("groups"),
    ).withColumn("n_groups", size_or_zero(F.col("groups")))


def newest(df: DataFrame, n: int, order) -> DataFrame:
    return top_n_per_key(df.withColumn("_all", F.lit(1)), ["_all"], order, n).drop("_all", "rank")
