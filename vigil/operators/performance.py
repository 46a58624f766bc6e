"""Classification performance per model from attached outcomes.

Inputs are usable labelled rows (predicted_class and actual_class both readable,
see :func:`vigil.sources.outcomes.usable`). Every metric is computed from one
aggregate of (key, actual, predicted) counts, which is read once, so the large input
is scanned once too. Everything after it works on at most classes² rows per model.

A ratio with a zero denominator is 0. Ratios are rounded to 4 places half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.numeric import count_if, f1, r4, safe_div
from vigil.operators.sequence import top_n_per_key
from vigil.sources.outcomes import usable

KEYS = ["client_id", "model_name"]
# Default alert thresholds per metric (snapshot column, metric name, threshold).
THRESHOLDS = [
    ("accuracy", "accuracy", 0.80),
    ("precision_score", "precision", 0.75),
    ("recall_score", "recall", 0.75),
    ("f1_score", "f1_score", 0.75),
]


def pair_counts(rows: DataFrame) -> DataFrame:
    """(key, actual, predicted) -> n over usable rows with a model name."""
    return (
        rows.filter(F.col("model_name").isNotNull())
        .groupBy(*KEYS, F.col("actual_class").alias("actual"), F.col("predicted_class").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Dense actual-by-predicted counts per key, zeros included."""
    cell = "struct<predicted:string,n:bigint>"
    parts = F.array(
        F.struct(F.col("actual").alias("class"), F.struct("predicted", "n").cast(cell).alias("cell")),
        F.struct(F.col("predicted").alias("class"), F.lit(None).cast(cell).alias("cell")),
    )
    rows = counts.select(*KEYS, F.inline(parts)).groupBy(*KEYS, "class").agg(F.collect_list("cell").alias("cells"))
    rows = rows.withColumn("classes", F.collect_list("class").over(Window.partitionBy(*KEYS)))
    zeros = F.transform("classes", lambda c: F.struct(c.alias("predicted"), F.lit(0).cast("bigint").alias("n")))
    return (
        rows.select(*KEYS, F.col("class").alias("actual"), F.inline(F.concat("cells", zeros)))
        .groupBy(*KEYS, "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def per_class(counts: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One-vs-rest counts per (key, class): support, predicted, correct.

    Sums of the ``carried`` columns are kept with the actual class.
    """
    none = F.lit(0).cast("bigint")
    hit = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(none)
    names = ("class", "support", "predicted", "correct", *carried)
    of_actual = (F.col("actual"), F.col("n"), none, hit, *map(F.col, carried))
    of_predicted = (F.col("predicted"), none, F.col("n"), none, *[none for _ in carried])
    parts = F.array(*[F.struct(*[v.alias(name) for v, name in zip(values, names)]) for values in (of_actual, of_predicted)])
    return counts.select(*KEYS, F.inline(parts)).groupBy(*KEYS, "class").agg(*[F.sum(c).alias(c) for c in names[1:]])


def _class_ratios(classes: DataFrame) -> DataFrame:
    """``per_class`` rows with their rounded precision and recall, and f1 from these."""
    return classes.select(
        "*",
        r4(safe_div(F.col("correct"), F.col("predicted"))).alias("precision"),
        r4(safe_div(F.col("correct"), F.col("support"))).alias("recall"),
    ).withColumn("f1_score", r4(f1(F.col("precision"), F.col("recall"))))


def _key_totals() -> list[Column]:
    """Aggregates of ``per_class`` rows per key: usable rows, number of classes, greatest class and,
    where there are two classes, the counts of the binary table with the greatest as positive."""
    greatest = {c: F.max_by(c, "class") for c in ("support", "predicted", "correct")}
    return [
        F.sum("support").alias("usable"),
        F.count("class").alias("n_classes"),
        F.max("class").alias("positive_class"),
        greatest["correct"].alias("tp"),
        F.min_by("correct", "class").alias("tn"),
        (greatest["predicted"] - greatest["correct"]).alias("fp"),
        (greatest["support"] - greatest["correct"]).alias("fn"),
    ]


def _binary_ratios(tp, tn, fp, fn):
    n = tp + tn + fp + fn
    p = safe_div(tp, tp + fp)
    r = safe_div(tp, tp + fn)
    return {
        "accuracy": r4(safe_div(tp + tn, n)),
        "precision": r4(p),
        "recall": r4(r),
        "f1_score": r4(f1(p, r)),
        "specificity": r4(safe_div(tn, tn + fp)),
    }


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Keys with exactly two classes; the positive class sorts last."""
    cells = per_class(counts).groupBy(*KEYS).agg(*_key_totals()).filter(F.col("n_classes") == 2)
    c = F.col
    ratios = _binary_ratios(c("tp"), c("tn"), c("fp"), c("fn"))
    return cells.select(*KEYS, "positive_class", "tp", "tn", "fp", "fn", *[v.alias(k) for k, v in ratios.items()])


def multiclass_metrics(counts: DataFrame) -> DataFrame:
    """One-vs-rest metrics per class; f1 from the rounded precision and recall."""
    key = Window.partitionBy(*KEYS)
    accuracy = r4(safe_div(F.sum("correct").over(key), F.sum("support").over(key)))
    return _class_ratios(per_class(counts)).select(
        *KEYS, "class", "support", "predicted", "precision", "recall", "f1_score", accuracy.alias("accuracy")
    )


def period_metrics(classes: DataFrame) -> DataFrame:
    """Snapshot metrics per key from its ``per_class`` rows: binary with 2 classes, macro one-vs-rest otherwise.

    A key that only has a row without a class gets n_classes 0.
    """
    known = F.col("class").isNotNull()
    totals = _class_ratios(classes).groupBy(*KEYS).agg(
        *_key_totals(),
        F.sum("total_predictions").alias("total_predictions"),
        F.sum("with_outcomes").alias("with_outcomes"),
        r4(safe_div(F.sum("correct"), F.sum("support"))).alias("m_accuracy"),
        *[F.avg(F.when(known, F.col(c))).alias(f"m_{c}") for c in ("precision", "recall", "f1_score")],
    )
    c = F.col
    ratios = _binary_ratios(c("tp"), c("tn"), c("fp"), c("fn"))
    two, some = c("n_classes") == 2, c("n_classes") > 0
    return totals.select(
        *KEYS,
        "total_predictions",
        "with_outcomes",
        F.when(some, c("n_classes").cast("int")).alias("n_classes"),
        F.when(two, ratios["accuracy"]).when(some, c("m_accuracy")).alias("accuracy"),
        F.when(two, ratios["precision"]).otherwise(r4(c("m_precision"))).alias("precision_score"),
        F.when(two, ratios["recall"]).otherwise(r4(c("m_recall"))).alias("recall_score"),
        F.when(two, ratios["f1_score"]).otherwise(r4(c("m_f1_score"))).alias("f1_score"),
        F.when(some, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def period_performance(labelled: DataFrame, as_of: str, period_days: int = 30) -> DataFrame:
    """Performance of every model over [as_of - period_days, as_of].

    total_predictions and with_outcomes count all rows of the period; metrics use
    the usable ones. A model without usable rows gets status 'error'.
    """
    end = F.lit(as_of).cast("timestamp")
    rows = labelled.filter(
        F.col("model_name").isNotNull() & (F.col("ts") >= end - F.make_dt_interval(F.lit(period_days))) & (F.col("ts") <= end)
    )
    # Rows that aren't usable are counted together, without classes.
    usable_row = F.col("predicted_class").isNotNull() & F.col("actual_class").isNotNull()
    counts = rows.groupBy(
        *KEYS, F.when(usable_row, F.col("actual_class")).alias("actual"), F.when(usable_row, F.col("predicted_class")).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("total_predictions"), count_if(F.col("has_outcome")).alias("with_outcomes"))
    counts = counts.withColumn("n", F.when(F.col("actual").isNotNull(), F.col("total_predictions")).otherwise(F.lit(0)))
    return period_metrics(per_class(counts, ("total_predictions", "with_outcomes")))


def daily_performance(usable_rows: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per model and UTC day, for models with exactly two classes and min_rows rows."""
    day = [*KEYS, F.to_date("ts").alias("day"), "actual_class", "predicted_class"]
    counts = usable_rows.filter(F.col("model_name").isNotNull()).groupBy(*day).agg(
        F.count(F.lit(1)).alias("n"), F.sum("confidence").alias("confidence"), F.count("confidence").alias("stated")
    )
    key = Window.partitionBy(*KEYS)
    counts = counts.select(
        "*",
        F.sum("n").over(key).alias("usable"),
        F.min(F.least("actual_class", "predicted_class")).over(key).alias("negative_class"),
        F.max(F.greatest("actual_class", "predicted_class")).over(key).alias("positive_class"),
    )
    pp = F.col("predicted_class") == F.col("positive_class")
    pa = F.col("actual_class") == F.col("positive_class")
    # With two classes, each class is the least or the greatest one.
    other = (~pp & (F.col("predicted_class") != F.col("negative_class"))) | (~pa & (F.col("actual_class") != F.col("negative_class")))
    two = (F.col("negative_class") != F.col("positive_class")) & ~F.max(other).over(key)

    def cell(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    daily = counts.withColumn("two", two).filter(F.col("two") & (F.col("usable") >= min_rows)).groupBy(*KEYS, "day").agg(
        F.sum("n").alias("n"),
        cell(pp & pa).alias("tp"),
        cell(~pp & ~pa).alias("tn"),
        cell(pp & ~pa).alias("fp"),
        cell(~pp & pa).alias("fn"),
        F.try_divide(F.sum("confidence"), F.sum("stated")).alias("mean_confidence"),
    )
    c = F.col
    ratios = _binary_ratios(c("tp"), c("tn"), c("fp"), c("fn"))
    return daily.select(
        *KEYS,
        "day",
        "n",
        "tp",
        "tn",
        "fp",
        "fn",
        ratios["accuracy"].alias("accuracy"),
        ratios["precision"].alias("precision"),
        ratios["recall"].alias("recall"),
        ratios["f1_score"].alias("f1_score"),
        r4(c("mean_confidence")).alias("mean_confidence"),
    )


def current_performance(labelled: DataFrame, as_of: str, n: int = 100) -> DataFrame:
    """Accuracy and mean confidence of each model's newest n usable rows."""
    rows = labelled.filter(F.col("model_name").isNotNull())
    volumes = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        count_if(F.col("ts") > F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(24))).alias("last_24h"),
    )
    usable_rows = usable(rows).select(*KEYS, "id", "ts", "confidence", (F.col("predicted_class") == F.col("actual_class")).alias("hit"))
    recent = (
        top_n_per_key(usable_rows, KEYS, [F.col("ts").desc(), F.col("id").desc()], n)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_recent"),
            F.avg(F.col("hit").cast("double")).alias("accuracy"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    return volumes.join(recent, KEYS, "left").select(
        *KEYS,
        "total",
        "last_24h",
        F.coalesce("n_recent", F.lit(0)).cast("bigint").alias("n_recent"),
        "accuracy",
        "mean_confidence",
    )


def baseline_degradation(current: DataFrame, baseline: float = 0.77, threshold: float = 0.05) -> DataFrame:
    acc = F.col("accuracy")
    degraded = acc < F.lit(baseline) - F.lit(threshold)
    return current.filter(F.col("n_recent") > 0).select(
        *KEYS,
        "accuracy",
        r4(F.lit(baseline) - acc).alias("drop"),
        degraded.alias("degraded"),
        F.when(acc < F.lit(baseline) - F.lit(0.10), F.lit("CRITICAL")).when(degraded, F.lit("HIGH")).otherwise(F.lit("OK")).alias("severity"),
        degraded.alias("alert"),
    )


def severity_of_gap(gap):
    return (
        F.when(gap > F.lit(0.15), F.lit("critical"))
        .when(gap > F.lit(0.10), F.lit("high"))
        .when(gap > F.lit(0.05), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def with_previous(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the previous one of its model (by calculated_at, then id)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*KEYS).orderBy("calculated_at", "id")
    prev = F.lag(F.struct(*[F.col(c) for c in ["id", "accuracy", "precision_score", "recall_score", "f1_score"]])).over(w)
    return snapshots.withColumn("prev", prev)


def previous_snapshot(snapshots: DataFrame) -> DataFrame:
    ranked = with_previous(snapshots)
    return ranked.select(
        "id",
        *KEYS,
        F.col("prev.id").alias("previous_id"),
        F.col("prev.accuracy").alias("previous_accuracy"),
        (F.col("accuracy") - F.col("prev.accuracy")).alias("accuracy_change"),
    )


def threshold_alerts(snapshots: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One drop alert per snapshot metric below its threshold, graded by the gap."""
    ranked = with_previous(snapshots)
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric_name"),
                F.col(col).alias("current_value"),
                F.lit(float(th)).alias("threshold_value"),
                F.col(f"prev.{col}").alias("previous_value"),
            )
            for col, name, th in thresholds
        ]
    )
    exploded = ranked.select(F.col("id").alias("snapshot_id"), *KEYS, F.explode(items).alias("m")).select(
        "snapshot_id", *KEYS, "m.*"
    )
    below = exploded.filter(F.col("current_value").isNotNull() & (F.col("current_value") < F.col("threshold_value")))
    gap = F.col("threshold_value") - F.col("current_value")
    return below.select(
        "snapshot_id",
        *KEYS,
        "metric_name",
        F.concat(F.col("metric_name"), F.lit("_drop")).alias("alert_type"),
        "current_value",
        "threshold_value",
        severity_of_gap(gap).alias("severity"),
        "previous_value",
    )


def snapshot_alerts(current: DataFrame, history: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Alerts for freshly computed snapshots, carrying the latest stored value.

    ``current`` has one row per model (period_performance); ``history`` is the
    stored snapshot table, whose latest row per model is the previous snapshot.
    """
    previous = history.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c, _, _ in thresholds]), F.struct("calculated_at", "id")).alias("prev")
    )
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric_name"),
                F.col(col).alias("current_value"),
                F.lit(float(th)).alias("threshold_value"),
                F.col(f"prev.{col}").alias("previous_value"),
            )
            for col, name, th in thresholds
        ]
    )
    exploded = current.join(previous, KEYS, "left").select(*KEYS, F.explode(items).alias("m")).select(*KEYS, "m.*")
    below = exploded.filter(F.col("current_value").isNotNull() & (F.col("current_value") < F.col("threshold_value")))
    gap = F.col("threshold_value") - F.col("current_value")
    return below.select(
        *KEYS,
        "metric_name",
        F.concat(F.col("metric_name"), F.lit("_drop")).alias("alert_type"),
        "current_value",
        "threshold_value",
        severity_of_gap(gap).alias("severity"),
        "previous_value",
    )


def calibration(rows: DataFrame) -> DataFrame:
    """Confidence against accuracy in ten equal bins per model, and the mean gap between them over all bins.

    Rows whose stored confidence isn't in [0, 1] are left out; 1.0 is in the last bin. The gaps
    are added up as decimals, so the error doesn't depend on the order of the rows.
    """
    edges = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    stated = rows.where("model_name IS NOT NULL AND confidence BETWEEN 0 AND 1")
    hit = F.col("predicted_class") == F.col("actual_class")
    bins = stated.groupBy(*KEYS, (F.size(F.filter(edges, lambda edge: edge <= F.col("confidence"))) + 1).alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(hit.cast("double")).alias("accuracy"),
        F.abs(count_if(hit) - F.sum(F.col("confidence").cast("decimal(16,15)"))).alias("gap"),
    )
    model = Window.partitionBy(*KEYS)
    return bins.withColumn("calibration_error", F.sum("gap").over(model).cast("double") / F.sum("n").over(model)).drop("gap")
