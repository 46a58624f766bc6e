"""Composite monitoring jobs: the per-model sweep and the retraining decision."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.functions.jsonx import parse_object
from vigil.operators import performance, retraining, screening
from vigil.operators.log_ops import latest_by
from vigil.operators.sequence import top_n_per_key
from vigil.plans import drift_jobs, fairness_jobs, log_jobs, performance_jobs
from vigil.session import dataset_path
from vigil.sources.outcomes import attach_outcomes, usable
from vigil.sources.sinks import materialize, run_id, write_run
from vigil.sources.tables import read_log, read_scoring_log, read_table

KEYS = ["client_id", "model_name"]


def monitoring_sweep(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fairness, drift and performance status of every tenant model side by side.

    Runs the fairness audit, drift alert and performance snapshot jobs (which write
    their audits, alerts and snapshots) and joins their per-model results.
    """
    # The three runs are independent Spark jobs; submitting them together lets the
    # scheduler interleave their stages.
    with ThreadPoolExecutor(max_workers=3) as pool:
        runs = [
            pool.submit(fairness_jobs.fairness_audit_run, spark, data_dir, as_of),
            pool.submit(drift_jobs.drift_alert_run, spark, data_dir, as_of),
            pool.submit(performance_jobs.performance_snapshot_run, spark, data_dir, as_of),
        ]
        fairness, drift, perf = (r.result() for r in runs)
    coverage = log_jobs.outcome_coverage(spark, data_dir)
    models = read_log(spark, data_dir).filter(F.col("model_name").isNotNull()).select(*KEYS).distinct()
    gender = fairness.filter(F.col("attribute") == "gender").select(*KEYS, F.col("status").alias("fairness_status"))
    tested = drift.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("tested_features"), F.sum(F.col("drift").cast("int")).alias("drifted_features")
    )
    result = (
        models.join(gender, KEYS, "left")
        .join(tested, KEYS, "left")
        .join(perf.select(*KEYS, "accuracy", F.col("status").alias("performance_status")), KEYS, "left")
        .join(coverage.select(*KEYS, F.col("percent").alias("coverage")), KEYS, "left")
        .select(
            *KEYS,
            "fairness_status",
            F.coalesce("tested_features", F.lit(0)).cast("bigint").alias("tested_features"),
            F.coalesce("drifted_features", F.lit(0)).cast("bigint").alias("drifted_features"),
            "accuracy",
            "performance_status",
            "coverage",
        )
    )
    return materialize(spark, result, dataset_path(spark, data_dir, "runs", "monitoring_sweep"))


def retrain_evaluation(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    baseline: float = 0.77,
    threshold: float = 0.05,
    min_quality: float = 0.7,
    volume: int = 500,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Whether each tenant model should be retrained, with its triggers.

    Severe triggers: accuracy of the newest labelled predictions degraded against
    the baseline; latest stored drift alert HIGH or CRITICAL; quality score of the
    newest scored subjects below ``min_quality``. More than ``volume`` predictions
    adds an INFO trigger only. Two or more severe triggers make it urgent. Models
    due for retraining get an alert row in the retraining alert log. ``labelled`` is the
    labelled log, if there is one already.
    """
    if labelled is None:
        labelled = attach_outcomes(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports")).labelled
    current = performance.current_performance(labelled, as_of)
    degradation = performance.baseline_degradation(current, baseline, threshold)
    drift = latest_by(read_table(spark, data_dir, "drift_alerts"), KEYS, "timestamp", ["severity"], "drift_")

    scored = read_scoring_log(spark, data_dir)
    sample = top_n_per_key(scored.withColumn("_all", F.lit(1)), ["_all"], [F.col("t").desc(), F.col("id").desc()], 100)
    quality = screening.quality_profile(sample.drop("_all", "rank")).agg(F.first("quality_score")).scalar()

    base = current.select(*KEYS, "total").join(degradation.select(*KEYS, "accuracy", "degraded", "severity"), KEYS, "left")
    base = base.join(drift, KEYS, "left").withColumn("quality_score", quality)
    trigger = F.struct
    triggers = F.array_compact(
        F.array(
            F.when(
                F.col("degraded"),
                trigger(F.lit("performance_degradation").alias("type"), F.col("severity").alias("severity"),
                        F.format_string("accuracy %.4f below baseline %.2f", F.col("accuracy"), F.lit(baseline)).alias("detail")),
            ),
            F.when(
                F.col("drift_severity").isin("HIGH", "CRITICAL"),
                trigger(F.lit("data_drift").alias("type"), F.col("drift_severity").alias("severity"),
                        F.lit("latest drift alert").alias("detail")),
            ),
            F.when(
                F.col("quality_score") < F.lit(min_quality),
                trigger(F.lit("data_quality").alias("type"), F.lit("HIGH").alias("severity"),
                        F.format_string("quality score %.4f", F.col("quality_score")).alias("detail")),
            ),
            F.when(
                F.col("total") > F.lit(volume),
                trigger(F.lit("data_volume").alias("type"), F.lit("INFO").alias("severity"),
                        F.format_string("%d predictions logged", F.col("total")).alias("detail")),
            ),
        )
    )
    with_triggers = base.withColumn("triggers", triggers)
    severe = F.size(F.filter("triggers", lambda t: t["severity"] != "INFO"))
    result = with_triggers.select(
        *KEYS,
        "accuracy",
        F.coalesce("drift_severity", F.lit("OK")).alias("drift_status"),
        "quality_score",
        "triggers",
        (severe > 0).alias("should_retrain"),
        F.when(severe >= 2, F.lit("URGENT")).when(severe == 1, F.lit("HIGH")).otherwise(F.lit("NONE")).alias("priority"),
        F.when(severe >= 2, F.lit("retrain now: several independent signals"))
        .when(severe == 1, F.concat(F.lit("retrain: "), F.get(F.filter("triggers", lambda t: t["severity"] != "INFO"), 0)["type"]))
        .otherwise(F.lit("no retraining needed"))
        .alias("recommendation"),
    )
    stored = materialize(spark, result, dataset_path(spark, data_dir, "runs", "retrain_evaluation"))
    stamp = F.lit(as_of).cast("timestamp")
    alerts = stored.filter(F.col("should_retrain")).select(
        stamp.alias("timestamp"),
        F.lit("retraining_due").alias("type"),
        F.to_json(F.struct(*KEYS, "priority", "triggers")).alias("details"),
    )
    write_run(alerts, dataset_path(spark, data_dir, "production_alerts"), run=f"at {as_of}")
    return stored


def retrain_due_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain all models that are due on their own labelled predictions, and register the results as challengers.

    All models of a run are stored in one table, a row each.
    """
    log = read_log(spark, data_dir).select("id", *KEYS, "prediction_id", "ts", "confidence", "prediction", "features")
    labelled = attach_outcomes(log, read_table(spark, data_dir, "outcome_reports")).labelled
    labelled = materialize(spark, labelled, dataset_path(spark, data_dir, "runs", "labelled_features"))
    due = retrain_evaluation(spark, data_dir, labelled=labelled).where("should_retrain").select(*KEYS)
    rows = usable(labelled).where("model_name IS NOT NULL AND actual_class != 'none'").join(due, KEYS)
    # Features are parsed last, for the rows that are learnt from or tested with.
    split = retraining.split_by_time(rows.drop("prediction")).withColumn("features_map", parse_object("features")).drop("features")
    split = materialize(spark, split, dataset_path(spark, data_dir, "runs", "retraining_rows"))
    train, test = split.where("NOT is_test"), split.where("is_test")
    run = run_id()
    path = dataset_path(spark, data_dir, "retrained_models", run)
    fitted = materialize(spark, retraining.fit(train), path)
    sizes = train.groupBy(*KEYS).agg(F.count("*").alias("n_train"), F.first("n_classes").cast("int").alias("n_classes"))
    result = sizes.join(retraining.evaluate(test, fitted), KEYS).select(*KEYS, "n_train", "n_test", "n_classes", "accuracy", "previous_accuracy")
    result = materialize(spark, result, dataset_path(spark, data_dir, "runs", "retrain_due_models"))
    events = result.select(
        F.xxhash64(*KEYS, F.lit(run)).alias("event_id"),
        *KEYS,
        F.lit("ridge_classifier").alias("model_type"),
        F.lit(run).alias("version"),
        F.lit("register").alias("event"),
        F.current_timestamp().alias("ts"),
        F.to_json(F.struct("accuracy", "previous_accuracy", "n_train", "n_test")).alias("metrics"),
        F.lit(path).alias("model_path"),
        F.lit(False).alias("is_champion"),
    )
    write_run(events, dataset_path(spark, data_dir, "retrained_events"), run=run)
    return result
