"""Drift jobs: scoring log against training records, and windows of the tenant log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.operators import drift
from vigil.session import dataset_path
from vigil.sources.sinks import materialize, write_run
from vigil.sources.tables import SCREENING_FEATURES, parse_log, read_log, read_table


def _screening_sides(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    scored = current if current is not None else read_table(spark, data_dir, "scored_subjects")
    training = read_table(spark, data_dir, "training_records")
    return drift.long_values(scored, SCREENING_FEATURES, [], drift.CURRENT).unionByName(
        drift.long_values(training, SCREENING_FEATURES, [], drift.REFERENCE)
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test per screening feature: whole scoring log against the training records."""
    tested = drift.ks_test(_screening_sides(spark, data_dir), ["feature"])
    return tested.select("feature", "n", "m", "statistic", "p_value")


def baseline_drift_run(spark: SparkSession, data_dir: str, n_current: int = 50, min_current: int = 5, threshold: float = 0.05) -> DataFrame:
    """Newest scored subjects (largest ids) against the training records, per feature.

    Records the run (time, sorted drifted features, severity) in the drift-run log,
    also when nothing drifts.
    """
    scored = read_table(spark, data_dir, "scored_subjects")
    newest = scored.orderBy(F.col("id").desc()).limit(n_current)
    newest = newest.cache()
    if newest.count() < min_current:
        newest.unpersist()
        empty = spark.createDataFrame(
            [], "feature string, n_current bigint, n_reference bigint, ks_statistic double, p_value double, drift boolean, severity string"
        )
        return empty
    tested = drift.ks_test(_screening_sides(spark, data_dir, newest), ["feature"])
    p = F.col("p_value")
    per_feature = tested.select(
        "feature",
        F.col("n").alias("n_current"),
        F.col("m").alias("n_reference"),
        F.col("statistic").alias("ks_statistic"),
        "p_value",
        (p < F.lit(threshold)).alias("drift"),
    )
    stored = materialize(spark, per_feature, dataset_path(spark, data_dir, "runs", "baseline_drift_run"))
    n_drift = F.sum(F.col("drift").cast("int")).over(Window.partitionBy())
    result = stored.withColumn(
        "severity",
        F.when(n_drift >= 3, F.lit("HIGH")).when(n_drift >= 1, F.lit("MEDIUM")).otherwise(F.lit("OK")),
    )
    run = stored.agg(
        F.array_sort(F.collect_list(F.when(F.col("drift"), F.col("feature")))).alias("drifted_features"),
        F.map_from_entries(F.collect_list(F.struct("feature", F.struct("ks_statistic", "p_value", "drift")))).alias("details"),
    ).select(
        F.current_timestamp().alias("timestamp"),
        "drifted_features",
        "details",
        F.when(F.size("drifted_features") >= 3, F.lit("HIGH"))
        .when(F.size("drifted_features") >= 1, F.lit("MEDIUM"))
        .otherwise(F.lit("OK"))
        .alias("severity"),
    )
    run.write.mode("append").parquet(dataset_path(spark, data_dir, "drift_runs"))
    return result


def drift_alert_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every numeric feature of every model, last week against the 30 days before.

    Stores a drift alert stamped ``as_of`` for each drifted feature.
    """
    result = drift.window_drift(parse_log(read_log(spark, data_dir)), as_of)
    stored = materialize(spark, result, dataset_path(spark, data_dir, "runs", "drift_alert_run"))
    stamp = F.lit(as_of).cast("timestamp")
    alerts = stored.filter(F.col("drift")).select(
        F.xxhash64("client_id", "model_name", "feature", stamp).alias("id"),
        "client_id",
        stamp.alias("timestamp"),
        "model_name",
        "feature",
        F.col("ks_statistic").alias("drift_score"),
        "severity",
    )
    write_run(alerts, dataset_path(spark, data_dir, "drift_alert_history"), run=f"at {as_of}")
    return stored


def approx_drift_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sketch-based KS estimate for every model and numeric feature."""
    return drift.approx_drift(parse_log(read_log(spark, data_dir)), as_of)


def distribution_compare(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """20-bin densities per feature for the scoring log and the training records."""
    values = _screening_sides(spark, data_dir)
    return drift.density_histograms(values, ["side", "feature"], bins).select(
        "side", "feature", "bin", "lower", "upper", "count", "density"
    )
