"""Jobs over the fixed-schema scoring log and the labelled training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.operators import screening
from vigil.operators.sequence import top_n_per_key
from vigil.session import dataset_path, table_path
from vigil.sources.sinks import materialize, write_table
from vigil.sources.stored import StoredTables
from vigil.sources.tables import SCREENING_FEATURES, read_scoring_log, read_table

EXPORT_SCHEMA = (
    "id bigint, ts timestamp, patient_id string, pregnancies double, glucose double, blood_pressure double, "
    "skin_thickness double, insulin double, bmi double, diabetes_pedigree double, age double, prediction int, "
    "prediction_label string, confidence double, model_version string"
)
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.risk_level(read_table(spark, data_dir, "scored_subjects"))


def search_log(spark: SparkSession, data_dir: str, label: str | None = "Positive", min_conf: float = 0.7, pattern: str = "pt-0") -> DataFrame:
    return screening.search_log(read_table(spark, data_dir, "scored_subjects"), label, min_conf, pattern)


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.log_overview(read_table(spark, data_dir, "scored_subjects"))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.prediction_timeline(read_scoring_log(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.confidence_histogram(read_table(spark, data_dir, "scored_subjects"))


def risk_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.risk_by_band(read_table(spark, data_dir, "scored_subjects"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.correlation_matrix(read_table(spark, data_dir, "scored_subjects"))


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.top_correlated(screening.correlation_matrix(read_table(spark, data_dir, "scored_subjects")))


def system_health_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return screening.system_health(read_scoring_log(spark, data_dir), as_of)


def data_quality_run(spark: SparkSession, data_dir: str, n: int = 100, min_rows: int = 5, keep_reports: int = 30) -> DataFrame:
    """Profile the newest n scored subjects; keep a quality log of the newest reports."""
    scored = read_scoring_log(spark, data_dir)
    sample = top_n_per_key(scored.withColumn("_all", F.lit(1)), ["_all"], [F.col("t").desc(), F.col("id").desc()], n)
    sample = materialize(spark, sample.drop("_all", "rank"), dataset_path(spark, data_dir, "runs", "data_quality_sample"))
    if sample.count() < min_rows:
        return spark.createDataFrame(
            [],
            "feature string, missing bigint, missing_share double, mean double, std double, outliers bigint, "
            "outlier_share double, range_violations bigint, penalties int, quality_score double, alert boolean",
        )
    profile = materialize(spark, screening.quality_profile(sample), dataset_path(spark, data_dir, "runs", "data_quality_run"))
    report = profile.agg(
        F.first("quality_score").alias("quality_score"),
        F.first("alert").alias("alert"),
        F.collect_list(F.struct(*[c for c in profile.columns if c not in ("quality_score", "alert")])).alias("features"),
    ).select(F.current_timestamp().alias("timestamp"), "*")
    reports = StoredTables(spark, dataset_path(spark, data_dir, "quality_reports"))
    earlier = reports.read("quality_log")
    combined = report if earlier is None else earlier.unionByName(report)
    kept = top_n_per_key(combined.withColumn("_all", F.lit(1)), ["_all"], [F.col("timestamp").desc()], keep_reports).drop("_all", "rank")
    reports.replace({"quality_log": kept})
    return profile


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.approx_outlier_bounds(read_table(spark, data_dir, "scored_subjects"))


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring log as headered CSV and return it read back with its schema."""
    scored = read_scoring_log(spark, data_dir)
    out = scored.select(
        "id",
        F.col("t").alias("ts"),
        "patient_id",
        *[screening.clean(f).alias(f) for f in SCREENING_FEATURES],
        "prediction",
        "prediction_label",
        "confidence",
        "model_version",
    )
    path = dataset_path(spark, data_dir, "exports", "scoring_log_csv")
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records read with a fixed schema; invalid rows quarantined with a reason."""
    records = spark.read.schema(screening.TRAINING_SCHEMA).parquet(table_path(data_dir, "training_records"))
    valid, quarantine = screening.validate_training(records)
    write_table(quarantine, dataset_path(spark, data_dir, "training", "quarantine"))
    return valid


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.impute_median(read_table(spark, data_dir, "training_records"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.stratified_split(read_table(spark, data_dir, "training_records")).select("record_id", "outcome", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.standardize(screening.impute_median(read_table(spark, data_dir, "training_records")))


def load_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.load_report_history(read_table(spark, data_dir, "fairness_audits"))
