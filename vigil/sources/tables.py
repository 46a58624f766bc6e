"""Readers for the monitoring tables.

Every table is Parquet, one folder or file per table below a data folder. Readers
only declare what to read; Catalyst pushes filters and column pruning to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsonx import class_of, parse_object
from vigil.session import table_path

# Feature columns of the fixed-schema screening model, in table column order.
SCREENING_FEATURES = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "diabetes_pedigree",
    "age",
)
# Screening features where a zero means "not measured".
ZERO_MEANS_MISSING = ("glucose", "blood_pressure", "skin_thickness", "insulin", "bmi")


# Fact tables whose scans feed CPU-heavy work (JSON parsing, scoring, explanations).
FACT_TABLES = ("tracked_predictions", "outcome_reports", "scored_subjects", "training_records")


def spread(df: DataFrame) -> DataFrame:
    """Use every task slot for an input that arrives in fewer splits than slots.

    A large log arrives in thousands of splits and is left alone; a small file with a
    single row group would otherwise be parsed by one task. Filters and column
    pruning still reach the scan below the repartition.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if name in FACT_TABLES else df


def _heading(text):
    """A heading without case, blanks, underscores and a last "function" (of the diabetes pedigree)."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, "[\\s_\ufeff]", "")), "function$", "")


def read_feature_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """The eight features from headered CSV files, as doubles, whatever the order and case of their columns.

    Each file's first line says where its columns are; lines equal to it are headings too.
    Other columns are left out, a missing one is NULL, and so is a value that is empty or
    no number. Files are split and read by the executors; a quoted value has no line breaks.
    """
    lines = spark.read.text(list(paths)).select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("number", F.monotonically_increasing_id())
    headings = first.groupBy("file_path").agg(F.min_by("value", "number").alias("heading"))
    # One row: how many columns the widest file has.
    width = headings.agg(F.max(F.size(F.split("heading", ",")))).first()[0] or 1
    row = ", ".join(f"c{i} string" for i in range(width))

    def values(text: str):
        fields = F.from_csv(text, row)
        return F.array(*[fields[f"c{i}"] for i in range(width)])

    places = headings.select("file_path", "heading", F.transform(values("heading"), _heading).alias("names"))
    data = lines.join(places, "file_path").where("value != heading AND trim(value) != ''").select("names", values("value").alias("found"))
    return data.select(*[F.get("found", (F.array_position("names", f.replace("_", "")) - 1).cast("int")).try_cast("double").alias(f) for f in SCREENING_FEATURES])


def read_reports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON report files (one object per line or a JSON array per file) with a fixed schema.

    A missing path gives no rows; corrupt records are kept with NULL fields
    (PERMISSIVE mode) and their text in ``_corrupt_record``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema + ", _corrupt_record string")
    return (
        spark.read.schema(schema + ", _corrupt_record string")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Prediction log with its JSON columns parsed once into maps.

    Adds ``features_map``, ``prediction_map`` and ``predicted_class``.
    """
    parsed = log.select(
        "*",
        parse_object("features").alias("features_map"),
        parse_object("prediction").alias("prediction_map"),
    )
    return parsed.withColumn("predicted_class", class_of(F.col("prediction_map")))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked prediction log, raw."""
    return read_table(spark, data_dir, "tracked_predictions")


def scoring_time(text_col: str = "timestamp"):
    """Naive UTC timestamp text (ISO with 'T' and fraction, or with a space) as a timestamp."""
    return F.concat(F.col(text_col), F.lit("Z")).try_cast("timestamp")


def read_scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-schema scoring log with its timestamp text parsed as UTC (column ``t``)."""
    return read_table(spark, data_dir, "scored_subjects").withColumn("t", scoring_time())
