"""Ingest the raw prediction log into a typed, day-partitioned table.

Rules shared by the batch and streaming ingest:

* features and prediction must be JSON objects; other rows go to a quarantine
  with a reason and are not written to the log;
* the three JSON columns become ``map<string,string>``; NULL or non-object metadata
  becomes an empty map;
* a NULL prediction_id gets a generated id that depends only on the row id, so it is
  the same in every run and in whichever micro-batch the row arrives;
* confidence is the stored value when not NULL (0.0 stays 0.0), else the
  prediction's numeric 'probability', else NULL;
* ``day`` is the UTC date of ts; the stored date_partition is kept as stored_day.

The batch ingest writes log and quarantine in one pass and replaces the whole table,
so a retried or restarted job never adds a second copy of any id; the streaming
ingest writes one folder per micro-batch, which a replayed batch replaces.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.jsonx import STRING_MAP, map_get, number_of, parse_object, parses

LOG_COLUMNS = [
    "id",
    "client_id",
    "prediction_id",
    "model_name",
    "ts",
    "day",
    "features",
    "prediction",
    "confidence",
    "metadata",
    "stored_day",
]
GENERATED_ID_PREFIX = "pred_auto_"


class Ingested(NamedTuple):
    log: DataFrame
    quarantine: DataFrame


def _reason(features_parse: Column, prediction_parses: Column) -> Column:
    """Why a row is set aside, NULL for good rows."""
    return F.when(~features_parse, F.lit("features is not a JSON object")).when(
        ~prediction_parses, F.lit("prediction is not a JSON object")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that the ingest sets aside, with their ``reason``, without typing the good ones."""
    return raw.filter(~(parses("features") & parses("prediction"))).withColumn("reason", _reason(parses("features"), parses("prediction")))


def prepare_log(raw: DataFrame) -> DataFrame:
    """Parse and type every row; adds ``reason`` (NULL for good rows)."""
    parsed = raw.select(
        "*",
        parse_object("features").alias("_f"),
        parse_object("prediction").alias("_p"),
        parse_object("metadata").alias("_m"),
    )
    reason = _reason(F.col("_f").isNotNull(), F.col("_p").isNotNull())
    confidence = F.coalesce(F.col("confidence"), number_of(map_get(F.col("_p"), "probability")))
    return parsed.select(
        "id",
        "client_id",
        F.coalesce(F.col("prediction_id"), F.concat(F.lit(GENERATED_ID_PREFIX), F.col("id").cast("string"))).alias(
            "prediction_id"
        ),
        "model_name",
        "ts",
        F.to_date(F.col("ts")).alias("day"),
        F.col("_f").alias("features_map"),
        F.col("_p").alias("prediction_map"),
        confidence.alias("confidence_filled"),
        F.coalesce(F.col("_m"), F.create_map().cast(STRING_MAP)).alias("metadata_map"),
        F.col("date_partition").alias("stored_day"),
        reason.alias("reason"),
        F.col("features").alias("raw_features"),
        F.col("prediction").alias("raw_prediction"),
    )


def split_log(prepared: DataFrame) -> Ingested:
    good = prepared.filter(F.col("reason").isNull()).select(
        "id",
        "client_id",
        "prediction_id",
        "model_name",
        "ts",
        "day",
        F.col("features_map").alias("features"),
        F.col("prediction_map").alias("prediction"),
        F.col("confidence_filled").alias("confidence"),
        F.col("metadata_map").alias("metadata"),
        "stored_day",
    )
    bad = prepared.filter(F.col("reason").isNotNull()).select(
        "id", "client_id", "model_name", "ts", "raw_features", "raw_prediction", "reason"
    )
    return Ingested(good, bad)


def ingest_predictions(raw: DataFrame) -> Ingested:
    return split_log(prepare_log(raw))


def stored_rows(prepared: DataFrame) -> DataFrame:
    """Rows of log and quarantine together, told apart by ``status``: ok or quarantined."""
    return prepared.select(
        "id",
        "client_id",
        "prediction_id",
        "model_name",
        "ts",
        F.col("features_map").alias("features"),
        F.col("prediction_map").alias("prediction"),
        F.col("confidence_filled").alias("confidence"),
        F.col("metadata_map").alias("metadata"),
        "stored_day",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("raw_features")).alias("raw_features"),
        F.when(F.col("reason").isNotNull(), F.col("raw_prediction")).alias("raw_prediction"),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        # Quarantined rows share one folder; only the log is split by day.
        F.when(F.col("reason").isNull(), F.col("day")).alias("day"),
    )


def write_ingested(raw: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the whole ingest in one pass: ``status=ok`` (the log) and ``status=quarantined``.

    Rows are range-partitioned on (day, client_id, ts) and sorted, so each task writes a
    few day folders, files stay large, and tenant and time min/max statistics let later
    scans skip files. The ranges come from the raw rows, so each row is parsed once only.
    """
    n = partitions or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored_rows(prepare_log(raw.repartitionByRange(n, F.to_date("ts"), "client_id", "ts")))
    (
        rows.sortWithinPartitions("status", "day", "client_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status", "day")
        .format("parquet")
        .save(path)
    )


def read_ingested_log(spark, path: str) -> DataFrame:
    """The ingested log (status=ok) as a day-partitioned table."""
    return spark.read.option("basePath", path).parquet(path.rstrip("/") + "/status=ok").select(*LOG_COLUMNS)


def quarantined(stored: DataFrame) -> DataFrame:
    return stored.where("status = 'quarantined'").select(
        "id", "client_id", "model_name", "ts", "raw_features", "raw_prediction", "reason"
    )


def read_quarantine(spark, path: str) -> DataFrame:
    """Rows set aside by the ingest; none if every row was good."""
    return quarantined(spark.read.parquet(path))
