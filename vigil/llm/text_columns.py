"""Columns and samples shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import output_path, table_path

# Rows a classifier learns from, at most. The sample is spread over the whole table.
TRAINING_ROWS = 20_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo the number of folds. A null key is in fold -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until df has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def row_keys() -> tuple[Column, Column]:
    """Two hashes that identify a row by ``doc_id`` and ``text_hash``, null ids included."""
    return F.xxhash64("doc_id", "text_hash"), F.col("text_hash")


def keyed(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """docs with the hashes of ``row_keys`` in two new columns, and their names."""
    names = [unused(docs, "row_key"), unused(docs, "text_key")]
    text_hash = F.xxhash64("text")
    return docs.withColumns({names[0]: F.xxhash64("doc_id", text_hash), names[1]: text_hash}), names


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, n_chars, label) of at most ``rows`` labelled documents outside the held-out fold.

    The rows with the smallest hashes of ``doc_id`` are taken, so the sample doesn't depend
    on the order or partitioning of the tables. A document with several labels has the
    largest; null labels don't count. The ids are bounded by ``rows`` and so are broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select("text", "n_chars", "label")


def written(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder of the shared storage and read back: later steps never compute it again."""
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
