"""Prepare a training corpus: filter, deduplicate, decontaminate and pack the documents.

Each stage takes (spark, docs, data_dir), where docs has the columns of the documents
table, and is written before the next one reads it. ``data_dir`` gives the labels that
the classifiers learn from and the benchmark. All stages but the last return the rows of
docs that stay; the last returns the packed token ranges.

    python corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.classifiers import quality_scorer, toxicity_scorer
from vigil.llm.decontamination import without_leaks
from vigil.llm.near_duplicates import one_of_each
from vigil.llm.packing import pack
from vigil.llm.text_columns import documents, written
from vigil.session import build_session, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below 0.5 for toxicity."""
    return docs.where(toxicity_scorer(spark, data_dir)("text", "n_chars") < 0.5)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored at least 0.5 for quality."""
    return docs.where(quality_scorer(spark, data_dir)("text", "n_chars") >= 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ranges of all documents with their training sequences, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_quality),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
