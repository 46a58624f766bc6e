"""Toxicity and quality scores of texts from factorisation machines.

Toxicity looks at the terms of a text, so that pairs such as an insult and a group's
name weigh more than both alone. Quality also looks at statistics of the text's
structure and at its stated length.

Null and empty texts are scored as texts without words. Ids, languages, sources and
labels are never features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.factorization import BUCKETS, FactorizationMachine, distinct_features, fit, informative_buckets
from vigil.llm.text_arrays import ALPHANUMERIC_WORDS, SPACED_WORDS, Words, byte_class, mix, slices, text_buffers, word_hashes
from vigil.llm.text_columns import documents, fold, labelled_texts, written
from vigil.session import table_path

Features = tuple[np.ndarray, np.ndarray]

_LINES = byte_class("\n")
# Byte classes whose share of a text describes its structure.
_SHARES = {
    "upper case": np.isin(np.arange(256), np.arange(0x41, 0x5B)),
    "digits": np.isin(np.arange(256), np.arange(0x30, 0x3A)),
    "symbols": np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>@^~=+_{}[]\\/"]),
    "punctuation": np.isin(np.arange(256), [ord(c) for c in ".,;:!?'\"()-"]),
    "exclamations": np.isin(np.arange(256), [ord("!")]),
    "line ends": np.isin(np.arange(256), [ord("\n")]),
    "white space": ~SPACED_WORDS,
    "non-ASCII": np.arange(256) >= 0x80,
}


def term_features(texts: pa.Array, lengths: pa.Array, known: np.ndarray | None = None) -> Features:
    """The distinct terms of each text as hashed buckets; with ``known``, only buckets that it marks.

    A term is a word, or its first four or five bytes: a stem, so that inflected forms
    never seen in training still count.
    """
    data, bounds = text_buffers(texts)
    found, ends = [], [np.zeros(1, dtype=np.int64)]
    for first, last in slices(bounds):
        words = Words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], ALPHANUMERIC_WORDS)
        rows = np.tile(np.repeat(np.arange(last - first), np.diff(words.bounds)), 3)
        hashes = np.concatenate([words.hashes(), words.hashes(4) + np.uint64(1), words.hashes(5) + np.uint64(2)])
        buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        if known is not None:
            kept = known[buckets]
            buckets, rows = buckets[kept], rows[kept]
        buckets, own = distinct_features(buckets, rows, last - first)
        found.append(buckets)
        ends.append(own[1:] + ends[-1][-1])
    return np.concatenate([np.zeros(0, dtype=np.int64), *found]), np.concatenate(ends)


def _repeated(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row, the share of its values that equal another value of the row counted before."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return np.bincount(rows[order][1:][same], minlength=len(bounds) - 1) / np.maximum(np.diff(bounds), 1)


def structure_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: shares of character classes, of repeated words, neighbours and lines, and mean word and line length."""
    size = np.maximum(np.diff(bounds), 1)
    columns = []
    for members in _SHARES.values():
        sums = np.concatenate([[0], np.cumsum(members[data])])
        columns.append((sums[bounds[1:]] - sums[bounds[:-1]]) / size)
    words, word_bounds = word_hashes(data, bounds, SPACED_WORDS)
    lines, line_bounds = word_hashes(data, bounds, _LINES)
    twice = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])[: len(words) + 1]
    n_words = np.diff(word_bounds)
    columns += [
        _repeated(words, word_bounds),
        _repeated(lines, line_bounds),
        (twice[np.maximum(word_bounds[1:] - 1, 0)] - twice[np.minimum(word_bounds[:-1], len(twice) - 1)]).clip(0) / np.maximum(n_words, 1),
        size / np.maximum(n_words, 1) / 64,
        n_words / np.maximum(np.diff(line_bounds), 1) / 512,
    ]
    return np.stack(columns, axis=1)


def quality_features(texts: pa.Array, lengths: pa.Array, known: np.ndarray | None = None) -> Features:
    """Terms, binned statistics of the structure, and the binned stated length, as hashed buckets.

    A share falls in one of 24 bins, each half again as wide as the one below.
    """
    terms, term_bounds = term_features(texts, lengths, known)
    data, bounds = text_buffers(texts)
    n = len(bounds) - 1
    statistics = [structure_statistics(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]) for i, j in slices(bounds)]
    stated = np.log2(np.maximum(np.asarray(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.float64), 0) + 1).astype(np.int64)
    bins = np.clip(np.log(np.maximum(np.concatenate([np.zeros((0, 13)), *statistics]), 1e-4) * 1e4) / np.log(1.5), 0, 23).astype(np.int64)
    binned = np.hstack([bins, stated[:, None]]) if n else np.zeros((0, 14), dtype=np.int64)
    codes = mix((np.arange(binned.shape[1]) * 1000 + binned + 1).astype(np.uint64)) % np.uint64(BUCKETS)
    rows = np.concatenate([np.repeat(np.arange(n), np.diff(term_bounds)), np.repeat(np.arange(n), binned.shape[1])])
    return distinct_features(np.concatenate([terms, codes.astype(np.int64).ravel()]), rows, n)


def train(sample: DataFrame, features: Callable[..., Features], most: int) -> FactorizationMachine:
    """Fit on a bounded sample of (text, n_chars, label).

    Executors extract the features and count them by bucket; the driver chooses at most
    ``most`` buckets and gets only those of each row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = features(batch["text"], batch["n_chars"])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch["label"]], ["buckets", "label"])

    extracted = written(sample.mapInArrow(extract, "buckets array<int>, label int"), "features")
    found = extracted.select(F.explode("buckets").alias("bucket"), "label").groupBy("bucket").agg(F.count("*").alias("rows"), F.sum("label").alias("positive"))
    counts, total = found.toArrow(), extracted.agg(F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("positive")).first()
    rows, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
    rows[counts["bucket"].to_numpy()], positive[counts["bucket"].to_numpy()] = counts["rows"].to_numpy(), counts["positive"].to_numpy()
    kept = informative_buckets(rows, positive, total["rows"], total["positive"], most)

    # Sorted, so that the fit doesn't depend on the order in which tasks end.
    chosen = extracted.select(F.array_sort(F.array_intersect("buckets", F.lit(kept.tolist()).cast("array<int>"))).alias("buckets"), "label")
    held = chosen.toArrow()
    lists, labels = held["buckets"].combine_chunks(), held["label"].to_numpy().astype(np.float64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) if len(lists) else np.zeros(0, dtype=np.int64)
    bounds, buckets = np.concatenate([[0], np.cumsum(sizes)]), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(buckets * 2654435761 % 1000003)])
    order = np.lexsort((labels, sums[bounds[1:]] - sums[bounds[:-1]], sizes))
    ends = np.concatenate([[0], np.cumsum(sizes[order])])
    return fit(buckets[np.arange(ends[-1]) + np.repeat(bounds[order] - ends[:-1], sizes[order])], ends, labels[order], kept)


def scorer(spark: SparkSession, model: FactorizationMachine, features: Callable[..., Features]) -> Callable[[str, str], Column]:
    """A column function of (text column, length column) that gives the probability of label 1."""
    shared = spark.sparkContext.broadcast(model)  # BUCKETS slots and the weights of the kept ones

    def score(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, length in texts:
            yield pa.array(shared.value.scores(*features(text, length, shared.value.slot >= 0)), pa.float64())

    score.__annotations__ = {"texts": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(score, "double")
    return lambda text, length: udf(F.col(text).cast("string"), F.col(length).cast("long"))


def toxicity_scorer(spark: SparkSession, data_dir: str) -> Callable[[str, str], Column]:
    """Learn toxicity from the labelled documents outside fold 0 of 5."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return scorer(spark, train(labelled_texts(documents(spark, data_dir), labels, "toxic", 5, 0), term_features, 1024), term_features)


def quality_scorer(spark: SparkSession, data_dir: str) -> Callable[[str, str], Column]:
    """Learn quality from the labelled documents outside fold 1 of 3."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return scorer(spark, train(labelled_texts(documents(spark, data_dir), labels, "quality", 3, 1), quality_features, 256), quality_features)


def _scored(docs: DataFrame, score: Callable[[str, str], Column], held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    return _scored(documents(spark, data_dir), toxicity_scorer(spark, data_dir), fold("doc_id", 5) == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    return _scored(documents(spark, data_dir), quality_scorer(spark, data_dir), fold("doc_id", 3) == 1)
