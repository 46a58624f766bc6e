"""Language identification with n-gram filters that answer for all languages at once.

A text's n-grams are runs of four bytes that start in or just before a word (A-Z
lower-cased, other ASCII turned into spaces). One Bloom filter holds the common n-grams
of every learned language: each slot is a mask with one bit a language, and the AND of
an n-gram's slots gives all languages that contain it. For each language, the number of
a text's n-grams that it contains is corrected for the false positives that the filter's
load makes expected; the language with the largest corrected count is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_arrays import mix, slices, text_buffers
from vigil.llm.text_columns import documents, fold, unused

SLOTS = 1 << 20
PROBES = 3
# An n-gram belongs to a language if it makes up at least this share of the language's
# n-grams; so a language has at most 20,000 of them.
LEAST_SHARE = 5e-5
# Distinct labelled texts to learn a language from, about as many at most.
TEXTS_PER_LANGUAGE = 4000

_LETTERS = np.full(256, ord(" "), dtype=np.uint32)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts as numbers, and the n + 1 offsets of each text's n-grams."""
    letters = np.full(len(data) + 3 * (len(bounds) - 1) + 3, ord(" "), dtype=np.uint32)
    # A text is preceded by one space and followed by two, so no n-gram spans two texts.
    own = bounds + 3 * np.arange(len(bounds))
    letters[np.arange(len(data)) + np.repeat(own[:-1] - bounds[:-1] + 1, np.diff(bounds))] = _LETTERS[data]
    starts = np.flatnonzero(letters[1:-2] != ord(" "))
    grams = letters[starts] | letters[starts + 1] << np.uint32(8) | letters[starts + 2] << np.uint32(16) | letters[starts + 3] << np.uint32(24)
    return grams, np.searchsorted(starts, own)


def probes(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram."""
    x = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(x >> np.uint64(20 * k)) % np.uint64(SLOTS) for k in range(PROBES)]


@dataclass
class LanguageFilters:
    """``masks[w]`` holds the bits of languages 64 w to 64 w + 63 for every slot."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        self.false_positive = np.array([np.mean(self._bit(self.masks, i)) ** PROBES for i in range(len(self.languages))])

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def decide(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language, and the share of its n-grams that the language contains."""
        grams, offsets = ngrams(data, bounds)
        found = np.bitwise_and.reduce([self.masks[:, slots] for slots in probes(grams)])
        n = np.diff(offsets)
        shares = np.zeros((len(self.languages), len(n)))
        for i, wrong in enumerate(self.false_positive):
            sums = np.concatenate([[0], np.cumsum(self._bit(found, i), dtype=np.int64)])
            shares[i] = (sums[offsets[1:]] - sums[offsets[:-1]] - n * wrong) / np.maximum(n * (1 - wrong), 1e-9)
        return shares.argmax(axis=0), np.clip(shares.max(axis=0), 0, 1)


def learn(labelled: DataFrame) -> LanguageFilters:
    """Filters from (text, lang) rows; copies of a text count once. Languages are ordered by their number of rows, which decides ties."""
    labelled = labelled.where("lang is not null and text is not null")
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("text_hash")).count()
    counts = copies.groupBy("lang").agg(F.sum("count").alias("count"), F.count("*").alias("texts"))
    rows = sorted(counts.collect(), key=lambda r: (-r["count"], r["lang"]))  # a row a language
    languages = [r["lang"] for r in rows]
    if not languages:
        return LanguageFilters([], np.zeros((1, SLOTS), dtype=np.uint64))
    share = F.create_map(*[F.lit(x) for r in rows for x in (r["lang"], min(1.0, TEXTS_PER_LANGUAGE / r["texts"]))])
    # A text's hash decides whether it is in the sample.
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch["text"])
            names = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, last in slices(bounds, 1 << 22):
                grams, offsets = ngrams(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
                for name in set(names[first:last]):
                    own = np.repeat(names[first:last] == name, np.diff(offsets))
                    values, n = np.unique(grams[own], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(values), pa.string()), "gram": pa.array(values, pa.int64()), "n": pa.array(n, pa.int64())})

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram")
    place = {name: i for i, name in enumerate(languages)}

    def to_slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            index = frame["lang"].map(place).to_numpy(dtype=np.int64)
            bit = (np.uint64(1) << (index % 64).astype(np.uint64)).astype(np.int64)
            for slot in probes(frame["gram"].to_numpy()):
                yield pd.DataFrame({"word": index // 64, "slot": slot.astype(np.int64), "bits": bit})

    bits = common.mapInPandas(to_slots, "word long, slot long, bits long").groupBy("word", "slot").agg(F.bit_or("bits").alias("bits"))
    masks = np.zeros((len(languages) // 64 + 1, SLOTS), dtype=np.uint64)
    held = bits.toArrow()  # a row for each slot in use, of SLOTS at most for 64 languages
    masks[held["word"].to_numpy(), held["slot"].to_numpy()] = held["bits"].to_numpy().astype(np.uint64)
    return LanguageFilters(languages, masks)


def predictor(spark: SparkSession, filters: LanguageFilters) -> Column:
    """A column function of a text column: struct<lang, score>."""
    shared = spark.sparkContext.broadcast(filters)  # SLOTS masks

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for text in texts:
            data, bounds = text_buffers(text)
            parts = [model.decide(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]) for i, j in slices(bounds)]
            best = np.concatenate([np.zeros(0, dtype=np.int64), *(p[0] for p in parts)])
            score = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
            yield pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score, pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang string, score double")


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """docs with ``lang_pred`` and ``score``. A null text, one without a letter, or no learned language gives ``und`` and 0."""
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    found, letter = unused(docs, "found"), unused(docs, "letter")
    guess = docs.withColumns({found: predictor(docs.sparkSession, filters)(F.col(text).cast("string")), letter: F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))})
    return guess.withColumns(
        {"lang_pred": F.when(F.col(letter), F.col(f"{found}.lang")).otherwise("und"), "score": F.when(F.col(letter), F.col(f"{found}.score")).otherwise(0.0)}
    ).drop(found, letter)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside fold 2 of 4: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    filters = learn(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
