"""Find benchmark passages in training documents with a positional inverted index.

``build_index`` cuts the documents into shards and stores, for each shard, every term
with the sorted positions of its postings. ``search`` runs phrases against all shards:
in each, a phrase's posting lists are taken from the rarest term to the most common,
shifted by the term's place in the phrase and intersected, until nothing is left or all
terms agree. No posting list leaves its shard, so frequent terms cause no shuffle.

Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased,
held as 64-bit hashes. A null or empty text has no words and no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_arrays import ALPHANUMERIC_WORDS, slices, text_buffers, word_hashes
from vigil.llm.text_columns import documents, keyed, row_keys, written
from vigil.session import table_path

WINDOW_WORDS = 10
# Bytes of text in a shard, and empty positions between two documents of a shard.
SHARD_BYTES = 1 << 22
GAP = 64
# Benchmark items searched in one pass over the index; more items take more passes.
ITEMS_PER_PASS = 20_000

_INDEX = "shard long, doc_ids array<long>, text_hashes array<long>, n_words array<int>, terms binary, counts binary, positions binary"
_INDEX_TYPES = {
    "shard": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "text_hashes": pa.list_(pa.int64()),
    "n_words": pa.list_(pa.int32()),
    "terms": pa.binary(),
    "counts": pa.binary(),
    "positions": pa.binary(),
}


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """Write the index of all documents and return it, one row a shard.

    ``terms`` are the shard's distinct words in order, ``counts`` their numbers of
    postings and ``positions`` the postings, term by term, each as packed integers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            data, bounds = text_buffers(batch["text"])
            for first, last in slices(bounds, SHARD_BYTES):
                parts = [word_hashes(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], ALPHANUMERIC_WORDS) for i, j in ((first + a, first + b) for a, b in slices(bounds[first : last + 1]))]
                words = np.concatenate([p[0] for p in parts])
                sizes = np.concatenate([np.diff(p[1]) for p in parts])
                order = np.argsort(words, kind="stable")
                heads = np.flatnonzero(np.concatenate([[True], words[order][1:] != words[order][:-1]])[: len(words)])
                places = (np.arange(len(words)) + GAP * np.repeat(np.arange(len(sizes)), sizes))[order]
                values = [
                    shard,
                    batch["doc_id"][first:last].to_pylist(),
                    batch["text_hash"][first:last].to_pylist(),
                    sizes,
                    words[order][heads].tobytes(),
                    np.diff(np.append(heads, len(words))).astype(np.int32).tobytes(),
                    places.astype(np.int32).tobytes(),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, _INDEX_TYPES.values(), strict=True)], list(_INDEX_TYPES))
                shard += 1

    chosen = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))
    return written(chosen.mapInArrow(index, _INDEX), "positions")


class _Shard:
    """The posting lists of one row of the index."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.counts = np.frombuffer(row["counts"], dtype=np.int32)
        self.ends = np.cumsum(self.counts)
        self.positions = np.frombuffer(row["positions"], dtype=np.int32)

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term its place in ``terms`` and its number of postings, 0 if the shard lacks it."""
        if not len(self.terms):
            return np.zeros(terms.shape, dtype=np.int64), np.zeros(terms.shape, dtype=np.int32)
        places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return places, np.where(self.terms[places] == terms, self.counts[places], 0)

    def postings(self, place: int) -> np.ndarray:
        return self.positions[self.ends[place] - self.counts[place] : self.ends[place]]

    def phrase(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Positions where the terms at ``places`` follow one another."""
        found = None
        for offset in np.argsort(counts, kind="stable"):
            shifted = self.postings(places[offset]) - np.int32(offset)
            found = shifted if found is None else found[_contains(shifted, found)]
            if not len(found):
                break
        return found

    def near(self, places: np.ndarray, counts: np.ndarray, within: int) -> np.ndarray:
        """Positions of the rarest term with every other term at most ``within`` words away."""
        order = np.argsort(counts, kind="stable")
        found = self.postings(places[order[0]])
        for other in order[1:]:
            listed = self.postings(places[other])
            after = np.searchsorted(listed, found)
            gaps = [np.abs(listed[np.clip(after + side, 0, len(listed) - 1)] - found) for side in (-1, 0)]
            found = found[np.minimum(*gaps) <= within]
        return found


def _contains(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    places = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[places] == wanted


def _phrases(items: list, length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Runs of ``length`` words of the items by their length: terms of each run, and the item's index."""
    data, bounds = text_buffers(pa.array([r["text"] for r in items], pa.string()))
    words, ends = word_hashes(data, bounds, ALPHANUMERIC_WORDS)
    runs: dict[int, tuple[list, list]] = {}
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        size = min(length, b - a)
        if size:
            terms, own = runs.setdefault(int(size), ([], []))
            terms.append(np.lib.stride_tricks.sliding_window_view(words[a:b], size))
            own.append(np.full(b - a - size + 1, i))
    return {size: (np.concatenate(terms), np.concatenate(own)) for size, (terms, own) in runs.items()}


def search(index: DataFrame, items: list, length: int = WINDOW_WORDS, within: int | None = None) -> DataFrame:
    """Matches of at most ``ITEMS_PER_PASS`` items (item_id, text) in all shards.

    Every run of ``length`` words of an item is a phrase; a shorter item is one phrase.
    With ``within`` (less than the gap between documents), a phrase matches wherever its
    terms are at most that many words from its rarest one, in any order.

    Returns a row for each document and item with a match: shard, place (of the document
    in its shard), item_id, and starts and ends of the matches in words.
    """
    shared = index.sparkSession.sparkContext.broadcast((_phrases(items, length), [r["item_id"] for r in items]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, ids = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                shard, sizes = _Shard(row), np.array(row["n_words"], dtype=np.int64)
                firsts = np.concatenate([[0], np.cumsum(sizes + GAP)])
                found: dict[tuple[int, int], list] = {}
                for size, (terms, own) in phrases.items():
                    places, counts = shard.lists(terms)
                    for k in np.flatnonzero(counts.min(axis=1) > 0):
                        hits = shard.phrase(places[k], counts[k]) if within is None else shard.near(places[k], counts[k], within)
                        for hit, doc in zip(hits, np.searchsorted(firsts, hits, side="right") - 1, strict=True):
                            found.setdefault((int(doc), int(own[k])), []).append((int(hit - firsts[doc]), size if within is None else 1))
                if found:
                    yield pa.RecordBatch.from_pydict(
                        {
                            "shard": pa.array([row["shard"]] * len(found), pa.int64()),
                            "place": pa.array([doc for doc, _ in found], pa.int32()),
                            "item_id": pa.array([None if ids[i] is None else str(ids[i]) for _, i in found], pa.string()),
                            "starts": pa.array([[s for s, _ in spans] for spans in found.values()], pa.list_(pa.int32())),
                            "ends": pa.array([[s + n for s, n in spans] for spans in found.values()], pa.list_(pa.int32())),
                        }
                    )

    return index.select("shard", "n_words", "terms", "counts", "positions").mapInArrow(match, "shard long, place int, item_id string, starts array<int>, ends array<int>")


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted (start, end) spans."""

    def step(done: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["n"] + more).cast("long").alias("n"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), step, lambda done: done["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits of the benchmark's items in every document.

    Returns a row a document: doc_id, n_words, n_hit (words inside a match), n_items,
    items_sha256 (of the sorted item ids), contaminated, items, text_hash. Items with a
    null id count as hits but aren't listed; repeated items count once.
    """
    index = build_index(docs)
    found, block = None, []
    items = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    while True:
        item = next(items, None)
        if item is not None:
            block.append(item)
        if len(block) == ITEMS_PER_PASS or (item is None and (block or found is None)):
            hits = search(index, block)
            found, block = hits if found is None else found.unionByName(hits), []
        if item is None:
            break
    spans = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))))))
    by_doc = found.groupBy("shard", "place").agg(F.array_sort(F.collect_set("item_id")).alias("items"), _covered(spans).alias("n_hit"))
    rows = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("place", "doc"))
    items_or_none = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(by_doc, ["shard", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_or_none).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_or_none).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        items_or_none.alias("items"),
        F.col("doc.text_hashes").alias("text_hash"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that hold a benchmark passage."""
    row, text = row_keys()
    rows, names = keyed(docs)
    leaked = written(contamination(docs, benchmark).where("contaminated").select(row.alias(names[0]), text.alias(names[1])).distinct(), "leaks")
    return rows.join(leaked, names, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    return contamination(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
