"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A text's set holds its runs of five words. Each register of its sketch is the smallest
hash of the set under one hash function, rounded to exponentially spaced levels; the
sketch of a union is the register-wise maximum. Texts with all registers of a band in
common meet in a bucket. Two texts at the least similarity miss each other in all buckets
with a probability of 2e-5.

No bucket is compared pair by pair:

* Texts with equal sets are one class from the start.
* Each bucket has a centre, the class with the most copies. All other classes of the
  bucket are compared with it on their full sets.
* Two classes that are still apart are compared only if they could be linked at all.
  What they share is at most what both share with their centre, plus what they share
  outside it, which small bitmaps bound. The likelihood of the two sketches then drops
  pairs that are surely less similar, and full sets decide about the rest.

Words are separated by ASCII white space, and A-Z are lower-cased. Fewer than five words
make one run. A text without words is linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_arrays import SPACED_WORDS, mix, shingle_hashes, slices, text_buffers, word_hashes
from vigil.llm.text_columns import documents, keyed, row_keys, written

SHINGLE_WORDS = 5
# A link needs 100 * shared >= LEAST_PERCENT * united.
LEAST_PERCENT = 75
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
# Ratio between the levels of a register.
BASE = 1.02
# Pairs whose sketches are e**14 times likelier at a lower similarity aren't compared.
LOG_LIKELIHOOD_MARGIN = 14.0
SIGNATURE_WORDS = 16

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: hashes of all shingles, sorted and distinct in each row, and the rows' offsets."""
    data, bounds = text_buffers(texts)
    for first, last in slices(bounds):
        words, ends = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], SPACED_WORDS)
        runs, ends = shingle_hashes(words, ends, SHINGLE_WORDS)
        sets = [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketches of non-empty sets, one row each."""
    least = np.empty((len(bounds) - 1, REGISTERS), dtype=np.uint64)
    scratch = np.empty_like(hashes)
    for k, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(hashes, multiplier, out=scratch)
        least[:, k] = np.minimum.reduceat(scratch, bounds[:-1])
    return np.floor((64 * np.log(2) - np.log(least.astype(np.float64) + 1)) / np.log(BASE)).astype("<u2")


def sketches(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text_hash, text) as doc_id, text_hash, n_shingles, set_id and registers; both null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, bounds in shingle_sets(batch["text"]):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                ids: list[int | None] = [None] * len(sizes)
                held: list[bytes | None] = [None] * len(sizes)
                if len(full):
                    for i, row in zip(full, registers(hashes, np.append(bounds[full], bounds[-1])), strict=True):
                        ids[i] = int.from_bytes(hashlib.blake2b(hashes[bounds[i] : bounds[i + 1]].tobytes(), digest_size=8).digest(), "little", signed=True)
                        held[i] = row.tobytes()
                own = batch.slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(held, pa.binary())], ["doc_id", "text_hash", "n_shingles", "set_id", "registers"]
                )
                at += len(sizes)

    return docs.select("doc_id", "text_hash", "text").mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_id long, registers binary")


def log_likelihood(similarity: np.ndarray, n: np.ndarray, m: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Of a similarity, when ``above`` and ``below`` registers of a set of n are larger and smaller than those of one of m."""
    u, v = n / (n + m), m / (n + m)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = chance(u - v * similarity), chance(v - u * similarity)
    return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))


def plausible(n: np.ndarray, m: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether sketches (one a row) of sets of n and m leave a similarity of at least the wanted one possible."""
    above, below = (first > second).sum(axis=1), (first < second).sum(axis=1)
    most = np.minimum(n / m, m / n)
    grid = np.linspace(0, 1, 41)[:, None]
    least = LEAST_PERCENT / 100
    anywhere = log_likelihood(grid * most, n, m, above, below).max(axis=0)
    wanted = log_likelihood(least + grid * np.maximum(most - least, 0), n, m, above, below).max(axis=0)
    return (wanted >= anywhere - LOG_LIKELIHOOD_MARGIN) & (100 * np.minimum(n, m) >= LEAST_PERCENT * np.maximum(n, m))


def _bucket_keys(sets: DataFrame) -> DataFrame:
    """(bucket, set_id, copies) for every band of every class."""
    size = 2 * BAND_REGISTERS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(band, F.substring(F.col("registers"), band * size + 1, F.lit(size))))
    return sets.select("set_id", "copies", F.explode(keys).alias("bucket"))


def _full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the wanted classes, from the text of one document of each."""
    chosen = sets.join(wanted, "set_id", "left_semi").select("set_id", "doc_id", "text_hash")
    match = [docs["doc_id"].eqNullSafe(chosen["doc_id"]), docs["text_hash"] == chosen["text_hash"]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [hashes[a:b].tobytes() for hashes, bounds in shingle_sets(batch["text"]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(held, pa.binary())], ["set_id", "shingles"])

    return docs.join(chosen, match).select("set_id", "text").mapInArrow(pack, "set_id long, shingles binary").dropDuplicates(["set_id"])


def _compared(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """pairs (a, b) with the sizes of both sets, what they share, and a bitmap of what only b has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, second in zip(batch["first"], batch["second"], strict=True):
                x, y = np.frombuffer(first.as_buffer(), dtype=np.uint64), np.frombuffer(second.as_buffer(), dtype=np.uint64)
                inside = x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y
                bits = np.zeros(64 * SIGNATURE_WORDS, dtype=bool)
                bits[y[~inside] % np.uint64(len(bits))] = True
                found.append((len(x), len(y), int(inside.sum()), np.packbits(bits, bitorder="little").view("<i8")))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.int64()))], ["a", "b", "n_a", "n_b", "shared", "outside"]
            )

    both = pairs.join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("second")), "b").join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("first")), "a")
    return both.select("a", "b", "first", "second").mapInArrow(compare, "a long, b long, n_a long, n_b long, shared long, outside array<long>")


def _linked(shared: Column, n: Column, m: Column) -> Column:
    return (100 + LEAST_PERCENT) * shared >= LEAST_PERCENT * (n + m)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): the smallest node of its component.

    Each round moves all larger neighbours of a node to its smallest neighbour, then all
    smaller ones; the rounds are logarithmic in the length of the longest chain. Each is
    written to shared storage.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not larger:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.join(roots, "a").where(F.col("b") > F.col("a") if larger else F.lit(True)).select(F.col("b").alias("a"), F.col("root").alias("b"))
        return moved.union(roots.select("a", F.col("root").alias("b"))).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(links.where("a != b").select("a", "b").distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        edges = written(star(star(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _with_roots(rows: DataFrame, roots: DataFrame, column: str, name: str) -> DataFrame:
    return rows.join(roots.select(F.col("node").alias(column), F.col("root").alias(name)), column, "left").withColumn(name, F.coalesce(name, column))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of linked documents (doc_id, text).

    Returns a row a document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links), kept (it has that id itself), text_hash and group_id (a number
    that the documents of a component share; null without words). A document with a null id
    has the component of those it is linked with, and is kept if that is null too.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    rows = written(sketches(docs), "sketches")
    first = F.min_by(F.struct("doc_id", "text_hash", "registers", "n_shingles"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"), first.alias("one"))
    sets = written(classes.select("set_id", "copies", "one.*"), "sets")

    buckets = _bucket_keys(sets)
    centres = buckets.groupBy("bucket").agg(F.max_by("set_id", F.struct("copies", "set_id")).alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = written(buckets.join(centres, "bucket").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct(), "stars")
    wanted = stars.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    full = written(_full_sets(docs, sets, wanted), "shingles")
    compared = written(_compared(stars, full), "compared")
    links = compared.where(_linked(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b")
    roots = components(links)

    rest = written(_compared(_open_pairs(compared, sets, roots), full), "rest")
    more = rest.where(_linked(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b")
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    grouped = _with_roots(sets.select("set_id", "doc_id"), roots, "set_id", "root")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.select("set_id", "root").join(smallest, "root").select("set_id", "component_id", F.col("root").alias("group_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash", "group_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """docs without near duplicates: of each component, one row with the smallest doc_id stays. Texts without words all stay."""
    found = written(near_duplicates(docs), "components")
    row, text = row_keys()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    survivors = found.where("group_id is not null").groupBy("group_id").agg(first).select("first.*")
    rows, names = keyed(docs)
    # The join leaves equal rows side by side, so repeated ones go without another shuffle.
    single = rows.join(survivors.select(row.alias(names[0]), text.alias(names[1])), names, "left_semi").dropDuplicates(names)
    empty = found.where("group_id is null").select(row.alias(names[0]), text.alias(names[1])).distinct()
    return single.unionByName(rows.join(empty, names, "left_semi")).select(docs.columns)


def _open_pairs(compared: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a centre, are in different components and may still be linked."""
    rows = _with_roots(compared.select("a", "b", F.col("n_b").alias("n"), "shared", "outside", _linked(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("linked")), roots, "b", "root")
    x, y = rows.where("not linked").alias("x"), rows.alias("y")
    common = sum((F.bit_count(F.col("x.outside")[k].bitwiseAND(F.col("y.outside")[k])) for k in range(SIGNATURE_WORDS)), F.lit(0))
    own = sum((F.bit_count(F.col("x.outside")[k]) for k in range(SIGNATURE_WORDS)), F.lit(0))
    # Shingles of x outside the centre that share a bit may all be y's.
    outside = common + F.when(common > 0, F.col("x.n") - F.col("x.shared") - own).otherwise(0)
    most = F.least(F.least("x.shared", "y.shared") + F.least(outside, F.col("y.n") - F.col("y.shared")), F.col("x.n"), F.col("y.n"))
    once = ~F.col("y.linked") & (F.col("x.b") >= F.col("y.b"))
    apart = [F.col("x.a") == F.col("y.a"), F.col("x.root") != F.col("y.root"), ~once, _linked(most, F.col("x.n"), F.col("y.n"))]
    pairs = x.join(y, apart).select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype="<u2").reshape(-1, REGISTERS) for c in ("first", "second"))
                kept = plausible(batch["n"].to_numpy().astype(np.float64), batch["m"].to_numpy().astype(np.float64), first, second)
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept))

    sketched = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("registers").alias("first"), F.col("n_shingles").alias("n")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("registers").alias("second"), F.col("n_shingles").alias("m")), "b"
    )
    return sketched.select("a", "b", "first", "second", "n", "m").mapInArrow(likely, "a long, b long")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(documents(spark, data_dir))
