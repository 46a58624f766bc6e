"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Candidates are sorted along a Hilbert curve and packed into blocks of one label, each
with a zone map: the least and the greatest value of every dimension. Interval arithmetic
on a zone map bounds the scores of all vectors in the block, so an anchor reads only the
blocks that can hold one of its positives, and then only those that can have scores in
one of its windows. Scores are exact, and so is the result.

Anchors are packed into blocks too. What a task holds is a block of each kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text_columns import written

SCALE = 256
# Vectors in a block of candidates and of anchors, and zone maps that are compared at a time.
BLOCK, ANCHORS, ZONES = 1024, 512, 4096
CURVE_BITS = 4
POSITIVES, NEGATIVES = 5, 5
# The least share of its positive's score that a negative has, in percent.
LEAST_PERCENT = 80

_BLOCK = "label long, first_id long, count long, ids binary, vectors binary, lows binary, highs binary"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    names, types = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types, strict=True)], list(names))


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions along the Hilbert curve of points (a row each) whose coordinates have ``bits`` bits."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns and reflections of each level
        low = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])  # bit, axis, point
    packed = np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of integers: by floating point where that is exact, which is much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector between each zone map's lows and highs."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _product(up, lows) + _product(down, highs), _product(up, highs) + _product(down, lows)


def whole_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows that take part, with ``vector`` in whole numbers and its ``curve`` position, and the number of dimensions.

    Null labels and vectors, and vectors with a null or a component that isn't finite, take
    no part. Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    found = rows.agg(F.max(F.size("embedding")), F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    size, low, high = found[0] or 0, found[1] or 0.0, found[2] or 0.0

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.zeros((batch.num_rows, size))
            for point, vector in zip(points, batch["embedding"].to_pylist(), strict=True):
                point[: len(vector)] = vector
            cells = np.minimum((points - low) / ((high - low) or 1.0) * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            whole = np.floor(points * SCALE).astype(np.int64)
            curve = curve_keys(np.maximum(cells, 0), CURVE_BITS) if batch.num_rows and size else [b""] * batch.num_rows
            columns = [batch["vec_id"], batch["label"], pa.array([v.tobytes() for v in whole], pa.binary()), pa.array(curve, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "curve"])

    return written(rows.mapInArrow(number, "vec_id long, label long, vector binary, curve binary"), "vectors"), size


def blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """vectors along the curve, in blocks of one label and at most ``rows`` vectors, with their zone maps."""

    def pack(label: int, part: list[tuple[int, bytes]]) -> tuple:
        ids, found = np.array([i for i, _ in part], dtype=np.int64), np.frombuffer(b"".join(v for _, v in part), dtype=np.int64).reshape(len(part), size)
        return (label, int(ids[0]), len(part), ids.tobytes(), found.tobytes(), found.min(axis=0).tobytes(), found.max(axis=0).tobytes())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part = None, []
        for batch in batches:
            for label, vec_id, vector in zip(batch["label"].to_pylist(), batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                if part and (label != current or len(part) == rows):
                    yield _batch([pack(current, part)], _BLOCK)
                    part = []
                current = label
                part.append((vec_id, vector))
        if part:
            yield _batch([pack(current, part)], _BLOCK)

    order = ["label", "curve", "vec_id"]
    sorted_ = vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "vec_id", "vector")
    return written(sorted_.mapInArrow(packed, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "blocks")


def _matrix(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int64).reshape(-1, size)


def zone_packs(candidates: DataFrame) -> DataFrame:
    """The zone maps of many blocks in a row, so that an anchor's bounds for all of them are one product."""
    fields = "first_block long, blocks binary, labels binary, counts binary, lows binary, highs binary"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ZONES):
                part = batch.slice(start, ZONES)
                block, label, count = (part[c].to_numpy(zero_copy_only=False) for c in ("block", "label", "count"))
                yield _batch([(int(block[0]), *(c.tobytes() for c in (block, label, count)), b"".join(part["lows"].to_pylist()), b"".join(part["highs"].to_pylist()))], fields)

    return written(candidates.select("block", "label", "count", "lows", "highs").mapInArrow(packed, fields), "zones")


def _reads_for_positives(anchors: np.ndarray, same: np.ndarray, counts: np.ndarray, least: np.ndarray, greatest: np.ndarray, _: dict) -> np.ndarray:
    """Blocks that can hold one of an anchor's best rows of its label: those that reach what enough rows reach for certain."""
    least = np.where(same, least, np.iinfo(np.int64).min)
    order = np.argsort(-least, axis=1, kind="stable")
    enough = np.cumsum(np.take_along_axis(np.where(same, counts, 0), order, axis=1), axis=1) > POSITIVES  # one of them may be the anchor
    at = np.where(enough.any(axis=1), enough.argmax(axis=1), least.shape[1] - 1)
    certain = np.take_along_axis(least, order, axis=1)[np.arange(len(anchors)), at]
    return same & (greatest >= certain[:, None])


def _windows(row: dict, anchors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positive ids and the least and greatest score of each anchor's windows (a row an anchor; empty ones last)."""
    ids, low, high = np.zeros((anchors, POSITIVES), dtype=np.int64), np.ones((anchors, POSITIVES), dtype=np.int64), np.zeros((anchors, POSITIVES), dtype=np.int64)
    for found in row["positives"]:
        i, j, score = found["position"], found["n"] - 1, found["score"]
        ids[i, j], low[i, j], high[i, j] = found["id"], -(-LEAST_PERCENT * score // 100), score
    return ids, low, high


def _reads_for_windows(anchors: np.ndarray, same: np.ndarray, _counts: np.ndarray, least: np.ndarray, greatest: np.ndarray, row: dict) -> np.ndarray:
    """Blocks of other labels that can have a score in one of an anchor's windows."""
    _, low, high = _windows(row, len(anchors))
    wanted = np.zeros_like(least, dtype=bool)
    for j in range(POSITIVES):
        wanted |= (low[:, j] <= high[:, j])[:, None] & (greatest >= low[:, j, None]) & (least <= high[:, j, None])
    return wanted & ~same


def blocks_to_read(anchors: DataFrame, packs: DataFrame, size: int, choose) -> DataFrame:
    """(anchor_block, block, wanted): the positions of the anchors that must read a block, as 32-bit numbers."""
    fields = "anchor_block long, block long, wanted binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors, labels = _matrix(row["vectors"], size), np.frombuffer(row["labels"], dtype=np.int64)
                least, greatest = score_bounds(vectors, _matrix(row["lows"], size), _matrix(row["highs"], size))
                same = np.broadcast_to(labels == row["label"], least.shape)
                wanted = choose(vectors, same, np.frombuffer(row["counts"], dtype=np.int64), least, greatest, row)
                blocks_ = np.frombuffer(row["blocks"], dtype=np.int64)
                yield _batch([(row["anchor_block"], int(blocks_[k]), np.flatnonzero(wanted[:, k]).astype(np.int32).tobytes()) for k in np.flatnonzero(wanted.any(axis=0))], fields)

    # Every block of anchors meets every pack of zone maps once, in the pack's slot.
    slots = max(packs.count(), 1)
    dealt = anchors.drop("ids", "lows", "highs", "count", "first_id").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return dealt.join(packs.withColumn("slot", F.pmod(F.xxhash64("first_block"), F.lit(slots)).cast("int")), "slot").mapInArrow(read, fields)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n highest scores, highest first, ties by id."""
    if len(scores) > n:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:n]]
    return np.lexsort((ids, -scores))


def _scored(reads: DataFrame, anchors: DataFrame, candidates: DataFrame, size: int, pick, fields: str) -> DataFrame:
    """Rows that ``pick`` finds among the scores of each anchor in each block that it reads."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                wanted = np.frombuffer(row["wanted"], dtype=np.int32)
                scores = _product(_matrix(row["anchor_vectors"], size)[wanted], _matrix(row["vectors"], size))
                yield _batch(pick(wanted, scores, np.frombuffer(row["ids"], dtype=np.int64), row), fields)

    named = anchors.drop("lows", "highs", "count", "first_id", "label").withColumnsRenamed({"ids": "anchor_ids", "vectors": "anchor_vectors"})
    return reads.join(named, "anchor_block").join(candidates.select("block", "ids", "vectors"), "block").mapInArrow(score, fields)


def _pick_positives(wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray, row: dict) -> list[tuple]:
    anchor_ids, found = np.frombuffer(row["anchor_ids"], dtype=np.int64), []
    for position, line in zip(wanted.tolist(), scores, strict=True):
        others = np.flatnonzero(ids != anchor_ids[position])
        for k in others[_best(line[others], ids[others], POSITIVES)].tolist():
            found.append((row["anchor_block"], position, int(anchor_ids[position]), int(ids[k]), int(line[k])))
    return found


def _pick_negatives(wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray, row: dict) -> list[tuple]:
    anchor_ids, found = np.frombuffer(row["anchor_ids"], dtype=np.int64), []
    positives, low, high = _windows(row, len(anchor_ids))
    for position, line in zip(wanted.tolist(), scores, strict=True):
        for j in np.flatnonzero(low[position] <= high[position]).tolist():
            inside = np.flatnonzero((line >= low[position, j]) & (line <= high[position, j]))
            for k in inside[_best(line[inside], ids[inside], NEGATIVES)].tolist():
                found.append((int(anchor_ids[position]), int(positives[position, j]), int(high[position, j]), int(ids[k]), int(line[k])))
    return found


def hard_negatives(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """Hard negatives of the anchors among vectors (vec_id, label, embedding); ``is_anchor`` is a condition on vec_id.

    Components count in whole 256ths, rounded down; the score of two vectors is their inner
    product. An anchor's positives are the five other rows of its label that score highest,
    and the negatives of each are the five rows of other labels that score highest among
    those with 80 to 100 percent of the positive's score; ties go to the smaller id. With
    fewer rows there are fewer. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    whole, size = whole_vectors(vectors)
    candidates = blocks(whole, size, BLOCK)
    anchors = blocks(whole.where(is_anchor), size, ANCHORS).withColumnRenamed("block", "anchor_block")
    packs = zone_packs(candidates)

    reads = blocks_to_read(anchors, packs, size, _reads_for_positives)
    near = _scored(reads, anchors, candidates, size, _pick_positives, "anchor_block long, position int, anchor_id long, id long, score long")
    n = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    positives = near.withColumn("n", n).where(F.col("n") <= POSITIVES)
    windows = positives.groupBy("anchor_block").agg(F.collect_list(F.struct("position", "n", "id", "score")).alias("positives"))
    anchors = written(anchors.join(windows, "anchor_block"), "windows")

    reads = blocks_to_read(anchors, packs, size, _reads_for_windows)
    negatives = _scored(reads, anchors, candidates, size, _pick_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return negatives.withColumn("rank", rank).where(F.col("rank") <= NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
