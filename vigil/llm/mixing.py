"""Mix the sources of a corpus to target weights, repeating documents a bounded number of times.

The words to take are poured out over the sources by weight. A source whose part is above
its words times the most repeats is held there, and what it can't give is poured out over
the others, until no source is above. A target is then met by whole repeats of all the
source's documents and one further copy of some, drawn by a seeded hash.

The copies to draw are settled from the number of documents by source and size, from the
longest down, so that shorter documents make up for what longer ones leave or exceed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.text_columns import documents, text_or_empty, written

MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
# Bits of a document's draw that deal those of one source and size over tasks.
DEALING_BITS = 10


def numbered_sources(sources: DataFrame) -> DataFrame:
    """The distinct sources with ``number``: 0, 1, 2 ... by code point, null last."""
    order = F.asc_nulls_last("source")
    placed = written(sources.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order).select("source", F.monotonically_increasing_id().alias("place")), "sources")
    part = F.shiftright("place", 33).alias("part")
    # A row for each part of the table, however many sources there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    return placed.select("source", "place", part).join(shifts, "part").select("source", (F.col("place").bitwiseAND((1 << 33) - 1) + F.col("shift")).alias("number"))


def water_level(sources: DataFrame, words: float, most_repeats: float = MOST_REPEATS) -> float:
    """Words for each unit of weight, so that the sources (source_size, weight) give ``words`` together.

    A source gives at most ``most_repeats`` times its size. If all are held there, the
    level is infinite. One row comes back from each round.
    """
    cap, held, level = F.col("source_size") * float(most_repeats), -1, 0.0
    while True:
        above = F.col("weight") * level > cap
        row = sources.agg(
            F.count_if(above).alias("held"), F.sum(F.when(above, cap).otherwise(0.0)).alias("given"), F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("weight")
        ).first()
        if row["held"] == held:
            return level
        if not row["weight"]:
            return math.inf
        held, level = row["held"], (words - row["given"]) / row["weight"]


def drawn_copies(sizes: np.ndarray, counts: np.ndarray, words: float, rng: np.random.Generator) -> np.ndarray:
    """How many documents of each size (falling) to draw once, so that they have about ``words`` words.

    Each size gives its share of the words still to draw, rounded at random, within what
    the smaller ones can still settle.
    """
    drawn, left = np.zeros(len(sizes), dtype=np.int64), float((sizes * counts).sum())
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist(), strict=True)):
        if words <= 0 or size <= 0:
            break
        smaller = left - size * count
        most = min(count, int(words // size))
        n = min(most, max(int(count * words / left + rng.random()), math.ceil((words - smaller) / size)))
        over, under = (n + 1) * size - words, words - n * size - smaller
        if n < count and under > max(over, 0):  # too little is left below: take one more if that is nearer
            n += 1
        drawn[i], words, left = n, words - n * size, smaller
    return drawn


def mix(docs: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """How often each document (doc_id, source, text) is taken: doc_id, size, source_size, target, taken.

    ``weights`` has source and weight, once a source; those without one have weight 0. The
    mix is as long as all documents together. ``size`` counts a text's words, ``target`` is
    what the source should give, and ``taken`` is size times repeats. A null source is one
    like others; a null text has no words. Equal seeds draw equal documents.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    sized = written(docs.select("doc_id", key, F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sizes")
    part = F.shiftrightunsigned("draw", 64 - DEALING_BITS)
    parts = written(sized.groupBy("key", "size", part.alias("part")).count(), "counts")
    totals = parts.groupBy("key").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    given = weights.select(key, F.col("weight").cast("double").alias("weight"))
    sources = written(totals.join(given, "key", "left").select("key", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "totals")
    level = water_level(sources, float(sources.agg(F.sum("source_size")).first()[0] or 0), most_repeats)
    cap = F.col("source_size") * float(most_repeats)
    poured = F.when(F.col("weight") > 0, F.least(F.col("weight") * level, cap)).otherwise(0.0)
    targets = sources.select("key", "source_size", poured.alias("target"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        source_size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        repeats = int(target // source_size) if source_size else 0
        rng = np.random.default_rng([seed, source_size])
        drawn = drawn_copies(group["size"].to_numpy(), group["count"].to_numpy(), target - repeats * source_size, rng)
        return group.assign(repeats=repeats, drawn=drawn)[["key", "size", "source_size", "target", "repeats", "drawn"]]

    by_size = parts.groupBy("key", "size").agg(F.sum("count").alias("count")).join(targets, "key")
    plan = by_size.groupBy("key").applyInPandas(draw, "key string, size long, source_size long, target double, repeats long, drawn long")
    # Documents of one source and size are numbered in parts, so a common size is never in one task.
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.withColumn("shift", F.coalesce(F.sum("count").over(before), F.lit(0))).join(plan, ["key", "size"]).drop("count")
    number = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc_id"))
    chosen = sized.withColumn("part", part).withColumn("number", number).join(shifts, ["key", "size", "part"])
    copies = F.col("repeats") + F.when(F.col("number") + F.col("shift") <= F.col("drawn"), 1).otherwise(0)
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with the weights 5, 2 and 1, given to the sources by turns."""
    docs = documents(spark, data_dir)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    return mix(docs, numbered_sources(docs).select("source", weight.alias("weight")))
