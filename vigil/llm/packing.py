"""Pack documents into training sequences of a fixed number of tokens.

The plan is made from the histogram of lengths alone, so its cost doesn't grow with the
corpus: all patterns of two or three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often to repeat each, the repeats are
rounded down to what the histogram holds, and best-fit decreasing packs the rest. The
documents of each length are then numbered in parallel, and a document's number gives
its sequence and offset.

Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.text_columns import documents, written

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Word parts after which a worker starts to keep ids anew. It has the ones before at hand
# until then, so common words are never encoded again.
KEPT_WORDS = 150_000
TEXTS_AT_ONCE = 256
# Parts in which the pieces of one length are numbered.
NUMBERING_PARTS = 1024

_STOPS = ".,;:!?"
_UINT32 = "I"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Letters(dict):
    """What the tokenizer makes of each letter before its model; None for characters that it splits from letters."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, character: str) -> str | None:
        pieces = self._split("a" + character)
        self[character] = (pieces[0][0][1:] or None) if len(pieces) == 1 else None  # nothing is left of white space
        return self[character]


class _WordIds(dict):
    """Token ids by word, as bytes. A word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, letters: _Letters, before: dict[str, bytes]):
        super().__init__({"": b""})
        self._tokenizer, self._letters, self.before = tokenizer, letters, before
        self._model, self._normal = tokenizer.model, tokenizer.normalizer.normalize_str

    def __missing__(self, part: str) -> bytes:
        found = self.before.get(part)
        if found is None:
            found = self._encoded(part)
        self[part] = found
        return found

    def _encoded(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            return self._of_letters(part.lower())
        word = part.rstrip(_STOPS)
        last = word[-1:]
        if last > "\x7f":  # the tokenizer's normal form of a letter may end in a mark, which goes with the stops
            last = normalize("NFC", last).lower()[-1]
        if word != part and last.isalnum():
            return self[word] + self[part[len(word) :]]
        letters = [self._letters[c] for c in self._normal(part)]
        if None not in letters:
            return self._of_letters("".join(letters))
        return array(_UINT32, self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _of_letters(self, word: str) -> bytes:
        """Ids of letters alone, which are one word for the tokenizer's model."""
        return array(_UINT32, [token.id for token in self._model.tokenize(word)]).tobytes()


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space, as 32-bit integers of this machine (little-endian)."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._tools = tokenizer, _Letters(tokenizer)
        self._ids = _WordIds(*self._tools, {})

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self._ids) > KEPT_WORDS:
                self._ids.before = {}
                self._ids = _WordIds(*self._tools, self._ids)
            yield b"".join(map(self._ids.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ranges of every document with its end token: doc_id, piece, start, length, ids_crc32.

    A document of more than ``capacity`` tokens has several, all but the last of that
    length. A null text counts as empty, so it is one piece with the end token alone.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        if path not in _encoders:
            _encoders[path] = WordEncoder(path)
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, max(whole.num_rows, 1), TEXTS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _encoders[path].encode([t or "" for t in batch["text"].to_pylist()]), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, _PIECES)


# A pattern: how many pieces of which lengths, in order; with the number of sequences that have it.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def fitted_patterns(histogram: np.ndarray, capacity: int, rounds: int = 200) -> list[Pattern]:
    """Repeats of patterns of one to three lengths that fill a sequence, within ``histogram`` (count by length)."""
    lengths = np.flatnonzero(histogram)
    first, second = (x.ravel() for x in np.meshgrid(lengths, np.append(lengths, 0), indexing="ij"))
    third = capacity - first - second
    fits = (third >= 0) & (first >= second) & (second >= third) & ((third == 0) | (histogram[np.maximum(third, 0)] > 0))
    patterns = np.stack([first[fits], second[fits], third[fits]])
    target = histogram.astype(np.float64)
    target[0] = 0
    used = patterns > 0
    # Multiplicative updates of the least-squares problem keep all repeats non-negative.
    repeats = np.where(used, target[patterns], np.inf).min(axis=0) / 3
    for _ in range(rounds):
        made = sum(np.bincount(p, weights=repeats, minlength=capacity + 1) for p in patterns)
        made[0] = 0
        repeats *= target[patterns].sum(axis=0) / np.maximum(made[patterns].sum(axis=0), 1e-12)
    left, chosen = histogram.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        n = int(repeats[k] + 0.5)
        if not n:
            break
        needs = Counter(int(x) for x in patterns[:, k] if x)
        n = min([n, *(int(left[x]) // m for x, m in needs.items())])
        if n:
            chosen.append((tuple(needs.items()), n))
            for x, m in needs.items():
                left[x] -= n * m
    return chosen


def best_fit(histogram: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: like pieces go into like sequences together."""
    spaces: list[int] = []  # sorted free spaces, and the patterns that have each
    open_: dict[int, list[Pattern]] = {}
    full: list[Pattern] = []

    def keep(pattern: tuple[tuple[int, int], ...], n: int) -> None:
        space = capacity - sum(x * m for x, m in pattern)
        if n and space:
            if space not in open_:
                insort(spaces, space)
            open_.setdefault(space, []).append((pattern, n))
        elif n:
            full.append((pattern, n))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        n = int(histogram[length])
        while n:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                pattern, sequences = open_[space].pop()
                if not open_[space]:
                    del open_[space], spaces[at]
            else:
                space, pattern, sequences = capacity, (), n
            each = space // length
            whole = min(sequences, n // each)
            n -= whole * each
            keep((*pattern, (length, each)), whole)
            rest = min(n, each) if whole < sequences else 0
            if rest:
                keep((*pattern, (length, rest)), 1)
                n -= rest
            if pattern:
                keep(pattern, sequences - whole - (rest > 0))
    return full + [p for patterns in open_.values() for p in patterns]


def plan(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces by length.

    Rows sorted by length and first number: length, first number, pieces a sequence,
    first sequence, first offset.
    """
    fitted = fitted_patterns(histogram, capacity)
    left = histogram.copy()
    for pattern, n in fitted:
        for length, m in pattern:
            left[length] -= n * m
    taken, sequence, rows = np.zeros_like(histogram), 0, []
    for pattern, n in fitted + best_fit(left, capacity):
        offset = 0
        for length, m in pattern:
            rows.append((length, int(taken[length]), m, sequence, offset))
            taken[length] += n * m
            offset += length * m
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def numbered(pieces: DataFrame) -> DataFrame:
    """pieces with ``number``: 0, 1, 2 ... within each length.

    The pieces of a length are spread over parts, numbered in each, and shifted by the
    sizes of the parts before, so a very common length is never in one task.
    """
    order = ["doc_id", "piece", "start", "ids_crc32"]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parted.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    return parted.withColumn("number", own).join(shifts, ["length", "part"]).withColumn("number", F.col("number") + F.col("shift")).drop("part", "shift")


def _placer(spark: SparkSession, rows: np.ndarray) -> Column:
    """A column function of (length, number): struct<sequence_id, offset>."""
    shared = spark.sparkContext.broadcast(rows)  # a few rows for each pattern of lengths

    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths, firsts, each, sequences, offsets = shared.value.T
        keys = lengths << 48 | firsts
        for length, number in columns:
            length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
            k = np.searchsorted(keys, length << 48 | number, side="right") - 1
            n = number - firsts[k]
            yield pa.StructArray.from_arrays([pa.array(sequences[k] + n // each[k]), pa.array(offsets[k] + n % each[k] * length)], ["sequence_id", "offset"])

    place.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(place, "sequence_id long, offset long")


def pack(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents (doc_id, text): a row a piece with its sequence and the offset there."""
    pieces = written(token_pieces(docs, path, capacity), "pieces")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row a length
        histogram[row["length"]] = row["count"]
    place = _placer(docs.sparkSession, plan(histogram, capacity))
    placed = numbered(pieces).withColumn("place", place("length", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens of the lower-case word vocabulary."""
    return pack(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
