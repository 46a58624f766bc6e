"""Token counts of texts from a byte-level BPE vocabulary compiled to a transducer.

Encoding isn't needed to count tokens. ``CountingTransducer`` reads one symbol at a time
and each transition carries the change in the number of tokens, so a word's count is a
sum along its path. It is deterministic, and its states are compiled when first reached.

A text is cut into chunks. Each chunk maps to a small state: what comes before its first
break, the tokens between the breaks, and what follows its last break. Two neighbouring
states compose to one, in any grouping, so the chunks of a very long text are combined
pairwise in a logarithmic number of rounds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.text_columns import documents

CHUNK_CHARS = 1 << 16
# Words and compiled states kept by a worker; both start anew when full.
KEPT_WORDS = 500_000
KEPT_STATES = 400_000

# White space as the vocabulary's split pattern has it, with the non-space run after it.
# A token never spans the end of such a piece.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class CountingTransducer:
    """Counts the tokens of a word, given in the vocabulary's byte symbols.

    The last token of a prefix's encoding is the one suffix that is a valid neighbour of
    the last token before it. So a state holds, for every start from which a longer
    token could still grow, the place in the token trie, the last token before the start
    and the number of tokens before it, relative to the number so far.
    """

    def __init__(self, tokenizer: Tokenizer):
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self._model = tokenizer.model
        self._trie: list[dict[str, int]] = [{}]
        self._token: list[str | None] = [None]
        for token in tokenizer.get_vocab():
            if token in special:
                continue
            node = 0
            for symbol in token:
                child = self._trie[node].get(symbol)
                if child is None:
                    child = self._trie[node][symbol] = len(self._trie)
                    self._trie.append({})
                    self._token.append(None)
                node = child
            self._token[node] = token
        self._reset()

    def _reset(self) -> None:
        start = ((0, None, 0),)
        self._states = {start: 0}
        self._items = [start]
        self._next: list[dict[str, tuple[int, int]]] = [{}]
        self._neighbours: dict[tuple[str | None, str], bool] = {}

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether the two tokens' text is encoded as exactly these two."""
        known = self._neighbours.get((last, token))
        if known is None:
            expected = [token] if last is None else [last, token]
            known = self._neighbours[last, token] = [t.value for t in self._model.tokenize("".join(expected))] == expected
        return known

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition from a state on a symbol: next state, and change in the number of tokens."""
        grown = [(self._trie[node][symbol], last, count) for node, last, count in self._items[state] if symbol in self._trie[node]]
        token, change = next((self._token[node], count + 1) for node, last, count in grown if self._token[node] and self._follows(last, self._token[node]))
        items = (*((node, last, count - change) for node, last, count in grown if self._trie[node]), (0, token, 0))
        target = self._states.setdefault(items, len(self._items))
        if target == len(self._items):
            self._items.append(items)
            self._next.append({})
        step = self._next[state][symbol] = (target, change)
        return step

    def count(self, symbols: str) -> int:
        if len(self._items) > KEPT_STATES:
            self._reset()
        state = total = 0
        for symbol in symbols:
            step = self._next[state].get(symbol) or self._compile(state, symbol)
            state, total = step[0], total + step[1]
        return total


# The vocabulary's symbol for each byte: printable Latin-1 characters stand for themselves,
# the other bytes, in order, for the characters from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOLS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}


_LATIN = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
_STOPS = ".,;:!?"
_PLAIN = re.compile(rf"(\n?)({_LATIN.pattern})([{_STOPS}]*)")


class _PieceCounts(dict):
    """Tokens of a piece of text; counted when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.word = CountingTransducer(tokenizer).count
        self._unspaced: dict[str, int] = {}
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        plain = _PLAIN.fullmatch(piece)
        if plain:  # a line end, a word and stops are split from one another
            end, word, stops = plain.groups()
            return len(end) + self._word(word) + (self[stops] if stops else 0)
        specials = len(self._special.findall(piece))
        parts = self._special.split(piece) if specials else [piece]
        count = specials + sum(self.word(word) for part in parts if part for word, _ in self._split(part))
        if len(piece) <= 64:
            self[piece] = count
        return count


    def _word(self, word: str) -> int:
        count = self._unspaced.get(word)
        if count is None:
            if len(self._unspaced) > KEPT_WORDS:
                self._unspaced.clear()
            count = self._unspaced[word] = self.word(word.encode().decode("latin-1").translate(_SYMBOLS))
        return count


# Above any count: a part between two spaces that isn't a piece of its own.
_IRREGULAR = 1 << 48


class _SpacedCounts(dict):
    """Tokens of a part of a text after a single space, together with that space.

    A part that is empty, or starts or ends with white space, shares a run of white space
    with its neighbour, so it has no count of its own.
    """

    def __init__(self, pieces: _PieceCounts):
        self._pieces = pieces

    def __missing__(self, part: str) -> int:
        if not part or part[0].isspace() or part[-1].isspace():
            return _IRREGULAR
        word = part.rstrip(_STOPS)
        if len(part) > 64 or not _LATIN.fullmatch(word):
            first, *rest = _PIECE.findall(" " + part)
            own = self[first[1:]] if rest and len(first) > 1 else self._pieces[first]
            return own + sum(map(self._pieces.__getitem__, rest))
        if word != part:  # the stops are split off, as one run
            return self[word] + self._pieces[part[len(word) :]]
        count = self[part] = self._pieces.word((" " + part).encode().decode("latin-1").translate(_SYMBOLS))
        return count


# A chunk's state: text before its first break, and None or the tokens between the
# breaks with the text after its last break.
ChunkState = tuple[str, tuple[int, str] | None]


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer file gives, special strings included."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = _PieceCounts(self._tokenizer)
        self._spaced = _SpacedCounts(self._pieces)

    def _tokens(self, text: str) -> int:
        """Tokens of a text that starts at a break."""
        first, *rest = text.split(" ")
        total = sum(map(self._spaced.__getitem__, rest))
        if total >= _IRREGULAR or not first or first[-1].isspace():
            return sum(map(self._pieces.__getitem__, _PIECE.findall(text)))
        return total + sum(map(self._pieces.__getitem__, _PIECE.findall(first)))

    def chunk_state(self, chunk: str) -> ChunkState:
        pieces = _PIECE.findall(chunk)
        if len(pieces) < 2:
            return chunk, None
        inner = chunk[len(pieces[0]) : len(chunk) - len(pieces[-1])]
        return pieces[0], (self._tokens(inner), pieces[-1])

    def compose(self, left: ChunkState, right: ChunkState) -> ChunkState:
        """The state of two neighbouring chunks together. Associative."""
        if left[1] is None:
            seam = self.chunk_state(left[0] + right[0])
            if right[1] is None:
                return seam
            if seam[1] is None:
                return seam[0], right[1]
            return seam[0], (seam[1][0] + self._pieces[seam[1][1]] + right[1][0], right[1][1])
        head, (count, tail) = left
        if right[1] is None:
            seam = self.chunk_state(tail + right[0])
            return head, (count, seam[0]) if seam[1] is None else (count + self._pieces[seam[0]] + seam[1][0], seam[1][1])
        joined = self._tokens(tail + right[0])
        return head, (count + joined + right[1][0], right[1][1])

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(self._spaced) > KEPT_WORDS:
            self._spaced.clear()
        if len(self._pieces) > KEPT_WORDS:
            self._pieces.clear()
        if len(text) <= chunk_chars:
            return self._tokens(text)
        states = [self.chunk_state(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(states) > 1:
            pairs = [self.compose(a, b) for a, b in zip(states[::2], states[1::2], strict=False)]
            states = pairs + states[len(pairs) * 2 :]
        head, rest = states[0]
        return self._pieces[head] + (rest[0] + self._pieces[rest[1]] if rest else 0)


_counters: dict[str, TokenCounter] = {}


def token_count(path: str) -> Column:
    """A column function of a text column: its number of tokens by the tokenizer file at ``path``.

    The file must lie at ``path`` on every executor. A null text counts as empty.
    """

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, and with them the compiled states.
        counter = _counters.setdefault(path, None) or TokenCounter(path)
        _counters[path] = counter
        for text in texts:
            yield pa.array([counter.count(t or "") for t in text.to_pylist()], pa.int64())

    count.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """docs with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``)."""
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": token_count(path)(F.col(text).cast("string"))})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; over the limit are those that don't fit a context of 512."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, data_dir).select("doc_id", "text"), path, 512).drop("text")
