"""Token counts and packed sequences compared with the tokenizer library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from cases import ODD_TEXTS, SCHEMA, documents, random_words
from tokenizers import Tokenizer

from vigil.llm import packing
from vigil.llm.packing import best_fit, pack, plan
from vigil.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


PARTS = ["TARİHİ.", "İ.", "\u0958.", "don't", "WE'LL", " ", "  ", "\n", "\t \n", "é", "漢字", "🙂", "x1y2", "...", "?!", "1234567", "<|endoftext|>", " ", " ", "\x1c", "internationalisation", "aaaaaaaa", "-", "é"]


def mixed_texts():
    rng = random.Random(2)
    return ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 60))) for _ in range(300)]


def test_counts_equal_the_library_s_for_any_chunk_size(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), TokenCounter(path)
    texts = mixed_texts() + [t for t in ODD_TEXTS if t]
    wanted = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [counter.count(t) for t in texts] == wanted
    for size in (1, 3, 17):
        assert [counter.count(t, size) for t in texts] == wanted


def test_counted_rows_keep_their_columns(spark, tokenizer_dir):
    docs = documents(spark, ODD_TEXTS)
    rows = count_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 512).collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in rows[:2]] == [(0, 0, False)] * 2
    assert {r.score for r in rows} == {"mine"}


def test_packed_pieces_cover_all_tokens_without_gaps(spark, tokenizer_dir):
    path, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(4)
    texts = [*ODD_TEXTS, *mixed_texts()[:100], *(" ".join(random_words(i, rng.randrange(1, 150))) for i in range(300)), " ".join(random_words(0, 3000))]
    rows = pack(documents(spark, texts), path, 256).collect()
    tokenizer, of_doc, of_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        wanted = [(k, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for k, s in enumerate(range(0, len(ids), 256))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in of_doc[i]) == wanted, text
    for pieces in of_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len(of_sequence) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_nothing_to_pack(spark, tokenizer_dir):
    assert pack(spark.createDataFrame([], SCHEMA), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def test_plans_place_every_piece_once():
    rng = np.random.default_rng(1)
    for high in (3, 20, 1000):
        histogram = rng.integers(0, high, 65)
        histogram[0] = 0
        rows = plan(histogram, 64)
        ends = {length: first for length, first, *_ in rows.tolist()}
        assert set(ends) == set(np.flatnonzero(histogram).tolist())
        assert all(ends[x] < histogram[x] for x in ends)
        placed = np.zeros_like(histogram)
        for pattern, n in best_fit(histogram, 64):
            assert sum(length * m for length, m in pattern) <= 64
            for length, m in pattern:
                placed[length] += m * n
        assert (placed == histogram).all()


def test_word_ids_are_the_library_s(tokenizer_dir):
    """Letters whose normal form ends in a mark, other scripts, stops and white space in any order."""
    path, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(1)
    parts = ["İ", "TARİHİ", "a", "Ab", "é", "é", ".", ",", "'s", "x1", "٣", "漢字", "ก็", "\u0958", "ß", "ŉ", "ǰ", "🙂", "\x1c", "\x85", "\u3000", "<|endoftext|>", "ﬁ", "’"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "", "\n"]) for _ in range(rng.randrange(1, 25))) for _ in range(5000)]
    expected = [np.array(e.ids, dtype="<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(packing.WordEncoder(path).encode(texts)) == expected


def test_word_ids_stay_right_when_the_kept_words_are_renewed(monkeypatch, tokenizer_dir):
    monkeypatch.setattr(packing, "KEPT_WORDS", 3)
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = ["one two three, four", "one two five! six seven eight", "", "one  nine\nten one. two", "one two three, four"]
    expected = [np.array(e.ids, dtype="<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(packing.WordEncoder(path).encode(texts)) == expected
