"""Components compared with all pairs of full shingle sets."""

import random
import re

from cases import ODD_TEXTS, SCHEMA, documents, random_words

from vigil.llm.near_duplicates import near_duplicates, one_of_each


def shingles(text):
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(pairs):
    """doc_id -> (size of its set, smallest id reachable over links)."""
    sets, root = {i: shingles(t) for i, t in pairs}, {i: i for i, _ in pairs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def corpus():
    """Families of texts with more and more words changed, so that some are linked only over others."""
    rng, texts = random.Random(3), []
    for family in range(25):
        words = random_words(family, rng.choice([4, 12, 60, 300]), 5000)
        for _ in range(6):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return texts + ODD_TEXTS + ["WORD", "one two three", "One  two\nthree"]


def test_components_equal_those_of_all_pairs(spark):
    pairs = list(enumerate(corpus()))
    random.Random(1).shuffle(pairs)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, pairs)).collect()}
    assert found == expected(pairs)
    assert len({c for _, c in found.values()}) < len(found) - 50


def test_one_row_of_each_component_stays_with_its_columns(spark):
    text = " ".join(random_words(9, 80))
    docs = documents(spark, [(4, text), (2, text), (2, text), (None, text), (7, text + " more"), (8, None), (9, ""), (None, "alone")])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.where("text != ''").collect()) == [(False, 2, text), (True, 0, "alone")]
    assert {r.doc_id for r in kept.where("text is null or text = ''").collect()} == {8, 9}


def test_empty_table(spark):
    assert one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0
