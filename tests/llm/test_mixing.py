"""Mixed documents: targets by hand, words taken near them, repeats within bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from cases import ODD_TEXTS, SCHEMA, documents, random_words

from vigil.llm.mixing import drawn_copies, mix, numbered_sources

WEIGHTS = "source string, weight double"


def corpus(spark, sizes: dict):
    """Documents of given sizes by source."""
    rows = [(source, n) for source, found in sizes.items() for n in found]
    return spark.createDataFrame([(i, " ".join(random_words(i, n)), "en", s, n, "mine", "mine") for i, (s, n) in enumerate(rows)], SCHEMA)


def test_excess_of_small_sources_is_poured_over_the_others(spark):
    sizes = {"a": [10] * 10, "b": [200] * 10, "c": [7] * 990 + [970], None: [1000], "unweighted": [30] * 10, "empty": [0]}
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), ("empty", 3.0)], WEIGHTS)
    rows = mix(corpus(spark, sizes), weights).collect()
    assert len(rows) == sum(map(len, sizes.values()))
    targets, taken = {r.source_size: r.target for r in rows}, Counter()
    for r in rows:
        taken[r.source_size] += r.taken
        assert r.taken in [r.size * n for n in range(4)]
    # 11,300 words: the empty source and a stop at 0 and 300, and the rest is shared 2 : 1 : 1.
    assert targets == pytest.approx({100: 300, 2000: 5500, 7900: 2750, 1000: 2750, 300: 0, 0: 0})
    assert taken[100] == 300 and taken[300] == taken[0] == 0
    assert abs(taken[2000] - 5500) <= 200 and abs(taken[7900] - 2750) <= 7 and taken[1000] in (2000, 3000)


def test_all_sources_held_at_the_most_repeats(spark):
    rows = mix(corpus(spark, {"a": [5, 6], "b": [100]}), spark.createDataFrame([("a", 1.0)], WEIGHTS)).collect()
    assert {(r.size, r.target, r.taken) for r in rows} == {(5, 33.0, 15), (6, 33.0, 18), (100, 0.0, 0)}


def test_equal_seeds_draw_equal_documents(spark):
    docs = corpus(spark, {"a": [50] * 400, "b": [50] * 400})
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], WEIGHTS)
    runs = [{r.doc_id: r.taken for r in mix(d, weights, seed=s).collect()} for d, s in ((docs, 1), (docs.repartition(7), 1), (docs, 2))]
    assert runs[0] == runs[1] != runs[2]
    assert sum(runs[0].values()) == sum(runs[2].values()) == 40_000


def test_odd_texts_and_no_documents(spark):
    weights = spark.createDataFrame([("made up", 1.0)], WEIGHTS)
    rows = {r.doc_id: r for r in mix(documents(spark, [*ODD_TEXTS, *ODD_TEXTS]), weights).collect()}
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert all(r.taken == r.size for r in rows.values())
    assert [rows[i].size for i in range(5)] == [0, 0, 0, 1, 4]
    assert mix(spark.createDataFrame([], SCHEMA), weights).count() == 0


def test_sources_are_numbered_by_code_point(spark):
    names = ["b", "a", "é", "Z", "", None, "漢", "🙂", "a", "aa", None]
    found = {r.source: r.number for r in numbered_sources(spark.createDataFrame([(n,) for n in names], "source string")).collect()}
    assert found == {s: i for i, s in enumerate(["", "Z", "a", "aa", "b", "é", "漢", "🙂", None])}


def test_drawn_words_come_near_what_is_wanted():
    rng, by_size = np.random.default_rng(3), defaultdict(int)
    sizes = np.array([20_000, 900, 300, 41, 40, 3, 1])
    counts = np.array([2, 10, 50, 100, 30, 20, 5])
    total = int((sizes * counts).sum())
    for words in range(0, total + 1, 997):
        drawn = drawn_copies(sizes, counts, words, rng)
        assert (drawn <= counts).all() and (drawn >= 0).all()
        assert abs(int((sizes * drawn).sum()) - words) <= max(3, 10_000 * (words > 20_000 - 900 * 10 and words < 40_000)), words
        by_size[int(drawn[0])] += 1
    assert set(by_size) == {0, 1, 2}
