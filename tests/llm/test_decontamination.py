"""Matches of the positional index compared with a search text by text."""

import hashlib
import random
import re

from cases import ODD_TEXTS, SCHEMA, documents, random_words

from vigil.llm.decontamination import build_index, contamination, search, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        terms = words(item)
        size = min(10, len(terms))
        for i in range(len(terms) - size + 1 if terms else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == terms[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit)


def corpus():
    rng = random.Random(5)
    items = [(f"item-{i}", " ".join(random_words(100 + i, n))) for i, n in enumerate([3, 9, 10, 11, 25, 40, 40])]
    items += [("none", None), ("empty", ""), ("marks", "?!"), ("short", "Wörd"), ("item-0", items[0][1])]
    texts = [*ODD_TEXTS, "a wörd here and a WöRD there"]
    for i in range(60):
        own = random_words(i, rng.choice([5, 40, 200]))
        for _ in range(rng.choice([0, 1, 2])):
            item = words(rng.choice(items[:7])[1])
            first = rng.randrange(len(item))
            at = rng.randrange(len(own))
            own[at:at] = item[first : first + rng.choice([5, 10, 14, 40])]
        texts.append(rng.choice([" ", ", ", "\n-- "]).join(own).upper())
    return texts, items


def test_hits_equal_those_of_a_plain_search(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = contamination(documents(spark, texts).repartition(3), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == {i: expected(t, items) for i, t in enumerate(texts)}
    kept = without_leaks(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not expected(t, items)[4]}


def test_terms_near_one_another_match_in_any_order(spark):
    index = build_index(documents(spark, ["one x two y three", "three two one", "one a b c d e two three", "one two"]))
    found = search(index, spark.createDataFrame([("i", "one two three")], "item_id string, text string").collect(), within=4)
    docs = index.selectExpr("shard", "posexplode(doc_ids) as (place, doc_id)")
    assert {r.doc_id for r in found.join(docs, ["shard", "place"]).collect()} == {0, 1}


def test_empty_tables(spark):
    none, benchmark = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id string, text string")
    assert contamination(none, benchmark).count() == 0
    assert [r.contaminated for r in contamination(documents(spark, ["some text"]), benchmark).collect()] == [False]
