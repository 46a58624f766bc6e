"""Measurements and verdicts compared with a plain version in Python."""

import re
from collections import Counter

from cases import ODD_TEXTS, SCHEMA, documents, random_words

from vigil.llm.rules import POLICIES, ablation, apply_policy, fails_policy, ledger


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [*ODD_TEXTS, "a a a a", "a b c a b c", "a b c d a b c", " ".join(random_words(1, 300, 6)), " ".join(random_words(2, 300)), "# $ % & | < > *\n" * 20, "\n".join(["one two", " one two", "one two"] * 30)]


def test_measurements(spark):
    rows = ledger(documents(spark, TEXTS)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_policies_and_ablation_follow_from_the_bits(spark):
    rows = apply_policy(ledger(documents(spark, TEXTS)), "2025-1").withColumn("base_failed", fails_policy("base"))
    for r in rows.collect():
        n, _, _, _, repeated = expected(r.text)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.kept and r.base_failed)
    removed = {r.rule: (r.failing, r.only_this) for r in ablation(rows, "2025-1").collect()}
    assert set(removed) == set(POLICIES["2025-1"])
    assert removed["few_words"][0] == sum(expected(t)[0] < 50 for t in TEXTS)
    assert sum(only for _, only in removed.values()) <= rows.where("not kept").count()


def test_empty_table(spark):
    rows = ledger(spark.createDataFrame([], SCHEMA))
    assert rows.count() == 0
    assert {(r.failing, r.only_this) for r in ablation(rows, "base").collect()} == {(0, 0)}
