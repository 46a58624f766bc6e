"""Column expressions: JSON class rule, numbers, bands, risk level, rounding, KS p-values."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from vigil.functions.jsonx import class_of, is_object, number_of, parse_object, string_at
from vigil.functions.ks import asymptotic_p_value, exact_p_value
from vigil.functions.numeric import r4, rnd, safe_div


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_class_rule_examples(spark):
    texts = ['{"label":"A","class":"B"}', '{"x":1}', '{"class":null}', '{"x":1,"y":2}', "{}", "[1]", "nope", None,
             '{"result": true}', '{"Class": "X"}', '{"class": "A", "class": "B"}']
    df = _one_col(spark, texts, "j string").select("j", parse_object("j").alias("m")).select("j", class_of(F.col("m")).alias("c"))
    got = {r["j"]: r["c"] for r in df.collect()}
    assert got['{"label":"A","class":"B"}'] == "b"
    assert got['{"x":1}'] == "1"
    assert got['{"class":null}'] == "none"
    assert got['{"x":1,"y":2}'] is None
    assert got["{}"] is None
    assert got["[1]"] is None and got["nope"] is None and got[None] is None
    assert got['{"result": true}'] == "true"
    # Keys match exactly; a one-key object falls back to its only value.
    assert got['{"Class": "X"}'] == "x"
    # A repeated key keeps its last occurrence.
    assert got['{"class": "A", "class": "B"}'] == "b"


def test_numbers_stay_as_written(spark):
    # Made up for the test; the last four aren't JSON objects.
    texts = [
        '{"a": 41814.90, "b":-1e5 ,"c": {"d": [1.50, 2.0], "e": "3.10"}, "f": "g: 1.50, \\"h\\": 2.0}", "i": null}',
        '{"a": 01}', '{"a": 1.}', '{1: 2}', "{'a': 1}",
    ]
    first, *rest = (r["m"] for r in _one_col(spark, texts, "j string").select(parse_object("j").alias("m")).collect())
    assert first == {"a": "41814.90", "b": "-1e5", "c": '{"d":[1.50,2.0],"e":"3.10"}', "f": 'g: 1.50, "h": 2.0}', "i": None}
    assert rest == [None] * 4


def test_only_whole_objects_are_read(spark):
    # Made-up texts: more than one object, text after it, other quotes, a cut one.
    bad = ['{"a":1} {"b":2}', '{"class":"a"} x}', '{"a":1},{"b":2}', '{"a":1}}', "{'a': 1}", '{"a":1', '{"a":1}]', '"a"', "", " "]
    good = [' {"a": {"b": [1]}} ', "{}", '{"a": 0.0005, "b": 12345678.5, "c": 1E3}']
    df = _one_col(spark, bad + good, "j string").select("j", parse_object("j").alias("m"), is_object("j").alias("ok"))
    got = {r["j"]: (r["m"], r["ok"]) for r in df.collect()}
    assert [got[t] for t in bad] == [(None, False)] * len(bad)
    assert [got[t] for t in good] == [({"a": '{"b":[1]}'}, True), ({}, True), ({"a": "0.0005", "b": "12345678.5", "c": "1E3"}, True)]


def test_strings_are_told_from_other_values(spark):
    texts = ['{"class": "yes"}', '{"class": 1}', '{"class": "1"}', '{"class": true}', '{"class": "true"}', '{"class": {"a": 1}}', '{"class": null}', "{}", "no"]
    df = _one_col(spark, texts, "j string").select("j", parse_object("j").alias("m")).select(string_at("j", F.col("m"), "class").alias("s"))
    assert [r["s"] for r in df.collect()] == ["yes", None, "1", None, "true", None, None, None, None]


def test_number_of_requires_a_fully_written_number(spark):
    values = ["5", "-2.5", "1e3", ".5", "  5 ", "5x", "true", "NaN", None, "+7"]
    df = _one_col(spark, values, "t string").select("t", number_of(F.col("t")).alias("n"))
    got = {r["t"]: r["n"] for r in df.collect()}
    assert got["5"] == 5.0 and got["-2.5"] == -2.5 and got["1e3"] == 1000.0 and got[".5"] == 0.5 and got["+7"] == 7.0
    assert got["  5 "] is None and got["5x"] is None and got["true"] is None and got["NaN"] is None and got[None] is None


def test_rounding_uses_the_stored_value_and_exact_ties_go_away_from_zero(spark):
    values = [0.03125, -0.03125, 0.62845, 2.675, 1.0 / 3, None, 0.00004]
    df = _one_col(spark, values, "x double").select("x", r4(F.col("x")).alias("r"), rnd(F.col("x"), 2).alias("r2"))
    got = {r["x"]: (r["r"], r["r2"]) for r in df.collect()}
    assert got[0.03125][0] == 0.0313 and got[-0.03125][0] == -0.0313
    assert got[0.62845][0] == 0.6284  # stored just below the tie
    assert got[2.675][1] == 2.68  # 2.675 * 100 evaluates to exactly 267.5, a tie
    assert got[1.0 / 3][0] == 0.3333
    assert got[None] == (None, None)
    assert math.copysign(1.0, got[0.00004][0]) == 1.0


def test_safe_div_gives_zero_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 2), (0, 0)], "a int, b int").select(safe_div(F.col("a"), F.col("b")).alias("q"))
    assert [r["q"] for r in df.collect()] == [0.0, 0.5, 0.0]


def _brute_p(a, b):
    def h(x, y):
        pts = sorted(set(x + y))
        return max(abs(sum(v <= t for v in x) * len(y) - sum(v <= t for v in y) * len(x)) for t in pts)

    allv, n = a + b, len(a)
    h0, hits, total = h(a, b), 0, 0
    for idx in combinations(range(len(allv)), n):
        s = set(idx)
        x = [allv[i] for i in idx]
        y = [allv[i] for i in range(len(allv)) if i not in s]
        total += 1
        hits += h(x, y) >= h0
    return h0, hits / total


def test_exact_ks_p_value_matches_enumeration():
    assert exact_p_value(5, 5, 25) == pytest.approx(0.0079365, abs=1e-6)  # 1..5 against 6..10
    assert exact_p_value(5, 5, 20) == pytest.approx(0.0793651, abs=1e-6)  # 1..5 against 5..9
    # The exact distribution is that of continuous samples, so the cases have no ties.
    cases = [([1.0, 2.0, 3.0], [1.5, 2.5, 3.5, 4.5]), ([1.0, 2.2, 6.0, 7.0], [1.1, 4.0, 5.0]), ([0.1, 0.2], [0.3, 0.4, 0.5, 0.6])]
    for a, b in cases:
        h, p = _brute_p(a, b)
        assert exact_p_value(len(a), len(b), h) == pytest.approx(p, abs=1e-12)


def test_asymptotic_p_value_series(spark):
    df = spark.createDataFrame([(0.05, 1000, 1000), (0.5, 20000, 30000), (0.001, 20000, 20000)], "d double, n long, m long")
    got = [r["p"] for r in df.select(asymptotic_p_value(F.col("d"), F.col("n"), F.col("m")).alias("p")).collect()]
    for (d, n, m), p in zip([(0.05, 1000, 1000), (0.5, 20000, 30000), (0.001, 20000, 20000)], got):
        z = d * math.sqrt(n * m / (n + m))
        expected = 1.0 if z < 0.1 else min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 201))))
        assert p == pytest.approx(expected, abs=1e-12)


# Made up for the tests: texts that a JSON reader changes, repeats, or doesn't take.
ODD_OBJECTS = [
    '{"age": 31, "gender": "F", "region": "east", "income": 57075.32}', '{"age": 31.50, "gender": "M"}', '{"gender": 1.50, "region": -0, "x": 1.10}',
    '{"age": 1, "age": 2.0, "gender": null}', '{"region": {"a": 1.50}, "age": "1.50"}', '{"age": [1.0, 2], "gender": ""}', '{"age": true, "region": "7e1", "x": 1e9}',
    "{}", "[1]", "5", '"text"', "null", "", None, '{"age": 1', '{"age": 1} x', '{"age": 1}, "b": {"age": 2}', '{"age": 123456789012, "gender": "\\u0046"}', '{"x": 01.50}',
]


def test_named_values_are_those_of_the_whole_object(spark):
    from vigil.functions.jsonx import map_get, parse_object, parse_some, parses

    names = ("gender", "region", "age")
    df = spark.createDataFrame([(t,) for t in ODD_OBJECTS], "t string")
    found = df.select(
        "t", parse_some("t", names).alias("some"), parse_object("t").alias("whole"), parses("t").alias("parses")
    ).select("t", "parses", F.col("whole").isNotNull().alias("is_object"), *[F.array(map_get(F.col(m), n), map_get(F.col(w), n)).alias(n) for m, w in [("some", "whole")] for n in names])
    for r in found.collect():
        assert bool(r["parses"]) == r["is_object"], r
        assert all(r[n][0] == r[n][1] for n in names), r


def test_rejected_rows_are_those_of_the_ingest(spark):
    from vigil.sources import ingest

    rows = [(i, "c", None, "m", None, f, p, None, None, None) for i, (f, p) in enumerate((f, p) for f in ODD_OBJECTS for p in ('{"class": "a"}', "x", None))]
    raw = spark.createDataFrame(
        rows, "id bigint, client_id string, prediction_id string, model_name string, ts timestamp, features string, prediction string, confidence double, metadata string, date_partition string"
    )
    typed = ingest.prepare_log(raw).where("reason IS NOT NULL").select("id", "reason")
    assert sorted(ingest.rejected_rows(raw).select("id", "reason").collect()) == sorted(typed.collect())


# Plain and other objects, made up for the test.
CLASS_TEXTS = [
    '{"class": "Approved"}', ' {"label": "a", "class" : "b"}\n', '{"class": "a", "class": "b"}', '{"class": null, "label": "a"}', '{"class": ""}', '{"prediction": 1}',
    '{"prediction": 0.70}', '{"outcome": true}', '{"decision": "advance"}', '{"decision": null}', '{"decision": "a", "code": "b"}', '{"a": 1, "a": "b"}', '{"note": "class", "label": "x: y"}',
    '{"note": "\\"class\\": 1", "label": "a"}', '{"label": "\\u0061"}', '{"cl\\u0061ss": "a", "label": "b"}', '{"class": {"label": "a"}}', '{"class": "a",}', '{"class": "a"} x', '{"class": "a\tb"}', '{"class": 01}',
]


def test_classes_found_in_plain_objects_are_those_of_the_parsed_object(spark):
    from vigil.functions.jsonx import class_in

    for r in _one_col(spark, CLASS_TEXTS + ODD_OBJECTS, "t string").select("t", class_in("t").alias("found"), class_of(parse_object("t")).alias("parsed")).collect():
        assert r["found"] == r["parsed"], r
