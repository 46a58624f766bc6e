"""Classifiers and language filters: the pair identity, learned interactions, held-out accuracy and odd rows."""

import os

import numpy as np
from cases import ODD_TEXTS, SCHEMA, documents

from vigil.llm.classifiers import quality_features, quality_scores, scorer, term_features, toxicity_scores, train
from vigil.llm.factorization import BUCKETS, FactorizationMachine
from vigil.llm.language import document_languages, identify, learn


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    slot, weights = np.full(BUCKETS, -1, dtype=np.int32), rng.normal(0, 0.3, (20, 9))
    slot[:20] = np.arange(20)
    rows = [rng.choice(25, n, replace=False) for n in (0, 1, 5, 12)]
    found = FactorizationMachine(slot, 0.2, weights).scores(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))
    for row, score in zip(rows, found, strict=True):
        own = [weights[i] for i in row if i < 20]
        total = 0.2 + sum(w[0] for w in own) + sum(own[i][1:] @ own[j][1:] for i in range(len(own)) for j in range(i))
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_a_pair_of_terms_outweighs_both_alone(spark):
    # Two terms that are harmless alone, and with each other only.
    kinds = [("alpha beta", 1), ("alpha", 0), ("beta", 0), ("", 0)]
    rows = [(f"{kinds[i % 4][0]} filler{i % 7}", 20, kinds[i % 4][1]) for i in range(800)]
    model = train(spark.createDataFrame(rows, "text string, n_chars long, label int"), term_features, 64)
    docs = documents(spark, ["alpha new beta", "alpha new", "beta new", "new"])
    scores = [r.p for r in docs.select("doc_id", scorer(spark, model, term_features)("text", "n_chars").alias("p")).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_odd_texts_and_missing_labels_have_scores(spark):
    model = train(spark.createDataFrame([], "text string, n_chars long, label int"), quality_features, 64)
    scored = documents(spark, ODD_TEXTS).select(scorer(spark, model, quality_features)("text", "n_chars").alias("p"))
    assert {r.p for r in scored.collect()} == {0.5}


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for scores, label in ((toxicity_scores, "toxic"), (quality_scores, "quality")):
        rows = scores(spark, folder).where("held_out").join(labels, "doc_id").where(f"{label} is not null").select("predicted", label).collect()
        assert np.mean([r.predicted == r[label] for r in rows]) > 0.9


def test_held_out_languages_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out and lang_pred != 'und'").join(docs, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.9


def test_copies_of_a_text_hide_no_other_text_and_no_language(spark):
    labelled = [("der hund und die katze sind auf dem dach", "de")] * 9000 + [("the cat sat on the mat with the other cat", "en")] * 6000 + [("we should bring some fresh bread", "en")]
    filters = learn(spark.createDataFrame(labelled, "text string, lang string"))
    docs = documents(spark, ["und der hund", "the other mat", "bring fresh bread"]).drop("score")
    assert [r.lang_pred for r in identify(docs, filters).orderBy("doc_id").collect()] == ["de", "en", "en"]


def test_languages_of_odd_texts(spark):
    labelled = [("the cat sat on the mat with the other cat", "en"), ("der hund und die katze sind auf dem dach", "de"), (None, "en"), ("no language", None)] * 20
    filters = learn(spark.createDataFrame(labelled, "text string, lang string"))
    docs = documents(spark, [*ODD_TEXTS, "the other mat", "und der hund"])
    found = {r.doc_id: r for r in identify(docs.drop("score"), filters).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4
    assert [found[len(ODD_TEXTS) + i].lang_pred for i in (0, 1)] == ["en", "de"]
    assert all(0 <= r.score <= 1 and r.found == "mine" for r in found.values())
    nothing = learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(spark.createDataFrame([], SCHEMA), filters).count() == 0
