"""Screening models: preparation, AUC, scoring rules, TreeSHAP and counterfactuals."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators import explain, models, screening
from vigil.sources.tables import SCREENING_FEATURES


def _records(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        glucose = rnd.choice([0.0, rnd.uniform(60, 200)])
        bmi = rnd.uniform(18, 50)
        age = float(rnd.randint(21, 80))
        risk = (glucose - 120) / 40 + (bmi - 32) / 8 + (age - 45) / 30 + rnd.gauss(0, 0.7)
        rows.append((i, float(rnd.randint(0, 10)), glucose, rnd.uniform(40, 110), rnd.choice([0.0, rnd.uniform(10, 50)]),
                     rnd.choice([0.0, rnd.uniform(20, 400)]), bmi, rnd.uniform(0.1, 2.0), age, 1 if risk > 0 else 0))
    return spark.createDataFrame(rows, screening.TRAINING_SCHEMA)


@pytest.fixture(scope="module")
def fitted(spark):
    train = _records(spark).cache()
    prep = models.fit_preparation(train)
    model = models.fit_model(train, prep, "boosted_trees", train.count())
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/gbt"
    model.write().overwrite().save(path)
    gbt_stage = [p for p in __import__("os").listdir(path + "/stages") if "GBT" in p][0]
    trees, weights = explain.load_trees(spark, f"{path}/stages/{gbt_stage}")
    return train, model, trees, weights


def test_preparation_imputes_sentinel_zeros_with_training_medians(spark, fitted):
    train, model, _, _ = fitted
    med = screening.medians(train).first()
    prepared = model.stages[0].transform(train.filter("glucose = 0").limit(1)).first()
    stats = screening.scaling_stats(screening.impute_with(train, screening.medians(train))).first()
    expected = (med["glucose"] - stats["mean_glucose"]) / stats["sd_glucose"]
    assert prepared["glucose_z"] == pytest.approx(expected, abs=1e-9)


def test_roc_auc_averages_ties(spark):
    scores = [(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 0), (0.5, 1), (0.1, 0), (0.1, 0)]
    df = spark.createDataFrame(scores, "p1 double, outcome int")
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert models.roc_auc(df).first()["roc_auc"] == pytest.approx(brute, abs=1e-12)


def test_scoring_rules_and_error_rows(spark, fitted):
    _, model, _, _ = fitted
    subjects = _records(spark, n=50, seed=3).withColumnRenamed("record_id", "id").withColumn("patient_id", F.lit("p"))
    bad = spark.createDataFrame([(999, None, 1.0, 1.0, 1.0, 1.0, float("nan"), 1.0, 30.0, 0)], screening.TRAINING_SCHEMA)
    subjects = subjects.unionByName(bad.withColumnRenamed("record_id", "id").withColumn("patient_id", F.lit("x")))
    res = {r["id"]: r for r in models.score_subjects(model, subjects, "v").results.collect()}
    assert res[999]["status"] == "error" and res[999]["missing"] == ["pregnancies", "bmi"] and res[999]["prediction"] is None
    ok = [r for r in res.values() if r["status"] == "ok"]
    assert len(ok) == 50 and all(r["confidence"] >= 0.5 for r in ok)
    for r in ok:
        expected = "HIGH" if r["prediction"] == 1 and r["confidence"] > 0.8 else "MEDIUM" if r["prediction"] == 1 else "LOW"
        assert r["risk_level"] == expected


def test_tree_shap_is_exact(spark, fitted):
    train, model, trees, weights = fitted
    rows = model.stages[0].transform(train.limit(6)).select("record_id", *models.PREPARED).collect()
    margins = {r["record_id"]: r["margin"] for r in models.score(model, train.limit(6)).collect()}
    base = explain.base_value(trees, weights)
    for r in rows:
        x = np.array([r[c] for c in models.PREPARED], dtype=float)
        phi = explain.attributions(x.reshape(1, -1), trees, weights, len(models.PREPARED))[0]
        brute = explain.brute_force_shapley(lambda v, s: explain.path_expectation(v, trees, weights, s), x, len(x))
        assert np.allclose(phi, brute, atol=1e-9)
        assert phi.sum() == pytest.approx(margins[r["record_id"]] - base, abs=1e-6)


def test_explanations_do_not_depend_on_partitioning(spark, fitted):
    train, model, trees, weights = fitted
    prepared = model.stages[0].transform(train).withColumnRenamed("record_id", "id")
    a = {r["id"]: r["attributions"] for r in explain.explain(prepared, models.PREPARED, trees, weights).collect()}
    b = {r["id"]: r["attributions"] for r in explain.explain(prepared.repartition(3), models.PREPARED, trees, weights).collect()}
    assert len(a) == train.count() and all(len(v) == len(SCREENING_FEATURES) for v in a.values())
    assert all(np.allclose(a[k], b[k]) for k in a)


def test_counterfactuals_flip_to_the_target_and_clip(spark, fitted):
    _, model, _, _ = fitted
    subjects = _records(spark, n=120, seed=11).withColumnRenamed("record_id", "id")
    out = models.counterfactuals(model, subjects, target=0).collect()
    assert out, "expected at least one flip"
    orig = {r["id"]: r for r in subjects.collect()}
    for r in out:
        assert r["scenario"] in (1, 2, 3) and r["confidence"] >= 0.5 and r["feasibility"] == "HIGH"
        assert 70.0 <= r["glucose"] <= 200.0 or r["glucose"] == orig[r["id"]]["glucose"]
        for feat, move in r["changes"].items():
            assert move == pytest.approx(round(r[feat] - orig[r["id"]][feat], 2), abs=1e-9)
