"""Models trained together equal models trained alone; the newest fifth of the rows tests them."""

import datetime as dt
import random

import numpy as np
import pytest

from vigil.operators import retraining

SCHEMA = "client_id string, model_name string, id long, ts timestamp, features_map map<string,string>, actual_class string, predicted_class string"


def made_up_rows():
    """Three models: one with many rows, one with text features, one with too few rows."""
    rng, rows = random.Random(4), []
    for client, n in (("big", 900), ("texts", 200), ("few", 30)):
        for i in range(n):
            score, colour = rng.gauss(50, 10), rng.choice(["red", "green", "blue"])
            high = score + rng.gauss(0, 4) > 50 if client != "texts" else colour == "red"
            features = {"score": None if i % 17 == 0 else f"{score:.2f}", "colour": colour, "noise": str(rng.random())}
            if i % 13 == 0:
                del features["noise"]
            ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(10_000))
            rows.append((client, "m", len(rows), ts, features, "yes" if high else "no", rng.choice(["yes", "no"])))
    return rows


@pytest.mark.parametrize("part_rows", [50_000, 70])
def test_models_are_those_of_all_their_rows(spark, monkeypatch, part_rows):
    monkeypatch.setattr(retraining, "PART_ROWS", part_rows)
    rows = made_up_rows()
    split = retraining.split_by_time(spark.createDataFrame(rows, SCHEMA)).cache()
    test_ids = {r["id"] for r in split.where("is_test").collect()}
    for client, n in (("big", 900), ("texts", 200)):
        newest = sorted((r[3], r[2]) for r in rows if r[0] == client)[-(n // 5) :]
        assert {i for _, i in newest} == {i for i in test_ids if rows[i][0] == client}
    models = retraining.fit(split.where("NOT is_test")).cache()
    found = {r["client_id"]: r for r in models.collect()}
    assert set(found) == {"big", "texts"}
    for client, model in found.items():
        train = [r for r in rows if r[0] == client and r[2] not in test_ids]
        numbers = [float(r[4]["score"]) for r in train if r[4]["score"]]
        score = next(c for c in model["columns"] if c["feature"] == "score" and c["mean"] is not None)
        assert (score["mean"], score["deviation"]) == pytest.approx((np.mean(numbers), np.std(numbers)))
        assert {c["value"] for c in model["columns"] if c["feature"] == "colour"} == {"red", "green", "blue"}
        x = retraining.design([r[4] for r in train], model["columns"])
        y = np.array([[r[5] == c for c in model["classes"]] for r in train], dtype=float)
        alone = np.linalg.solve(x.T @ x + retraining.RIDGE * np.eye(x.shape[1]), x.T @ y)
        assert np.allclose(alone.ravel(), model["weights"], atol=1e-8)
    results = {r["client_id"]: r for r in retraining.evaluate(split.where("is_test"), models).collect()}
    assert results["big"]["n_test"] == 180 and results["big"]["accuracy"] > 0.8 and results["texts"]["accuracy"] == 1.0
    chosen = [rows[i] for i in test_ids if rows[i][0] == "big"]
    assert results["big"]["previous_accuracy"] == pytest.approx(np.mean([r[5] == r[6] for r in chosen]))


def test_no_models(spark):
    empty = spark.createDataFrame([], SCHEMA)
    split = retraining.split_by_time(empty)
    assert retraining.evaluate(split, retraining.fit(split)).count() == 0
