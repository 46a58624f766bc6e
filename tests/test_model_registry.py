"""Scoring follows the registry, in batches and in streams; versions and batches are never replaced."""

import os

import pytest
from pyspark.sql import functions as F

from vigil.operators.registry import registry_state
from vigil.plans import model_jobs
from vigil.session import output_path
from vigil.sources.tables import SCREENING_FEATURES
from vigil.streaming import jobs


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """A folder of its own with few training records and subjects."""
    path = str(tmp_path_factory.mktemp("models"))
    records = spark.read.parquet(os.path.join(small_dir, "training_records.parquet"))
    records.write.parquet(f"{path}/training_records.parquet")
    subjects = spark.read.parquet(os.path.join(small_dir, "scored_subjects.parquet")).limit(200)
    subjects = subjects.withColumn("glucose", F.when(F.col("id") % 9 == 0, F.lit(float("nan"))).otherwise(F.col("glucose")))
    subjects.repartition(5).write.parquet(f"{path}/scored_subjects.parquet")
    model_jobs.train_register_models(spark, path)
    return path


def scores(df):
    return {r["id"]: (r["status"], r["prediction"], r["confidence"], r["model_version"]) for r in df.collect()}


def champions(spark, path):
    rows = registry_state(model_jobs.registry_events(spark, path)).where("status = 'champion'").collect()
    return [r["model_type"] for r in rows]


def test_promotion_changes_what_scores_and_back(spark, trained):
    first = scores(model_jobs.score_and_log(spark, trained))
    assert champions(spark, trained) == ["boosted_trees"]
    model_jobs.promote(spark, trained, "random_forest")
    assert champions(spark, trained) == ["random_forest"]
    second = scores(model_jobs.score_and_log(spark, trained))
    assert first != second and {v[3] for v in second.values()} == {"random_forest-1.0.0"}
    assert model_jobs.promote(spark, trained, "no_such_model").model_type == "random_forest"
    assert champions(spark, trained) == ["random_forest"]
    model_jobs.promote(spark, trained, "boosted_trees")
    assert scores(model_jobs.score_and_log(spark, trained)) == first
    log = spark.read.parquet(model_jobs.scoring_log(spark, trained))
    n = sum(v[0] == "ok" for v in first.values())
    assert {r["model_version"]: r["count"] for r in log.groupBy("model_version").count().collect()} == {"boosted_trees-1.0.0": 2 * n, "random_forest-1.0.0": n}


def test_a_trial_leaves_the_main_champion_alone(spark, trained):
    rows = model_jobs.promote_and_score(spark, trained).collect()
    assert {(r["model_type"], r["model_version"]) for r in rows} == {("random_forest", "random_forest-1.0.0")}
    assert champions(spark, trained) == ["boosted_trees"]


def test_a_stream_scores_like_a_batch_after_a_stop_midway(spark, trained):
    expected = scores(model_jobs.score_and_log(spark, trained))
    source, base = f"{trained}/scored_subjects.parquet", output_path(spark, "tests", "scores")
    stream = jobs.log_stream(spark, f"{source}/*", spark.read.parquet(source).schema, 1).select("id", "patient_id", *SCREENING_FEATURES)
    chosen, batches = model_jobs.champion(spark, trained), []
    model = chosen.load()

    def champion():
        batches.append(1)
        if len(batches) == 3:
            raise RuntimeError("stopped midway")
        return model, chosen.version

    def run():
        jobs.start_scoring(stream, champion, f"{base}/results", f"{base}/log", f"{base}/checkpoint", "test").awaitTermination()

    with pytest.raises(Exception, match="stopped midway"):
        run()
    run()
    run()  # nothing is left to score
    found = jobs.read_scores(spark, f"{base}/results")
    assert len(batches) == 6 and found.count() == len(expected)
    assert scores(found) == expected
    logged = spark.read.parquet(f"{base}/log")
    assert sorted(r["id"] for r in logged.collect()) == sorted(i for i, v in expected.items() if v[0] == "ok")


def test_a_second_training_is_a_new_version(spark, trained):
    assert {r["version"] for r in model_jobs.train_register_models(spark, trained).collect()} == {"1.1.0"}
    versions = {r["version"] for r in registry_state(model_jobs.registry_events(spark, trained)).collect()}
    assert len(versions) == 6
    assert model_jobs.champion(spark, trained).version == "boosted_trees-1.1.0"
