"""Jobs without reference SQL, checked by round trips, brute force and stated bounds."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F


def _parquet(data_dir, name):
    return os.path.join(data_dir, f"{name}.parquet")


def test_export_csv_reads_back_to_the_same_rows(spark, small_dir):
    from vigil.plans import screening_jobs
    from vigil.sources.tables import SCREENING_FEATURES, read_scoring_log

    back = screening_jobs.export_log_csv(spark, small_dir)
    src = read_scoring_log(spark, small_dir).select(
        "id",
        F.col("t").alias("ts"),
        "patient_id",
        *[F.when(~F.isnan(f), F.col(f)).alias(f) for f in SCREENING_FEATURES],
        "prediction",
        "prediction_label",
        "confidence",
        "model_version",
    )
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_approximate_quartiles_are_present_values_within_the_rank_error(spark, small_dir):
    from vigil.plans import screening_jobs

    out = {r["feature"]: r for r in screening_jobs.approx_outlier_bounds(spark, small_dir).collect()}
    con = duckdb.connect()
    for feature, r in out.items():
        values = sorted(
            v for (v,) in con.execute(f"SELECT {feature} FROM '{_parquet(small_dir, 'scored_subjects')}'").fetchall()
            if v is not None and not math.isnan(v)
        )
        n = len(values)
        assert r["n_present"] == n and r["q1"] <= r["q3"]
        for q, share in ((r["q1"], 0.25), (r["q3"], 0.75)):
            target = math.ceil(share * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        outliers = sum(1 for v in values if v < r["lower"] or v > r["upper"])
        assert r["outliers"] == outliers


def test_sketch_drift_is_within_its_bound_of_the_exact_statistic(spark, small_dir):
    from vigil.operators import drift
    from vigil.plans import drift_jobs

    approx = {
        (r["client_id"], r["model_name"], r["feature"]): r for r in drift_jobs.approx_drift_scores(spark, small_dir).collect()
    }
    from vigil.sources.tables import parse_log, read_log

    log = parse_log(read_log(spark, small_dir))
    full = drift.window_drift(log, "2026-01-01 00:00:00", min_values=1)
    checked = 0
    for r in full.collect():
        key = (r["client_id"], r["model_name"], r["feature"])
        assert abs(approx[key]["ks_estimate"] - r["ks_statistic"]) <= 0.01
        assert (approx[key]["n_recent"], approx[key]["n_reference"]) == (r["n_recent"], r["n_reference"])
        checked += 1
    assert checked == len(approx)


def test_retention_leaves_exactly_the_kept_rows(spark, small_dir):
    from vigil.plans import log_jobs
    from vigil.session import dataset_path

    counts = log_jobs.retention_cleanup(spark, small_dir).collect()
    stored = spark.read.parquet(dataset_path(spark, small_dir, "retention", "prediction_log"))
    assert stored.count() == sum(r["kept"] for r in counts)
    assert stored.filter(F.col("ts") < F.lit("2025-10-03 00:00:00").cast("timestamp")).count() == 0
    total = duckdb.connect().execute(f"SELECT count(*) FROM '{_parquet(small_dir, 'tracked_predictions')}'").fetchone()[0]
    assert sum(r["kept"] + r["deleted"] for r in counts) == total


def test_ingest_rules(spark, small_dir):
    from vigil.plans import log_jobs

    log = log_jobs.ingest_predictions(spark, small_dir)
    con = duckdb.connect()
    raw = {
        r[0]: r
        for r in con.execute(
            f"SELECT id, prediction_id, confidence, prediction FROM '{_parquet(small_dir, 'tracked_predictions')}'"
        ).fetchall()
    }
    rows = log.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    generated = [r["prediction_id"] for r in rows if raw[r["id"]][1] is None]
    assert all(g.startswith("pred_") for g in generated) and len(set(generated)) == len(generated)
    for r in rows:
        stored_conf = raw[r["id"]][2]
        if stored_conf is not None:
            assert r["confidence"] == stored_conf
        elif r["prediction"].get("probability") is not None:
            assert r["confidence"] == pytest.approx(float(r["prediction"]["probability"]))
        assert r["day"] == r["ts"].date() and isinstance(r["metadata"], dict)


def test_histories_keep_other_runs_and_replace_their_own(spark, tmp_path):
    from vigil.sources.sinks import write_run

    path = str(tmp_path / "history")
    rows = spark.range(3)
    write_run(rows, path, job="a", run="at 2026-01-01 00:00:00")
    write_run(rows, path, job="b", run="at 2026-01-01 00:00:00")
    write_run(rows, path, job="a", run="at 2026-01-02 00:00:00")
    write_run(rows, path, job="a", run="at 2026-01-02 00:00:00")
    assert spark.read.parquet(path).count() == 9
    write_run(rows.limit(0), path, job="b", run="at 2026-01-01 00:00:00")
    assert {r["job"] for r in spark.read.parquet(path).collect()} == {"a"}


def test_both_fairness_jobs_keep_their_audits(spark, small_dir):
    from vigil.plans import fairness_jobs
    from vigil.session import dataset_path

    wanted = sum(job(spark, small_dir).count() for job in (fairness_jobs.fairness_audit_run, fairness_jobs.fairness_task_run))
    fairness_jobs.fairness_audit_run(spark, small_dir)
    history = spark.read.parquet(dataset_path(spark, small_dir, "fairness_audit_history"))
    assert history.count() == wanted
    assert history.select("id").distinct().count() == wanted


def test_alerts_carry_the_value_of_the_run_before(spark, small_dir):
    from vigil.plans import performance_jobs
    from vigil.session import dataset_path

    runs = {day: performance_jobs.performance_snapshot_run(spark, small_dir, f"{day} 00:00:00").collect() for day in ("2025-12-31", "2026-01-01")}
    first = {(r["client_id"], r["model_name"]): r["accuracy"] for r in runs["2025-12-31"]}
    given = duckdb.connect().execute(f"SELECT max(calculated_at) FROM '{_parquet(small_dir, 'perf_snapshots')}' WHERE calculated_at < TIMESTAMP '2026-01-01'").fetchone()[0]
    alerts = spark.read.parquet(dataset_path(spark, small_dir, "performance_alerts")).where("metric_name = 'accuracy' and triggered_at = timestamp'2026-01-01'").collect()
    assert alerts
    if str(given) < "2025-12-31":
        assert all(r["previous_value"] == first[r["client_id"], r["model_name"]] for r in alerts if (r["client_id"], r["model_name"]) in first)


def test_retention_with_a_cutoff_inside_a_day(spark, tmp_path):
    import datetime

    from vigil.sources.retention import apply_retention

    hours = [datetime.datetime(2026, 1, 1, h) for h in (0, 11, 12, 23)] + [datetime.datetime(2025, 12, 1)]
    log = spark.createDataFrame([("t", h) for h in hours], "client_id string, ts timestamp")
    counts = apply_retention(log, str(tmp_path / "log"), "2026-01-11 12:00:00", 10)
    assert [(r["deleted"], r["kept"]) for r in counts.collect()] == [(3, 2)]
    assert {r["ts"].hour for r in spark.read.parquet(str(tmp_path / "log")).collect()} == {12, 23}


def test_ks_test_of_samples_whose_integer_statistic_exceeds_a_long(spark):
    from vigil.functions.ks import p_value

    row = spark.sql("select cast('20000000000000000000' as decimal(38,0)) h, 5000000000L n, 5000000000L m")
    assert row.select(p_value(F.col("h"), F.col("n"), F.col("m"))).first()[0] == 0.0


def test_json_objects_are_read_strictly(spark):
    from vigil.functions.jsonx import parse_object

    texts = ["{\"class\": \"a\"}\n", "{'class': 'a'}", "{\"class\": \"a\"} junk", "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_object("text").alias("m")).collect()
    assert [r["m"] for r in rows] == [{"class": "a"}, None, None, None]


def test_retraining_parses_features_only_of_the_rows_it_uses(spark, small_dir):
    from vigil.plans import monitoring_jobs
    from vigil.session import dataset_path

    monitoring_jobs.retrain_due_models(spark, small_dir)
    stored = {name: spark.read.parquet(dataset_path(spark, small_dir, "runs", name)).columns for name in ("labelled_features", "retraining_rows")}
    assert "features_map" not in stored["labelled_features"]
    assert "features_map" in stored["retraining_rows"]
