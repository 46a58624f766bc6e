"""Operators on small hand-built tables, including odd rows (NULLs, repeats, ties)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vigil.operators import alerts, drift, fairness, performance, registry, screening
from vigil.operators import ratelimit
from vigil.operators.ratelimit import rate_limit_flags
from vigil.operators.sequence import running_count
from vigil.sources.outcomes import attach_outcomes
from vigil.sources.tables import parse_log

AS_OF = "2026-01-01 00:00:00"
T0 = dt.datetime(2025, 12, 30, 12, 0, 0)
LOG_DDL = (
    "id bigint, client_id string, prediction_id string, ts timestamp, model_name string, features string, "
    "prediction string, confidence double, metadata string, date_partition string"
)


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def _row(i, client="c1", model="m1", pid=None, ts=T0, features=None, prediction=None, conf=0.9):
    return (i, client, pid, ts, model, json.dumps(features or {}), json.dumps(prediction or {}), conf, None, ts.date().isoformat())


def test_multiclass_example(spark):
    # actual a a a b b c, predicted a a b b c c
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "c"), ("c", "c")]
    rows = spark.createDataFrame(
        [("c1", "m1", a, p) for a, p in pairs], "client_id string, model_name string, actual_class string, predicted_class string"
    )
    out = performance.multiclass_metrics(performance.pair_counts(rows)).collect()
    assert {r["accuracy"] for r in out} == {0.6667}
    n = len(out)
    assert round(sum(r["precision"] for r in out) / n, 4) == 0.6667
    assert round(sum(r["recall"] for r in out) / n, 4) == 0.7222
    assert round(sum(r["f1_score"] for r in out) / n, 4) == 0.6556
    dense = performance.confusion_matrix(performance.pair_counts(rows)).collect()
    assert len(dense) == 9 and sum(r["n"] for r in dense) == 6


def test_binary_positive_class_sorts_last(spark):
    pairs = [("approved", "approved"), ("denied", "denied"), ("denied", "approved"), ("approved", "approved")]
    rows = spark.createDataFrame(
        [("c1", "m1", a, p) for a, p in pairs], "client_id string, model_name string, actual_class string, predicted_class string"
    )
    r = performance.binary_metrics(performance.pair_counts(rows)).first()
    assert r["positive_class"] == "denied"
    assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (1, 2, 0, 1)
    assert r["precision"] == 1.0 and r["recall"] == 0.5 and r["f1_score"] == 0.6667 and r["accuracy"] == 0.75


def test_threshold_alert_grades(spark):
    values = [0.80, 0.76, 0.75, 0.70, 0.65]
    snaps = spark.createDataFrame(
        [(i, "c1", "m1", v, None, None, None, dt.datetime(2025, 1, 1 + i)) for i, v in enumerate(values)],
        "id bigint, client_id string, model_name string, accuracy double, precision_score double, recall_score double, "
        "f1_score double, calculated_at timestamp",
    )
    out = {r["current_value"]: r for r in performance.threshold_alerts(snaps).collect()}
    assert 0.80 not in out
    assert [out[v]["severity"] for v in [0.76, 0.75, 0.70, 0.65]] == ["low", "medium", "high", "critical"]
    assert out[0.76]["previous_value"] == 0.80


def test_disparate_impact_definitions_differ_on_a_never_approved_group(spark):
    rows = []
    for i in range(10):
        rows.append(_row(i, features={"gender": "F"}, prediction={"class": "denied"}))
    for i in range(10, 20):
        rows.append(_row(i, features={"gender": "M"}, prediction={"class": "approved" if i < 16 else "denied"}))
    log = parse_log(_log(spark, rows))
    label_free = fairness.disparate_impact(log, AS_OF, attributes=("gender",)).first()
    assert label_free["disparate_impact"] == 1.0 and label_free["status"] == "FAIR" and label_free["zero_rate_groups"] == 1
    strict = fairness.disparate_impact_strict(log, AS_OF, attributes=("gender",)).first()
    assert strict["disparate_impact"] == 0.0 and strict["status"] == "BIAS_DETECTED"
    few = fairness.disparate_impact(parse_log(_log(spark, rows[:9])), AS_OF, attributes=("gender",)).first()
    assert few["status"] == "INSUFFICIENT_DATA" and few["groups"] is None


def test_group_disparities_pick_the_largest_group_ties_to_smallest_text(spark):
    groups = spark.createDataFrame(
        [("c1", "m1", "gender", "B", 10, 0.5, 0.8, 0.1), ("c1", "m1", "gender", "A", 10, 0.4, 0.6, 0.3),
         ("c1", "m1", "gender", "C", 5, 0.0, 0.0, 0.0), ("c1", "m2", "gender", "A", 3, 0.5, 0.5, 0.5)],
        "client_id string, model_name string, attribute string, group string, size long, selection_rate double, tpr double, fpr double",
    )
    out = {r["group"]: r for r in fairness.group_disparities(groups).collect()}
    assert set(out) == {"B", "C"}
    assert out["B"]["reference_group"] == "A" and out["B"]["impact_ratio"] == 1.25 and out["B"]["passes_80_rule"]
    assert out["C"]["impact_ratio"] == 0.0 and out["C"]["odds_gap"] == 0.45


def test_quality_profile_example(spark):
    sample = spark.createDataFrame([(float(v) if v is not None else None,) for v in [1, 2, 3, 4, 100, None]], "glucose double")
    prof = screening.quality_profile(sample, features=("glucose",)).first()
    assert prof["missing"] == 1 and prof["missing_share"] == 0.1667
    assert prof["outliers"] == 1 and prof["outlier_share"] == 0.1667
    assert prof["mean"] == 22.0 and prof["std"] == 43.62
    assert prof["range_violations"] == 4


def test_rate_limit_windows_open_at_first_call_after_expiry(spark):
    base = dt.datetime(2025, 1, 1)
    calls = [(1, 50), (2, 55), (3, 70), (4, 111)]
    log = spark.createDataFrame([(i, "c1", base + dt.timedelta(seconds=s)) for i, s in calls], "id bigint, client_id string, ts timestamp")
    out = {r["id"]: r for r in rate_limit_flags(log, limit=2, window_seconds=60).collect()}
    assert [out[i]["allowed"] for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert out[4]["window_start"] == base + dt.timedelta(seconds=111)


def test_attach_outcomes_first_report_wins_on_lowest_id(spark):
    log = _log(spark, [_row(1, pid="p1", prediction={"class": "A"}), _row(2, pid="p1", prediction={"class": "A"}),
                       _row(3, pid=None, prediction={"class": "B"}), _row(4, client="c2", pid="p1")])
    later, earlier = dt.datetime(2026, 2, 1), dt.datetime(2025, 12, 31)
    reports = spark.createDataFrame(
        [("c1", "p1", '{"class": "b"}', later, "x", None), ("c1", "p1", '{"class": "A"}', earlier, None, None),
         ("c1", "p1", '{"class": "A"}', earlier, None, None), ("c1", "zz", '{"class": "A"}', earlier, None, None)],
        "client_id string, prediction_id string, actual_outcome string, outcome_timestamp timestamp, "
        "outcome_recorded_by string, feedback_notes string",
    )
    res = attach_outcomes(log, reports)
    lab = {r["id"]: r for r in res.labelled.collect()}
    assert lab[1]["has_outcome"] and lab[1]["actual_class"] == "a" and lab[1]["outcome_timestamp"] == earlier
    assert not lab[2]["has_outcome"] and not lab[3]["has_outcome"] and not lab[4]["has_outcome"]
    assert res.duplicates.count() == 2
    assert [r["prediction_id"] for r in res.not_found.collect()] == ["zz"]


def test_alert_updates_fold(spark):
    alerts_df = spark.createDataFrame(
        [(1, "c1", "m1", "accuracy_drop", "low", 0.7, "active", dt.datetime(2025, 1, 1))],
        "id bigint, client_id string, model_name string, alert_type string, severity string, current_value double, "
        "status string, triggered_at timestamp",
    )
    t = dt.datetime(2025, 2, 1)
    updates = spark.createDataFrame(
        [(1, 1, "c1", "acknowledged", "ann", t), (2, 1, "c2", "resolved", "eve", t + dt.timedelta(1)),
         (3, 1, "c1", "resolved", None, t + dt.timedelta(2)), (4, 1, "c1", "Resolved", None, t + dt.timedelta(3)),
         (5, 9, "c1", "resolved", None, t)],
        "update_id bigint, alert_id bigint, client_id string, status string, actor string, ts timestamp",
    )
    folded = alerts.fold_alert_updates(alerts_df, updates)
    r = folded.alerts.first()
    assert r["status"] == "resolved" and r["acknowledged_by"] == "ann" and r["acknowledged_at"] == t
    assert r["resolved_at"] == t + dt.timedelta(2) and r["n_rejected"] == 2
    reasons = sorted(x["reason"] for x in folded.rejected.collect())
    assert reasons == ["invalid status", "other tenant", "unknown alert"]


def test_registry_keeps_one_champion(spark):
    t = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame(
        [(1, "c1", "m", "gbt", "1", "register", t, "{}", "p", True),
         (2, "c1", "m", "rf", "2", "register", t + dt.timedelta(1), "{}", "p", True),
         (3, "c1", "m", "gbt", "1", "promote", t + dt.timedelta(2), None, None, None),
         (4, "c1", "m", "gbt", "1", "register", t + dt.timedelta(3), "{}", "p", False),
         (5, "c1", "m", "lr", "9", "promote", t + dt.timedelta(4), None, None, None)],
        "event_id bigint, client_id string, model_name string, model_type string, version string, event string, "
        "ts timestamp, metrics string, model_path string, is_champion boolean",
    )
    state = {r["version"]: r for r in registry.registry_state(ev).collect()}
    assert set(state) == {"1", "2"}
    assert state["1"]["status"] == "champion" and state["2"]["status"] == "challenger"
    assert state["1"]["registered_at"] == t


def test_stratified_split_sizes_are_exact_and_repeatable(spark):
    rows = [(i, float(i), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 30.0, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    ddl = screening.TRAINING_SCHEMA
    a = screening.stratified_split(spark.createDataFrame(rows, ddl))
    b = screening.stratified_split(spark.createDataFrame(list(reversed(rows)), ddl).repartition(7))
    counts = {r["outcome"]: r["n"] for r in a.filter("split = 'test'").groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 67, 0: 133}  # round(0.2 * 333) and round(0.2 * 667)
    assert sorted(r["record_id"] for r in a.filter("split='test'").collect()) == sorted(
        r["record_id"] for r in b.filter("split='test'").collect()
    )


def test_running_count_matches_a_window_under_skew(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, "hot" if i % 3 else f"t{i % 7}", base + dt.timedelta(minutes=(i * 37) % 5000)) for i in range(3000)]
    rows += [(10_000 + i, "hot", base) for i in range(5)]  # equal timestamps, tie broken by id
    df = spark.createDataFrame(rows, "id bigint, client_id string, ts timestamp")
    got = {r["id"]: r["n"] for r in running_count(df, "client_id", ["ts", "id"], name="n").collect()}
    from pyspark.sql import Window

    want = {
        r["id"]: r["n"]
        for r in df.withColumn("n", F.row_number().over(Window.partitionBy("client_id").orderBy("ts", "id"))).collect()
    }
    assert got == want


def test_ks_statistic_matches_brute_force_and_is_symmetric(spark):
    a = [1.0, 2.0, 2.0, 3.0, 7.5, 9.0, 9.0]
    b = [2.0, 4.0, 4.0, 5.0, 9.0, 11.0]

    def brute(x, y):
        pts = sorted(set(x + y))
        return max(abs(sum(v <= t for v in x) / len(x) - sum(v <= t for v in y) / len(y)) for t in pts)

    vals = [("f", "current", v) for v in a] + [("f", "reference", v) for v in b]
    df = spark.createDataFrame(vals, "feature string, side string, value double")
    d = drift.ks_statistic(df, ["feature"]).first()["statistic"]
    swapped = df.withColumn("side", F.when(F.col("side") == "current", "reference").otherwise("current"))
    assert d == pytest.approx(brute(a, b), abs=1e-12)
    assert drift.ks_statistic(swapped, ["feature"]).first()["statistic"] == pytest.approx(d, abs=1e-12)


def test_read_feature_csv_renames_and_keeps_the_features(spark, tmp_path):
    from vigil.sources.tables import SCREENING_FEATURES, read_feature_csv

    csv = tmp_path / "records.csv"
    # Two made-up records for the test.
    csv.write_text(
        "Pregnancies,Glucose,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome\n"
        "2,111,70,20,0,30.5,0.5,44,1\n3,99,60,0,90,25.0,0.25,33,0\n"
    )
    df = read_feature_csv(spark, str(csv))
    assert df.columns == list(SCREENING_FEATURES)
    assert df.orderBy("age").first()["diabetes_pedigree"] == 0.25


def test_read_feature_csv_finds_columns_by_each_file_s_headings(spark, tmp_path):
    from vigil.sources.tables import read_feature_csv

    # Made-up records: other orders and cases, an extra and a missing column, empty and odd values, a repeated line.
    (tmp_path / "a.csv").write_text("Pregnancies,Glucose,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome\n1,2,3,4,5,6,0.7,8,1\n1,2,3,4,5,6,0.7,8,1\n")
    (tmp_path / "b.csv").write_text('age,note,BMI,insulin,skin_thickness,diabetes_pedigree,glucose,pregnancies\r\n8,"a, b",6,,x,0.7,0,1\r\n\r\n')
    (tmp_path / "c.csv").write_text("Age\n")
    rows = sorted(map(tuple, read_feature_csv(spark, str(tmp_path)).collect()), key=str)
    assert rows == sorted([(1.0, 0.0, None, None, None, 6.0, 0.7, 8.0), *[(1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.7, 8.0)] * 2], key=str)


def test_read_reports_tolerates_missing_and_corrupt_files(spark, tmp_path):
    from vigil.sources.tables import read_reports

    schema = "timestamp string, severity string"
    assert read_reports(spark, str(tmp_path / "absent"), schema).count() == 0
    folder = tmp_path / "reports"
    folder.mkdir()
    (folder / "a.json").write_text('[{"timestamp": "2025-01-01", "severity": "HIGH"}, {"timestamp": "2025-01-02", "severity": "OK"}]')
    (folder / "b.json").write_text('{"timestamp": "2025-01-03", "sever')  # deliberately truncated for the test
    rows = read_reports(spark, str(folder), schema).collect()
    assert sorted(r["severity"] for r in rows if r["severity"]) == ["HIGH", "OK"]
    assert any(r["_corrupt_record"] for r in rows)


def test_bucketed_cumulative_sums_match_a_window(spark):
    from pyspark.sql import Window

    from vigil.operators.sequence import cumulative_sums, quantile_bucket

    rows = [("g1" if i % 4 else "g2", float((i * 7919) % 503), 1 + i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, c long").groupBy("g", "v").agg(F.sum("c").alias("c"))
    bucketed = quantile_bucket(df, ["g"], "v", buckets=16, min_rows=10)
    assert bucketed.select("_bucket").distinct().count() > 1
    got = {(r["g"], r["v"]): r["cum_c"] for r in cumulative_sums(bucketed, ["g"], "_bucket", ["v"], ["c"]).collect()}
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r["g"], r["v"]): r["s"] for r in df.withColumn("s", F.sum("c").over(w)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_rate_limits_match_a_sequential_scan(spark, monkeypatch, seed):
    """Also for a tenant that never pauses, for calls at the same time, and when hours are cut into batches."""
    import random

    monkeypatch.setattr(ratelimit, "HOUR", [3_600_000_000, 90_000_000, 7_000_000][seed])
    rnd, base, rows = random.Random(seed), dt.datetime(2025, 3, 1), []
    for client, n, steps in (("never pauses", 900, [0, 0.5, 3, 8, 20, 59.9]), ("bursts", 300, [0, 1, 2, 60, 61, 300, 5000]), ("rare", 25, [1e4, 1e5])):
        t = 0.0
        for _ in range(n):
            t += rnd.choice(steps)
            rows.append((len(rows), client, base + dt.timedelta(seconds=t)))
    log = spark.createDataFrame(rows, "id bigint, client_id string, ts timestamp")
    found = {r["id"]: (r["window_start"], r["allowed"]) for r in rate_limit_flags(log, 3, 60).collect()}
    want = {}
    for client in {r[1] for r in rows}:
        start, count = None, 0
        for rid, _, ts in sorted((r for r in rows if r[1] == client), key=lambda r: (r[2], r[0])):
            if start is None or (ts - start).total_seconds() >= 60:
                start, count = ts, 0
            count += 1
            want[rid] = (start, count <= 3)
    assert found == want


def test_frames_never_cut_an_hour():
    import pandas as pd

    calls = pd.DataFrame({"client_id": list("aaabbbbbbc"), "hour": [0, 0, 1, 1, 1, 1, 1, 2, 2, 2], "n": range(10)})
    for size in range(1, 11):
        frames = list(ratelimit.whole_hours(calls.iloc[i : i + size] for i in range(0, 10, size)))
        assert pd.concat(frames)["n"].tolist() == list(range(10))
        groups = [set(map(tuple, f[["client_id", "hour"]].to_numpy())) for f in frames]
        assert sum(map(len, groups)) == len(set.union(*groups)) == 5



def test_medians_are_exact_without_a_task_for_a_whole_feature(spark):
    # Made up: many distinct values, an even and an odd number of them, zeros, repeats, and a feature without values.
    i = F.col("id")
    records = spark.range(150_001).select(
        F.when(i > 0, F.rand(1)).alias("pregnancies"),
        F.when(i % 3 > 0, F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / 7).otherwise(0.0).alias("glucose"),
        (i % 4).cast("double").alias("blood_pressure"),
        F.when(i == 5, 2.5).otherwise(float("nan")).alias("skin_thickness"),
        F.lit(0.0).alias("insulin"),
        F.when(i < 2, i + 1.0).alias("bmi"),
        (-i).cast("double").alias("diabetes_pedigree"),
        F.lit(40.0).alias("age"),
    )
    found = screening.medians(records)
    plain = records.agg(*[F.median(F.when(~screening.missing_mask(f), F.col(f))).alias(f) for f in records.columns])
    assert found.first() == plain.first()
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (found, plain)]
    assert ["percentile(" in p or "median(" in p for p in plans] == [False, True]
