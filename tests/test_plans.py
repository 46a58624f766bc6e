"""Physical-plan properties that matter at scale: pushdown, pruning, no hot-key windows."""

import contextlib
import io
import re

import pytest


def _explain(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fairness_scan_pushes_time_filter_and_prunes_columns(spark, small_dir):
    from vigil.operators import fairness
    from vigil.sources.tables import parse_log, read_log

    plan = _explain(fairness.disparate_impact(parse_log(read_log(spark, small_dir)), "2026-01-01 00:00:00"))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ts", plan)
    assert "IsNotNull(model_name)" in plan
    schemas = re.findall(r"ReadSchema: (struct<.*)", plan)
    assert schemas and all("metadata" not in s and "date_partition" not in s for s in schemas)


def test_running_count_windows_raw_rows_only_within_buckets(spark, small_dir):
    from vigil.operators import log_ops
    from vigil.sources.tables import read_log

    plan = _explain(log_ops.meter_usage(read_log(spark, small_dir)))
    windows = re.findall(r"Arguments: \[[^\]]*\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition, order in windows:
        keys = [k.split("#")[0].strip() for k in partition.split(",")]
        if keys == ["client_id"]:
            # Only the small per-(tenant, hour) offset table is windowed per tenant.
            assert order.strip().startswith("_bucket"), f"window over a whole tenant's rows: {partition} / {order}"
        else:
            assert "_bucket" in keys


def test_newest_rows_use_a_group_limit_before_the_shuffle(spark, small_dir):
    from vigil.operators import log_ops
    from vigil.sources.tables import read_log

    assert "WindowGroupLimit" in _explain(log_ops.last_n(read_log(spark, small_dir), 50))


def test_partial_aggregation_before_the_shuffle_of_labelled_rows(spark, small_dir):
    from vigil.operators import performance
    from vigil.sources.outcomes import attach_outcomes, usable
    from vigil.sources.tables import read_log, read_table

    rows = usable(attach_outcomes(read_log(spark, small_dir), read_table(spark, small_dir, "outcome_reports")).labelled)
    plan = _explain(performance.pair_counts(rows))
    assert re.search(r"partial_count", plan)


def test_features_are_parsed_once(spark, small_dir):
    from vigil.plans import log_jobs

    plan = log_jobs.extract_feature(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # One reader for texts as they are, one for texts with marked numbers; each row needs one of them.
    assert plan.count("from_json(") == 2


def _tables_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


# Labels are attached in one read of the reports and two of the log: its first ids, and its rows.
ATTACHED_ONCE = 3


@pytest.mark.parametrize("job", ["multiclass_metrics", "daily_performance", "binary_metrics", "confusion_matrix"])
def test_labels_are_attached_once_for_performance(spark, small_dir, job):
    from vigil.plans import performance_jobs

    assert _tables_read(getattr(performance_jobs, job)(spark, small_dir)) == ATTACHED_ONCE


@pytest.mark.parametrize("job", ["group_disparities", "mitigation_strategies", "fairness_assessment"])
def test_labels_are_attached_once_for_fairness(spark, small_dir, job):
    from vigil.plans import fairness_jobs

    assert _tables_read(getattr(fairness_jobs, job)(spark, small_dir)) == ATTACHED_ONCE


def test_labels_are_attached_once_for_snapshots(spark, small_dir):
    from vigil.operators import performance
    from vigil.plans import performance_jobs

    rows = performance_jobs.labelled(spark, small_dir)
    assert _tables_read(performance.period_performance(rows, "2026-01-01 00:00:00")) == ATTACHED_ONCE


def _readers(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


@pytest.mark.parametrize(
    "job", ["performance_snapshot_run", "confusion_matrix", "binary_metrics", "daily_performance", "current_performance", "baseline_degradation"]
)
def test_classes_are_parsed_once_for_performance(spark, small_dir, job):
    from vigil.operators import performance
    from vigil.plans import performance_jobs

    if job == "performance_snapshot_run":
        df = performance.period_performance(performance_jobs.labelled(spark, small_dir), "2026-01-01 00:00:00")
    else:
        df = getattr(performance_jobs, job)(spark, small_dir)
    # Two readers for each of the two classes, as above.
    assert _readers(df) == 4


@pytest.mark.parametrize("job", ["group_fairness", "fairness_assessment", "mitigation_strategies", "usable_labelled"])
def test_texts_are_parsed_once_for_fairness(spark, small_dir, job):
    from vigil.plans import fairness_jobs

    # Beside the classes, one reader for the features that give groups and two for whole objects.
    assert _readers(getattr(fairness_jobs, job)(spark, small_dir)) == 7


@pytest.mark.parametrize("job", ["fairness_assessment", "mitigation_strategies", "usable_labelled"])
def test_plain_texts_are_read_by_patterns_for_fairness(spark, small_dir, job):
    from vigil.plans import fairness_jobs

    plan = getattr(fairness_jobs, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert all(f"regexp_extract({text}#" in plan for text in ("prediction", "actual_outcome", "features"))


@pytest.mark.parametrize("job", ["daily_performance", "binary_metrics", "baseline_degradation", "confusion_matrix", "current_performance"])
def test_plain_classes_are_found_by_patterns_for_performance(spark, small_dir, job):
    from vigil.plans import performance_jobs

    plan = getattr(performance_jobs, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert all(f"regexp_extract({text}#" in plan for text in ("prediction", "actual_outcome"))


def test_training_split_is_computed_before_its_partitions_are_joined(spark, small_dir):
    from vigil.plans import model_jobs

    plan = model_jobs._split(spark, small_dir)._jdf.queryExecution().withCachedData().toString()
    assert re.match(r"Repartition \d+, false\n\+- InMemoryRelation", plan)
