"""Fairness jobs over the prediction log and its outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import AS_OF
from vigil.functions.jsonx import parse_some
from vigil.operators import fairness
from vigil.sources.outcomes import attach_outcomes, usable
from vigil.sources.sinks import materialize, write_run
from vigil.sources.tables import parse_log, read_log, read_table
from vigil.session import dataset_path

AUDIT_COLUMNS = ["client_id", "model_name", "attribute", "n_rows", "groups", "disparate_impact"]


def _store_audits(spark: SparkSession, data_dir: str, result: DataFrame, name: str, as_of: str) -> DataFrame:
    """Write the run's result, append it to the audit history, return the result."""
    stored = materialize(spark, result, dataset_path(spark, data_dir, "runs", name))
    write_run(fairness.audit_rows(stored, as_of, name), dataset_path(spark, data_dir, "fairness_audit_history"), job=name, run=f"at {as_of}")
    return stored


def fairness_audit_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Label-free disparate impact per tenant, model and attribute over the last week.

    Appends one audit per result, stamped ``as_of``, to the fairness audit history.
    """
    log = parse_log(read_log(spark, data_dir))
    result = fairness.disparate_impact(log, as_of)
    stored = _store_audits(spark, data_dir, result, "fairness_audit_run", as_of)
    return stored.select(*AUDIT_COLUMNS, "zero_rate_groups", "status")


def fairness_task_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Strict disparate impact ('approved' only, zero rates count), stored as audits."""
    log = parse_log(read_log(spark, data_dir))
    result = fairness.disparate_impact_strict(log, as_of)
    stored = _store_audits(spark, data_dir, result, "fairness_task_run", as_of)
    return stored.select(*AUDIT_COLUMNS, "status")


def usable_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled rows (both classes readable) with the parsed features that give groups."""
    attached = attach_outcomes(read_log(spark, data_dir), read_table(spark, data_dir, "outcome_reports"))
    return usable(attached.labelled).withColumn("features_map", parse_some("features", fairness.GROUP_FEATURES))


def group_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome-based selection rate, TPR, FPR and precision per group."""
    return fairness.group_fairness(usable_labelled(spark, data_dir))


def group_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group against the largest group of its model and attribute."""
    groups = fairness.group_fairness(usable_labelled(spark, data_dir))
    return fairness.group_disparities(groups)


def _assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_assessment(fairness.all_groups(usable_labelled(spark, data_dir)))


def fairness_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair, moderate or significant bias per model and attribute."""
    return _assessment(spark, data_dir)


def mitigation_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered mitigation strategies per model and attribute."""
    return fairness.mitigation_strategies(_assessment(spark, data_dir))


def bias_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full labelled fairness report: one row per model and attribute.

    Carries the group metrics (as a map), the disparities against the largest group,
    the verdict and the ordered mitigation strategies side by side, and writes the
    report to the shared storage folder.
    """
    all_groups = fairness.all_groups(usable_labelled(spark, data_dir)).cache()
    groups = all_groups.filter(F.col("group").isNotNull())
    disparities = fairness.group_disparities(groups)
    assessment = fairness.fairness_assessment(all_groups)
    strategies = fairness.mitigation_strategies(assessment)
    scope = ["client_id", "model_name", "attribute"]
    group_map = groups.groupBy(*scope).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "group",
                    F.struct("size", "selection_rate", "tpr", "fpr", "precision"),
                )
            )
        ).alias("groups")
    )
    disparity_map = disparities.groupBy(*scope).agg(
        F.first("reference_group").alias("reference_group"),
        F.map_from_entries(
            F.collect_list(
                F.struct("group", F.struct("impact_ratio", "passes_80_rule", "tpr_gap", "odds_gap", "selection_gap"))
            )
        ).alias("disparities"),
    )
    strategy_list = strategies.groupBy(*scope).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "strategy", "priority"))),
            lambda s: F.struct(s["strategy"].alias("strategy"), s["priority"].alias("priority")),
        ).alias("strategies")
    )
    report = (
        assessment.join(group_map, scope, "left")
        .join(disparity_map, scope, "left")
        .join(strategy_list, scope, "left")
        .select(
            *scope,
            "n_rows",
            "status",
            "n_issues",
            "passes_80_rule",
            "max_tpr_gap",
            "max_odds_gap",
            "reference_group",
            "groups",
            "disparities",
            F.coalesce("strategies", F.array().cast("array<struct<strategy:string,priority:string>>")).alias("strategies"),
        )
    )
    return materialize(spark, report, dataset_path(spark, data_dir, "runs", "bias_report_run"))
