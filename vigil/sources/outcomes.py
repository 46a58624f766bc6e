"""Attach late ground-truth reports to the prediction log.

Outcomes arrive hours to weeks after a prediction, so they live in their own
append-only table and are joined in batch (a watermarked stream-stream join would
drop valid late labels). Per (client_id, prediction_id) the first report wins: the
earliest outcome_timestamp, then the smallest actual_outcome text, then
outcome_recorded_by with NULL last. It attaches to the matching log row with the
smallest id only.

Every step is an aggregate with map-side combining or a join on a unique key, so a
single hot (client_id, prediction_id) pair never lands whole on one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.jsonx import class_in

PAIR = ["client_id", "prediction_id"]
REPORT_COLUMNS = [
    "client_id",
    "prediction_id",
    "actual_outcome",
    "outcome_timestamp",
    "outcome_recorded_by",
    "feedback_notes",
]


class AttachedOutcomes(NamedTuple):
    labelled: DataFrame
    duplicates: DataFrame
    not_found: DataFrame


def winning_reports(reports: DataFrame) -> DataFrame:
    """One winning report per (client_id, prediction_id)."""
    order = F.struct(
        F.col("outcome_timestamp"),
        F.col("actual_outcome"),
        F.col("outcome_recorded_by").isNull(),
        F.col("outcome_recorded_by"),
        F.col("feedback_notes").isNull(),
        F.col("feedback_notes"),
    )
    report = F.struct(*[F.col(c) for c in REPORT_COLUMNS[2:]])
    return (
        reports.select(*REPORT_COLUMNS)
        .groupBy(*PAIR)
        .agg(F.min_by(report, order).alias("w"))
        .select(*PAIR, "w.*")
    )


def first_log_ids(log: DataFrame) -> DataFrame:
    """Smallest log id per (client_id, prediction_id); NULL ids never match."""
    return log.filter(F.col("prediction_id").isNotNull()).groupBy(*PAIR).agg(F.min("id").alias("id"))


def attach_outcomes(log: DataFrame, reports: DataFrame) -> AttachedOutcomes:
    """Labelled log plus the two side outputs of rejected reports.

    ``log`` is the prediction log (raw or parsed); the labelled log keeps all of its
    columns and adds predicted_class, actual_class, has_outcome, outcome_timestamp
    and outcome_recorded_by.
    """
    winners = winning_reports(reports)
    firsts = first_log_ids(log)
    attach = winners.join(firsts, PAIR, "inner").select(
        "id",
        F.col("actual_outcome"),
        F.col("outcome_timestamp"),
        F.col("outcome_recorded_by"),
    )
    joined = log.join(attach, "id", "left")
    # Classes are read after the join, so that jobs on usable rows parse only rows with an outcome.
    classes = {"actual_class": class_in("actual_outcome")}
    if "predicted_class" not in log.columns:
        classes["predicted_class"] = class_in("prediction")
    labelled = joined.withColumns({"has_outcome": F.col("outcome_timestamp").isNotNull(), **classes})

    matched_pairs = firsts.select(*PAIR)
    not_found = reports.join(matched_pairs, PAIR, "left_anti").withColumn("reason", F.lit("not_found"))

    # Rejected copies per distinct report row: every copy, less the one that won.
    copies = reports.select(*REPORT_COLUMNS).join(matched_pairs, PAIR, "left_semi").groupBy(*REPORT_COLUMNS).count()
    w = winners.select(*PAIR, *[F.col(c).alias(f"w_{c}") for c in REPORT_COLUMNS[2:]])
    is_winner = F.lit(True)
    for c in REPORT_COLUMNS[2:]:
        is_winner = is_winner & F.col(c).eqNullSafe(F.col(f"w_{c}"))
    duplicates = (
        copies.join(w, PAIR, "inner")
        .withColumn("rejected", F.col("count") - F.when(is_winner, 1).otherwise(0))
        .filter(F.col("rejected") > 0)
        .select(*REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("rejected").cast("int"))).alias("copy"))
        .drop("copy")
        .withColumn("reason", F.lit("duplicate"))
    )
    return AttachedOutcomes(labelled, duplicates, not_found)


LABELLED_COLUMNS = [
    "id",
    "client_id",
    "model_name",
    "prediction_id",
    "ts",
    "confidence",
    "predicted_class",
    "actual_class",
    "has_outcome",
    "outcome_timestamp",
    "outcome_recorded_by",
]


def usable(labelled: DataFrame) -> DataFrame:
    """Labelled rows whose predicted and actual classes are both readable.

    ``labelled`` comes from :func:`attach_outcomes`. A filter on the classes alone would be
    moved before the steps that find them and so parse every text twice; it stays behind
    the generated columns.
    """
    classes = ["predicted_class", "actual_class"]
    others = [c for c in labelled.columns if c not in classes]
    reported = labelled.filter(F.col("actual_outcome").isNotNull())
    return reported.select(*others, F.inline_outer(F.array(F.struct(*classes)))).dropna(subset=classes)
