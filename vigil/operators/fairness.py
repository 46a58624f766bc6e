"""Group fairness for every tenant, model and protected attribute in one job.

Three disparate-impact definitions are kept, because monitoring jobs use each:

* :func:`disparate_impact` is label-free: min over max of the rounded positive rates
  that are above zero (a never-approved group is reported in zero_rate_groups).
* :func:`disparate_impact_strict` counts only 'approved' as favourable, keeps zero
  rates, and passes only inside [0.8, 1.25].
* :func:`group_disparities` compares every group with the largest one, using the
  outcome-based rates of :func:`group_fairness`.

All aggregate in two levels: per (key, group) with map-side combining, then per key
over the few groups. The group count per key is bounded by the distinct values of a
feature, never by row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.bands import FAVOURABLE_CLASSES, NEGATIVE_CLASSES, fairness_band
from vigil.functions.jsonx import map_get, number_of, string_at
from vigil.functions.numeric import count_if, r4, safe_div

KEYS = ["client_id", "model_name"]
ATTRIBUTES = ("gender", "region", "age")
GROUP_TYPE = "struct<sample_size:bigint,positive_rate:double,avg_confidence:double>"


def _window_rows(log: DataFrame, as_of: str, lookback_days: int) -> DataFrame:
    since = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(lookback_days))
    return log.filter((F.col("ts") >= since) & F.col("model_name").isNotNull())


def _attribute_values(attributes) -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), map_get(F.col("features_map"), a).alias("grp")) for a in attributes])
    ).alias("a")


def _per_group(rows: DataFrame, kept: Column, positive: Column, attributes) -> DataFrame:
    """Counts per (key, attribute, group) of rows with their class in ``cls``; rows that are not kept share a NULL group."""
    exploded = rows.select(*KEYS, "confidence", "cls", _attribute_values(attributes))
    exploded = exploded.select(
        *KEYS,
        "confidence",
        F.col("a.attribute").alias("attribute"),
        F.when(kept, F.col("a.grp")).alias("grp"),
        positive.alias("positive"),
    )
    return exploded.groupBy(*KEYS, "attribute", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("positive")).alias("positives"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
    )


def disparate_impact(
    log: DataFrame,
    as_of: str,
    lookback_days: int = 7,
    attributes=ATTRIBUTES,
    min_rows: int = 10,
    threshold: float = 0.8,
) -> DataFrame:
    """Label-free disparate impact over the last ``lookback_days``.

    ``log`` must be parsed (features_map, prediction_map). A row is positive unless
    its lower-cased 'class' is one of NEGATIVE_CLASSES; rows without a feature value
    or without a string as 'class' are counted in n_rows only.
    """
    rows = _window_rows(log, as_of, lookback_days).withColumn("cls", string_at("prediction", F.col("prediction_map"), "class"))
    cls = F.col("cls")
    kept = F.col("a.grp").isNotNull() & cls.isNotNull()
    positive = kept & ~F.lower(cls).isin(*NEGATIVE_CLASSES)
    groups = _per_group(rows, kept, positive, attributes)
    groups = groups.select(
        *KEYS,
        "attribute",
        "grp",
        "n",
        r4(safe_div(F.col("positives"), F.col("n"))).alias("rate"),
        r4(F.try_divide(F.col("conf_sum"), F.col("conf_n"))).alias("avg_conf"),
    )
    entry = F.struct(
        F.col("grp"),
        F.struct(
            F.col("n").alias("sample_size"), F.col("rate").alias("positive_rate"), F.col("avg_conf").alias("avg_confidence")
        ),
    )
    per_key = groups.groupBy(*KEYS, "attribute").agg(
        F.sum("n").alias("n_rows"),
        F.collect_list(F.when(F.col("grp").isNotNull(), entry)).alias("entries"),
        F.min(F.when(F.col("grp").isNotNull() & (F.col("rate") > 0), F.col("rate"))).alias("min_rate"),
        F.max(F.when(F.col("grp").isNotNull() & (F.col("rate") > 0), F.col("rate"))).alias("max_rate"),
        count_if(F.col("grp").isNotNull() & (F.col("rate") > 0)).alias("n_positive_rates"),
        count_if(F.col("grp").isNotNull() & (F.col("rate") == 0)).alias("n_zero"),
        count_if(F.col("grp").isNotNull()).alias("n_groups"),
    )
    enough = F.col("n_rows") >= min_rows
    has_groups = F.col("n_groups") > 0
    ok = enough & has_groups
    di = F.when(F.col("n_positive_rates") < 2, F.lit(1.0)).otherwise(r4(F.col("min_rate") / F.col("max_rate")))
    return per_key.select(
        *KEYS,
        "attribute",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(ok, F.map_from_entries(F.col("entries"))).cast(f"map<string,{GROUP_TYPE}>").alias("groups"),
        F.when(ok, di).alias("disparate_impact"),
        F.when(ok, F.col("n_zero").cast("int")).alias("zero_rate_groups"),
        F.when(~enough, F.lit("INSUFFICIENT_DATA"))
        .when(~has_groups, F.lit("NO_DATA"))
        .when(di >= F.lit(threshold), F.lit("FAIR"))
        .otherwise(F.lit("BIAS_DETECTED"))
        .alias("status"),
    )


def disparate_impact_strict(
    log: DataFrame,
    as_of: str,
    lookback_days: int = 7,
    attributes=ATTRIBUTES,
    min_rows: int = 10,
    favourable: str = "approved",
) -> DataFrame:
    """Strict disparate impact: only ``favourable`` (exact text) is positive.

    Rows with a NULL class stay in and count as negative; rates are unrounded; zero
    rates count, so a never-approved group gives 0. Passes inside [0.8, 1.25].
    """
    rows = _window_rows(log, as_of, lookback_days).withColumn("cls", map_get(F.col("prediction_map"), "class"))
    cls = F.col("cls")
    kept = F.col("a.grp").isNotNull()
    positive = kept & cls.eqNullSafe(F.lit(favourable))
    groups = _per_group(rows, kept, positive, attributes)
    groups = groups.select(
        *KEYS,
        "attribute",
        "grp",
        "n",
        safe_div(F.col("positives"), F.col("n")).alias("rate"),
        F.try_divide(F.col("conf_sum"), F.col("conf_n")).alias("avg_conf"),
    )
    entry = F.struct(
        F.col("grp"),
        F.struct(
            F.col("n").alias("sample_size"), F.col("rate").alias("positive_rate"), F.col("avg_conf").alias("avg_confidence")
        ),
    )
    in_group = F.col("grp").isNotNull()
    per_key = groups.groupBy(*KEYS, "attribute").agg(
        F.sum("n").alias("n_rows"),
        F.collect_list(F.when(in_group, entry)).alias("entries"),
        F.min(F.when(in_group, F.col("rate"))).alias("min_rate"),
        F.max(F.when(in_group, F.col("rate"))).alias("max_rate"),
        count_if(in_group).alias("n_groups"),
    )
    enough = F.col("n_rows") >= min_rows
    has_groups = F.col("n_groups") > 0
    ok = enough & has_groups
    di = safe_div(F.col("min_rate"), F.col("max_rate"))
    return per_key.select(
        *KEYS,
        "attribute",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(ok, F.map_from_entries(F.col("entries"))).cast(f"map<string,{GROUP_TYPE}>").alias("groups"),
        F.when(ok, di).alias("disparate_impact"),
        F.when(~enough, F.lit("INSUFFICIENT_DATA"))
        .when(~has_groups, F.lit("NO_DATA"))
        .when((di >= F.lit(0.8)) & (di <= F.lit(1.25)), F.lit("FAIR"))
        .otherwise(F.lit("BIAS_DETECTED"))
        .alias("status"),
    )


def audit_rows(result: DataFrame, as_of: str, job: str) -> DataFrame:
    """Fairness results as audit-history rows stamped ``as_of``.

    The id is a hash of (job, client_id, model_name, attribute, as_of), so a re-run of the
    same audit produces the same ids, and different jobs never share one.
    """
    stamp = F.lit(as_of).cast("timestamp")
    metrics = F.to_json(
        F.struct(
            F.col("groups"),
            F.col("disparate_impact"),
            (F.col("disparate_impact") >= F.lit(0.8)).alias("passes_80_rule"),
        )
    )
    return result.select(
        F.xxhash64(F.lit(job), "client_id", "model_name", "attribute", stamp).alias("id"),
        "client_id",
        stamp.alias("timestamp"),
        "model_name",
        F.col("attribute").alias("protected_attribute"),
        metrics.alias("metrics"),
        "status",
    )


# Outcome-based fairness ---------------------------------------------------------

OUTCOME_ATTRIBUTES = ("gender", "region", "age_band")
# Features that these come from.
GROUP_FEATURES = ("gender", "region", "age")


def _attribute_groups(rows: DataFrame) -> Column:
    age = number_of(map_get(F.col("features_map"), "age"))
    values = {
        "gender": map_get(F.col("features_map"), "gender"),
        "region": map_get(F.col("features_map"), "region"),
        "age_band": fairness_band(age),
    }
    return F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), values[a].alias("grp")) for a in OUTCOME_ATTRIBUTES])
    ).alias("a")


def all_groups(usable_rows: DataFrame, favourable=FAVOURABLE_CLASSES) -> DataFrame:
    """Per (client, model, attribute, group): counts and r4 rates, with a NULL group for rows without a value.

    ``usable_rows`` are labelled rows with non-NULL predicted_class and actual_class
    and a parsed features_map.
    """
    rows = usable_rows.filter(F.col("model_name").isNotNull()).select(
        *KEYS,
        F.col("predicted_class").isin(*favourable).alias("pp"),
        F.col("actual_class").isin(*favourable).alias("ap"),
        _attribute_groups(usable_rows),
    )
    rows = rows.select(*KEYS, "pp", "ap", F.col("a.attribute").alias("attribute"), F.col("a.grp").alias("group"))
    counts = (
        rows.groupBy(*KEYS, "attribute", "group")
        .agg(
            F.count(F.lit(1)).alias("size"),
            count_if(F.col("pp")).alias("predicted_positive"),
            count_if(F.col("ap")).alias("actual_positive"),
            count_if(F.col("pp") & F.col("ap")).alias("tp"),
            count_if(F.col("pp") & ~F.col("ap")).alias("fp"),
            count_if(~F.col("pp") & ~F.col("ap")).alias("tn"),
            count_if(~F.col("pp") & F.col("ap")).alias("fn"),
        )
    )
    c = F.col
    return counts.select(
        *KEYS,
        "attribute",
        "group",
        c("size").cast("bigint").alias("size"),
        "predicted_positive",
        "actual_positive",
        "tp",
        "fp",
        "tn",
        "fn",
        r4(safe_div(c("predicted_positive"), c("size"))).alias("selection_rate"),
        r4(safe_div(c("tp"), c("tp") + c("fn"))).alias("tpr"),
        r4(safe_div(c("fp"), c("fp") + c("tn"))).alias("fpr"),
        r4(safe_div(c("tp"), c("tp") + c("fp"))).alias("precision"),
    )


def group_fairness(usable_rows: DataFrame, favourable=FAVOURABLE_CLASSES) -> DataFrame:
    """``all_groups`` without the NULL groups."""
    return all_groups(usable_rows, favourable).filter(F.col("group").isNotNull())


def _compared(groups: DataFrame) -> DataFrame:
    """Groups with the gaps to the largest group of their (client, model, attribute), and their number.

    Ties for the largest go to the smallest group text.
    """
    scope = Window.partitionBy(*KEYS, "attribute")
    reference = F.struct("group", "selection_rate", "tpr", "fpr")
    found = groups.select(
        "*",
        F.count(F.lit(1)).over(scope).alias("n_groups"),
        F.min_by(reference, F.struct(-F.col("size"), F.col("group"))).over(scope).alias("ref"),
    )
    ref_sel = F.col("ref.selection_rate")
    ratio = F.when(ref_sel == 0, F.lit(0.0)).otherwise(F.col("selection_rate") / ref_sel)
    tpr_gap = F.abs(F.col("tpr") - F.col("ref.tpr"))
    odds_gap = (tpr_gap + F.abs(F.col("fpr") - F.col("ref.fpr"))) / F.lit(2.0)
    return found.select(
        "*",
        F.col("ref.group").alias("reference_group"),
        r4(ratio).alias("impact_ratio"),
        ((ratio >= F.lit(0.8)) & (ratio <= F.lit(1.25))).alias("passes_80_rule"),
        r4(tpr_gap).alias("tpr_gap"),
        r4(odds_gap).alias("odds_gap"),
        r4(F.col("selection_rate") - ref_sel).alias("selection_gap"),
    )


def group_disparities(groups: DataFrame) -> DataFrame:
    """Each group against the largest of its (client, model, attribute).

    Ties for the largest go to the smallest group text. Keys with one group give no rows.
    """
    return _compared(groups).filter(F.col("group") != F.col("reference_group")).select(
        *KEYS,
        "attribute",
        "group",
        "reference_group",
        "impact_ratio",
        "passes_80_rule",
        "tpr_gap",
        "odds_gap",
        "selection_gap",
    )


def fairness_assessment(groups: DataFrame, min_rows: int = 10) -> DataFrame:
    """Verdict per (client, model, attribute) from the disparities of its groups.

    ``groups`` are those of ``all_groups``: rows without a group count for ``min_rows``.
    """
    scope = [*KEYS, "attribute"]
    counted = groups.withColumn("n_rows", F.sum("size").over(Window.partitionBy(*scope)))
    other = F.col("group") != F.col("reference_group")
    base = _compared(counted.filter(F.col("group").isNotNull())).groupBy(*scope).agg(
        F.first("n_rows").alias("n_rows"),
        F.first("n_groups").alias("n_groups"),
        F.bool_and(F.when(other, F.col("passes_80_rule"))).alias("passes_80_rule"),
        F.max(F.when(other, F.col("tpr_gap"))).alias("max_tpr_gap"),
        F.max(F.when(other, F.col("odds_gap"))).alias("max_odds_gap"),
    )
    sufficient = (F.col("n_rows") >= min_rows) & (F.col("n_groups") >= 2)
    issues = (
        F.when(~F.col("passes_80_rule"), 1).otherwise(0)
        + F.when(F.col("max_tpr_gap") > F.lit(0.1), 1).otherwise(0)
        + F.when(F.col("max_odds_gap") > F.lit(0.1), 1).otherwise(0)
    )
    return base.select(
        *scope,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(sufficient, F.col("passes_80_rule")).alias("passes_80_rule"),
        F.when(sufficient, F.col("max_tpr_gap")).alias("max_tpr_gap"),
        F.when(sufficient, F.col("max_odds_gap")).alias("max_odds_gap"),
        F.when(sufficient, issues.cast("int")).alias("n_issues"),
        F.when(~sufficient, F.lit("INSUFFICIENT_DATA"))
        .when(issues == 0, F.lit("FAIR"))
        .when(issues == 1, F.lit("MODERATE_BIAS"))
        .otherwise(F.lit("SIGNIFICANT_BIAS"))
        .alias("status"),
    )


# Mitigation strategies, in report order: (strategy, priority).
STRATEGIES = [
    ("Monitoring", "LOW"),
    ("Rebalancing", "HIGH"),
    ("Calibration", "HIGH"),
    ("Fairness Constraints", "MEDIUM"),
    ("Model Redesign", "CRITICAL"),
]


def mitigation_strategies(assessment: DataFrame) -> DataFrame:
    """Ordered strategies per (client, model, attribute) with a verdict."""
    scope = [*KEYS, "attribute"]
    conditions = [
        F.col("status") == "FAIR",
        F.col("passes_80_rule") == F.lit(False),
        F.col("max_tpr_gap") > F.lit(0.1),
        F.col("max_odds_gap") > F.lit(0.1),
        F.col("status") == "SIGNIFICANT_BIAS",
    ]
    items = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("strategy"), F.lit(priority).alias("priority")))
            for cond, (name, priority) in zip(conditions, STRATEGIES)
        ]
    )
    return (
        assessment.filter(F.col("status") != "INSUFFICIENT_DATA")
        .select(*scope, F.posexplode(F.array_compact(items)).alias("pos", "s"))
        .select(*scope, (F.col("pos") + 1).cast("int").alias("position"), "s.strategy", "s.priority")
    )

