"""Train, evaluate, register and apply the screening classifiers with MLlib.

Preparation is fitted on the training split only and saved inside each model:
sentinel zeros and missing values take the training split's exact medians, then
features are z-scored with the training mean and population deviation. It is a
``SQLTransformer`` stage, so a saved ``PipelineModel`` scores raw rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.bands import risk_level
from vigil.functions.numeric import count_if, f1, r4, rnd, safe_div
from vigil.operators import screening
from vigil.operators.sequence import cumulative_sums, quantile_bucket
from vigil.sources.tables import SCREENING_FEATURES, ZERO_MEANS_MISSING

MODEL_TYPES = ("boosted_trees", "random_forest", "logistic_regression")
CHAMPION_TYPE = "boosted_trees"
PREPARED = [f"{f}_z" for f in SCREENING_FEATURES]


def _lit(x: float) -> str:
    return f"{float(x)!r}D"


def preparation(medians: dict[str, float], means: dict[str, float], sds: dict[str, float]) -> SQLTransformer:
    """SQL stage: impute with the given medians, then z-score (0 for a constant column)."""
    exprs = []
    for f in SCREENING_FEATURES:
        missing = f"{f} IS NULL OR isnan({f})" + (f" OR {f} = 0" if f in ZERO_MEANS_MISSING else "")
        imputed = f"(CASE WHEN {missing} THEN {_lit(medians[f])} ELSE CAST({f} AS DOUBLE) END)"
        if sds[f] and sds[f] > 0:
            z = f"(({imputed} - {_lit(means[f])}) / {_lit(sds[f])})"
        else:
            z = "0.0D"
        exprs.append(f"{z} AS {f}_z")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fit_preparation(train: DataFrame) -> SQLTransformer:
    meds = screening.medians(train).first().asDict()
    imputed = screening.impute_with(train, screening.medians(train))
    stats = screening.scaling_stats(imputed).first().asDict()
    return preparation(
        meds,
        {f: stats[f"mean_{f}"] for f in SCREENING_FEATURES},
        {f: stats[f"sd_{f}"] for f in SCREENING_FEATURES},
    )


# Output columns of the fitted classifiers, distinct from columns of the scoring log.
OUTPUT_COLS = {"predictionCol": "model_prediction", "probabilityCol": "model_probability", "rawPredictionCol": "model_raw"}


def _outputs(clf):
    return (
        clf.setPredictionCol(OUTPUT_COLS["predictionCol"])
        .setProbabilityCol(OUTPUT_COLS["probabilityCol"])
        .setRawPredictionCol(OUTPUT_COLS["rawPredictionCol"])
    )


def classifier(model_type: str, n_train: int, seed: int = 42):
    if model_type == "boosted_trees":
        # 100 rounds, depth 4, step 0.1. Leaf size and bin count follow the usual
        # gradient-boosting defaults (minimum child hessian 1, i.e. about 4 rows per
        # leaf under log-loss; 256 histogram bins), which MLlib leaves unset.
        return _outputs(GBTClassifier(maxIter=100, maxDepth=4, stepSize=0.1, minInstancesPerNode=4, maxBins=256, seed=seed))
    if model_type == "random_forest":
        # 100 trees, depth 8; a node needs 5 rows to split, so children have at least 2.
        return _outputs(
            RandomForestClassifier(numTrees=100, maxDepth=8, minInstancesPerNode=2, maxBins=256, seed=seed)
        )
    if model_type == "logistic_regression":
        # L2 with C = 1 on summed log-loss equals regParam = 1/n on the mean loss.
        return _outputs(
            LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False)
        )
    raise ValueError(f"unknown model type {model_type}")


def fit_model(train: DataFrame, prep: SQLTransformer, model_type: str, n_train: int, seed: int = 42) -> PipelineModel:
    labelled = train.withColumn("label", F.col("outcome").cast("double"))
    # Iterative learners run one job per round over every partition: keep at most one
    # partition per task slot (shuffle outputs often have many tiny ones).
    labelled = labelled.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    stages = [prep, VectorAssembler(inputCols=PREPARED, outputCol="features"), classifier(model_type, n_train, seed)]
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds p1 (probability of class 1), margin (log-odds) and pred (1 when p1 >= 0.5)."""
    out = model.transform(rows)
    prob = vector_to_array(F.col(OUTPUT_COLS["probabilityCol"]))
    raw = vector_to_array(F.col(OUTPUT_COLS["rawPredictionCol"]))
    cols = [c for c in rows.columns]
    return out.select(
        *cols,
        prob[1].alias("p1"),
        (raw[1] - raw[0]).alias("margin"),
        F.when(prob[1] >= F.lit(0.5), 1).otherwise(0).alias("pred"),
    )


def roc_auc(scored: DataFrame, label: str = "outcome", p: str = "p1") -> DataFrame:
    """Area under the ROC curve by rank sums, ties averaged (one row, column roc_auc)."""
    counts = scored.groupBy(F.col(p).alias("s")).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) != 1).alias("neg")
    ).withColumn("_g", F.lit(0))
    bucketed = quantile_bucket(counts, ["_g"], "s")
    cum = cumulative_sums(bucketed, ["_g"], "_bucket", ["s"], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    return cum.agg(
        F.try_divide(
            F.sum(F.col("pos") * (below + F.lit(0.5) * F.col("neg"))),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("roc_auc")
    )


def evaluate(scored: DataFrame, label: str = "outcome") -> DataFrame:
    """Test metrics for class 1: r4 accuracy, precision, recall, F1; AUC; confusion counts."""
    y, yhat = F.col(label) == 1, F.col("pred") == 1
    cells = scored.agg(
        count_if(yhat & y).alias("tp"),
        count_if(~yhat & ~y).alias("tn"),
        count_if(yhat & ~y).alias("fp"),
        count_if(~yhat & y).alias("fn"),
    )
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p, r = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    metrics = cells.select(
        r4(safe_div(tp + tn, tp + tn + fp + fn)).alias("accuracy"),
        r4(p).alias("precision"),
        r4(r).alias("recall"),
        r4(f1(p, r)).alias("f1_score"),
        "tn",
        "fp",
        "fn",
        "tp",
    )
    return metrics.withColumn("roc_auc", roc_auc(scored, label).scalar())


class ScoredBatch(NamedTuple):
    results: DataFrame
    log_rows: DataFrame


def score_subjects(model: PipelineModel, subjects: DataFrame, model_version: str) -> ScoredBatch:
    """Validate and score scoring-log rows; rows with a NULL or NaN feature are errors.

    Error rows are reported (status 'error', the missing features in column order)
    and not scored; the others get class, label, confidence and risk level.
    """
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull() | F.isnan(F.col(f)), F.lit(f)) for f in SCREENING_FEATURES])
    )
    checked = subjects.withColumn("missing", missing)
    ok = checked.filter(F.size("missing") == 0)
    bad = checked.filter(F.size("missing") > 0)
    scored = score(model, ok).select(
        *checked.columns,
        F.col("pred").alias("new_prediction"),
        r4(F.when(F.col("pred") == 1, F.col("p1")).otherwise(F.lit(1.0) - F.col("p1"))).alias("new_confidence"),
    )
    ok_rows = scored.select(
        "id",
        "patient_id",
        F.lit("ok").alias("status"),
        "missing",
        F.col("new_prediction").cast("int").alias("prediction"),
        F.when(F.col("new_prediction") == 1, F.lit("Positive")).otherwise(F.lit("Negative")).alias("label"),
        F.col("new_confidence").alias("confidence"),
        risk_level(F.col("new_prediction"), F.col("new_confidence")).alias("risk_level"),
        F.lit(model_version).alias("model_version"),
    )
    bad_rows = bad.select(
        "id",
        "patient_id",
        F.lit("error").alias("status"),
        "missing",
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("string").alias("risk_level"),
        F.lit(model_version).alias("model_version"),
    )
    log_rows = scored.select(
        "id",
        F.current_timestamp().alias("timestamp"),
        "patient_id",
        *SCREENING_FEATURES,
        F.col("new_prediction").cast("int").alias("prediction"),
        F.when(F.col("new_prediction") == 1, F.lit("Positive")).otherwise(F.lit("Negative")).alias("prediction_label"),
        F.col("new_confidence").alias("confidence"),
        F.lit(model_version).alias("model_version"),
    )
    return ScoredBatch(ok_rows.unionByName(bad_rows), log_rows)


def batch_summary(results: DataFrame) -> DataFrame:
    return results.agg(
        F.count(F.lit(1)).cast("bigint").alias("submitted"),
        count_if(F.col("status") == "ok").alias("scored"),
        count_if((F.col("status") == "ok") & (F.col("prediction") == 1)).alias("positive"),
        count_if(F.col("risk_level") == "HIGH").alias("high_risk"),
    )


# What-if scenarios per target class: (scenario number, glucose change, bmi change).
SCENARIOS = {
    0: [(1, -20.0, 0.0), (2, 0.0, -3.0), (3, -15.0, -2.5)],
    1: [(1, 20.0, 0.0), (2, 0.0, 3.0)],
}
# Ranges that changed values are clipped to.
GLUCOSE_RANGE = (70.0, 200.0)
BMI_RANGE = (18.0, 45.0)


def counterfactuals(model: PipelineModel, subjects: DataFrame, target: int = 0, max_changes: int = 3) -> DataFrame:
    """Scenarios that flip the model's decision to ``target``, one row per flip."""
    complete = subjects
    for f in SCREENING_FEATURES:
        complete = complete.filter(F.col(f).isNotNull() & ~F.isnan(F.col(f)))
    current = score(model, complete).filter(F.col("pred") != target).drop("p1", "margin", "pred")
    tried = SCENARIOS[target][:max_changes]
    options = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(g).alias("dg"), F.lit(b).alias("db")) for n, g, b in tried])
    expanded = current.select("*", F.explode(options).alias("s"))

    def moved(col, delta, lo, hi):
        return F.when(delta != 0, F.least(F.greatest(F.col(col) + delta, F.lit(lo)), F.lit(hi))).otherwise(F.col(col))

    changed = expanded.select(
        *[c for c in current.columns if c not in ("glucose", "bmi")],
        F.col("s.scenario").alias("scenario"),
        F.col("glucose").alias("old_glucose"),
        F.col("bmi").alias("old_bmi"),
        moved("glucose", F.col("s.dg"), *GLUCOSE_RANGE).alias("glucose"),
        moved("bmi", F.col("s.db"), *BMI_RANGE).alias("bmi"),
    )
    rescored = score(model, changed).filter(F.col("pred") == target)
    conf = r4(F.when(F.lit(target) == 1, F.col("p1")).otherwise(F.lit(1.0) - F.col("p1")))
    dg = F.col("glucose") - F.col("old_glucose")
    dbmi = F.col("bmi") - F.col("old_bmi")
    changes = F.map_from_entries(
        F.array_compact(
            F.array(
                F.when(F.abs(dg) > 0.01, F.struct(F.lit("glucose"), rnd(dg, 2))),
                F.when(F.abs(dbmi) > 0.01, F.struct(F.lit("bmi"), rnd(dbmi, 2))),
            )
        )
    )
    out = rescored.select("id", F.col("scenario").cast("int"), "glucose", "bmi", conf.alias("confidence"), changes.alias("changes"))
    return out.withColumn("feasibility", F.when(F.size("changes") <= 2, F.lit("HIGH")).otherwise(F.lit("MEDIUM")))
