"""Model jobs: train and register the screening classifiers, promote, score, explain, what-if.

The registry says which model scores. It is a history of events below the shared storage
folder: each training registers its models, and a promotion makes one of them the champion
of a deployment. Saved models and events are never replaced by later trainings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.numeric import r4
from vigil.operators import explain, models, screening
from vigil.operators.registry import registry_state
from vigil.session import dataset_path
from vigil.sources.sinks import exists, materialize, run_id, write_run, write_table
from vigil.sources.tables import SCREENING_FEATURES, read_table

# Changes whenever preparation, model settings or output columns change, so a model
# saved by an earlier specification is never loaded.
MODEL_SPEC = "spec-3"
# The deployment that scores subjects, and one to try other champions beside it.
SCREENING, TRIAL = "screening", "screening-trial"
OWNER = "platform"
EVENTS_SCHEMA = (
    "event_id bigint, client_id string, model_name string, model_type string, version string, event string, ts timestamp, "
    "metrics string, model_path string, is_champion boolean"
)


class Registered(NamedTuple):
    """A registered model. Its version names the type too, so it is unique in a deployment."""

    model_type: str
    version: str
    path: str

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.path)


def _registry(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "registry", MODEL_SPEC)


def registry_events(spark: SparkSession, data_dir: str, deployment: str = SCREENING) -> DataFrame:
    """All register and promote events of a deployment."""
    path = _registry(spark, data_dir)
    events = spark.read.schema(EVENTS_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], EVENTS_SCHEMA)
    return events.where(F.col("model_name") == deployment)


def _record(events: DataFrame, data_dir: str) -> None:
    columns = [F.col(f.split()[0]).cast(f.split()[1]) for f in EVENTS_SCHEMA.split(", ")]
    write_run(events.select(*columns), _registry(events.sparkSession, data_dir), run=run_id())


def _newest(events: DataFrame, model_type: str | None = None, version: str | None = None) -> Registered | None:
    found = events.where("event = 'register'")
    for column, value in (("model_type", model_type), ("version", version)):
        if value is not None:
            found = found.where(F.col(column) == value)
    rows = found.orderBy(F.desc("ts"), F.desc("event_id")).select("model_type", "version", F.col("model_path").alias("path")).take(1)
    return Registered(**rows[0].asDict()) if rows else None


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    # The split is computed first, with a task for each of its partitions: a task of the coalesced
    # table would hold the sorts of all the partitions that it joins.
    split = screening.stratified_split(read_table(spark, data_dir, "training_records")).cache()
    split.count()
    # At most one partition per task slot (coalesce never adds partitions).
    return split.coalesce(spark.sparkContext.defaultParallelism)


def _next_version(spark: SparkSession, data_dir: str) -> str:
    number = 0
    while exists(spark, dataset_path(spark, data_dir, "models", MODEL_SPEC, f"1.{number}.0")):
        number += 1
    return f"1.{number}.0"


def train_register_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train boosted trees, a random forest and logistic regression; evaluate; register.

    Each training is a new version. It saves each fitted pipeline (preparation included),
    registers the models with the boosted trees as champion, and writes the test split in
    raw units as the drift baseline.
    """
    version = _next_version(spark, data_dir)
    store = dataset_path(spark, data_dir, "models", MODEL_SPEC, version)
    split = _split(spark, data_dir)
    train = split.filter(F.col("split") == "train").drop("split").cache()
    test = split.filter(F.col("split") == "test").drop("split").cache()
    n_train, n_test = train.count(), test.count()
    prep = models.fit_preparation(train)

    def fit_and_evaluate(model_type: str) -> DataFrame:
        fitted = models.fit_model(train, prep, model_type, n_train, seed)
        path = f"{store}/{model_type}"
        fitted.write().save(path)
        return materialize(
            spark,
            models.evaluate(models.score(fitted, test)).select(
                F.lit(model_type).alias("model_type"),
                F.lit(version).alias("version"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                F.lit(n_test).cast("bigint").alias("n_test"),
                "*",
                F.lit(model_type == models.CHAMPION_TYPE).alias("is_champion"),
                F.lit(path).alias("model_path"),
            ),
            f"{store}/evaluation_{model_type}",
        )

    # The three fits are independent Spark jobs; submitting them from threads lets
    # the scheduler interleave their tasks instead of running them one after another.
    with ThreadPoolExecutor(max_workers=len(models.MODEL_TYPES)) as pool:
        parts = list(pool.map(fit_and_evaluate, models.MODEL_TYPES))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    result = materialize(spark, rows, f"{store}/evaluation")
    write_table(test, f"{store}/baseline")
    metrics = F.struct("accuracy", "precision", "recall", "f1_score", "roc_auc", F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    name = F.concat_ws("-", "model_type", "version")
    _record(
        result.select(
            F.xxhash64("model_path").alias("event_id"),
            F.lit(OWNER).alias("client_id"),
            F.lit(SCREENING).alias("model_name"),
            "model_type",
            name.alias("version"),
            F.lit("register").alias("event"),
            F.current_timestamp().alias("ts"),
            F.to_json(metrics).alias("metrics"),
            "model_path",
            "is_champion",
        ),
        data_dir,
    )
    return result.select(
        "model_type", "version", "n_train", "n_test", "accuracy", "precision", "recall", "f1_score", "roc_auc",
        "tn", "fp", "fn", "tp", "is_champion",
    )


def _champion(spark: SparkSession, data_dir: str, deployment: str) -> Registered | None:
    events = registry_events(spark, data_dir, deployment)
    found = registry_state(events).where("status = 'champion'").select("version").take(1)
    return _newest(events, version=found[0]["version"]) if found else None


def champion(spark: SparkSession, data_dir: str, deployment: str = SCREENING) -> Registered:
    """The model that scores for a deployment, by the registry. Models are trained first if there are none.

    A deployment without models of its own starts from the newest training.
    """
    found = _champion(spark, data_dir, deployment)
    if found:
        return found
    if not _newest(registry_events(spark, data_dir)):
        train_register_models(spark, data_dir)
    if deployment != SCREENING:
        registered = registry_events(spark, data_dir).where("event = 'register'")
        newest = registered.groupBy("model_type").agg(F.max_by(F.struct("*"), "ts").alias("e")).select("e.*")
        _record(newest.withColumn("model_name", F.lit(deployment)), data_dir)
    return _champion(spark, data_dir, deployment)


def promote(spark: SparkSession, data_dir: str, model_type: str, deployment: str = SCREENING) -> Registered:
    """Make the newest registered model of a type the deployment's champion, and return the champion.

    A type without registered models changes nothing.
    """
    current = champion(spark, data_dir, deployment)
    new = _newest(registry_events(spark, data_dir, deployment), model_type)
    if new is None or new == current:
        return current
    event = spark.range(1).select(
        F.xxhash64(F.lit(new.version), F.current_timestamp()).alias("event_id"),
        F.lit(OWNER).alias("client_id"),
        F.lit(deployment).alias("model_name"),
        F.lit(new.model_type).alias("model_type"),
        F.lit(new.version).alias("version"),
        F.lit("promote").alias("event"),
        F.current_timestamp().alias("ts"),
        *[F.lit(None).alias(c) for c in ("metrics", "model_path", "is_champion")],
    )
    _record(event, data_dir)
    return new


def _scored(spark: SparkSession, data_dir: str, chosen: Registered) -> models.ScoredBatch:
    return models.score_subjects(chosen.load(), read_table(spark, data_dir, "scored_subjects"), chosen.version)


def scoring_log(spark: SparkSession, data_dir: str) -> str:
    """Where all scored rows are logged, in a folder for each batch."""
    return dataset_path(spark, data_dir, "scored_rows")


def score_and_log(spark: SparkSession, data_dir: str, deployment: str = SCREENING, batch_id: str | None = None) -> DataFrame:
    """Validate and score every logged subject with a deployment's champion; append the scored rows.

    The scoring log keeps the rows of every batch. Each call is a new batch unless it
    names one; naming a batch again replaces its rows.
    """
    chosen = champion(spark, data_dir, deployment)
    batch = _scored(spark, data_dir, chosen)
    results = materialize(spark, batch.results, dataset_path(spark, data_dir, "runs", f"scored_by_{deployment}"))
    write_run(batch.log_rows, scoring_log(spark, data_dir), batch=batch_id or run_id())
    return results


def promote_and_score(spark: SparkSession, data_dir: str, model_type: str = "random_forest", deployment: str = TRIAL) -> DataFrame:
    """Promote a challenger and score every logged subject with it.

    It runs in a deployment of its own by default, so the main one keeps its champion.
    """
    chosen = promote(spark, data_dir, model_type, deployment)
    results = score_and_log(spark, data_dir, deployment)
    return results.select(
        "id", "status", "missing", "prediction", "label", "confidence", "risk_level", F.lit(chosen.model_type).alias("model_type"), "model_version"
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.batch_summary(_scored(spark, data_dir, champion(spark, data_dir)).results)


def _trees(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The boosted trees that are champion, or else the newest ones, and where they are saved."""
    chosen = champion(spark, data_dir)
    if chosen.model_type != "boosted_trees":
        chosen = _newest(registry_events(spark, data_dir), "boosted_trees") or chosen
    return chosen.load(), chosen.path


def _explained(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    model, path = _trees(spark, data_dir)
    complete = rows
    for f in SCREENING_FEATURES:
        complete = complete.filter(F.col(f).isNotNull() & ~F.isnan(F.col(f)))
    prepared = model.stages[0].transform(complete)
    gbt_path = [p for p in _stage_paths(spark, path) if "GBT" in p][0]
    trees, weights = explain.load_trees(spark, gbt_path)
    wide = explain.explain(prepared, models.PREPARED, trees, weights)
    values = complete.select("id", F.array(*[F.col(f).cast("double") for f in SCREENING_FEATURES]).alias("values"))
    return wide.join(values, "id")


def _stage_paths(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/stages")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def _feature_names():
    return F.array(*[F.lit(f) for f in SCREENING_FEATURES])


def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and feature: exact Shapley attribution of the champion's log-odds."""
    wide = _explained(spark, data_dir, read_table(spark, data_dir, "scored_subjects"))
    return wide.select("id", "base", F.posexplode("attributions").alias("pos", "attribution"), "values").select(
        "id",
        _feature_names()[F.col("pos")].alias("feature"),
        F.col("values")[F.col("pos")].alias("value"),
        "attribution",
        "base",
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over the baseline (test split)."""
    baseline = _split(spark, data_dir).filter(F.col("split") == "test").drop("split").withColumnRenamed("record_id", "id")
    wide = _explained(spark, data_dir, baseline)
    long = wide.select(F.posexplode("attributions").alias("pos", "attribution"))
    means = long.groupBy("pos").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("pos"))
    return means.select(
        _feature_names()[F.col("pos")].alias("feature"),
        "mean_abs_attribution",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def top_contributors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per subject, the k features with the largest absolute attribution."""
    wide = _explained(spark, data_dir, read_table(spark, data_dir, "scored_subjects"))
    entries = F.transform(
        F.arrays_zip(F.col("attributions").alias("a"), _feature_names().alias("f")),
        lambda e, i: F.struct((-F.abs(e["a"])).alias("key"), i.alias("pos"), e["a"].alias("a"), e["f"].alias("f")),
    )
    top = F.slice(F.array_sort(entries), 1, k)
    return wide.select("id", F.posexplode(top).alias("p", "e")).select(
        "id",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("e.f").alias("feature"),
        r4(F.col("e.a")).alias("attribution"),
        F.when(F.col("e.a") > 0, F.lit("increases risk")).otherwise(F.lit("decreases risk")).alias("direction"),
    )


def counterfactuals(spark: SparkSession, data_dir: str, target: int = 0, max_changes: int = 3) -> DataFrame:
    model, _ = _trees(spark, data_dir)
    return models.counterfactuals(model, read_table(spark, data_dir, "scored_subjects"), target, max_changes)
