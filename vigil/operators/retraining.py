"""Train the classifiers of many tenant models together, each on its own labelled predictions.

Each model learns its classes from its logged features by ridge regression on class
indicators. That needs only sums over its rows: of products of feature columns, and of
feature columns by class. The rows of all models are cut into parts that fit a task, each
part gives its sums, and Spark adds them up by model, so the number of jobs doesn't grow
with the models, nor a task with the rows of one of them.

A fitted model is a row: its classes, its feature columns with what prepares them, and a
weight for each column and class.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.executor import ship_by_value
from vigil.functions.jsonx import number_of
from vigil.operators.sequence import cumulative_sums

ship_by_value(sys.modules[__name__])

KEYS = ["client_id", "model_name"]
# Rows of one model in a task, about.
PART_ROWS = 50_000
# The least share of a model's rows that a feature, or a value of a text feature, must have
# to become a column. So there are at most 100 columns for each feature of a row.
LEAST_SHARE = 0.01
RIDGE = 1.0
COLUMN = "struct<feature: string, value: string, mean: double, deviation: double>"
MODEL = f"client_id string, model_name string, classes array<string>, columns array<{COLUMN}>, weights array<double>"


def split_by_time(labelled: DataFrame, least_rows: int = 50) -> DataFrame:
    """Rows of models that can be trained, with n (labelled rows), n_classes and is_test.

    The newest fifth of a model's rows, by ts then id, is the test part. Models with fewer
    than ``least_rows`` rows or a single class are left out.
    """
    sizes = labelled.groupBy(*KEYS).agg(F.count("*").alias("n"), F.count_distinct("actual_class").alias("n_classes"))
    rows = labelled.join(sizes.where((F.col("n") >= least_rows) & (F.col("n_classes") >= 2)), KEYS)
    counted = cumulative_sums(rows.withColumns({"hour": F.date_trunc("hour", "ts"), "one": F.lit(1)}), KEYS, "hour", ["ts", "id"], ["one"])
    return counted.withColumn("is_test", F.col("cum_one") > F.col("n") - F.floor(F.col("n") / 5)).drop("hour", "one", "cum_one")


def feature_columns(train: DataFrame) -> DataFrame:
    """Each model's classes and feature columns, from its training rows (features_map, actual_class).

    A feature whose values are mostly numbers is one standardized column, with one more
    that marks missing values; any other has a column for each common value.
    """
    sizes = train.groupBy(*KEYS).agg(F.count("*").alias("rows"), F.sort_array(F.collect_set("actual_class")).alias("classes"))
    values = train.select(*KEYS, F.explode("features_map").alias("feature", "value")).where("value IS NOT NULL")
    counted = values.groupBy(*KEYS, "feature", "value").agg(F.count("*").alias("n")).withColumn("number", number_of(F.col("value")))
    weight = F.when(F.col("number").isNotNull(), F.col("n")).otherwise(0)
    square = F.sum(F.col("n") * F.col("number") * F.col("number"))
    summary = counted.groupBy(*KEYS, "feature").agg(
        F.sum("n").alias("present"), F.sum(weight).alias("numbers"), (F.sum(F.col("n") * F.col("number")) / F.sum(weight)).alias("mean"), (square / F.sum(weight)).alias("square")
    )
    summary = summary.join(sizes, KEYS).where(F.col("present") >= F.lit(LEAST_SHARE) * F.col("rows"))
    numeric = F.col("numbers") * 2 >= F.col("present")
    deviation = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    nothing = F.lit(None)
    numbers = summary.where(numeric).select(
        *KEYS, F.explode(F.array(F.struct("feature", nothing.cast("string").alias("value"), "mean", deviation.alias("deviation")), F.struct("feature", nothing.cast("string").alias("value"), nothing.cast("double").alias("mean"), nothing.cast("double").alias("deviation")))).alias("column")
    )
    common = counted.join(summary.where(~numeric).select(*KEYS, "feature", "rows"), [*KEYS, "feature"]).where(F.col("n") >= F.lit(LEAST_SHARE) * F.col("rows"))
    texts = common.select(*KEYS, F.struct("feature", "value", nothing.cast("double").alias("mean"), nothing.cast("double").alias("deviation")).alias("column"))
    columns = numbers.unionByName(texts).groupBy(*KEYS).agg(F.sort_array(F.collect_list("column")).alias("columns"))
    return sizes.join(columns, KEYS, "left").select(*KEYS, "classes", F.coalesce("columns", F.array().cast(f"array<{COLUMN}>")).alias("columns"))


def design(features: pd.Series, columns: list) -> np.ndarray:
    """A row for each map of features: one, then a number for each column."""
    maps = [dict(m) if m is not None else {} for m in features]
    found = np.ones((len(maps), len(columns) + 1))
    for j, column in enumerate(columns, 1):
        values = [m.get(column["feature"]) for m in maps]
        if column["value"] is not None:
            found[:, j] = [v == column["value"] for v in values]
            continue
        numbers = pd.to_numeric(pd.Series(values, dtype=object), errors="coerce").to_numpy(dtype=np.float64)
        missing = ~np.isfinite(numbers)
        found[:, j] = missing if column["mean"] is None or np.isnan(column["mean"]) else np.where(missing, 0.0, (numbers - column["mean"]) / (column["deviation"] or 1.0))
    return found


def _in_parts(rows: DataFrame, models: DataFrame) -> tuple:
    """Both dealt by model and part, for a joint function of a part's rows and their model."""
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    keys = [*KEYS, "part"]
    needed = models.join(dealt.select(*keys).distinct(), KEYS)
    return dealt.groupBy(*keys), needed.toDF(*needed.columns).groupBy(*keys)


def fit(train: DataFrame) -> DataFrame:
    """Fitted models (``MODEL``) of all models with rows in train (n, id, features_map, actual_class)."""

    def sums(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        """Sums of a part: the products of its columns, then its columns by class, row by row."""
        if not len(rows):
            return pd.DataFrame({"client_id": [], "model_name": [], "position": [], "value": []})
        model = models.iloc[0]
        x = design(rows["features_map"], model["columns"])
        y = rows["actual_class"].to_numpy()[:, None] == np.array(list(model["classes"]), dtype=object)[None, :]
        value = np.hstack([x.T @ x, x.T @ y]).ravel()
        return pd.DataFrame({"client_id": model["client_id"], "model_name": model["model_name"], "position": np.arange(len(value)), "value": value})

    def solve(found: pd.DataFrame) -> pd.DataFrame:
        first = found.iloc[0]
        n = len(first["columns"]) + 1
        value = np.zeros(n * (n + len(first["classes"])))
        value[found["position"]] = found["value"]
        value = value.reshape(n, -1)
        weights = np.linalg.solve(value[:, :n] + RIDGE * np.eye(n), value[:, n:])
        return pd.DataFrame({**{k: [first[k]] for k in (*KEYS, "classes", "columns")}, "weights": [weights.ravel()]})

    columns = feature_columns(train)
    rows, models = _in_parts(train.select(*KEYS, "id", "n", "features_map", "actual_class"), columns)
    added = rows.cogroup(models).applyInPandas(sums, "client_id string, model_name string, position int, value double").groupBy(*KEYS, "position").agg(F.sum("value").alias("value"))
    return added.join(columns, KEYS).groupBy(*KEYS).applyInPandas(solve, MODEL)


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows (client_id, model_name, id, n, features_map) with the class that their model gives them: client_id, model_name, id, class."""

    def classes(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(found):
            return pd.DataFrame({"client_id": [], "model_name": [], "id": [], "class": []})
        model = found.iloc[0]
        weights = np.array(model["weights"]).reshape(len(model["columns"]) + 1, -1)
        best = (design(part["features_map"], model["columns"]) @ weights).argmax(axis=1)
        return part[[*KEYS, "id"]].assign(**{"class": np.array(list(model["classes"]), dtype=object)[best]})

    dealt, known = _in_parts(rows.select(*KEYS, "id", "n", "features_map"), models)
    return dealt.cogroup(known).applyInPandas(classes, "client_id string, model_name string, id long, class string")


def evaluate(test: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: n_test, accuracy of the fitted model, and previous_accuracy, that of the logged classes."""
    found = test.join(predict(test, models).select("id", "class"), "id")
    return found.groupBy(*KEYS).agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("class") == F.col("actual_class")).cast("double")).alias("accuracy"),
        F.avg((F.col("predicted_class") == F.col("actual_class")).cast("double")).alias("previous_accuracy"),
    )
