"""Exact Shapley attributions for a boosted-tree model (path-dependent TreeSHAP).

Each tree is a sum over its leaves of g_leaf(S) = value * prod over the leaf's path
of (1[x takes the path's branch] if the split feature is in S, else the share of
training rows (cover) that took that branch). Shapley values are linear, and a leaf
game depends only on the (at most depth) distinct features on its path, so each
leaf's exact Shapley values come from enumerating the subsets of those features.
Summed over leaves and trees (times the tree weights, times 2 for MLlib's log-odds
scale) this is the tree-path-dependent TreeSHAP value of Lundberg, Erion and Lee
(2018); the attributions of a row add up to its log-odds minus the base value.

The trees come from the saved model's node table (split, leaf value and rawCount
per node), a structure bounded by the model's parameters. Rows are explained in
Arrow batches by ``mapInPandas``; no row ever leaves its partition.
"""

from __future__ import annotations

import sys
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.executor import ship_by_value

ship_by_value(sys.modules[__name__])


class Leaf:
    """One root-to-leaf path: (feature, threshold, goes_left, cover share) per node."""

    def __init__(self, value: float, path: list[tuple[int, float, bool, float]]):
        self.value = value
        self.path = path
        self.features = sorted({f for f, _, _, _ in path})


def load_trees(spark: SparkSession, model_path: str) -> tuple[list[list[Leaf]], np.ndarray]:
    """Leaves of every tree and the tree weights of a saved GBT model."""
    nodes = spark.read.parquet(model_path.rstrip("/") + "/data").select(
        "treeID",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.rawCount",
        "nodeData.leftChild",
        "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    meta = spark.read.parquet(model_path.rstrip("/") + "/treesMetadata").toPandas()
    weights = meta.sort_values(meta.columns[0])[meta.columns[2]].to_numpy(dtype=float)
    trees = []
    for tid in sorted(nodes["treeID"].unique()):
        t = nodes[nodes["treeID"] == tid].set_index("id")
        leaves: list[Leaf] = []

        def walk(node_id: int, path: list) -> None:
            row = t.loc[node_id]
            if row["leftChild"] < 0:
                leaves.append(Leaf(float(row["prediction"]), list(path)))
                return
            total = float(row["rawCount"])
            for child, left in ((int(row["leftChild"]), True), (int(row["rightChild"]), False)):
                share = float(t.loc[child]["rawCount"]) / total if total > 0 else 0.0
                walk(child, path + [(int(row["feature"]), float(row["threshold"]), left, share)])

        walk(0, [])
        trees.append(leaves)
    return trees, weights


def _shapley_weights(d: int) -> dict[int, float]:
    return {s: factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)}


def base_value(trees: list[list[Leaf]], weights: np.ndarray, scale: float = 2.0) -> float:
    total = 0.0
    for w, leaves in zip(weights, trees):
        for leaf in leaves:
            total += w * leaf.value * float(np.prod([share for _, _, _, share in leaf.path]))
    return scale * total


def attributions(x: np.ndarray, trees: list[list[Leaf]], weights: np.ndarray, n_features: int, scale: float = 2.0) -> np.ndarray:
    """Shapley values [rows x features] of the scaled margin for rows x."""
    phi = np.zeros((x.shape[0], n_features))
    for w, leaves in zip(weights, trees):
        for leaf in leaves:
            feats = leaf.features
            d = len(feats)
            if d == 0:
                continue
            pos = {f: k for k, f in enumerate(feats)}
            took = [(x[:, f] <= thr) if left else (x[:, f] > thr) for f, thr, left, _ in leaf.path]
            took = [t.astype(float) for t in took]
            g = {}
            for mask in range(1 << d):
                prod = np.full(x.shape[0], leaf.value)
                for (f, _, _, share), t in zip(leaf.path, took):
                    prod = prod * (t if mask >> pos[f] & 1 else share)
                g[mask] = prod
            sw = _shapley_weights(d)
            for f in feats:
                bit = 1 << pos[f]
                acc = np.zeros(x.shape[0])
                for mask in range(1 << d):
                    if mask & bit:
                        continue
                    acc += sw[bin(mask).count("1")] * (g[mask | bit] - g[mask])
                phi[:, f] += w * acc
    return scale * phi


def explain(prepared: DataFrame, feature_cols: list[str], trees, weights, id_col: str = "id") -> DataFrame:
    """One row per input row: id, attributions (feature order) and base."""
    base = base_value(trees, weights)
    n = len(feature_cols)
    schema = T.StructType(
        [
            T.StructField(id_col, T.LongType()),
            T.StructField("attributions", T.ArrayType(T.DoubleType())),
            T.StructField("base", T.DoubleType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi = attributions(x, trees, weights, n)
            # Plain lists per row: rows that are views into one 2-D buffer do not
            # survive the Arrow conversion reliably.
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "attributions": phi.tolist(), "base": base})

    # The work is CPU-bound per row: spread rows over all task slots first.
    slots = prepared.sparkSession.sparkContext.defaultParallelism
    spread = prepared.select(id_col, *feature_cols).repartition(slots, id_col)
    return spread.mapInPandas(run, schema)


def brute_force_shapley(value_fn, x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values by enumerating all coalitions (for tests; exponential)."""
    players = list(range(n_features))
    phi = np.zeros(n_features)
    for i in players:
        others = [p for p in players if p != i]
        for k in range(len(others) + 1):
            wt = factorial(k) * factorial(n_features - k - 1) / factorial(n_features)
            for s in combinations(others, k):
                phi[i] += wt * (value_fn(x, set(s) | {i}) - value_fn(x, set(s)))
    return phi


def path_expectation(x: np.ndarray, trees, weights, subset: set[int], scale: float = 2.0) -> float:
    """Tree-path-dependent expectation of the scaled margin given features in ``subset``."""
    total = 0.0
    for w, leaves in zip(weights, trees):
        for leaf in leaves:
            prod = leaf.value
            for f, thr, left, share in leaf.path:
                if f in subset:
                    took = (x[f] <= thr) if left else (x[f] > thr)
                    prod *= 1.0 if took else 0.0
                else:
                    prod *= share
            total += w * prod
    return scale * total
