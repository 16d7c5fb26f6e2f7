"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest. This one keeps every step distributed and
reproducible:

* **Sample.** Each tree needs psi = min(256, n) rows drawn without
  replacement: those with the lowest hash of (seed, tree, key). Rows whose hash
  is clearly too high are dropped where they are read, so about three samples
  for each tree are shuffled whatever the table size.
* **Grow.** Every tree is one group of its sample rows (``applyInPandas``). A
  node splits a random non-constant feature at a uniform point between its
  minimum and maximum, down to depth ceil(log2 psi). Random numbers come from a
  generator seeded by (seed, tree), so the forest does not depend on partitioning.
* **Score.** The forest (at most trees x (2 psi - 1) nodes) travels with the
  scoring tasks; ``mapInPandas`` walks all trees for an Arrow batch at once.
  Path length = leaf depth + c(leaf size); score s = 2 ** (-mean h / c(psi)),
  higher is more isolated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649
DEFAULT_TREES = 100
DEFAULT_SAMPLE = 256


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


@dataclass
class Forest:
    feature: np.ndarray      # (trees, nodes) int, -1 for leaves
    threshold: np.ndarray    # (trees, nodes) float
    left: np.ndarray         # (trees, nodes) int
    right: np.ndarray        # (trees, nodes) int
    leaf_path: np.ndarray    # (trees, nodes) float: depth + c(size) at leaves
    psi: int

    def score(self, x: np.ndarray) -> np.ndarray:
        n = len(x)
        total = np.zeros(n)
        rows = np.arange(n)
        for t in range(self.feature.shape[0]):
            node = np.zeros(n, dtype=np.int64)
            while True:
                f = self.feature[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                idx = rows[inner]
                go_left = x[idx, f[inner]] < self.threshold[t, node[inner]]
                node[idx] = np.where(go_left, self.left[t, node[inner]], self.right[t, node[inner]])
            total += self.leaf_path[t, node]
        mean_h = total / self.feature.shape[0]
        return np.power(2.0, -mean_h / float(average_path(self.psi)))


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    feature, threshold, left, right, path = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        path.append(0.0)
        pts = x[idx]
        if depth < max_depth and len(idx) > 1:
            lo, hi = pts.min(axis=0), pts.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if len(usable):
                f = int(rng.choice(usable))
                t = float(rng.uniform(lo[f], hi[f]))
                mask = pts[:, f] < t
                feature[me] = f
                threshold[me] = t
                left[me] = node(idx[mask], depth + 1)
                right[me] = node(idx[~mask], depth + 1)
                return me
        path[me] = depth + float(average_path(len(idx)))
        return me

    node(np.arange(len(x)), 0)
    return feature, threshold, left, right, path


def tree_samples(rows: DataFrame, n: int, trees: int, size: int, seed: int) -> DataFrame:
    """Candidate rows (tree, h, and the columns of ``rows``) for the samples of all trees.

    A tree's sample is its ``size`` rows with the lowest ``h``, uniform on [0, 1) by (seed,
    tree, key). Of ``n`` rows, those below three times the expected limit are kept.
    """
    limit = 3.0 * size / max(n, 1)
    draw = F.xxhash64(F.lit(seed), F.col("tree"), F.col("key"))
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    return (rows.select(tree.alias("tree"), "*")
            .withColumn("h", draw.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5))
            .where(F.col("h") < F.lit(limit)))


def fit_forest(df: DataFrame, key: str, features: Sequence[str], trees: int = DEFAULT_TREES,
               sample_size: int = DEFAULT_SAMPLE, seed: int = 42) -> Forest:
    """Grow the forest, each tree from its own sample of the whole of ``df``."""
    feats = list(features)
    rows = df.select(F.col(key).cast("long").alias("key"),
                     *[F.col(c).cast("double").alias(c) for c in feats])
    n = rows.count()
    if not n:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(sample_size, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        sample = pdf.sort_values(["h", "key"]).head(psi)
        grown = _grow(sample[feats].to_numpy(dtype=float), np.random.default_rng([seed, tree]),
                      max_depth)
        return pd.DataFrame([(tree, *grown)],
                            columns=["tree", "feature", "threshold", "left", "right", "path"])

    schema = ("tree int, feature array<int>, threshold array<double>, left array<int>, "
              "right array<int>, path array<double>")
    grown = (tree_samples(rows, n, trees, sample_size, seed)
             .groupBy("tree").applyInPandas(grow, schema).collect())
    grown.sort(key=lambda r: r["tree"])
    width = max(len(r["feature"]) for r in grown)

    def pad(name, fill, dtype):
        arr = np.full((trees, width), fill, dtype=dtype)
        for i, r in enumerate(grown):
            arr[i, :len(r[name])] = r[name]
        return arr

    return Forest(pad("feature", -1, np.int64), pad("threshold", 0.0, float),
                  pad("left", -1, np.int64), pad("right", -1, np.int64),
                  pad("path", 0.0, float), psi)


def score(df: DataFrame, forest: Forest, key: str, features: Sequence[str],
          out: str = "score", keep_all: bool = False) -> DataFrame:
    """Score every row in Arrow batches: (key, score), or all columns plus score."""
    feats = list(features)

    if keep_all:
        cols = df.columns
        schema = df.schema.simpleString()[len("struct<"):-1] + f",{out}:double"
        schema = ", ".join(f.replace(":", " ", 1) for f in _split_fields(schema))

        def run_all(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float)
                res = pdf[cols].copy()
                res[out] = forest.score(x)
                yield res

        return df.mapInPandas(run_all, schema)

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            yield pd.DataFrame({key: pdf[key].to_numpy(), out: forest.score(x)})

    key_type = df.schema[key].dataType.simpleString()
    return (df.select(key, *[F.col(c).cast("double").alias(c) for c in feats])
              .mapInPandas(run, f"{key} {key_type}, {out} double"))


def _split_fields(body: str) -> list[str]:
    """Split a struct field list at top-level commas."""
    parts, depth, cur = [], 0, ""
    for ch in body:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        parts.append(cur)
    return parts
