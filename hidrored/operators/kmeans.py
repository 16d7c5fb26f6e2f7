"""K-means with many k-means++ starts advanced together.

Segmenting accounts uses the best of several k-means++ starts, and the elbow
curve needs that for every k in 1..10: a hundred separate fits. Instead, all
(k, start) candidates advance in lock-step, and each step is one Spark job
over the cached feature table:

* seeding round j picks the j-th centre of every candidate by distributed
  weighted sampling (each partition proposes its best Efraimidis-Spirakis key
  ``log(u) / D(x)^2``, a ``max_by`` per candidate keeps the global best), so
  the draw is exactly k-means++ and independent of partitioning because ``u``
  is a hash of (seed, candidate, round, row key);
* a Lloyd step has every partition emit, per candidate and centre, the point
  count, coordinate sums and squared distances (numpy on Arrow batches), and
  a small ``groupBy`` adds them up; the driver only ever holds the centres
  (candidates x k x features numbers).

A candidate stops when its centres no longer move (its assignment is stable,
which also meets the usual tolerance of 1e-4) or after ``max_iter`` steps;
its inertia is the sum of squared distances to the nearest centre.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_STARTS = 10
DEFAULT_MAX_ITER = 300
# A candidate is done when its centres move less than this (squared): its
# assignment no longer changes, which is stricter than a relative tolerance
# and leaves only floating-point noise from summation order.
STABLE_SHIFT = 1e-18


def _salt(*parts: int) -> int:
    digest = hashlib.blake2b(":".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little")


def uniform_from_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from integer row keys (splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) ^ np.uint64(salt)
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sq_dist(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


@dataclass
class KMeansResult:
    k: int
    centres: np.ndarray      # (k, d), rows ordered by the first feature
    inertia: float
    iterations: int


class MultiStartKMeans:
    """Fits candidates (k, start) over a DataFrame of ``key`` plus numeric features."""

    def __init__(self, df: DataFrame, key: str, features: Sequence[str], seed: int = 42,
                 max_iter: int = DEFAULT_MAX_ITER, shift_tol: float = STABLE_SHIFT):
        """``shift_tol`` is the squared centre shift below which a candidate is done:
        the default waits for a stable assignment; a larger value (such as
        1e-4 times the mean feature variance) stops at the usual tolerance."""
        self.key = key
        self.features = list(features)
        self.seed = seed
        self.max_iter = max_iter
        self.shift_tol = shift_tol
        self.df = df.select(F.col(key).cast("long").alias("key"),
                            *[F.col(c).cast("double").alias(c) for c in self.features])

    # -- one distributed pass per call ------------------------------------
    def _seed_round(self, cands: list[int], partial: dict[int, np.ndarray], rnd: int) -> dict:
        feats, seed = self.features, self.seed
        salts = {c: _salt(seed, c, rnd) for c in cands}

        def propose(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[feats].to_numpy(dtype=float)
                keys = pdf["key"].to_numpy()
                rows = []
                for c in cands:
                    u = uniform_from_keys(keys, salts[c])
                    if rnd == 0:
                        w = np.ones(len(x))
                    else:
                        w = _sq_dist(x, partial[c]).min(axis=1)
                    with np.errstate(divide="ignore"):
                        score = np.where(w > 0, np.log(u) / np.where(w > 0, w, 1.0), -np.inf)
                    i = int(np.argmax(score))
                    rows.append((c, float(score[i]), int(keys[i]), *x[i].tolist()))
                yield pd.DataFrame(rows, columns=["cand", "score", "key", *feats])

        schema = "cand int, score double, key long, " + ", ".join(f"{c} double" for c in feats)
        picked = (self.df.mapInPandas(propose, schema)
                  .groupBy("cand")
                  .agg(F.max_by(F.struct(*feats), F.struct("score", "key")).alias("p"))
                  .collect())
        return {r["cand"]: np.array([r["p"][c] for c in feats]) for r in picked}

    def _lloyd_step(self, centres: dict[int, np.ndarray]) -> dict[int, tuple]:
        feats = self.features
        d = len(feats)

        def partial_sums(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[feats].to_numpy(dtype=float)
                rows = []
                for c, cen in centres.items():
                    dist = _sq_dist(x, cen)
                    lab = dist.argmin(axis=1)
                    best = dist[np.arange(len(x)), lab]
                    k = len(cen)
                    counts = np.bincount(lab, minlength=k)
                    sums = np.stack([np.bincount(lab, weights=x[:, j], minlength=k) for j in range(d)],
                                    axis=1)
                    sse = np.bincount(lab, weights=best, minlength=k)
                    for j in range(k):
                        rows.append((c, j, int(counts[j]), float(sse[j]), *sums[j].tolist()))
                yield pd.DataFrame(rows, columns=["cand", "centre", "n", "sse", *feats])

        schema = ("cand int, centre int, n long, sse double, "
                  + ", ".join(f"{c} double" for c in feats))
        agg = (self.df.mapInPandas(partial_sums, schema)
               .groupBy("cand", "centre")
               .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                    *[F.sum(c).alias(c) for c in feats])
               .collect())
        out: dict[int, tuple] = {}
        for c, cen in centres.items():
            out[c] = (cen.copy(), np.zeros(len(cen)), 0.0)
        for r in agg:
            new, counts, _ = out[r["cand"]]
            if r["n"] > 0:
                new[r["centre"]] = np.array([r[f] for f in feats]) / r["n"]
            counts[r["centre"]] = r["n"]
        inertia = {}
        for r in agg:
            inertia[r["cand"]] = inertia.get(r["cand"], 0.0) + r["sse"]
        return {c: (out[c][0], inertia.get(c, 0.0)) for c in centres}

    # -- driver loop --------------------------------------------------------
    def fit(self, ks: Sequence[int], starts: int = DEFAULT_STARTS) -> dict[int, KMeansResult]:
        """Best candidate per k (lowest inertia over ``starts`` k-means++ starts)."""
        self.df = self.df.persist()
        try:
            return self._fit(ks, starts)
        finally:
            self.df.unpersist()

    def _fit(self, ks: Sequence[int], starts: int) -> dict[int, KMeansResult]:
        cands = [(k, s) for k in ks for s in range(starts)]
        kmax = max(ks)
        partial: dict[int, np.ndarray] = {i: np.zeros((0, len(self.features))) for i in range(len(cands))}
        for rnd in range(kmax):
            need = [i for i, (k, _) in enumerate(cands) if k > rnd]
            if not need:
                break
            chosen = self._seed_round(need, partial, rnd)
            for i in need:
                partial[i] = np.vstack([partial[i], chosen[i][None, :]])
        centres = dict(partial)
        inertia = {i: np.inf for i in centres}
        iters = {i: 0 for i in centres}
        active = set(centres)
        for _ in range(self.max_iter):
            if not active:
                break
            step = self._lloyd_step({i: centres[i] for i in active})
            for i, (new, sse) in step.items():
                iters[i] += 1
                inertia[i] = sse
                moved = float(((new - centres[i]) ** 2).sum())
                centres[i] = new
                if moved <= self.shift_tol:
                    active.discard(i)
        if active:
            final = self._lloyd_step({i: centres[i] for i in active})
            for i, (_, sse) in final.items():
                inertia[i] = sse
        best: dict[int, KMeansResult] = {}
        for i, (k, _) in enumerate(cands):
            if k not in best or inertia[i] < best[k].inertia:
                order = np.argsort(centres[i][:, 0], kind="stable")
                best[k] = KMeansResult(k, centres[i][order], float(inertia[i]), iters[i])
        return best


def assign(df: DataFrame, features: Sequence[str], centres: np.ndarray,
           out: str = "cluster") -> DataFrame:
    """Add the index of the nearest centre, as a JVM-side expression (first wins on ties)."""
    dists: list[Column] = []
    for cen in centres:
        expr = F.lit(0.0)
        for j, c in enumerate(features):
            diff = F.col(c) - F.lit(float(cen[j]))
            expr = expr + diff * diff
        dists.append(expr)
    names = [f"__d{j}" for j in range(len(dists))]
    tmp = df.select("*", *[d.alias(n) for d, n in zip(dists, names)])
    nearest = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    label = F.lit(len(names) - 1)
    for j in reversed(range(len(names) - 1)):
        label = F.when(F.col(names[j]) == nearest, F.lit(j)).otherwise(label)
    return tmp.withColumn(out, label.cast("int")).drop(*names)
