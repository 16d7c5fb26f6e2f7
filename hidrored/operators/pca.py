"""Principal-component projection for plotting segments.

The covariance matrix of a few features is one aggregate pass; its
eigen-decomposition is a p x p problem solved on the driver. Each axis is
signed so its largest absolute loading is positive, which makes the output
independent of the eigen-solver's arbitrary signs. Projection is column
arithmetic with the loadings as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_axes(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(means, eigenvalues descending, eigenvectors as columns) of the population covariance."""
    feats = list(features)
    aggs = [F.avg(c).alias(f"m_{c}") for c in feats]
    for i, a in enumerate(feats):
        for b in feats[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    s = df.agg(*aggs).first()
    p = len(feats)
    cov = np.zeros((p, p))
    for i, a in enumerate(feats):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = s[f"c_{a}__{feats[j]}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(p):
        col = vectors[:, k]
        if col[np.argmax(np.abs(col))] < 0:
            vectors[:, k] = -col
    means = np.array([s[f"m_{c}"] or 0.0 for c in feats])
    return means, values, vectors


def project(df: DataFrame, features: Sequence[str], keep: Sequence[str],
            n_components: int = 2, prefix: str = "pc") -> DataFrame:
    """``keep`` columns plus ``pc1..pcN``: projections of the centred features."""
    feats = list(features)
    means, _, vectors = principal_axes(df, feats)
    comps = []
    for k in range(n_components):
        expr = F.lit(0.0)
        for i, c in enumerate(feats):
            expr = expr + (F.col(c) - F.lit(float(means[i]))) * F.lit(float(vectors[i, k]))
        comps.append(expr.alias(f"{prefix}{k + 1}"))
    return df.select(*keep, *comps)
