"""Expected consumption by ordinary least squares with intercept.

The fit needs only first and second moments: one aggregate pass computes
means and population (co)variances with Spark's numerically stable
``covar_pop``; the centred normal equations (a p x p system, p = number of
regressors) are solved on the driver with a pseudo-inverse, which gives the
minimum-norm slopes when regressors are collinear. The intercept follows from
the means. Prediction is plain column arithmetic with the coefficients as
literals, so scoring stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    target: str
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    n: int

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(coef) * F.col(name).cast("double")
        return expr


def fit_ols(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Least squares of ``target`` on ``features`` with intercept, over rows with no nulls."""
    feats = list(features)
    cols = [*feats, target]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(feats):
        for b in feats[i:] + [target]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    s = rows.agg(*aggs).first()
    n = int(s["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    p = len(feats)
    sxx = np.zeros((p, p))
    sxy = np.zeros(p)
    for i, a in enumerate(feats):
        for j in range(i, p):
            v = s[f"c_{a}__{feats[j]}"] or 0.0
            sxx[i, j] = sxx[j, i] = v
        sxy[i] = s[f"c_{a}__{target}"] or 0.0
    scale = max(float(np.abs(sxx).max()), 1e-300)
    beta = np.linalg.pinv(sxx / scale, rcond=1e-12) @ (sxy / scale)
    means = np.array([s[f"m_{c}"] for c in feats], dtype=float)
    intercept = float(s[f"m_{target}"] - means @ beta)
    return LinearFit(target, tuple(feats), intercept, tuple(float(b) for b in beta), n)


def with_expected(df: DataFrame, fit: LinearFit, expected: str = "consumo_teorico_esperado",
                  deviation: str = "desviacion_consumo") -> DataFrame:
    """Add the in-sample prediction and actual - expected."""
    return (df.withColumn(expected, fit.predict())
              .withColumn(deviation, F.col(fit.target).cast("double") - F.col(expected)))


def regression_metrics(scored: DataFrame, target: str = "consumo_total",
                       deviation: str = "desviacion_consumo") -> DataFrame:
    """One row: mae, r2 (null when the target is constant), n."""
    agg = scored.agg(
        F.avg(F.abs(deviation)).alias("mae"),
        F.sum(F.col(deviation) * F.col(deviation)).alias("sse"),
        F.var_pop(target).alias("v"),
        F.count(F.lit(1)).alias("n"))
    sst = F.col("v") * F.col("n")
    return agg.select("mae",
                      F.when(sst == 0, F.lit(None).cast("double"))
                       .otherwise(F.lit(1.0) - F.col("sse") / sst).alias("r2"),
                      F.col("n").cast("long").alias("n"))
