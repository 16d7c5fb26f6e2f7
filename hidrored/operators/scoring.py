"""Scoring a master table: segments, anomaly flags, expected consumption, risk.

The same operators score the 16-row zone master and an account master of
millions of rows; nothing assumes a size. Inputs that iterative fits scan
many times are expected to be materialised by the caller (see
:func:`hidrored.plans.common.materialize`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hidrored.functions.risk import DEFAULT_THRESHOLD, classify_risk
from hidrored.operators import isolation
from hidrored.operators.kmeans import KMeansResult, MultiStartKMeans, assign
from hidrored.operators.regression import LinearFit, fit_ols, with_expected
from hidrored.operators.stats import exact_quantile_value, standardize

# Detection features of both master tables, and their z-score columns.
FEATURES = ("consumo_per_capita", "densidad_poblacional", "total_reportes")
Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)
DEFAULT_CONTAMINATION = 0.2
SEED = 42
# Relative k-means tolerance of the elbow curve (times the mean feature variance).
ELBOW_TOL = 1e-4


def numeric_key(df: DataFrame, key: str, out: str = "__key") -> DataFrame:
    """A 64-bit integer row key for seeded sampling: the key itself, or its hash."""
    if isinstance(df.schema[key].dataType, IntegralType):
        return df.withColumn(out, F.col(key).cast("long"))
    return df.withColumn(out, F.xxhash64(F.col(key)))


def kmeans_fit(z: DataFrame, key: str, ks: Sequence[int], starts: int = 10,
               seed: int = SEED, shift_tol: float | None = None) -> dict[int, KMeansResult]:
    keyed = numeric_key(z, key)
    kwargs = {} if shift_tol is None else {"shift_tol": shift_tol}
    return MultiStartKMeans(keyed, "__key", list(Z_FEATURES), seed=seed, **kwargs).fit(ks, starts)


def segments(z: DataFrame, key: str, k: int = 3, starts: int = 10,
             seed: int = SEED) -> DataFrame:
    """(key, cluster): nearest centre of the best of ``starts`` k-means++ runs.

    Clusters are numbered by ascending centre (mean) of the first z feature.
    """
    best = kmeans_fit(z, key, [k], starts, seed)[k]
    return assign(z, list(Z_FEATURES), best.centres, "cluster").select(key, "cluster")


def elbow(z: DataFrame, key: str, max_k: int = 10, starts: int = 10,
          seed: int = SEED) -> DataFrame:
    """(k, inercia) for k = 1..max_k.

    k = 1 is exact: the inertia of z-scores around their mean is n times the
    number of non-constant features. Larger k use the best of ``starts`` runs,
    each stopped at the usual tolerance (squared centre shift below 1e-4 times
    the mean feature variance): only the inertia is reported, so no run has
    to wait for a fully stable assignment. With at least as many centres as
    rows, every row has its own: the inertia is zero.
    """
    stats = z.agg(F.count(F.lit(1)).alias("n"),
                  *[F.stddev_pop(c).alias(c) for c in Z_FEATURES]).first()
    n = int(stats["n"])
    nonconstant = sum(1 for c in Z_FEATURES if stats[c] is not None and stats[c] > 1e-12)
    rows = [(1, float(n * nonconstant))]
    ks = [k for k in range(2, max_k + 1) if k <= n]
    if ks:
        tol = ELBOW_TOL * max(nonconstant, 1) / len(Z_FEATURES)
        fits = kmeans_fit(z, key, ks, starts, seed, shift_tol=tol)
        rows += [(k, min(fits[k].inertia, float(n * nonconstant))) for k in ks]
    rows += [(k, 0.0) for k in range(max(2, n + 1), max_k + 1)]
    return z.sparkSession.createDataFrame(rows, "k int, inercia double")


def isolation_scores(z: DataFrame, key: str, trees: int = isolation.DEFAULT_TREES,
                     sample_size: int = isolation.DEFAULT_SAMPLE, seed: int = SEED) -> DataFrame:
    """(key, score) from an isolation forest on the z-scores; higher is more isolated."""
    keyed = numeric_key(z, key)
    forest = isolation.fit_forest(keyed, "__key", list(Z_FEATURES), trees, sample_size, seed)
    return isolation.score(z, forest, key, list(Z_FEATURES))


def flag_from_scores(scores: DataFrame, key: str, contamination: float = DEFAULT_CONTAMINATION,
                     score_col: str = "score") -> DataFrame:
    """(key, es_anomalia): -1 when the score is strictly above the (1 - contamination)
    interpolated quantile of all scores, else 1. Equal scores flag nothing."""
    if not 0.0 <= contamination <= 0.5:
        raise ValueError("contamination must lie in [0, 0.5]")
    threshold = exact_quantile_value(scores, score_col, 1.0 - contamination)
    if threshold is None:
        return scores.select(key, F.lit(1).alias("es_anomalia"))
    flag = F.when(F.col(score_col) > F.lit(threshold), F.lit(-1)).otherwise(F.lit(1))
    return scores.select(key, flag.cast("int").alias("es_anomalia"))


@dataclass(frozen=True)
class ScoringSpec:
    """How to score a master table: its key and the regression it uses."""
    key: str
    regressors: tuple[str, str]
    target: str = "consumo_total"
    k: int = 3
    starts: int = 10
    contamination: float = DEFAULT_CONTAMINATION
    threshold: float = DEFAULT_THRESHOLD
    trees: int = isolation.DEFAULT_TREES
    sample_size: int = isolation.DEFAULT_SAMPLE
    seed: int = SEED


ZONE_SPEC = ScoringSpec(key="alcaldia", regressors=("poblacion", "densidad_poblacional"))
ACCOUNT_SPEC = ScoringSpec(key="account_id", regressors=("habitantes", "densidad_poblacional"))


@dataclass
class Models:
    """Fitted models of one scoring run, small enough to ship with every task."""
    centres: object              # k x 3 numpy array, ordered by first z feature
    forest: isolation.Forest
    fit: LinearFit
    threshold: float | None = None   # isolation-score cut for the anomaly flag


def with_zscores(master: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """All master columns plus z_<feature> columns."""
    return standardize(master, list(features), prefix="z_", keep=master.columns)


def fit_models(features: DataFrame, spec: ScoringSpec) -> Models:
    """Fit k-means, the isolation forest and the regression on a materialised table
    holding the master columns and their z-scores."""
    if features.limit(1).count() == 0:
        raise ValueError("cannot score an empty master table")
    best = kmeans_fit(features.select(spec.key, *Z_FEATURES), spec.key, [spec.k],
                      spec.starts, spec.seed)[spec.k]
    keyed = numeric_key(features.select(spec.key, *Z_FEATURES), spec.key)
    forest = isolation.fit_forest(keyed, "__key", list(Z_FEATURES), spec.trees,
                                  spec.sample_size, spec.seed)
    fit = fit_ols(features, spec.target, list(spec.regressors))
    return Models(best.centres, forest, fit)


def apply_models(features: DataFrame, models: Models) -> DataFrame:
    """Narrow scoring pass: cluster, isolation score, expected consumption, deviation."""
    clustered = assign(features, list(Z_FEATURES), models.centres, "cluster")
    scored = isolation.score(clustered, models.forest, "", list(Z_FEATURES), keep_all=True)
    return with_expected(scored, models.fit)


def finish(scored: DataFrame, models: Models, spec: ScoringSpec) -> DataFrame:
    """Flag and rate a materialised scored table (threshold fixed from its scores)."""
    if models.threshold is None:
        models.threshold = exact_quantile_value(scored, "score", 1.0 - spec.contamination)
    thr = models.threshold
    flag = (F.lit(1) if thr is None
            else F.when(F.col("score") > F.lit(thr), F.lit(-1)).otherwise(F.lit(1)))
    return with_risk(scored.withColumn("es_anomalia", flag.cast("int")), spec.threshold)


def with_risk(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add riesgo from es_anomalia (-1 / 1) and desviacion_consumo."""
    return df.withColumn("riesgo", classify_risk(F.col("es_anomalia") == -1,
                                                 F.col("desviacion_consumo"), threshold))
