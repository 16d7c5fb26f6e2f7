"""Models on small hand-made tables with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hidrored.operators import isolation, pca, regression, scoring
from hidrored.operators.kmeans import MultiStartKMeans, assign
from hidrored.operators.stats import exact_quantile_value, standardize


def test_standardize_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(i, float(v), 7.0) for i, v in enumerate([1, 2, 3, 4])],
                               "k int, x double, c double")
    got = standardize(df, ["x", "c"], keep=["k"]).orderBy("k").collect()
    assert [round(r["z_x"], 6) for r in got] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert [r["z_c"] for r in got] == [0.0, 0.0, 0.0, 0.0]


def test_kmeans_three_pairs_and_inertia(spark):
    pts = [0.0, 2.0, 10.0, 12.0, 20.0, 22.0]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "key long, x double")
    fits = MultiStartKMeans(df, "key", ["x"]).fit([1, 2, 3], starts=10)
    assert fits[1].inertia == pytest.approx(406.0)
    assert fits[2].inertia == pytest.approx(106.0)
    assert fits[3].inertia == pytest.approx(6.0)
    labels = assign(df, ["x"], fits[3].centres).orderBy("key").collect()
    assert [r["cluster"] for r in labels] == [0, 0, 1, 1, 2, 2]


def test_pca_axes_and_signs(spark):
    rows = [(0, 2.0, 0.0, 0.0), (1, -2.0, 0.0, 0.0), (2, 0.0, 1.0, 0.0), (3, 0.0, -1.0, 0.0)]
    df = spark.createDataFrame(rows, "k int, a double, b double, c double")
    _, values, vectors = pca.principal_axes(df, ["a", "b", "c"])
    shares = values[:2] / values.sum()
    assert np.allclose(shares, [0.8, 0.2])
    assert np.allclose(np.abs(vectors[:, 0]), [1, 0, 0]) and vectors[0, 0] > 0
    assert np.allclose(np.abs(vectors[:, 1]), [0, 1, 0]) and vectors[1, 1] > 0


def test_regression_known_fit(spark):
    rows = [(1.0, 1.0, 16.0), (2.0, 1.0, 16.0), (1.0, 2.0, 17.0), (2.0, 2.0, 21.0)]
    df = spark.createDataFrame(rows, "p double, d double, consumo_total double")
    fit = regression.fit_ols(df, "consumo_total", ["p", "d"])
    # Intercept and slopes of the exact least-squares solution of these four rows.
    assert fit.intercept == pytest.approx(10.0)
    assert fit.coefficients == pytest.approx((2.0, 3.0))
    scored = regression.with_expected(df, fit)
    devs = [r["desviacion_consumo"] for r in scored.collect()]
    assert devs == pytest.approx([1.0, -1.0, -1.0, 1.0])
    m = regression.regression_metrics(scored).first()
    assert m["mae"] == pytest.approx(1.0) and m["r2"] == pytest.approx(13 / 17) and m["n"] == 4


def test_regression_collinear_minimum_norm(spark):
    rows = [(float(x), 2.0 * x, 3.0 * x + 1.0) for x in range(6)]
    df = spark.createDataFrame(rows, "a double, b double, consumo_total double")
    fit = regression.fit_ols(df, "consumo_total", ["a", "b"])
    assert fit.coefficients == pytest.approx((0.6, 1.2))
    assert fit.intercept == pytest.approx(1.0)


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(7)
    cloud = rng.normal(0, 0.3, size=(200, 3))
    far = np.array([[8.0, 8.0, 8.0], [-9.0, 7.0, 0.0], [0.0, -8.0, 9.0]])
    pts = np.vstack([cloud, far])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)],
                               "key long, a double, b double, c double")
    forest = isolation.fit_forest(df, "key", ["a", "b", "c"], trees=100, sample_size=256)
    scores = {r["key"]: r["score"] for r in isolation.score(df, forest, "key", ["a", "b", "c"]).collect()}
    top3 = sorted(scores, key=scores.get, reverse=True)[:3]
    assert sorted(top3) == [200, 201, 202]
    assert all(0.0 < s <= 1.0 for s in scores.values())
    again = {r["key"]: r["score"] for r in
             isolation.score(df.repartition(5), forest, "key", ["a", "b", "c"]).collect()}
    assert again == scores


@pytest.mark.parametrize("n,expected", [(16, 3), (25, 5)])
def test_flags_strictly_above_quantile(spark, n, expected):
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "k int, score double")
    flags = scoring.flag_from_scores(df, "k", 0.2).where(F.col("es_anomalia") == -1).count()
    assert flags == expected


def test_flags_none_when_scores_equal(spark):
    df = spark.createDataFrame([(i, 0.5) for i in range(30)], "k int, score double")
    assert scoring.flag_from_scores(df, "k", 0.2).where(F.col("es_anomalia") == -1).count() == 0


def test_exact_quantile_selection_path(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=5000).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.2, 0.5, 0.8, 0.99, 1.0):
        got = exact_quantile_value(df, "v", q, collect_limit=100)
        assert got == pytest.approx(float(np.percentile(values, q * 100)))


def test_every_tree_samples_the_whole_table(spark):
    rows = spark.range(30_000).select(F.col("id").alias("key"), F.col("id").cast("double").alias("a"))
    drawn = isolation.tree_samples(rows, 30_000, trees=100, size=256, seed=42)
    sizes = {r["tree"]: r for r in drawn.groupBy("tree").agg(
        F.count("*").alias("n"), F.max("a").alias("top"), F.min("a").alias("low")).collect()}
    assert len(sizes) == 100
    assert all(600 < r["n"] < 950 and r["top"] > 28_000 and r["low"] < 2000 for r in sizes.values())
    assert drawn.select("key").distinct().count() > 25_600
    few = isolation.tree_samples(rows.limit(30), 30, trees=3, size=256, seed=42)
    assert few.count() == 90


def test_elbow_has_every_k_below_ten_accounts(spark):
    z = spark.createDataFrame([(i, float(i), float(i % 2), 0.0) for i in range(5)],
                              f"account_id long, {', '.join(f'{c} double' for c in scoring.Z_FEATURES)}")
    curve = {r["k"]: r["inercia"] for r in scoring.elbow(z, "account_id").collect()}
    assert sorted(curve) == list(range(1, 11))
    assert all(curve[k] == pytest.approx(0.0) for k in range(5, 11)) and curve[2] > 0
