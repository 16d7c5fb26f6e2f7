"""Properties of the jobs whose exact output SQL cannot state, on the sample tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hidrored.functions.risk import classify_risk
from hidrored.plans import accounts, analysis, approx, master
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql
from hidrored.sources import schemas
from hidrored.sources.tables import read_csv, write_csv
from hidrored.streaming import alerts


@pytest.fixture(scope="module")
def features(spark, sf001):
    rows = accounts.account_features(spark, Inputs(spark, sf001)).toPandas()
    return rows


def test_kmeans_every_account_nearest_its_cluster_mean(spark, sf001, features):
    seg = accounts.kmeans_segments(spark, sf001).toPandas()
    df = features.merge(seg, on="account_id")
    z = df[["z_consumo_per_capita", "z_densidad_poblacional", "z_total_reportes"]].to_numpy()
    means = np.stack([z[df["cluster"] == c].mean(axis=0) for c in range(3)])
    nearest = ((z[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == df["cluster"].to_numpy()).mean() == 1.0
    assert list(np.argsort(means[:, 0])) == [0, 1, 2]


def test_elbow_curve(spark, sf001, features):
    curve = {r["k"]: r["inercia"] for r in accounts.elbow_curve(spark, sf001).collect()}
    z = features[["z_consumo_per_capita", "z_densidad_poblacional", "z_total_reportes"]].to_numpy()
    nonconstant = int((z.std(axis=0) > 1e-12).sum())
    assert curve[1] == len(z) * nonconstant
    assert sorted(curve) == list(range(1, 11))
    assert all(curve[k] <= curve[1] for k in curve)
    assert curve[10] < curve[3] < curve[2]


def test_pca_mean_zero_uncorrelated(spark, sf001):
    p = accounts.pca_projection(spark, sf001).toPandas()
    assert abs(p["pc1"].mean()) < 1e-9 and abs(p["pc2"].mean()) < 1e-9
    assert abs(np.corrcoef(p["pc1"], p["pc2"])[0, 1]) < 1e-9
    assert p["pc1"].var() >= p["pc2"].var()


def test_flags_about_a_fifth_never_more(spark, sf001):
    flags = accounts.flag_anomalies(spark, sf001).toPandas()
    share = (flags["es_anomalia"] == -1).mean()
    assert 0.15 <= share <= 0.2
    assert set(flags["es_anomalia"]) <= {-1, 1}


def test_account_scoring_rule_and_ranking(spark, sf001):
    scored = accounts.score_account_master(spark, sf001)
    again = scored.select(classify_risk(F.col("es_anomalia") == -1,
                                       F.col("desviacion_consumo")).alias("r"), "riesgo")
    assert again.where(F.col("r") != F.col("riesgo")).count() == 0
    top = accounts.account_risk_ranking(spark, sf001, k=50).orderBy("posicion").toPandas()
    assert list(top["posicion"]) == list(range(1, 51))
    rank = top["riesgo"].map({"Alto": 0, "Medio": 1, "Bajo": 2}).to_numpy()
    assert (np.diff(rank) >= 0).all()


def test_confidence_between_0_and_100(spark, sf001):
    row = accounts.account_detection_confidence(spark, sf001).first()
    assert 0.0 <= row["confianza"] <= 100.0 and row["corroboradas"] <= row["marcadas"]


def test_segment_profiles_cover_all_accounts(spark, sf001, features):
    prof = accounts.account_segment_profiles(spark, sf001).orderBy("cluster").toPandas()
    assert prof["cuentas"].sum() == len(features)
    assert list(prof["media_consumo_per_capita"]) == sorted(prof["media_consumo_per_capita"])


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = approx.approx_consumption_quantiles(spark, sf001).toPandas().set_index("alcaldia")
    exact = accounts_readings_by_zone(sf001)
    for zona, vals in exact.items():
        vals = np.sort(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[zona, col]
            assert v in vals
            ranks = np.flatnonzero(vals == v)
            target = q * len(vals)
            assert np.min(np.abs(ranks - target)) <= 0.01 * len(vals) + 1


def accounts_readings_by_zone(data_dir: str) -> dict:
    con = duckdb.connect()
    for t in ("meter_readings", "boroughs", "zone_aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    rows = con.execute(f"""WITH {ZONE_LOOKUP_CTE},
        r AS (SELECT DISTINCT reading_id, alcaldia, consumo_m3 FROM meter_readings)
        SELECT z.zona, r.consumo_m3 FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
        WHERE r.consumo_m3 IS NOT NULL""").fetchall()
    out: dict = {}
    for zona, v in rows:
        out.setdefault(zona, []).append(v)
    return {k: np.array(v) for k, v in out.items()}


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["alcaldia"]: r["cuentas"] for r in approx.approx_distinct_accounts_by_zone(spark, sf001).collect()}
    con = duckdb.connect()
    for t in ("meter_readings", "boroughs", "zone_aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    exact = dict(con.execute(f"""WITH {ZONE_LOOKUP_CTE}
        SELECT z.zona, count(DISTINCT m.account_id) FROM meter_readings m
        JOIN zone_lookup z ON {norm_sql('m.alcaldia')} = z.spelling GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for zona, n in exact.items():
        assert abs(got[zona] - n) <= 0.05 * n


def test_approx_median_reports(spark, sf001):
    row = accounts.approx_median_reports(spark, sf001).first()
    counts = accounts.reports_per_account(Inputs(spark, sf001)).toPandas()
    vals = np.sort(counts["total_reportes"].to_numpy())
    assert row["cuentas"] == len(vals)
    ranks = np.flatnonzero(vals == row["mediana"])
    assert np.min(np.abs(ranks - 0.5 * len(vals))) <= 0.01 * len(vals) + 1


def test_publish_is_idempotent_per_instant(spark, sf001):
    first = analysis.publish_results(spark, sf001, run_instant="2021-01-01 12:00:00").toPandas()
    second = analysis.publish_results(spark, sf001, run_instant="2021-01-01 12:00:00").toPandas()
    assert len(first) == 16 and first.sort_values("id").equals(second.sort_values("id"))
    stored = analysis.stored_anomalias(spark, sf001)
    assert stored.where(F.col("fecha_analisis") == "2021-01-01 06:00:00").count() == 16
    base_max = spark.read.parquet(os.path.join(sf001, "anomalias.parquet")).agg(F.max("id")).first()[0]
    assert first["id"].min() > base_max and first["id"].is_unique


def test_refresh_summary(spark, sf001):
    row = analysis.refresh_analysis(spark, sf001, run_instant="2021-02-01 12:00:00").first()
    assert row["zonas"] == 16 and 0 <= row["confianza"] <= 100
    assert row["anomalias"] == 3


def test_publish_account_results_replaces_only_its_date(spark, sf001):
    a = accounts.publish_account_results(spark, sf001, run_instant="2021-03-01 12:00:00")
    n = a.count()
    accounts.publish_account_results(spark, sf001, run_instant="2021-03-02 12:00:00")
    b = accounts.publish_account_results(spark, sf001, run_instant="2021-03-01 15:00:00")
    assert b.count() == n
    assert b.select("fecha_analisis").distinct().count() == 1


def test_csv_round_trip_with_commas_and_quotes(spark, tmp_path):
    # Made-up zone names containing the characters CSV must quote.
    rows = [("ZONA, NORTE", 1.5, 10, 2.0, 3, 0.2, 6.7), ('ZONA "SUR"', 2.25, None, None, 0, None, None)]
    df = spark.createDataFrame(rows, schemas.MASTER)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.MASTER)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_master_csv_reads_back_master(spark, sf001):
    exported = sorted(tuple(r) for r in master.export_master_csv(spark, sf001).collect())
    built = sorted(tuple(r) for r in master.build_master(spark, sf001).collect())
    assert len(exported) == len(built) == 16
    for e, b in zip(exported, built):
        assert e[0] == b[0] and np.allclose([x for x in e[1:]], [x for x in b[1:]], rtol=1e-12)


def test_stream_alerts_are_high_or_medium(spark, sf001):
    out = alerts.stream_account_alerts(spark, sf001).toPandas()
    assert len(out) > 0 and set(out["riesgo"]) <= {"Alto", "Medio"}
    assert out["account_id"].is_unique


def _numpy_kmeans(x, k, rng, iters=300):
    """Plain k-means++ plus Lloyd on an in-memory array, as an independent check."""
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2).min(axis=1)
        centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.array(centres)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum()


def test_kmeans_inertia_within_one_percent_of_brute_force(spark, sf001, features):
    seg = accounts.kmeans_segments(spark, sf001).toPandas()
    df = features.merge(seg, on="account_id")
    z = df[["z_consumo_per_capita", "z_densidad_poblacional", "z_total_reportes"]].to_numpy()
    ours = sum(((z[df["cluster"] == c] - z[df["cluster"] == c].mean(axis=0)) ** 2).sum()
               for c in range(3))
    rng = np.random.default_rng(11)
    best = min(_numpy_kmeans(z, 3, rng) for _ in range(50))
    assert ours <= best * 1.01


def test_segments_do_not_depend_on_partitioning(spark, sf001):
    from hidrored.operators import scoring as sc
    feats = accounts.account_features(spark, Inputs(spark, sf001)).select("account_id", *sc.Z_FEATURES)
    a = {r["account_id"]: r["cluster"] for r in sc.segments(feats, "account_id").collect()}
    shuffled = feats.repartition(7, "z_total_reportes")
    b = {r["account_id"]: r["cluster"] for r in sc.segments(shuffled, "account_id").collect()}
    assert a == b
