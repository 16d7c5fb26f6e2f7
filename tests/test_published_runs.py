"""Published runs appear in the dashboards, and models retrain from the stored master."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hidrored.plans import accounts, analysis, results
from hidrored.plans.common import Inputs

LATER = "2021-01-04 18:00:00"


@pytest.fixture
def own_store(spark, tmp_path):
    spark.conf.set("spark.hidrored.store.dir", str(tmp_path / "store"))
    yield
    spark.conf.unset("spark.hidrored.store.dir")


def test_dashboard_shows_the_new_run_beside_earlier_ones(spark, sf0001, own_store):
    def dashboard():
        return sorted(map(tuple, analysis.published_run_dashboard(
            spark, sf0001, run_instant=LATER, tarifa=2.0).collect()))

    given = results.latest_run_results(spark, sf0001).collect()
    rows = dashboard()
    assert dashboard() == rows  # the same run again changes nothing
    assert [r[0] for r in rows] == list(range(1, 17))
    anomalias = spark.read.parquet(f"{sf0001}/anomalias.parquet").toPandas()
    for _, zone, _, deviation, _, money, risk_before, _, runs in rows:
        past = anomalias[anomalias["alcaldia"] == zone].sort_values(["fecha_analisis", "id"])
        assert money == pytest.approx(2.0 * max(deviation, 0.0))
        assert runs == past["fecha_analisis"].nunique() + 1
        assert risk_before == (past["riesgo"].iloc[-1] if len(past) else None)
    latest = results.latest_run_results(spark, sf0001, published=True)
    assert {r["alcaldia"] for r in latest.collect()} == {r[1] for r in rows}
    assert latest.select("fecha_analisis").distinct().count() == 1
    assert sorted(results.latest_run_results(spark, sf0001).collect()) == sorted(given)


def test_retraining_needs_and_uses_the_stored_master(spark, sf0001, own_store):
    with pytest.raises(ValueError, match="stored account master"):
        accounts.retrain(spark, Inputs(spark, sf0001))
    run = accounts.retrain_from_stored_master(spark, sf0001).first()
    assert run["alto"] + run["medio"] + run["bajo"] == run["cuentas"]
    assert 0 < run["marcadas"] < run["cuentas"] / 5 + 1
    assert run["alto"] <= run["marcadas"] <= run["alto"] + run["medio"]
    direct = accounts.regression_metrics(spark, sf0001).first()
    assert run["mae"] == pytest.approx(direct["mae"]) and run["r2"] == pytest.approx(direct["r2"])


def test_sweep_flags_more_accounts_at_larger_shares(spark, sf0001, own_store):
    rows = accounts.contamination_sweep(spark, sf0001, [0.3, 0.1, 0.1]).collect()
    assert [r["contaminacion"] for r in rows] == [0.1, 0.3]
    n = accounts.reports_per_account(Inputs(spark, sf0001)).agg(F.count("*")).first()[0]
    assert all(r["corroboradas"] <= r["marcadas"] < r["contaminacion"] * n + 1 for r in rows)
    assert rows[0]["marcadas"] <= rows[1]["marcadas"]
    with pytest.raises(ValueError):
        accounts.contamination_sweep(spark, sf0001, [0.6])
