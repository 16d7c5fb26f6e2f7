"""Slow leaks against SQL and planted changes; the forecast against its definition."""

from __future__ import annotations

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hidrored.operators import trends as tr
from hidrored.plans import trends
from hidrored.plans.common import ZONE_LOOKUP_CTE, norm_sql
from oracle import assert_same_rows, duck

MONTHLY_DEMAND_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, account_id, alcaldia, fecha_lectura, consumo_m3, 0 AS t FROM meter_readings
      UNION ALL SELECT DISTINCT reading_id, account_id, alcaldia, fecha_lectura, consumo_m3, 1
      FROM readings_archive),
m AS (SELECT account_id, quantile_cont(consumo_m3, 0.5) AS mediana FROM r GROUP BY 1)
SELECT z.zona, year(fecha_lectura) AS anio, month(fecha_lectura) AS mes, sum(consumo_m3) AS consumo
FROM r JOIN m USING (account_id) JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
WHERE consumo_m3 IS NOT NULL AND NOT (mediana > 0 AND abs(consumo_m3) > 50 * mediana) GROUP BY 1, 2, 3
"""


@pytest.mark.parametrize("sample", ["sf001", "odd_dir"])
@pytest.mark.parametrize("minimo", [10, 1])
def test_slow_leaks_match_sql(spark, request, sample, minimo):
    data_dir = request.getfixturevalue(sample)
    sql = trends.SLOW_LEAK_ONSET_SQL.replace("saldo >= 10", f"saldo >= {minimo}")
    found = assert_same_rows(trends.slow_leak_onset(spark, data_dir, minimo), duck(data_dir), sql)
    assert found > 0 or minimo == 10


def test_planted_change_is_found_and_steady_use_left_alone(spark):
    start = datetime(2018, 11, 1)
    rows = []
    for account, change in ((1, 200), (2, None)):
        rows += [(1000 * account + i, account, start + timedelta(days=i),
                  3.0 if change and i >= change else 1.0) for i in range(300)]
    df = spark.createDataFrame(rows, "reading_id long, account_id long, fecha_lectura timestamp_ntz, "
                                     "consumo_m3 double")
    use = tr.daily_use([df])
    usual = spark.createDataFrame([(1, 1.0), (2, 1.0)], "account_id long, uso_anterior double")
    found = {r["account_id"]: r for r in tr.raised_since(use, usual).collect()}
    assert (found[1]["desde"], found[1]["saldo"]) == (start + timedelta(days=200), 100)
    assert found[2]["saldo"] == -1


def uneven_readings(spark):
    """Readings of 60 accounts over two years, copies included; account 0 has far more than others."""
    rng, rows = random.Random(5), []
    for account in range(60):
        for _ in range(900 if account == 0 else 20):
            at = datetime(2018, 1, 1) + timedelta(minutes=rng.randrange(2 * 365 * 1440))
            rows.append((len(rows), account, at, rng.choice([None, 1.0, 2.5, 6.0])))
    rows += rng.sample(rows, 100)
    return spark.createDataFrame(rows, "reading_id long, account_id long, fecha_lectura timestamp_ntz, "
                                       "consumo_m3 double")


def rows_moved(df) -> float:
    """Rows that went through a shuffle to make ``df``, as the plan that ran tells."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    tree = plan.getvalue().partition("\n\n\n")[0]
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", tree)
    assert counts
    return sum(map(float, counts))


def test_accounts_in_blocks_give_the_same_as_whole_ones(spark):
    readings = uneven_readings(spark)
    uses = [tr.daily_use([readings], large).orderBy("account_id", "fecha_lectura").collect()
            for large in (0, 100, 10_000)]
    assert len(uses[0]) > 1000 and uses[0] == uses[1] == uses[2]
    use = spark.createDataFrame(uses[0])
    usual = spark.createDataFrame([(a, 0.1 * (a % 4)) for a in range(60)], "account_id long, uso_anterior double")
    found = [tr.raised_since(use, usual, 1.5, large).orderBy("account_id").collect()
             for large in (0, 100, 10_000)]
    assert len(found[0]) == 45 and found[0] == found[1] == found[2]


def test_readings_of_ordinary_accounts_move_once(spark, tmp_path):
    uneven_readings(spark).write.parquet(str(tmp_path / "readings"))
    readings = spark.read.parquet(str(tmp_path / "readings"))
    tr.daily_use([readings]).write.parquet(str(tmp_path / "use"))
    use = spark.read.parquet(str(tmp_path / "use"))
    usual = spark.createDataFrame([(a, 1.0) for a in range(60)], "account_id long, uso_anterior double")
    # Beside the rows themselves only counts of accounts move, from each of a few tasks.
    assert rows_moved(tr.daily_use([readings])) < 1.5 * readings.count()
    assert rows_moved(tr.raised_since(use, usual)) < 1.5 * use.count()


def forecast(y: list[float]) -> tuple[list[float], float]:
    tried = []
    for tenth in range(1, 10):
        nivel = sum(y[:12]) / 12
        estacion = [v - nivel for v in y[:12]]
        errors = []
        for m in range(12):
            e = y[12 + m] - nivel - estacion[m]
            nivel, estacion[m] = nivel + tenth / 10 * e, estacion[m] + 0.1 * e
            errors.append(e)
        tried.append((sum(e * e for e in errors), tenth, [max(0, nivel + s) for s in estacion],
                      sum(map(abs, errors)) / 12))
    return min(tried)[2:]


@pytest.mark.parametrize("sample", ["sf001", "odd_dir"])
def test_forecast_follows_its_definition(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    con = duck(data_dir)
    totals = {zone: [0.0] * 24 for zone, in con.execute("SELECT alcaldia FROM boroughs").fetchall()}
    for zone, year, month, value in con.execute(MONTHLY_DEMAND_SQL).fetchall():
        if year in (2018, 2019):
            totals[zone][12 * (year - 2018) + month - 1] = value
    found = trends.zone_demand_forecast(spark, data_dir).orderBy("alcaldia", "mes").collect()
    assert len(found) == 12 * len(totals)
    for i, zone in enumerate(sorted(totals)):
        mine, y = found[12 * i:12 * i + 12], totals[zone]
        months, error = forecast(y)
        assert [r["mes"] for r in mine] == [date(2020, m, 1) for m in range(1, 13)]
        assert [r["pronostico"] for r in mine] == pytest.approx(months)
        assert mine[0]["error_medio"] == pytest.approx(error)
        assert mine[0]["error_anual"] == pytest.approx(sum(abs(y[12 + m] - y[m]) for m in range(12)) / 12)


def test_forecast_beats_last_year_on_held_out_months(spark, sf001):
    errors = trends.zone_demand_forecast(spark, sf001).agg(F.avg("error_medio"), F.avg("error_anual")).first()
    assert errors[0] < errors[1]
