"""Leak and inspection jobs: SQL on the sample tables, hand-made rows, and a crowded group."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hidrored.operators import leaks as lk
from hidrored.operators import water as wt
from hidrored.operators.stats import group_medians, in_ranges, large_groups, with_running_total
from hidrored.plans import leaks
from oracle import assert_same_rows, duck

CASES = [
    (leaks.peer_consumption_outliers, leaks.PEER_CONSUMPTION_OUTLIERS_SQL),
    (leaks.leak_repair_effect, leaks.LEAK_REPAIR_EFFECT_SQL),
    (leaks.sector_inspection_plan, leaks.SECTOR_INSPECTION_PLAN_SQL),
    (leaks.neighbourhood_map, leaks.NEIGHBOURHOOD_MAP_SQL),
    (leaks.silent_meters, leaks.SILENT_METERS_SQL),
    (leaks.balance_with_filled_telemetry, leaks.BALANCE_WITH_FILLED_TELEMETRY_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, sample, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert assert_same_rows(job(spark, data_dir), duck(data_dir), sql) > 0


def test_medians_of_large_groups(spark):
    rng = random.Random(4)
    rows = [("a", "x", round(rng.gauss(0, 5), 1)) for _ in range(3001)]
    rows += [("b", "x", 7.0)] * 400 + [("b", "x", float(i)) for i in range(90)]  # one very common value
    rows += [("c", k, rng.random()) for k in "xyz" for _ in range(rng.randint(1, 6))]
    rows += [("d", "x", None), ("a", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    found = {(r["g"], r["k"]): r["m"] for r in group_medians(df, ["g", "k"], "v", "m", large=50).collect()}
    wanted: dict = {}
    for g, k, v in rows:
        if v is not None and k is not None:
            wanted.setdefault((g, k), []).append(v)
    assert found == pytest.approx({key: statistics.median(values) for key, values in wanted.items()})


def test_large_groups_are_counted_exactly(spark):
    df = spark.createDataFrame([(i % 7, "x") for i in range(70)] + [(7, "y")] * 11 + [(None, "y")] * 12,
                               "g long, k string")
    found = {(r["g"], r["k"], r["total"]) for r in large_groups(df, ["g", "k"], 10).collect()}
    assert found == {(7, "y", 11), (None, "y", 12)}


def test_running_totals_over_many_ranges(spark):
    values = [float(v) for v in range(1, 400)]
    random.Random(1).shuffle(values)
    order = [F.desc("v")]
    df = in_ranges(spark.createDataFrame([(v,) for v in values], "v double"), order).persist()
    found = with_running_total(df, order, "v").orderBy("posicion").collect()
    assert df.select("tramo").distinct().count() > 1
    total = 0.0
    for i, (row, v) in enumerate(zip(found, sorted(values, reverse=True), strict=True), 1):
        total += v
        assert (row["posicion"], row["v"], row["acumulado"]) == (i, v, total)


def test_repair_effect_at_the_edges_of_a_period(spark):
    at, day = datetime(2019, 5, 10, 12), timedelta(days=1)
    micro = timedelta(microseconds=1)
    closed = at + 3 * day
    readings = [(at - 60 * day, 1.0), (at - 60 * day - micro, 2.0), (at - micro, 4.0), (at, 8.0),
                (closed, 16.0), (closed - micro, 32.0), (closed + 60 * day - micro, 64.0),
                (closed + 60 * day, 128.0), (at - 30 * day, 256.0), (closed + 9 * day, None)]
    now = [(i, 1, t, v) for i, (t, v) in enumerate(readings)]
    now += [now[0], (99, 2, datetime(2019, 12, 31), 1.0)]
    old = [(0, 1, at - 59 * day, 512.0)]
    columns = "reading_id long, account_id long, fecha_lectura timestamp_ntz, consumo_m3 double"
    reports = [(10, 1, "fuga", at, closed), (11, 1, "fuga", at, closed), (12, 1, "otro", at, closed),
               (13, 1, "fuga", at, None), (14, None, "fuga", at, closed), (15, 3, "fuga", at, closed),
               (16, 1, "fuga", at, datetime(2019, 12, 1))]
    found = lk.repair_effect(
        spark.createDataFrame(reports, "folio long, account_id long, tipo string, "
                                       "fecha_reporte timestamp_ntz, fecha_cierre timestamp_ntz"),
        [spark.createDataFrame(now, columns), spark.createDataFrame(old, columns)])
    same = (1, 4, 773.0, 2, 80.0, -693.0)
    assert sorted(map(tuple, found.collect())) == [
        (10, *same), (11, *same), (15, 3, 0, None, 0, None, None)]


def test_estimated_days_lie_between_their_neighbours(spark):
    rows = [(1, date(2019, 1, 3), 10.0), (1, date(2019, 1, 3), 20.0), (1, date(2019, 1, 7), 70.0),
            (1, date(2019, 1, 5), None), (2, date(2018, 12, 31), 5.0), (2, date(2019, 1, 1), None)]
    inflows = spark.createDataFrame(rows, "sector_id long, fecha date, volumen_m3 double")
    days = {r["fecha"]: (r["volumen"], r["estimado"]) for r in wt.daily_supply(inflows).collect()}
    assert len(days) == 365
    assert [days[date(2019, 1, d)] for d in range(1, 9)] == [
        (30.0, True), (30.0, True), (30.0, False), (40.0, True), (50.0, True), (60.0, True),
        (70.0, False), (70.0, True)]
    assert days[date(2019, 12, 31)] == (70.0, True)


def test_fewer_days_never_lose_a_silent_meter(spark, sf001):
    some = {r[0] for r in leaks.silent_meters(spark, sf001).select("account_id").collect()}
    assert some <= {r[0] for r in leaks.silent_meters(spark, sf001, dias=60).select("account_id").collect()}
    early = leaks.silent_meters(spark, sf001, corte="2019-06-30 00:00:00")
    assert early.agg(F.max("ultima_lectura")).first()[0] < datetime(2019, 3, 3)
