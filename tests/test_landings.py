"""Feeds that land in many files, late or out of order end like one complete load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hidrored.operators import leads as ld
from hidrored.operators.readings import reading_gaps
from hidrored.plans import master
from hidrored.streaming import alerts, master_refresh

REFERENCE = ("boroughs", "zone_aliases", "census", "accounts")


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    """An empty landing folder with the reference tables, and a function that lands rows."""
    for name in REFERENCE:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/in/{name}.parquet")

    def land(name, rows, files=1):
        parts = rows.repartition(files, F.rand(3)) if files > 1 else rows.coalesce(1)
        parts.write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")

    land.folder = f"{tmp_path}/in"
    spark.conf.set("spark.hidrored.store.dir", f"{tmp_path}/store")
    yield land
    spark.conf.unset("spark.hidrored.store.dir")


def rows_of(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_master_follows_late_rows_and_backfills(spark, sf0001, landing):
    readings = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    reported = spark.read.parquet(f"{sf0001}/fault_reports.parquet")
    landing("fault_reports", reported)
    first = F.month("fecha_carga") < 4
    odd = F.col("reading_id") % 2 == 1
    for part in (readings.where(~first & odd), readings.where(~first & ~odd), readings.where(first)):
        landing("meter_readings", part)
        got = master_refresh.incremental_master_refresh(spark, landing.folder)
        assert rows_of(got) == rows_of(master.build_master(spark, landing.folder))
    again = master_refresh.incremental_master_refresh(spark, landing.folder)
    assert rows_of(again) == rows_of(master.build_master(spark, landing.folder))


def test_alerts_do_not_depend_on_batches(spark, sf0001, landing, monkeypatch):
    readings = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    landing("fault_reports", spark.read.parquet(f"{sf0001}/fault_reports.parquet"))
    landing("meter_readings", readings, files=6)
    alert = lambda df: rows_of(df.drop("lote"))
    once = alert(alerts.stream_account_alerts(spark, landing.folder))
    assert once and len({r[0] for r in once}) == len(once)
    assert alert(alerts.stream_account_alerts(spark, landing.folder)) == once
    monkeypatch.setattr("hidrored.streaming.common.FILES_PER_TRIGGER", 1)
    spark.conf.set("spark.hidrored.store.dir", f"{landing.folder}/../other-store")
    assert alert(alerts.stream_account_alerts(spark, landing.folder)) == once


def test_own_status_keeps_its_spelling(spark):
    leads = spark.createDataFrame([(1, " nuevo"), (2, None), (3, "  "), (4, "Otro ")],
                                  "id long, status string")
    changes = spark.createDataFrame([], "change_id long, lead_id long, nuevo_estatus string, "
                                        "fecha_cambio timestamp_ntz")
    current = ld.current_status(leads, changes)
    assert [r["status"] for r in current.orderBy("id").collect()] == ["nuevo", "Nuevo", "", "Otro"]
    assert rows_of(ld.funnel(current)) == [("Nuevo", 2), ("Otro", 1), ("nuevo", 1)]


def test_meter_that_stopped_for_good(spark):
    day = lambda n: dt.datetime(2019, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(0)), (1, day(20)), (2, day(100)), (2, day(200)), (3, day(0)), (3, day(150)),
            (3, day(200))]
    readings = spark.createDataFrame([(i, a, t, 1.0) for i, (a, t) in enumerate(rows)],
                                     "reading_id long, account_id long, fecha_lectura timestamp_ntz, "
                                     "consumo_m3 double")
    accounts = spark.createDataFrame([(1, "X")], "account_id long, alcaldia string")
    assert rows_of(reading_gaps(readings, accounts).select("account_id", "huecos", "dias_hueco")) == [
        (1, 1, 180), (3, 1, 150)]
