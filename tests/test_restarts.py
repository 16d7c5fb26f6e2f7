"""Jobs that write state survive a stop: a rerun leaves the same, complete result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hidrored.plans import consumption, master
from hidrored.streaming import feeds, master_refresh


class Stop(RuntimeError):
    """Stands in for a job killed part-way."""


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_master_restarts_mid_batch(spark, sf0001, monkeypatch, tmp_path):
    spark.conf.set("spark.hidrored.store.dir", str(tmp_path / "store"))
    try:
        calls = {"n": 0}
        real = master_refresh.write_partition

        def flaky(*args, **kwargs):
            calls["n"] += 1
            path = real(*args, **kwargs)
            if calls["n"] == 6:
                raise Stop("stopped part-way through the second batch")
            return path

        monkeypatch.setattr(master_refresh, "write_partition", flaky)
        with pytest.raises(Stop):
            master_refresh.incremental_master_refresh(spark, sf0001)
        monkeypatch.setattr(master_refresh, "write_partition", real)
        resumed = master_refresh.incremental_master_refresh(spark, sf0001)
        full = master.build_master(spark, sf0001)
        a, b = _rows(resumed), _rows(full)
        assert len(a) == len(b) == 16
        for x, y in zip(a, b):
            assert x[0] == y[0] and x[2] == y[2] and x[4] == y[4]
            assert x[3] == pytest.approx(y[3], rel=1e-9)
    finally:
        spark.conf.unset("spark.hidrored.store.dir")


def test_stream_rerun_does_not_double_count(spark, sf0001, tmp_path):
    spark.conf.set("spark.hidrored.store.dir", str(tmp_path / "store"))
    try:
        first = _rows(feeds.stream_zone_consumption(spark, sf0001))
        again = _rows(feeds.stream_zone_consumption(spark, sf0001))
        assert first == again and len(first) > 0
        emitted = feeds.emitted_days(spark, sf0001)
        keys = [(r["alcaldia"], r["dia"]) for r in emitted.collect()]
        assert len(keys) == len(set(keys)) > 0
        final = {(r[0], r[1]): (r[2], r[3]) for r in first}
        for r in emitted.collect():
            assert final[(r["alcaldia"], r["dia"])] == (pytest.approx(r["consumo"]), r["lecturas"])
    finally:
        spark.conf.unset("spark.hidrored.store.dir")


def test_load_meter_readings_rerun_same_table(spark, sf0001, tmp_path):
    spark.conf.set("spark.hidrored.store.dir", str(tmp_path / "store"))
    try:
        first = consumption.load_meter_readings(spark, sf0001)
        n = first.count()
        second = consumption.load_meter_readings(spark, sf0001)
        assert second.count() == n == second.select("reading_id").distinct().count()
        assert second.where(F.col("consumo_m3").isNull()).count() == 0
    finally:
        spark.conf.unset("spark.hidrored.store.dir")


def test_stream_folds_in_newly_landed_files(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from oracle import assert_same_rows, duck

    landing = tmp_path / "landing"
    for name in ("boroughs", "zone_aliases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(landing / f"{name}.parquet"))
    readings = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    mid = readings.select(F.percentile_approx(F.unix_micros(F.col("fecha_carga").cast("timestamp")), 0.5)
                          .alias("m")).first()["m"]
    early = readings.where(F.unix_micros(F.col("fecha_carga").cast("timestamp")) <= mid)
    late = readings.where(F.unix_micros(F.col("fecha_carga").cast("timestamp")) > mid)
    feed = str(landing / "meter_readings.parquet")
    spark.conf.set("spark.hidrored.store.dir", str(tmp_path / "store"))
    try:
        early.write.parquet(feed)
        first = feeds.stream_zone_consumption(spark, str(landing)).count()
        late.write.mode("append").parquet(feed)
        final = feeds.stream_zone_consumption(spark, str(landing))
        assert final.count() >= first
        assert_same_rows(final, duck(sf0001), feeds.STREAM_ZONE_CONSUMPTION_SQL)
    finally:
        spark.conf.unset("spark.hidrored.store.dir")
