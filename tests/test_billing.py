"""The monthly close against SQL, and over tables that grow between its runs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hidrored.plans import billing
from hidrored.sources.store import write_version
from oracle import assert_same_rows, duck

COLUMNS = ("reading_id long, account_id long, alcaldia string, fecha_lectura timestamp_ntz, "
           "consumo_m3 double, tipo_lectura string, fecha_carga timestamp_ntz")


@pytest.mark.parametrize("sample", ["sf001", "odd_dir"])
def test_close_matches_sql_and_a_second_run_changes_nothing(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    for _ in range(2):
        assert assert_same_rows(billing.monthly_close(spark, data_dir), duck(data_dir),
                                billing.MONTHLY_CLOSE_SQL) > 0


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with one borough and two reading tables, and a function that adds readings."""
    folder = str(tmp_path)
    spark.createDataFrame([("CENTRO", 1.0, "X")], "alcaldia string, superficie_km2 double, "
                          "vocacion_principal string").write.parquet(f"{folder}/boroughs.parquet")
    spark.createDataFrame([], "alias string, alcaldia string").write.parquet(f"{folder}/zone_aliases.parquet")

    def add(*rows, table="meter_readings"):
        """Rows of (reading_id, time of reading, consumption, local load time)."""
        data = [(i, 1, "Centro", datetime.fromisoformat(read), value, "real",
                 datetime.fromisoformat(loaded) + timedelta(hours=6)) for i, read, value, loaded in rows]
        spark.createDataFrame(data, COLUMNS).write.mode("append").parquet(f"{folder}/{table}.parquet")

    add(table="readings_archive")
    add.folder = folder
    return add


def close(spark, folder):
    rows = billing.monthly_close(spark, folder).orderBy("mes").collect()
    return {r["mes"].month: (r["consumo_propio"], r["ajustes"], r["lecturas_tardias"]) for r in rows}


def test_late_readings_go_to_an_open_month(spark, tables):
    tables((1, "2019-01-10", 5.0, "2019-01-10"),
           (2, "2019-01-20", 7.0, "2019-02-05 23:59:59"),    # January closes a second later
           (3, "2019-01-21", 11.0, "2019-02-06"),
           (4, "2019-01-22", -2.0, "2019-03-03"))            # February is still open
    assert close(spark, tables.folder) == {1: (12.0, 0.0, 0), 2: (0.0, 9.0, 2)}


def test_closed_months_stay_and_nothing_is_lost_or_booked_twice(spark, tables, monkeypatch):
    first = (1, "2019-01-10", 5.0, "2019-01-10")
    tables(first, (2, "2019-02-10", 3.0, "2019-02-10"))
    assert close(spark, tables.folder) == {1: (5.0, 0.0, 0), 2: (3.0, 0.0, 0)}
    # A copy of a booked reading, and one that arrives long after it was loaded at the source.
    tables(first, (3, "2019-01-11", 2.0, "2019-01-11"))
    tables((1, "2019-01-12", 1.0, "2019-01-12"), table="readings_archive")
    assert close(spark, tables.folder) == {1: (5.0, 0.0, 0), 2: (3.0, 3.0, 2)}

    tables((4, "2019-03-10", 4.0, "2019-03-10"))             # closes February

    def stopped(df, root, **options):
        if root.endswith("/commits"):
            raise RuntimeError("stopped")
        return write_version(df, root, **options)

    with monkeypatch.context() as patch:
        patch.setattr(billing, "write_version", stopped)
        with pytest.raises(RuntimeError):
            billing.monthly_close(spark, tables.folder)
    for _ in range(2):
        assert close(spark, tables.folder) == {1: (5.0, 0.0, 0), 2: (3.0, 3.0, 2), 3: (4.0, 0.0, 0)}
    tables((5, "2019-02-11", 6.0, "2019-04-10"))
    assert close(spark, tables.folder) == {1: (5.0, 0.0, 0), 2: (3.0, 3.0, 2), 3: (4.0, 0.0, 0),
                                           4: (0.0, 6.0, 1)}


def test_empty_tables(spark, tables):
    tables()
    assert close(spark, tables.folder) == {}
