"""Column functions on small hand-made rows: zone keys, local time, display text, risk."""

from __future__ import annotations

import unicodedata
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hidrored.functions import display
from hidrored.functions.risk import classify_risk
from hidrored.functions.text import normalize_python, normalize_text
from hidrored.functions.time import local_instant, local_timestamp
from hidrored.operators.zones import ZoneResolver


def _norm(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", normalize_text("t").alias("n")).orderBy("i").collect()
    return [r["n"] for r in rows]


def test_normalize_examples(spark):
    # Made-up dirty spellings of place names, as a meter head-end might send them.
    decomposed = unicodedata.normalize("NFD", "Peñón")
    texts = ["  Álvaro   Obregón ", "Peñón", decomposed, "", None, "\tSAN  bruno\t", "straße"]
    assert _norm(spark, texts) == ["ALVARO OBREGON", "PENON", "PENON", "", None, "SAN BRUNO",
                                   "STRASSE"]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(alphabet="aáAÁeéñÑoóüÜ \t xyzÇç", max_size=12), min_size=20, max_size=40))
def test_normalize_matches_python_and_is_idempotent(spark, texts):
    got = _norm(spark, texts)
    assert got == [normalize_python(t) for t in texts]
    assert _norm(spark, got) == got


def test_zone_resolver_alias_and_unknown(spark):
    boroughs = spark.createDataFrame([("A",), ("B",)], "alcaldia string")
    aliases = spark.createDataFrame([("LA B", "B"), ("X", "NOT A BOROUGH")], "alias string, alcaldia string")
    res = ZoneResolver(boroughs, aliases)
    raw = spark.createDataFrame([("a",), ("la  b",), ("x",), ("zona 9",), (None,), ("",)], "alcaldia string")
    got = [r["zona"] for r in res.with_key(raw, "alcaldia", "zona").collect()]
    assert got == ["A", "B", None, None, None, None]


def test_zone_resolver_join_fallback_agrees(spark):
    boroughs = spark.createDataFrame([("A",), ("B",)], "alcaldia string")
    aliases = spark.createDataFrame([("LA B", "B")], "alias string, alcaldia string")
    small = ZoneResolver(boroughs, aliases)
    large = ZoneResolver(boroughs, aliases, max_rows=1)
    assert not large.small
    raw = spark.createDataFrame([(1, "a"), (2, "La B"), (3, "c"), (4, None)], "i int, alcaldia string")
    a = sorted((r["i"], r["zona"]) for r in small.with_key(raw, "alcaldia", "zona").collect())
    b = sorted((r["i"], r["zona"]) for r in large.with_key(raw, "alcaldia", "zona").collect())
    assert a == b == [(1, "A"), (2, "B"), (3, None), (4, None)]


def test_local_time_fixed_offset(spark):
    df = spark.createDataFrame([(datetime(2019, 7, 1, 12, 0),)], "t timestamp_ntz")
    assert df.select(local_timestamp("t").alias("l")).first()["l"] == datetime(2019, 7, 1, 6, 0)
    assert local_instant(datetime(2019, 7, 1, 12, 0)) == datetime(2019, 7, 1, 6, 0)


def test_risk_rule_table(spark):
    nan = float("nan")
    rows = [(True, 0.01, "Alto"), (True, 0.0, "Medio"), (True, -900.0, "Medio"), (True, None, "Medio"),
            (True, nan, "Medio"), (False, 500.01, "Medio"), (False, 500.0, "Bajo"),
            (False, -900.0, "Bajo"), (False, None, "Bajo"), (False, nan, "Bajo"), (None, 600.0, "Medio")]
    df = spark.createDataFrame([(i, a, d) for i, (a, d, _) in enumerate(rows)],
                               "i int, a boolean, d double")
    got = [r["r"] for r in df.select("i", classify_risk(F.col("a"), F.col("d")).alias("r"))
           .orderBy("i").collect()]
    assert got == [r[2] for r in rows]


def test_display_text(spark):
    df = spark.createDataFrame([(1, 1234.5, 0.125), (2, -0.04, -12.0), (3, None, 1234567.125)],
                               "i int, c double, m double")
    rows = df.select("i", display.plain_decimal(F.col("c"), 1).alias("c"),
                     display.money(F.col("m")).alias("m")).orderBy("i").collect()
    assert [(r["c"], r["m"]) for r in rows] == [("1234.5", "0.12"), ("0.0", "-12.00"),
                                                (None, "1,234,567.12")]


def test_spelling_lookup_agrees_with_per_row_key(spark, odd_dir):
    from hidrored.plans.common import Inputs
    inp = Inputs(spark, odd_dir)
    raw = inp.table("meter_readings", "reading_id", "alcaldia")
    a = {r["reading_id"]: r["zona"] for r in inp.resolver.with_key(raw, "alcaldia", "zona").collect()}
    b = {r["reading_id"]: r["zona"] for r in
         inp.resolver.with_key_by_spelling(raw, "alcaldia", "zona").collect()}
    assert a == b
    c = {r["reading_id"]: r["zona"] for r in
         inp.resolver.with_key_by_spelling(raw, "alcaldia", "zona", max_spellings=3).collect()}
    assert c == a


def test_percent_and_status_text(spark):
    df = spark.createDataFrame([(40.2, "En Seguimiento"), (None, None)], "p double, s string")
    rows = df.select(display.percent(F.col("p")).alias("p"), display.compact_status(F.col("s")).alias("s")).collect()
    assert [(r["p"], r["s"]) for r in rows] == [("40.20%", "EnSeguimiento"), (None, None)]


def test_closed_days(spark):
    from datetime import date
    from hidrored.streaming.feeds import closed_days
    daily = spark.createDataFrame([(date(2019, 1, 1),), (date(2019, 1, 5),)], "dia date")
    got = [r["dia"] for r in closed_days(daily, datetime(2019, 1, 9, 0, 0)).collect()]
    assert got == [date(2019, 1, 1)]


def test_spelling_lookup_broadcast_path_agrees(spark, odd_dir, monkeypatch):
    from hidrored.operators import zones
    from hidrored.plans.common import Inputs
    inp = Inputs(spark, odd_dir)
    raw = inp.table("meter_readings", "reading_id", "alcaldia")
    a = {r["reading_id"]: r["zona"] for r in inp.resolver.with_key(raw, "alcaldia", "zona").collect()}
    monkeypatch.setattr(zones, "MAP_SPELLINGS", 3)
    b = {r["reading_id"]: r["zona"] for r in
         inp.resolver.with_key_by_spelling(raw, "alcaldia", "zona").collect()}
    assert a == b
