"""Table upkeep operators on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from hidrored.operators import tables


def test_insert_if_absent_twice_adds_nothing(spark):
    existing = spark.createDataFrame([("A", 1), ("B", 1)], "zona string, corrida int")
    batch = spark.createDataFrame([("A", 1), ("C", 1), ("C", 1), (None, 1)], "zona string, corrida int")
    first = tables.insert_if_absent(existing, batch, ["zona", "corrida"])
    assert sorted(first.collect(), key=str) == sorted([("C", 1), (None, 1)], key=str)
    stored = existing.unionByName(first.where(F.col("zona").isNotNull()))
    again = tables.insert_if_absent(stored, batch.where(F.col("zona").isNotNull()), ["zona", "corrida"])
    assert again.count() == 0


def test_first_by_key_with_key_batch(spark):
    # Made-up contact addresses and names.
    df = spark.createDataFrame([(3, "x@a", "C"), (1, "X@A ", "A"), (2, "y@b", "B"), (4, None, "D")],
                               "id long, email string, nombre string")
    key = F.lower(F.trim(F.col("email")))
    got = tables.first_by_key(df, key, ["id"], key_name="k", count_name="n").orderBy("k").collect()
    assert [(r["k"], r["id"], r["nombre"], r["n"]) for r in got] == [("x@a", 1, "A", 2), ("y@b", 2, "B", 1)]
    only = spark.createDataFrame([("y@b",)], "k string")
    assert [r["id"] for r in tables.first_by_key(df, key, ["id"], keys=only, key_name="k").collect()] == [2]


def test_apply_defaults_and_constraints(spark):
    df = spark.createDataFrame([(1, None), (1, "Atendido"), (None, "x")], "id long, status string")
    filled = tables.apply_defaults(df, {"status": F.lit("Nuevo")})
    assert sorted(r["status"] for r in filled.collect()) == ["Atendido", "Nuevo", "x"]
    v = tables.constraint_violations({"t": df}, [("t", "id", "not_null"), ("t", "id", "unique"),
                                                  ("t", "status", "not_null")])
    assert [(r["regla"], r["filas"]) for r in v.collect()] == [("not_null", 1), ("unique", 2), ("not_null", 1)]
