"""Write-once store: newest committed version wins, uncommitted folders are ignored."""

from __future__ import annotations

import os

from hidrored.operators.zones import ZoneResolver
from hidrored.sources import store


def test_latest_committed_version_wins(spark, tmp_path):
    root = str(tmp_path / "table")
    store.write_version(spark.createDataFrame([(1,)], "x int"), root)
    newest = store.write_version(spark.createDataFrame([(2,)], "x int"), root)
    # A folder named like a newer version but never committed (no _SUCCESS marker).
    os.makedirs(os.path.join(root, "v=99991231T235959999999Z-deadbeef"))
    assert store.latest_version(spark, root) == newest
    assert [r["x"] for r in store.read_latest(spark, root).collect()] == [2]
    assert sorted(r["x"] for r in store.read_appends(spark, root).collect()) == [1, 2]


def test_partition_log_keeps_newest_per_partition(spark, tmp_path):
    root = str(tmp_path / "log")
    store.write_partition(spark.createDataFrame([(1,)], "x int"), root, "run", "a")
    store.write_partition(spark.createDataFrame([(2,)], "x int"), root, "run", "b")
    store.write_partition(spark.createDataFrame([(3,)], "x int"), root, "run", "a")
    rows = sorted((r["run"], r["x"]) for r in store.read_partitions(spark, root, "run").collect())
    assert rows == [("a", 3), ("b", 2)]
    assert store.read_partitions(spark, str(tmp_path / "missing"), "run") is None


def test_spelling_reconciliation_join_fallback_agrees(spark):
    boroughs = spark.createDataFrame([("A",), ("B",)], "alcaldia string")
    aliases = spark.createDataFrame([("LA B", "B"), ("X", "Y")], "alias string, alcaldia string")
    spellings = spark.createDataFrame([("A",), ("LA B",), ("X",), ("Q",)], "ortografia string")
    small = ZoneResolver(boroughs, aliases).spelling_via(spellings, "ortografia")
    large = ZoneResolver(boroughs, aliases, max_rows=1).spelling_via(spellings, "ortografia")
    a = sorted(tuple(r) for r in small.collect())
    b = sorted(tuple(r) for r in large.collect())
    assert a == b == [("A", "A", "exacta"), ("LA B", "B", "alias"), ("Q", None, None), ("X", "Y", "alias")]
