"""Manifest of a dataset against a tree built directly from its definition."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hidrored.llm.merkle import Parent, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, size int, group string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes, and for each node its siblings from the bottom up."""
    around, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // 2 * 2
            around[i] += [nodes[j] for j in range(run, min(run + 2, len(nodes))) if j != at]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], around


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in groups[name]))
        trees[name] = ([(i if there else None, h) for there, i, h in leaves],
                       *climb([h for _, _, h in leaves]))
    root, higher = climb([trees[name][1] for name in names])
    return {"root": root, "rows": sorted(
        (str(i), h, trees[name][1], "".join(around + above))
        for name, above in zip(names, higher)
        for (i, h), around in zip(trees[name][0], trees[name][2]))}


def sample(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, rng.choice([None, "web", "a:b"]), rng.choice([None, "-", "", "en", "en", "en", "é"]),
             rng.choice([None, 3, 10 ** 6]), rng.choice([None, "", "ñ " * 9, f"text {i}"]), i, "x")
            for i in rng.sample(range(10 * n), n)]
    return rows + rows[:2] + [(None, None, "en", None, "no id", 0, None)]


@pytest.mark.parametrize("n,height", [(60, 2), (90, 12), (0, 3)])
def test_equals_the_definition(spark, n, height):
    rows = sample(n)
    found = manifest(spark.createDataFrame(rows, SCHEMA), height=height).collect()
    want = expected(rows)
    assert {r["root"] for r in found} == {want["root"]} == {r["folded_root"] for r in found}
    assert want["rows"] == sorted((str(r["doc_id"]), r["leaf"], r["subroot"],
                                   "".join(r["proof"]).replace("*", "")) for r in found)


def test_only_changed_rows_fail(spark):
    rows = [row for row in sample(40) if row[0] is not None]
    changes = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1)
               .otherwise(F.col("n_chars"))}
    found = manifest(spark.createDataFrame(rows, SCHEMA), changes, height=2)
    failed = {r["doc_id"] for r in found.where("folded_root != root").collect()}
    assert failed == {r[0] for r in rows if r[0] % 3 == 0 and r[3] is not None}


def test_steps_of_a_proof_lead_to_the_root(spark):
    for row in manifest(spark.createDataFrame(sample(20), SCHEMA)).collect():
        node = row["leaf"]
        for step in row["proof"]:
            node = digest(step.replace("*", node))
        assert node == row["root"]


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parent_resumes_its_state():
    parent = Parent(["a", "bb", "c"])
    assert parent.digest == digest("abbc")
    assert [parent.replaced(i, "x") for i in range(3)] == [digest(t) for t in ("xbbc", "axc", "abbx")]
