"""Shard cuts against an exhaustive search, and the promises of the placement."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F

from hidrored.llm.shards import balanced_shards, smallest_capacity


def exhaustive(sizes: list[int], shards: int) -> int:
    cuts = combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_smallest_capacity(spark):
    rng = random.Random(6)
    cases = [[rng.choice([1, 5, 30, rng.randint(1, 99)]) for _ in range(rng.randint(1, 11))]
             for _ in range(40)]
    rows = spark.createDataFrame([(i, list(enumerate(c))) for i, c in enumerate(cases)],
                                 "id int, atoms array<struct<atom: long, bytes: long>>")
    for shards in (1, 3, 4):
        for i, found in rows.select("id", smallest_capacity(F.col("atoms"), shards)).collect():
            assert found == exhaustive(cases[i], shards), (cases[i], shards)


def test_placement(spark):
    rng = random.Random(7)
    docs = [(i, "x" * rng.randint(0, 300) + str(i % 900), "a") for i in range(3000)]
    docs += [(10_000 + i, "copied text " * 12, "a") for i in range(1500)]
    docs += [(None, None, None), (1, docs[1][1], "a"), (20_000, "é" * 50, "b")]
    rows = balanced_shards(spark.createDataFrame(docs, "doc_id long, text string, shard string"), 8) \
        .collect()
    want = sorted((d[0] or -1, len((d[1] or "").encode()) + 8, zlib.crc32((d[1] or "").encode()))
                  for d in docs)
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in rows) == want
    shards = [[r for r in rows if r["shard"] == s] for s in range(8)]
    assert sum(map(len, shards)) == len(rows)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards)
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r[2] for r in want})
    loads = sorted(sum(r["size"] for r in s) for s in shards)
    assert loads[-1] > 150 * 1500 and loads[-2] < 1.1 * loads[0]


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in balanced_shards(docs).collect()}
    assert rows[1]["shard"] == rows[3]["shard"] != rows[2]["shard"]
    assert balanced_shards(docs.limit(0)).count() == 0
