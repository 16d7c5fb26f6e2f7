"""Benchmark decontamination against a brute-force search for shared windows."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F

from hidrored.llm.decontaminate import Words, benchmark_hits, hit_words, without_hits

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        theirs = words_of(item)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), found


def test_equals_brute_force(spark):
    rng = random.Random(5)
    draw = lambda n, k: " ".join(rng.choice("abcdefgh"[:k]) * rng.randint(1, 3) for _ in range(n))
    items = [(i, draw(rng.randint(10, 40), 8)) for i in range(12)]
    items += [(20, "Only Four short words"), (21, None), (22, ""), (23, items[0][1]), (24, "é")]
    docs = [(0, None), (1, ""), (2, "... !"), (3, "x only, FOUR short-words y é"), (4, "a " * 5000)]
    for i in range(5, 60):
        item = words_of(rng.choice(items[:12])[1])
        a = rng.randrange(len(item))
        passage = " ".join(item[a:a + rng.choice([8, 9, 10, 11, 25])])
        docs.append((i, f"{draw(rng.randint(0, 30), 8)}, {passage.upper()}! {draw(5, 8)}"))
    docs += [docs[7], (7, "same id, other text")]
    out = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")) \
        .select("doc_id", "n_words", hit_words(F.col("spans")), "items").collect()
    got = sorted((r[0], r[1], r[2], sorted(r[3] or [])) for r in out)
    want = [brute(text, items) for _, text in docs]
    assert got == sorted((d[0], n, hit, sorted(found)) for d, (n, hit, found) in zip(docs, want))


def test_long_runs_of_one_word(spark):
    docs = spark.createDataFrame([(1, "a " * 100_000), (2, "b " + "a " * 12 + "c"), (3, "a " * 9)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "a " * 1000), (2, "a " * 1000), (3, "b " + "a " * 400)],
                                  "item_id long, text string")
    found = benchmark_hits(docs, items).select("doc_id", hit_words(F.col("spans")), "items").collect()
    assert sorted((r[0], r[1], sorted(r[2] or [])) for r in found) == [
        (1, 100_000, ["1", "2", "3"]), (2, 13, ["1", "2", "3"]), (3, 0, [])]


def test_rows_without_hits_keep_their_columns(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"so {passage} there", "a", 1), (2, "one two three", "b", 2), (None, None, "c", 3)],
        "doc_id long, text string, row string, _key int")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_hits(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == ["b", "c"]
    assert without_hits(docs, bench.limit(0)).count() == 3
    assert without_hits(docs.limit(0), bench).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=12), max_size=6))
def test_words_of_many_texts(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    words = Words(pa.array(texts, pa.string()))
    assert words.list(0, len(words.starts)) == [w for t in texts for w in words_of(t)]
    by_word = dict(zip(words.list(0, len(words.starts)), words.hashes.tolist()))
    assert [by_word[w] for w in words.list(0, len(words.starts))] == words.hashes.tolist()
