"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hidrored.llm.search import ranked

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def brute(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in counts:
            m = 10 + 90 * sum(tf.values()) * n // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in set(terms(text)) if t in tf)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(str(item_id), rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def sample(n: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(n)
    word = lambda: f"w{int(rng.paretovariate(0.6))}"
    draw = lambda k: " ".join(word() for _ in range(k))
    docs = [(i, draw(rng.randint(1, 80))) for i in rng.sample(range(10 * n), n)]
    docs += [docs[0], docs[0], (None, draw(9)), (-1, None), (-2, ""), (-3, "!?"), (-4, "W1, é-W2 " * 3000)]
    docs += [(100_000 + i, "w1 w7") for i in range(15)]  # equal scores
    items = [(i, draw(rng.randint(1, 40))) for i in range(12)]
    return docs, items + [items[0], (None, "W1"), (50, None), (51, ""), (52, "unseen"), (53, "é w7")]


@pytest.mark.parametrize("n,top,size", [(400, 10, 1 << 21), (60, 3, 40), (0, 10, 9)])
def test_equals_scoring_everything(spark, n, top, size):
    docs, items = sample(n) if n else ([], [(1, "w1")])
    found = ranked(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, query int")
                   .repartition(3), spark.createDataFrame(items, "item_id long, text string"), top, size)
    assert sorted((str(a), b, c, d) for a, b, c, d in found.collect()) == brute(docs, items, top)


def test_no_queries(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
