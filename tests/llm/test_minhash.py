"""Near duplicates by shingle overlap against comparing all pairs of whole sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from hidrored.llm.minhash import BATCHES, least_matches, near_duplicates, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None),
                    default=None) for g in set(group)}
    return sorted((str(r[0]), len(s), str(least[g])) for r, s, g in zip(rows, sets, group))


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def sample() -> list[tuple]:
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", "same " * 400]
    crowd = draw(200)
    texts += [edited(rng, crowd, rng.randint(0, 9)) for _ in range(60)]
    for _ in range(25):
        base = draw(rng.choice([6, 40, 300]))
        texts += [edited(rng, base, rng.choice([0, 1, 2, 12])) for _ in range(3)]
    texts += [" ".join(crowd)] * 12
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    return rows + rows[10:14] + [(None, texts[12]), (None, "alone without any number here")]


def test_equals_comparing_all_pairs(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, component string, n int")
    for block in (512, 7):
        found = near_duplicates(docs, block=block).select("doc_id", "n_shingles", "component").collect()
        assert sorted((str(a), n, str(c)) for a, n, c in found) == brute(rows)


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted(tuple(r)[2:] for r in near_duplicates(docs).collect()) == [(0, 1), (0, 2), (0, 3)]


def test_sets_have_the_size_of_the_definition():
    texts = [text for _, text in sample()]
    assert [len(s) for s in shingle_sets(pa.array(texts), 5)] == [len(shingles(t)) for t in texts]


def test_pruning_keeps_pairs_at_the_limit():
    rng = np.random.default_rng(1)
    matches = (rng.random((20_000, BATCHES[-1])) < 0.85).cumsum(axis=1)[:, [n - 1 for n in BATCHES]]
    assert (matches >= least_matches(85)).all(axis=1).mean() > 0.998
