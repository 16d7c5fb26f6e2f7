"""SimHash near-duplicates against brute-force fingerprints and a plain union of links."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from hidrored.llm.components import connected
from hidrored.llm.simhash import fingerprint, links, near_duplicates, one_per_group


def slow_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: dict[int, int]) -> dict[int, int]:
    """Smallest name reachable over values at most three bits apart; nodes: name to value."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "A b c", "é É x y z",
                                  "a b\x1cc d e a b c", "word " * 3000])
def test_fingerprint(text):
    assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("crowd", [256, 3])
def test_links_connect_all_near_values(spark, crowd):
    rng = random.Random(crowd)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in sorted(values)[:25]:
        for _ in range(rng.randint(1, 8)):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    nodes = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(signed(v),) for v in nodes.values()], "print long")
    found = links(frame, crowd=crowd).collect()
    names = {signed(v): n for n, v in nodes.items()}
    for a, b in found:
        assert (a ^ b) % (1 << 64) and ((a ^ b) % (1 << 64)).bit_count() <= 3
    got = spark.createDataFrame([(names[a], names[b]) for a, b in found], "a long, b long")
    component = {r["node"]: r["component"] for r in connected(got).collect()}
    assert {n: component.get(n, n) for n in nodes} == groups(nodes)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)]
    pairs += [(7, 7), (None, 3), (3, None), (200, 160)]
    found = {r["node"]: r["component"]
             for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in [*range(100, 161), 200]}, **{i: 5 for i in range(5, 40)}}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(spark):
    rng = random.Random(3)
    words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(400)]
    docs = [(i, " ".join(words[:60 * (i % 5 + 1)]) + " z" * (i // 20), "x") for i in range(40)]
    docs += [(90, None, "x"), (91, "", "y"), (92, " ", None), (None, "alone here", "x"), docs[3],
             (94, " ".join(words[:240] + ["end"]), "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, print string")
    nodes = {i: slow_fingerprint(d[1]) for i, d in enumerate(docs)}
    label = groups(nodes)
    least = {}
    for i, d in enumerate(docs):
        if d[0] is not None:
            least[label[i]] = min(d[0], least.get(label[i], d[0]))
    got = near_duplicates(frame).select("doc_id", "print", "component").collect()
    want = [(d[0], signed(nodes[i]), least.get(label[i])) for i, d in enumerate(docs)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(
        str(least.get(g)) for g in set(label.values()))
    assert one_per_group(frame.limit(0)).count() == 0
