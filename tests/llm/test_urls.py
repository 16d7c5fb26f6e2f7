"""URL rules against a plain search through the list."""

from __future__ import annotations


import numpy as np
from pyspark.sql import functions as F

from hidrored.llm.urls import bloom_filter, judge_urls, may_contain


def plain(url: str | None, rules: dict[str, str]) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules.items():
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append((len(rule), len(name), rule, verdict))
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block", "a.b.net": "block", "net/x": "allow"}
    urls = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "x://a.example.org/es/1",
            "http://example.org/en/12?q=/es/", "http://badexample.org/es/", "https://x.com/fr",
            "http://x.COM/de/#a", "http://x.com?/de/", "http://a.b.net/xy", "http://A.b.net",
            "a\nb://q.com/de/é", "http://é.com/fr/://", "http://..com/de/", "http://x.com/FR/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*urls, urls[5]])],
                                  "page_id long, url string, host string")
    table = spark.createDataFrame([*rules.items(), ("com/de/", "allow"), (None, "block")],
                                  "rule string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate([*urls, urls[5]])}
    assert {r["verdict"] for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), table).count() == 0


def test_filter_misses_nothing(spark):
    names = [f"host{i}.example/{i % 7}" for i in range(3000)]
    table = spark.createDataFrame([(n,) for n in names], "rule string")
    keys = {r[0]: r[1] for r in spark.createDataFrame(
        [(n,) for n in [*names, *(f"other{i}" for i in range(3000))]], "rule string")
        .select("rule", F.xxhash64("rule")).collect()}
    found = may_contain(bloom_filter(table, 8), np.array(list(keys.values())).view(np.uint64))
    hits = dict(zip(keys, found))
    assert all(hits[n] for n in names)
    assert sum(hits.values()) < 3000 + 300
