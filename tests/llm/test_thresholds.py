"""Text counts against plain Python, binomial bounds against exact sums, cutoffs on planted rows."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from hidrored.llm.text_stats import text_counts
from hidrored.llm.thresholds import at_most, certified_cutoffs, kept_documents, verdicts


def slow_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_upper": len(re.findall("[A-Z]", text)), "n_repeat_words": len(repeated),
            "n_distinct_words": len(set(words)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines))}


def test_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "One", "a b c d e f g h", "a b c d e f g h i\na b c d e f g h",
             "é \U0001f600 #|x| É\x0b\x0cA\x1cb\n\n x \n x \nx", "w " * 40, "ab\r\nab\r\n"]
    for _ in range(30):
        texts.append("".join(rng.choice("ab") + rng.choice(["", " ", " ", "\n"])
                             for _ in range(rng.randint(1, 120))))
    rows = text_counts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                             "doc_id long, text string, n_words string")).collect()
    for row in rows:
        want = slow_counts(texts[row["doc_id"]])
        assert {k: row[k] for k in want} == want, texts[row["doc_id"]]
    assert len(rows) == len(texts)


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 7, 60, 900) for k in range(0, n + 1, max(1, n // 9))]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", at_most(F.col("k"), F.col("n"), 0.03).alias("p")).collect()
    for k, n, p in rows:
        exact = sum(math.comb(n, i) * 0.03 ** i * 0.97 ** (n - i) for i in range(k + 1))
        assert abs(p - exact) <= 1e-8 * exact


def planted(count: int):
    """Made-up documents: plain sentences, and one in eight with a symbol behind each word."""
    rng = random.Random(4)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
        rows.append((i, " ".join(w + "#*#" if i % 8 == 0 else w for w in words), int(i % 8 > 0)))
    return rows


def test_cutoffs_reject_bad_documents_only(spark):
    rows = planted(800)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 8 or r[0] % 16],
                                   "doc_id long, quality int")
    found = verdicts(docs, labels).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == {r[0] for r in rows if r[2]}
    assert {tuple(r["broken"]) for r in found} == {(), ("symbols",)}
    assert kept_documents(docs, labels).count() == 700


def test_few_labels_certify_nothing(spark):
    rows = planted(80)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    assert certified_cutoffs(text_counts(docs), labels).count() == 0
    assert kept_documents(docs, labels).count() == 80
    assert kept_documents(docs, labels.limit(0)).count() == 80
    assert kept_documents(docs.limit(0), labels).count() == 0
