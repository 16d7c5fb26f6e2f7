"""Language prediction: defined odd cases and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hidrored.llm.common import text_slices
from hidrored.llm.language import GRAMS, RIDGE, ROWS, fit, languages, sample
from hidrored.llm.queries import document_languages

ENGLISH = "the cat and the dog went over the hill and the river with their friends"
GERMAN = "der Hund und die Katze gingen über den Berg und durch den Fluss nach Hause"


def test_scores_do_not_depend_on_the_batch():
    model = fit([ENGLISH, GERMAN], ["en", "de"])
    texts = ["the hill", "", "den Fluss", "İİ über", "the dog went over"]
    together = model.scores(texts)
    for text, scores in zip(texts, together):
        assert abs(model.scores([text])[0] - scores).max() < 1e-6
    assert [model.languages[i] for i in together[[0, 2, 4]].argmax(axis=1)] == ["en", "de", "en"]


def test_scores_equal_kernel_ridge_regression_computed_directly():
    train = {"the cat and the dog": "en", "over the hill": "en", "der Hund und die Katze": "de",
             "durch den Fluss": "de", "el perro y el gato": "es"}
    # N-grams are told apart by an 18-bit hash; those of these texts share none. ("den Hund" would
    # differ slightly, as "n h" has the hash of "ver".)
    asked = ["the dog", "der Fluss", "gato y perro", "Katze over", "qqq", ""]
    grams = lambda text: {text.lower()[i:i + n] for n in GRAMS for i in range(len(text) - n + 1)}
    seen = set().union(*map(grams, train))

    def kernel(a: str, b: str) -> float:
        a, b = grams(a) & seen, grams(b)
        return len(a & b) / max(1, len(a) * len(b)) ** 0.5

    names = sorted(set(train.values()))
    wanted = np.array([[lang == name for name in names] for lang in train.values()], dtype=float)
    among = np.array([[kernel(a, b) for b in train] for a in train])
    weights = np.linalg.solve(among + RIDGE * np.eye(len(train)), wanted)
    direct = np.array([[kernel(a, b) for b in train] for a in asked]) @ weights
    model = fit(list(train), list(train.values()))
    assert model.languages == names
    assert np.allclose(model.scores(asked), np.clip(direct, 0, 1), atol=1e-4)


def test_many_short_texts_are_scored_in_parts():
    batch = pa.record_batch({"text": ["a", None, "bcd", "", "e"] * 200})
    assert [len(p) for p in text_slices(batch, "text", max_rows=ROWS)] == [400, 400, 200]
    assert [len(p) for p in text_slices(batch.slice(0, 5), "text", max_bytes=3)] == [2, 2, 1]


def test_odd_texts(spark):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("x", None)],
                                     "text string, lang string")
    docs = spark.createDataFrame([(1, "over the hill", 1), (2, None, 1), (3, "12 ... !", 1),
                                  (4, "", 1), (None, "durch den Berg", 1), (6, "привет", 1)],
                                 "doc_id long, text string, score int")
    found = {r["doc_id"]: r for r in languages(docs, labelled).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, None)] == ["en", "und", "und", "und", "de"]
    assert found[6]["lang_pred"] in ("en", "de")
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert languages(docs.limit(0), labelled).count() == 0


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = [(GERMAN, "de")] * 9900 + [(f"{GERMAN} {i}", "de") for i in range(100)]
    labelled = spark.createDataFrame([*rows, (ENGLISH, "en")], "text string, lang string")
    assert {r["lang"]: r["count"] for r in sample(labelled).groupBy("lang").count().collect()} == {
        "de": 101, "en": 1}


def test_every_labelled_language_is_learned(spark):
    words = {f"l{i:03}": " ".join(chr(0x4E00 + 20 * i + j) * 2 for j in range(20))
             for i in range(260)}
    labelled = spark.createDataFrame([(f"{text} {i}", lang) for lang, text in words.items()
                                      for i in range(3)], "text string, lang string")
    docs = spark.createDataFrame([(lang, text[:30]) for lang, text in words.items()],
                                 "doc_id string, text string")
    assert all(r["doc_id"] == r["lang_pred"] for r in languages(docs, labelled).collect())


def test_a_rare_script_keeps_its_ngrams():
    rng = random.Random(1)
    common = ["".join(rng.choices("abcdefghijkl", k=60_000)) for _ in range(3)]
    model = fit([*common, "το σπίτι και ο δρόμος"], ["a", "b", "c", "el"])
    found = model.scores(["το", "σπίτι", "και", "ο", "δρόμος"]).argmax(axis=1)
    assert [model.languages[i] for i in found] == ["el"] * 5


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out").join(documents, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
