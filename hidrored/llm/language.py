"""Language of texts by a string kernel.

Two texts are as alike as the character n-grams they share: the blended-spectrum presence
kernel counts the n-grams of several lengths that occur in both, scaled by how many each has.
A few labelled texts serve as landmarks (Nystroem approximation): every text is described by
its kernel values with them, and one ridge regression per language separates it from the
others. Kernel values and scores of a batch of texts are matrix products of their presence
flags; as the products are associative, landmarks and regressions are multiplied beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidrored.llm.common import text_slices
from hidrored.session import ship_package

#: Lengths of the n-grams.
GRAMS = (1, 2, 3, 4)
HASH_BITS = 18
#: Texts of a language in the training sample, and landmarks among them: at most, in all
#: languages together, and at least, however many languages there are.
TEXTS = (200, 8000, 8)
LANDMARKS = (40, 2000, 2)
#: N-grams the kernel looks at.
VOCABULARY = 1 << 14
RIDGE = 0.1
#: Texts scored at once; their flags take 64 KB each.
ROWS = 400
UNKNOWN = "und"


def _presence(texts: list[str], columns: np.ndarray, width: int) -> np.ndarray:
    """Flags (texts x ``width``) of the n-grams in each text; ``columns``: place by hash."""
    joined = "".join(texts).lower()
    if len(joined) != sum(map(len, texts)):  # a few letters get longer in lower case
        texts = [t.lower() for t in texts]
        joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    flags = np.zeros((len(texts), width + 1), dtype=np.float32)
    codes = np.zeros(len(points), dtype=np.uint32)
    for n in range(1, max(GRAMS) + 1):
        count = max(0, len(points) - n + 1)
        codes = codes[:count] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
        if n in GRAMS:
            mixed = codes * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)
            same = owner[:count] == owner[n - 1:]
            flags[owner[:count][same], columns[mixed[same]]] = 1
    return flags[:, :width]  # the last column collects unknown n-grams


def _scaled(flags: np.ndarray) -> np.ndarray:
    return flags / np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages, the place of each n-gram hash, and the weight of each n-gram by language."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Score (texts x languages) of how likely each text is in each language, 0 to 1."""
        flags = _presence(texts, self.columns, len(self.weights))
        size = np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))
        return np.clip(flags @ self.weights / size, 0, 1)


def _each(bounds: tuple[int, int, int], languages: int) -> int:
    most, together, least = bounds
    return max(least, min(most, together // max(1, languages)))


def _frequent(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams to look at: the languages in turn give the one most of their
    texts have, so none is left without."""
    everything = np.arange(1 << HASH_BITS)
    turn = np.full(1 << HASH_BITS, 1 << HASH_BITS)
    shared = np.zeros(1 << HASH_BITS)
    for label in np.unique(labels):
        own = np.zeros(1 << HASH_BITS)
        for i in np.flatnonzero(labels == label):
            own += _presence([texts[i]], everything, 1 << HASH_BITS)[0]
        found = np.flatnonzero(own)
        found = found[np.argsort(-own[found], kind="stable")]
        turn[found] = np.minimum(turn[found], np.arange(len(found)))
        shared += own
    return np.lexsort((-shared, turn))[:min(VOCABULARY, np.count_nonzero(shared))]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on labelled texts."""
    names = sorted(set(languages))
    labels = np.array([names.index(lang) for lang in languages], dtype=np.int64)
    each = _each(LANDMARKS, len(names))
    marks = np.concatenate([np.flatnonzero(labels == i)[:each] for i in range(len(names))]
                           or [np.zeros(0, dtype=np.int64)])
    chosen = _frequent([texts[mark] for mark in marks], labels[marks])
    columns = np.full(1 << HASH_BITS, len(chosen), dtype=np.int64)
    columns[chosen] = np.arange(len(chosen))
    if not len(marks):
        return LanguageModel([], columns, np.zeros((0, 0), dtype=np.float32))
    landmarks = np.vstack([_scaled(_presence([texts[mark]], columns, len(chosen)))
                           for mark in marks])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    alike = np.vstack([_scaled(_presence([t], columns, len(chosen))) @ landmarks.T for t in texts])
    features = alike @ root
    wanted = labels[:, None] == np.arange(len(names))
    solved = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]),
                             features.T @ wanted)
    return LanguageModel(names, columns, (landmarks.T @ (root @ solved)).astype(np.float32))


def sample(labelled: DataFrame) -> DataFrame:
    """Different texts of every language, up to a number that is smaller for many languages.

    Chosen by a hash of the text, so the same at any partitioning. Copies of a text count once.
    """
    known = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where(
        "text is not null and lang is not null")
    counts = known.select("lang", "hash").distinct().groupBy("lang").count().collect()
    each = _each(TEXTS, len(counts))
    # Few enough to be ranked, yet so many that hardly ever fewer than ``each`` are left.
    enough = each + 6 * each ** 0.5 + 12
    bounds = labelled.sparkSession.createDataFrame(
        [(r["lang"], int(enough / r["count"] * (1 << 30))) for r in counts],
        "lang string, bound long")
    place = F.pmod("hash", F.lit(1 << 30))
    few = known.join(F.broadcast(bounds), "lang").where(place < F.col("bound")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "text"))
    return few.withColumn("rank", rank).where(F.col("rank") <= each).select("text", "lang")


def languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predicted language of every whole text of ``documents``: doc_id, lang_pred and score.

    Learns from ``labelled`` (text, lang) only. Null texts and texts without a letter are
    ``und`` with score 0, and so is everything if no language is known. Equal texts get equal
    results.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = sorted(map(tuple, sample(labelled).collect()), key=lambda r: (r[1], r[0]))
    model = spark.sparkContext.broadcast(fit([r[0] for r in rows], [r[1] for r in rows]))
    schema = T.StructType([documents.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", has_letter.alias("known")).mapInArrow(
        _predict(model), schema)


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in text_slices(batch, "text", max_rows=ROWS):
                scores = np.zeros((len(part), 1))
                best = np.full(len(part), -1)
                if len(names) > 1:
                    scores = model.value.scores([t or "" for t in part.column("text").to_pylist()])
                    best = scores.argmax(axis=1)
                known = part.column("known").to_numpy(zero_copy_only=False)
                best = np.where(known, best, -1)
                top = np.where(best < 0, 0.0, scores.max(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()),
                     pa.array(top, pa.float64())], names=["doc_id", "lang_pred", "score"])
    return run
