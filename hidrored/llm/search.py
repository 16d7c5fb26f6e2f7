"""Ranked lexical search: the best documents for each query text, by an integer BM25 score.

Every task searches its own documents, block by block, and keeps the best ones of each query;
a last ranking merges them. Within a block, the short posting lists of a query's terms are
summed into accumulators, term by term. The accumulators then count as one more list with a
highest score, beside the long lists, and these are read document by document: lists that
cannot lift a document into the best ones do not propose any, and are only looked up for
documents that others propose and that can still get there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidrored.llm.common import stored, text_slices
from hidrored.llm.decontaminate import Words
from hidrored.session import ship_package

TOP = 10
#: Terms of queries that are searched at a time; more queries take more passes.
TERMS = 1 << 21
#: A posting list is short if it has up to one in so many documents of a block.
SHORT = 16


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch.column("text"))
        terms = [np.unique(words.hashes[a:a + n]).view(np.int64)
                 for a, n in zip(words.first.tolist(), words.counts.tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(terms, pa.list_(pa.int64()))],
                                         names=["query", "terms"])


def _term_counts(terms) -> Callable:
    """Length of each document, and which of the known terms it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                place = np.searchsorted(known, words.hashes).clip(max=len(known) - 1)
                hit = known[place] == words.hashes
                pairs, times = np.unique(words.text[hit] * len(known) + place[hit], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32)))
                         for values in (pairs % len(known), times)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()), *lists],
                    names=["doc_id", "length", "terms", "times"])
    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        more = np.bincount(batch.column("terms").flatten().to_numpy())
        total, more = (more, total) if len(more) > len(total) else (total, more)
        total[:len(more)] += more
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])


@dataclass
class Postings:
    """Posting lists of a block of documents: where each term's list begins, and for every
    posting the document's place in the block and what the term adds to its score."""

    size: int
    starts: np.ndarray
    places: np.ndarray
    adds: np.ndarray
    highest: np.ndarray  # by term

    def list(self, term: int) -> slice:
        return slice(self.starts[term], self.starts[term + 1])


def block_postings(terms: pa.ListArray, times: pa.ListArray, length: np.ndarray,
                   weights: np.ndarray, documents: int, words: int) -> Postings:
    """Postings of documents with ``terms`` and ``length``, in a corpus of so many in all."""
    term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    place = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
    damping = 100 - 90 + 90 * length * documents // max(1, words)
    adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[place]))
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
    highest = np.zeros(len(weights), dtype=np.int64)
    np.maximum.at(highest, term, adds)
    return Postings(len(terms), starts, place[order], adds[order], highest)


def block_best(block: Postings, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a block that score at least ``least`` (and 1)."""
    sizes = block.starts[terms + 1] - block.starts[terms]
    short = sizes * SHORT <= block.size
    sums = np.zeros(block.size, dtype=np.int64)
    for term in terms[short & (sizes > 0)]:
        part = block.list(term)
        sums[block.places[part]] += block.adds[part]
    # The lists to read, weakest first; the accumulators are one of them.
    lists = [(int(sums.max(initial=0)), -1), *((int(block.highest[t]), int(t)) for t in terms[~short])]
    lists.sort()
    reach = np.cumsum([highest for highest, _ in lists])
    proposing = int(np.searchsorted(reach, max(least, 1)))  # no document of earlier lists suffices
    proposed = np.zeros(block.size, dtype=bool)
    for _, term in lists[proposing:]:
        proposed[np.flatnonzero(sums) if term < 0 else block.places[block.list(term)]] = True
    places = np.flatnonzero(proposed)
    scores = np.zeros(len(places), dtype=np.int64)
    for i in range(len(lists) - 1, -1, -1):
        if not len(places):
            break
        term = lists[i][1]
        if term < 0:
            scores = scores + sums[places]
        else:
            part = block.list(term)
            at = np.searchsorted(block.places[part], places).clip(max=part.stop - part.start - 1)
            scores = scores + np.where(block.places[part][at] == places, block.adds[part][at], 0)
        able = scores + (reach[i - 1] if i else 0) >= max(least, 1)
        places, scores = places[able], scores[able]
    return places, scores


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` highest rows of (score, doc_id), of equal scores those with the lowest id."""
    return found[:, np.lexsort((found[1], -found[0]))[:top]]


def _search(queries, weights, documents: int, words: int, top: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms = queries.value
        best = [np.zeros((2, 0), dtype=np.int64) for _ in names]
        for batch in batches:
            doc_id = batch.column("doc_id").to_numpy()
            block = block_postings(batch.column("terms"), batch.column("times"),
                                   batch.column("length").to_numpy(), weights.value, documents, words)
            for i, mine in enumerate(terms):
                least = int(best[i][0, -1]) if best[i].shape[1] == top else 0
                places, scores = block_best(block, mine, least)
                if len(places):
                    best[i] = _best(np.hstack((best[i], (scores, doc_id[places]))), top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(names, [b.shape[1] for b in best]), pa.int64()),
             *(pa.array(np.concatenate([b[row] for b in best] or [[]]), pa.int64()) for row in (1, 0))],
            names=["query", "doc_id", "score"])
    return run


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def ranked(documents: DataFrame, queries: DataFrame, top: int = TOP, terms: int = TERMS) -> DataFrame:
    """The ``top`` best of ``documents`` (doc_id, text) for every row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, and only
    documents with a score above 0 are listed. Terms are runs of letters, digits and characters
    beyond ASCII with A-Z lowered. Null and empty texts have none: such queries find nothing.
    Repeated queries are answered each, repeated documents are listed each; documents without
    doc_id count in the statistics but are not listed.
    """
    spark = documents.sparkSession
    ship_package(spark)
    asked = stored(queries.select("item_id", F.col("text").cast("string"))
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    split = stored(asked.select("query", "text").mapInArrow(
        _query_terms, "query long, terms array<long>").where(F.size("terms") > 0), "query-terms")
    passes = -(-(split.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms)
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for i in range(passes):
        part = split.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i)
        found = found.unionByName(_answers(documents, part, top))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def _answers(documents: DataFrame, split: DataFrame, top: int) -> DataFrame:
    """Best documents of each task for the queries (query, terms), which fit on every executor."""
    context = documents.sparkSession.sparkContext
    rows = split.toPandas()
    known = np.unique(np.concatenate([*rows["terms"], np.zeros(0, np.int64)]).astype(np.int64)
                      .view(np.uint64))
    if not len(known):
        return documents.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    queries = [np.searchsorted(known, np.asarray(t, np.int64).view(np.uint64)) for t in rows["terms"]]
    counted = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_term_counts(context.broadcast(known)), T.StructType([
                         T.StructField("doc_id", T.LongType()), T.StructField("length", T.LongType()),
                         T.StructField("terms", T.ArrayType(T.IntegerType())),
                         T.StructField("times", T.ArrayType(T.IntegerType()))])), "term-counts")
    n, words = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = (counted.select("terms").mapInArrow(_holders, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # one row for each known term
    weights = np.zeros(len(known), dtype=np.int64)
    weights[held["term"]] = [term_weight(n, int(holders)) for holders in held["n"]]
    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _search(context.broadcast((rows["query"].to_numpy(), queries)), context.broadcast(weights),
                n, words, top), "query long, doc_id long, score long")
