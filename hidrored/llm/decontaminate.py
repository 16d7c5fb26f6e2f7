"""Benchmark decontamination by winnowed fingerprints.

Every window of ``span`` consecutive words selects one fingerprint: the smallest hash
among its runs of ``gram`` words. Equal windows select equal fingerprints, so joining
the fingerprints of corpus and benchmark misses no shared passage of ``span`` words or
more. Each joined pair is then extended word by word in both directions; it counts when
the shared passage is long enough, which also removes chance hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hidrored.llm.common import (in_sieve, row_key, settle, sieve, stored, text_slices,
                                 utf8_buffers)
from hidrored.session import ship_package

SPAN = 10
GRAM = 5
#: Size of the table that tells which fingerprints the benchmark can have: 2**24 bits, 2 MB.
SIEVE_BITS = 24

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words: digits, letters and everything beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _IN_WORD[_first:_last + 1] = True

#: A fingerprint: least length that counts, hash, word positions, its words, and the words
#: before it (nearest first) and after it. A text has one for all places with the same words.
PRINT = T.StructType([
    T.StructField("size", T.IntegerType()), T.StructField("print", T.LongType()),
    T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("core", T.StringType()),
    T.StructField("before", T.ArrayType(T.StringType())),
    T.StructField("after", T.ArrayType(T.StringType()))])
PRINT_TYPE = to_arrow_type(PRINT)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of many texts in flat arrays: byte bounds, text number and hash of each.

    ``letters`` flags the bytes that belong to words.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray = _IN_WORD):
        data, bounds = utf8_buffers(column)
        inside = letters[data]
        self.data = _LOWER[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        starts, ends = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
        first[starts], last[ends] = inside[starts], inside[ends]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        self.counts = np.bincount(self.text, minlength=len(column))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        # A word's hash is a difference of running sums, shifted back to the word's start.
        size = 1 << max(19, len(data).bit_length())
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers(_BASE, size)[:len(data)], out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts])
                             * _powers(_UNBASE, size)[self.starts])

    def list(self, start: int, end: int) -> list[str]:
        return [self.data[a:b].tobytes().decode()
                for a, b in zip(self.starts[start:end], self.ends[start:end])]

    def runs(self, n: int) -> np.ndarray:
        """Hashes of all runs of ``n`` words, those across texts included."""
        count = max(0, len(self.hashes) - n + 1)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hashes[i:i + count]
        return mixed(total)

    def within(self, n: int) -> np.ndarray:
        """Starts of the runs of ``n`` words that lie in one text."""
        count = max(0, len(self.text) - n + 1)
        return np.flatnonzero(self.text[:count] == self.text[n - 1:][:count])


def winnowed(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that some ``span``-word window selects."""
    grams, starts = words.runs(gram), words.within(span)
    least, at = grams[starts], starts.copy()
    for i in range(1, span - gram + 1):
        other = grams[starts + i]
        lower = other < least
        least[lower], at[lower] = other[lower], starts[lower] + i
    at = np.unique(at)
    return at, grams[at]


def _add_print(prints: dict[tuple, list[int]], words: Words, at: int, gram: int, size: int,
               value: int, reach: int) -> None:
    """Note a fingerprint's position under its text, size, hash, words and neighbouring words."""
    text = int(words.text[at])
    low, high = int(words.first[text]), int(words.first[text + 1])
    near = words.list(max(low, at - reach), min(high, at + gram + reach))
    core = min(at - low, reach)
    key = (text, size, value, " ".join(near[core:core + gram]), tuple(near[:core][::-1]),
           tuple(near[core + gram:]))
    prints.setdefault(key, []).append(at - low)


def _rows(prints: dict[tuple, list[int]]) -> list[dict]:
    return [{"size": size, "print": value, "at": at, "core": core, "before": before, "after": after}
            for (_, size, value, core, before, after), at in prints.items()]


def _item_prints(span: int, gram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                at, values = winnowed(words, span, gram)
                prints: dict[tuple, list[int]] = {}
                for a, value in zip(at.tolist(), values.view(np.int64).tolist()):
                    _add_print(prints, words, a, gram, span, value, span - gram)
                for i in np.flatnonzero((words.counts > 0) & (words.counts < span)).tolist():
                    a, n = int(words.first[i]), int(words.counts[i])
                    _add_print(prints, words, a, n, n, int(words.runs(n).view(np.int64)[a]), 0)
                items = [key[0] for key in prints]
                found = pa.array(_rows(prints), PRINT_TYPE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(items, pa.int64())), *found.flatten()],
                    names=["item_id", *(f.name for f in PRINT_TYPE)])
    return run


def _document_prints(span: int, gram: int, short: list[int], known) -> Callable:
    """Word count of each document and those of its fingerprints the benchmark may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                prints: dict[tuple, list[int]] = {}
                for n in [span, *short]:
                    if n == span:
                        (at, values), size, reach = winnowed(words, span, gram), gram, span - gram
                    else:
                        at, size, reach = words.within(n), n, 0
                        values = words.runs(n)[at]
                    hit = in_sieve(known.value, values)
                    for a, v in zip(at[hit].tolist(), values[hit].view(np.int64).tolist()):
                        _add_print(prints, words, a, size, n, v, reach)
                found: list[list[dict]] = [[] for _ in range(len(part))]
                for key, row in zip(prints, _rows(prints)):
                    found[key[0]].append(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(words.counts, pa.int64()),
                     pa.array(found, pa.list_(PRINT_TYPE))],
                    names=["doc_id", "row", "n_words", "prints"])
    return run


def _shared(a: str, b: str, reach: int) -> Column:
    """Number of leading words in which two context lists agree."""
    same = sum((F.slice(a, 1, i) == F.slice(b, 1, i)).cast("int") for i in range(1, reach + 1))
    return F.least(same, F.size(a), F.size(b))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM,
                   sieve_bits: int = SIEVE_BITS) -> DataFrame:
    """Shared passages of ``documents`` (doc_id, text) and ``benchmark`` (item_id, text).

    Returns per document row: doc_id, row (key of id and text), n_words, spans ([from, to) word
    ranges covered by passages shared with items, null if none) and items (distinct ids as
    strings, null if none). Words are runs of letters, digits and characters beyond ASCII,
    with A-Z lowered. An item of fewer than ``span`` words must occur whole. Null and empty
    texts have no words; an item without id marks words but is not listed; equal rows give
    equal results; an empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = stored(benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(
        _item_prints(span, gram), T.StructType([benchmark.schema["item_id"], *PRINT])),
        "benchmark-prints")
    short = sorted(r["size"] for r in items.where(F.col("size") < span).select("size")
                   .distinct().collect())  # at most span - 1 values
    known = spark.sparkContext.broadcast(sieve(items, sieve_bits))
    scanned = stored(documents.select("doc_id", "text", row_key().alias("row")).mapInArrow(
        _document_prints(span, gram, short, known),
        T.StructType([documents.schema["doc_id"], T.StructField("row", T.LongType()),
                      T.StructField("n_words", T.LongType()),
                      T.StructField("prints", T.ArrayType(PRINT))])), "document-prints")
    # Passages that repeat, within an item or among items, are joined once with all their items.
    theirs = items.groupBy("size", "print", "core", F.col("before").alias("item_before"),
                           F.col("after").alias("item_after")).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    reach = span - gram
    words = F.when(F.col("size") < span, F.col("size")).otherwise(gram)
    # All passages around one fingerprint contain it, so the longest reach to each side covers them.
    around = (scanned.select("row", F.inline("prints"))
              .join(theirs, ["size", "print", "core"])
              .select("row", "at", "size", "items", words.alias("words"),
                      _shared("before", "item_before", reach).alias("left"),
                      _shared("after", "item_after", reach).alias("right"))
              .where(F.col("left") + F.col("words") + F.col("right") >= F.col("size"))
              .groupBy("row", "at", "words").agg(F.max("left").alias("left"), F.max("right").alias("right"),
                                                 F.collect_set("items").alias("items")))
    spans = F.transform("at", lambda at: F.struct(
        (at - F.col("left")).alias("from"), (at + F.col("words") + F.col("right")).alias("to")))
    hits = around.groupBy("row").agg(
        F.flatten(F.collect_list(spans)).alias("spans"),
        F.array_distinct(F.flatten(F.flatten(F.collect_set("items")))).alias("items"))
    return scanned.select("doc_id", "row", "n_words").join(hits, "row", "left")


def hit_words(spans: Column) -> Column:
    """Number of word positions that the [from, to) ranges cover."""
    def add(seen: Column, span: Column) -> Column:
        new = span["to"] - F.greatest(seen["end"], span["from"])
        return F.struct(F.greatest(seen["end"], span["to"]).alias("end"),
                        (seen["total"] + F.greatest(new, F.lit(0))).alias("total"))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    covered = F.aggregate(F.array_sort(spans), none, add, lambda seen: seen["total"])
    return F.coalesce(covered, F.lit(0)).cast("long")


def without_hits(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that share no passage with ``benchmark``, columns unchanged."""
    hits = benchmark_hits(documents, benchmark, **options)
    return settle(documents, hits.where(F.col("spans").isNotNull()).select(
        "row", F.lit(0).alias("copies")).distinct())
