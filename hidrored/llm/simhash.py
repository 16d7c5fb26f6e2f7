"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is read as a ring of four segments. If two fingerprints differ in at
most three bits, then from some segment on the running difference stays within its share of
the budget: none in that segment, one after two segments, two after three. Fingerprints
therefore meet on one equal segment and three equal quarters of the next, and pairs that
leave the budget are dropped before the full comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidrored.llm.common import attach, row_key, settle, stored
from hidrored.llm.components import connected
from hidrored.session import ship_package

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints on one key beyond which they are linked through shared neighbours, not in pairs.
CROWD = 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text over its word shingles; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    last = ends[n - 1:]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED)
         for a, b in zip(starts[:len(last)].tolist(), last.tolist())), np.uint64, len(last))
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(prints.view(np.int64))],
                names=["doc_id", "row", "print"])
    return run


def _part(name: str, shift: int, bits: int) -> Column:
    return F.shiftrightunsigned(name, shift).bitwiseAND((1 << bits) - 1)


def _difference(segments: int) -> Column:
    """Differing bits of a and b in the first ``segments`` around the ring from ``start``."""
    apart = F.col("a").bitwiseXOR(F.col("b"))
    if segments == 4:
        return F.bit_count(apart)
    turned = F.when(F.col("start") == 0, apart)
    for start in range(1, 4):
        turned = turned.when(F.col("start") == start, F.shiftrightunsigned(apart, 16 * start)
                             .bitwiseOR(F.shiftleft(apart, 64 - 16 * start)))
    return F.bit_count(turned.bitwiseAND((1 << (16 * segments)) - 1))


def _keys(prints: DataFrame) -> DataFrame:
    """The 16 keys of each fingerprint: a whole segment, and the next without one quarter."""
    keys = []
    for start in range(4):
        following = 16 * ((start + 1) % 4)
        for gap in range(4):
            rest = _part("print", following, 16).bitwiseAND(0xFFFF & ~(0xF << (4 * gap)))
            keys.append(F.shiftleft(_part("print", 16 * start, 16), 20)
                        .bitwiseOR(F.shiftleft(rest, 4)).bitwiseOR(F.lit(4 * start + gap)))
    return prints.select("print", F.explode(F.array(*keys)).alias("key"))


def _neighbours(flips: int) -> np.ndarray:
    """Masks that change up to ``flips`` of 64 bits."""
    return np.array([sum(1 << bit for bit in bits) for n in range(flips + 1)
                     for bits in combinations(range(64), n)], dtype=np.uint64).view(np.int64)


def _spread(prints: DataFrame, flips: int) -> DataFrame:
    """Every value within ``flips`` bits of each fingerprint."""
    masks = _neighbours(flips)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            for i in range(0, len(values), 64):
                part = values[i:i + 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part, len(masks))),
                     pa.array((part[:, None] ^ masks).ravel())], names=["print", "near"])

    return prints.select("print").mapInArrow(run, "print long, near long")


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within three bits of each other.

    Keys shared by up to ``crowd`` fingerprints compare them in pairs. A larger crowd would
    have a square of pairs, so its members are linked through values near them instead: all
    fingerprints within two bits of a value link to the first one within one bit of it. That
    keeps every group connected and grows with the number of fingerprints.
    """
    keys = _keys(prints)
    sizes = keys.groupBy("key").count()
    crowded = stored(sizes.where(F.col("count") > crowd).select("key"), "crowded-keys")
    a = keys.join(crowded, "key", "left_anti")
    within = ((F.col("a") < F.col("b")) & (_difference(2) <= 1)
              & (_difference(3) <= 2) & (_difference(4) <= MAX_BITS))
    pairs = (a.withColumnRenamed("print", "a")
             .join(a.select("key", F.col("print").alias("b")), "key")
             .withColumn("start", F.shiftright("key", 2).bitwiseAND(3))
             .where(within).select("a", "b"))
    if crowded.isEmpty():
        return pairs.distinct()
    members = stored(keys.join(crowded, "key", "left_semi").select("print").distinct(), "crowd")
    hubs = _spread(members, 1).groupBy("near").agg(F.min("print").alias("b"))
    stars = (_spread(members, 2).withColumnRenamed("print", "a").join(hubs, "near")
             .where(F.col("a") != F.col("b")).select("a", "b"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, crowd: int = CROWD
                    ) -> DataFrame:
    """Fingerprint and group of every row of ``documents`` (doc_id, text).

    Returns doc_id, row (key of id and text), print (long) and component: the smallest doc_id
    among all documents reachable over fingerprints that differ in at most three bits. Texts
    without words, null included, have fingerprint 0 and are linked like any other. Rows
    without doc_id take part but never name a group, unless it has no id at all: then null.
    """
    ship_package(documents.sparkSession)
    doc_id = documents.schema["doc_id"]
    prints = stored(documents.select("doc_id", F.col("text").cast("string"),
                                     row_key().alias("row"))
                    .mapInArrow(_fingerprints(shingle), T.StructType(
                        [doc_id, T.StructField("row", T.LongType()),
                         T.StructField("print", T.LongType())])), "fingerprints")
    least = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")),
                   "print-classes")
    groups = connected(links(least, crowd)).withColumnRenamed("node", "print")
    named = (groups.join(least, "print").groupBy("component").agg(F.min("least").alias("least")))
    joined = groups.join(named, "component").select("print", F.col("least").alias("joined"))
    component = stored(least.join(joined, "print", "left").select(
        "print", "n", F.coalesce("joined", "least").alias("component")), "print-components")
    return attach(prints, component, "print").select("doc_id", "row", "print", "component")


def one_per_group(documents: DataFrame, **options) -> DataFrame:
    """One row of each near-duplicate group, columns unchanged.

    The row with the group's smallest doc_id stays; of several rows with that id, and in a
    group without ids, the one with the smallest key; of equal rows, one.
    """
    found = stored(near_duplicates(documents, **options), "near-duplicates")
    nameless = F.when(F.col("component").isNull(), F.col("print"))
    first = (found.groupBy("component", nameless)
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
             .select("first.row", F.lit(1).alias("stays")))
    copies = found.groupBy("row").agg(F.count("*").alias("n")).join(first, "row", "left")
    return settle(documents, copies.select("row", F.coalesce("stays", F.lit(0)).alias("copies"), "n")
                  .where("copies = 0 or n > 1"))
