"""Near-duplicate documents by word shingles, with sequential Bayesian verification.

A document is its set of word shingles, and two are linked if the sets overlap enough. Equal
sets are one class. MinHash signatures give each class a key for every band of rows; classes
on a common key are compared batch by batch of their signatures, and a pair is dropped as soon
as the posterior chance of a sufficient overlap is below ``MISS``. The shingles of what is left
decide.

Only pairs that can join two components matter. The first round therefore verifies a spanning
forest of the likeliest pairs on each key, the second all remaining pairs between different
components. Crowded keys are split into pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidrored.llm.common import SPACES, attach, possible, row_key, stored, text_slices
from hidrored.llm.components import connected
from hidrored.llm.decontaminate import Words, mixed
from hidrored.session import ship_package

SHINGLE = 5
#: Least overlap of linked documents, in per cent of the union.
OVERLAP = 85
#: Bands of the signature and hashes in each: of the pairs with the least overlap, one in a
#: million meets on no key.
BANDS, ROWS = 25, 5
#: Posterior chance of a sufficient overlap below which a pair is dropped.
MISS = 1e-4
#: Batches of the signature: the comparison stops for a decision after so many hashes.
BATCHES = (25, 50, 100, 200, 375)
#: Classes in a block of a crowded key.
BLOCK = 512
#: Pairs compared at a time.
PAIRS = 1 << 20

#: Bytes of words: all but blanks.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[ord(c) for c in SPACES]] = False


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the signature's hash functions."""
    factor, offset = np.random.default_rng(5).integers(1 << 32, size=(2, BATCHES[-1]), dtype=np.uint32)
    return factor | np.uint32(1), offset


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of each text; of a shorter text, of all its words."""
    words = Words(texts, _IN_WORD)
    runs = words.runs(size)
    found = []
    for first, n in zip(words.first.tolist(), words.counts.tolist()):
        if n >= size:
            found.append(np.unique(runs[first:first + n - size + 1]))
        else:
            # Salted by the length, so a short text never equals a shingle.
            whole = xxhash.xxh3_64_intdigest(words.hashes[first:first + n].tobytes(), n)
            found.append(np.array([whole][:n], dtype=np.uint64))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (sets x functions) of sets that are not empty."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    factors, offsets = _functions()
    return np.stack([np.minimum.reduceat(joined * a + b, starts) for a, b in zip(factors, offsets)],
                    axis=1)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key (sets x bands) for each band at the start of a signature; equal bands have equal keys."""
    bands = np.pad(values[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64), ((0, 0), (0, 0), (1, 0)))
    bands[:, :, 0] = np.arange(BANDS)
    factors = np.random.default_rng(6).integers(1 << 63, size=ROWS + 1, dtype=np.uint64)
    return mixed((bands * (2 * factors + np.uint64(1))).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _described(size: int) -> Callable:
    """Number of shingles, class and band keys of each document, and its ``marks``: one byte of
    every hash of the signature, then the low half of every key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                keys, marks = [None] * len(sets), [None] * len(sets)
                if len(full):
                    values = signatures([sets[i] for i in full])
                    short = (values * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                    bands = band_keys(values)
                    for i, band, low, mark in zip(full.tolist(), bands, bands.astype(np.uint32), short):
                        keys[i], marks[i] = band, mark.tobytes() + low.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                              pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                    names=["doc_id", "row", "n_shingles", "class", "keys", "marks"])
    return run


@cache
def least_matches(overlap: int, miss: float = MISS) -> list[int]:
    """How many marks of a pair must be equal by the end of each of the ``BATCHES``.

    With fewer, the posterior chance that the sets overlap enough is below ``miss``, given
    that every overlap was equally likely before. Marks of one byte are also equal by chance.
    """
    share = (np.arange(10_000) + 0.5) / 10_000
    equal = share + (1 - share) / 256
    needed = []
    for n in BATCHES:
        for matches in range(n + 1):
            log = matches * np.log(equal) + (n - matches) * np.log1p(-equal)
            chance = np.exp(log - log.max())
            if chance[100 * share >= overlap].sum() >= miss * chance.sum():
                needed.append(matches)
                break
    return needed


def plausible(marks: np.ndarray, a: np.ndarray, b: np.ndarray, needed: list[int]
              ) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs (a, b) of rows of ``marks`` that pass every batch, and their matches."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for start, end, least in zip((0, *BATCHES), BATCHES, needed):
        part = slice(start, end)
        matches = matches + (marks[a[left], part] == marks[b[left], part]).sum(axis=1)
        passed = matches >= least
        left, matches = left[passed], matches[passed]
    return left, matches


def _forest(a: list[int], b: list[int]) -> list[int]:
    """Places of the pairs that join what the pairs before them have left apart."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a, b)):
        x, y = top(x), top(y)
        if x != y:
            parent[x] = y
            kept.append(i)
    return kept


def _pairs(key: int, across: bool, members: pa.Array, needed: list[int], forest: bool
           ) -> tuple[np.ndarray, np.ndarray]:
    """Plausible pairs (a, b) of nodes with ``key`` but of different components.

    A pair with several common keys is found on the first of them only, and a pair within one
    block only where the block meets itself, not ``across`` blocks.
    """
    nodes, groups, block = (members.field(name).to_numpy() for name in ("node", "component", "mine"))
    marks = np.frombuffer(b"".join(members.field("marks").to_pylist()), np.uint8)
    marks = marks.reshape(len(nodes), -1)
    keys = np.ascontiguousarray(marks[:, BATCHES[-1]:]).view(np.uint32)
    found = []
    rows = max(1, PAIRS // len(nodes))
    for i in range(0, len(nodes), rows):
        wanted = groups[i:i + rows, None] < groups
        if across:
            wanted &= block[i:i + rows, None] != block
        a, b = np.nonzero(wanted)
        places, matches = plausible(marks, a + i, b, needed)
        a, b = a[places] + i, b[places]
        common = keys[a] == keys[b]
        first = keys[a, common.argmax(axis=1)] == key & 0xFFFFFFFF
        found.append(np.stack((a, b, matches))[:, first])
    a, b, matches = np.concatenate(found, axis=1)
    if forest:
        order = np.argsort(-matches, kind="stable")
        order = order[_forest(a[order].tolist(), b[order].tolist())]
        a, b = a[order], b[order]
    return nodes[a], nodes[b]


def _candidates(places: DataFrame, overlap: int, forest: bool) -> DataFrame:
    """Plausible pairs (a, b) of nodes on a common key but of different components.

    ``places`` has node, component, marks and places (key and number of blocks). The members of
    a crowded key are dealt to blocks; a group is a pair of blocks, so its size is bounded.
    """
    needed = least_matches(overlap)
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    groups = (places.select("node", "component", "marks", F.inline("places"))
              .withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .groupBy("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
              .agg(F.collect_list(F.struct("node", "component", "mine", "marks")).alias("members"),
                   F.min("component").alias("least"), F.max("component").alias("most"))
              .where("least < most").select("key", F.expr("i < j").alias("across"), "members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            found = [_pairs(key, across, members.slice(i, 1).flatten(), needed, forest)
                     for i, (key, across) in enumerate(zip(batch.column("key").to_pylist(),
                                                           batch.column("across").to_pylist()))]
            a, b = (np.concatenate([pair[i] for pair in found] or [np.zeros(0, np.int64)])
                    for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                             names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def _sets_of(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingles of each text, found once for a text that is repeated."""
    coded = texts.dictionary_encode()
    return map(shingle_sets(coded.dictionary, size).__getitem__, coded.indices.to_pylist())


def _verified(pairs: DataFrame, documents: DataFrame, size: int, overlap: int) -> DataFrame:
    """The pairs whose whole sets of shingles overlap enough."""
    pairs = stored(pairs, "near-pairs")
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "near-nodes")
    texts = stored(documents.select(row_key().alias("row"), F.col("text").cast("string"))
                   .where(possible(nodes)("row")).join(nodes, "row").dropDuplicates(["row"]), "near-texts")
    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, "text_a"):
                for part in text_slices(half, "text_b"):
                    linked = []
                    for mine, theirs in zip(_sets_of(part.column("text_a"), size),
                                            _sets_of(part.column("text_b"), size)):
                        common = len(np.intersect1d(mine, theirs, assume_unique=True))
                        linked.append(100 * common >= overlap * (len(mine) + len(theirs) - common))
                    yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, overlap: int = OVERLAP,
                    block: int = BLOCK) -> DataFrame:
    """Shingles and group of every row of ``documents`` (doc_id, text).

    Returns doc_id, row (key of id and text), n_shingles (distinct ones) and component: the
    smallest doc_id among all documents reachable over links. Only A-Z are lowered; a text of
    fewer words than a shingle has one of all its words. Null texts and texts without words have
    no shingle and are linked with nothing, not even each other. Rows without doc_id link others
    but never name a group, unless it has no id at all: then null.
    """
    ship_package(documents.sparkSession)
    long, binary = T.LongType(), T.BinaryType()
    described = stored(
        documents.select("doc_id", F.col("text").cast("string"), row_key().alias("row"))
        .mapInArrow(_described(shingle), T.StructType([
            documents.schema["doc_id"], T.StructField("row", long), T.StructField("n_shingles", long),
            T.StructField("class", binary), T.StructField("keys", T.ArrayType(long)),
            T.StructField("marks", binary)])), "shingle-sets")
    # One node for each different set: the smallest row key with it.
    first = F.min(F.struct("row", "keys", "marks"))
    classes = stored(described.where("n_shingles > 0").groupBy("class")
                     .agg(first.alias("first"), F.min("doc_id").alias("least"), F.count("*").alias("n"))
                     .select("class", "least", "n", F.col("first.row").alias("node"), "first.keys",
                             "first.marks"), "shingle-classes")
    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"),
                                      F.count("*").alias("n")).where("n > 1").drop("n")
    places = keyed.join(shared, "key").groupBy("node").agg(
        F.collect_list(F.struct("key", "blocks")).alias("places"))
    places = stored(places.join(classes.select("node", "marks"), "node"), "shingle-places")

    found = _verified(_candidates(places.withColumn("component", F.col("node")), overlap, True),
                      documents, shingle, overlap)
    links = stored(found, "near-links")
    groups = stored(connected(links), "near-groups")
    apart = places.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    more = stored(_verified(_candidates(apart, overlap, False), documents, shingle, overlap),
                  "near-links")
    if not more.isEmpty():
        groups = stored(connected(links.unionByName(more)), "near-groups")

    named = (groups.join(classes.select("node", "least"), "node").groupBy("component")
             .agg(F.min("least").alias("joined")))
    joined = groups.join(named, "component").select("node", "joined")
    component = stored(classes.join(joined, "node", "left").select(
        "class", "n", F.coalesce("joined", "least").alias("component")), "near-components")
    rows = described.select("doc_id", "row", "n_shingles", "class")
    return (attach(rows.where("n_shingles > 0"), component, "class").drop("class")
            .unionByName(rows.where("n_shingles = 0").select(
                "doc_id", "row", "n_shingles", F.col("doc_id").alias("component"))))
