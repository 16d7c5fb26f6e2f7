"""Even shards that never separate equal texts.

Texts are gathered by checksum into ordered atoms, which hold whole groups of equal texts.
Atoms follow each other in shards, and the largest shard is made as small as this order
allows: a binary search over its size, with a greedy pass to tell whether the shards suffice.
An atom larger than an average shard gets a shard of its own first, so one huge group does
not unbalance the rest. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidrored.llm.common import stored
from hidrored.llm.text_stats import let

SHARDS = 24
#: Most atoms: their sizes fit in one row at any corpus size.
ATOMS = 1 << 16
#: Parts of a shard that are numbered side by side.
BINS = 1024


def _packed(atoms: Column, capacity: Column) -> Column:
    """First atom of each shard when filling shards in order up to ``capacity`` bytes."""
    empty = F.struct(capacity.alias("load"), F.array().cast("array<long>").alias("firsts"))

    def add(state: Column, atom: Column) -> Column:
        load = state["load"] + atom["bytes"]
        return F.when(load <= capacity, F.struct(load.alias("load"), state["firsts"].alias("firsts"))
                      ).otherwise(F.struct(atom["bytes"].alias("load"), F.concat(
                          state["firsts"], F.array(atom["atom"])).alias("firsts")))

    return F.aggregate(atoms, empty, add, lambda state: state["firsts"])


def _needed(atoms: Column, capacity: Column) -> Column:
    """Number of shards that the greedy filling needs."""
    empty = F.struct(capacity.alias("load"), F.lit(0).alias("n"))

    def add(state: Column, atom: Column) -> Column:
        load = state["load"] + atom["bytes"]
        return F.when(load <= capacity, F.struct(load.alias("load"), state["n"].alias("n"))
                      ).otherwise(F.struct(atom["bytes"].alias("load"), (state["n"] + 1).alias("n")))

    return F.aggregate(atoms, empty, add, lambda state: state["n"])


def smallest_capacity(atoms: Column, shards: int) -> Column:
    """Least size of the largest of ``shards`` contiguous shards; atoms: array of (atom, bytes)."""
    total = F.aggregate(atoms, F.lit(0).cast("long"), lambda n, atom: n + atom["bytes"])
    largest = F.aggregate(atoms, F.lit(0).cast("long"), lambda n, atom: F.greatest(n, atom["bytes"]))
    least = F.greatest(largest, F.ceil(total / shards))
    # An average shard and one more atom always suffice.
    limits = F.struct(least.alias("low"), (least + largest).alias("high"))

    def halve(limits: Column, _: Column) -> Column:
        low, high = limits["low"], limits["high"]
        middle = F.floor((low + high) / 2)
        return F.when(low >= high, limits).otherwise(let(
            _needed(atoms, middle) <= shards, lambda enough: F.struct(
                F.when(enough, low).otherwise(middle + 1).alias("low"),
                F.when(enough, middle).otherwise(high).alias("high"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), limits, halve, lambda found: found["low"])


def cut(atoms: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Atoms with a shard of their own, and the first atom of each following shard.

    ``atoms`` has atom and bytes, at most ``ATOMS`` rows; both lists together have at most
    ``shards`` entries.
    """
    left = atoms.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    alone: list[int] = []
    for row in atoms.orderBy(F.desc("bytes"), "atom").limit(shards - 1).collect():
        if row["bytes"] * (shards - len(alone)) <= left:
            break
        alone.append(row["atom"])
        left -= row["bytes"]
    others = atoms.where(~F.col("atom").isin(alone)) if alone else atoms
    count = shards - len(alone)
    firsts = (others.agg(F.array_sort(F.collect_list(F.struct("atom", "bytes"))).alias("atoms"))
              .select(let(F.col("atoms"), lambda a: let(
                  smallest_capacity(a, count), lambda capacity: _packed(a, capacity)))))
    return alone, list(firsts.first()[0])


def balanced_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every row of ``documents`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard (from 0) and slot
    (from 0 without gaps in each shard). Equal texts share a shard; null counts as empty. With
    fewer atoms than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = stored(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("atom", F.col("text_crc32") % ATOMS), "text-sizes")
    alone, firsts = cut(sizes.groupBy("atom").agg(F.sum("size").alias("bytes")), shards)
    starts = F.array(*map(F.lit, firsts)).cast("array<long>")
    shard = F.size(F.filter(starts, lambda s: s <= F.col("atom"))) + (len(alone) - 1)
    for i, atom in enumerate(alone):
        shard = F.when(F.col("atom") == atom, i).otherwise(shard)
    placed = sizes.withColumn("shard", shard.cast("int")).withColumn(
        "bin", F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "bin").count()  # at most shards * BINS rows
               .select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0))
                       .alias("offset")))
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "bin"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot")))
