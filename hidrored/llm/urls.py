"""Allow and block rules for URLs, for lists of any length.

A rule is a host and the start of a path, such as ``example.org/en/``; it fits that host and
its subdomains. A URL can only meet the rules named by one of its host's endings and one of
its path's beginnings. A blocked Bloom filter of the listed rules, small enough for every
executor, drops almost all of these names; a join with the list itself settles the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidrored.session import ship_package

#: A block is eight 32-bit words, one bit of each set by a name. Blocks: 2**BLOCK_BITS at most
#: (32 MB); a longer list only lets more names through to the join.
BLOCK_BITS = 20
NAMES_PER_BLOCK = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", ""))
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _bits(keys: np.ndarray, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each 64-bit key, and its masks (keys x 8)."""
    block = (keys >> np.uint64(63 - block_bits) >> np.uint64(1)).astype(np.int64)
    places = keys[:, None] >> (5 * np.arange(8, dtype=np.uint64)) & np.uint64(31)
    return block, np.uint32(1) << places.astype(np.uint32)


def bloom_filter(names: DataFrame, block_bits: int) -> np.ndarray:
    """Blocked Bloom filter (blocks x 8 words) of the strings in column ``rule``."""
    key = F.xxhash64("rule")
    words = []
    for i in range(8):
        place = F.shiftrightunsigned(key, 5 * i).bitwiseAND(31).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        words.append(F.bit_or(mask).alias(f"word{i}"))
    block = F.shiftrightunsigned(F.shiftrightunsigned(key, 63 - block_bits), 1)
    rows = names.groupBy(block.alias("block")).agg(*words).toPandas()
    blocks = np.zeros((1 << block_bits, 8), dtype=np.uint32)
    blocks[rows["block"].to_numpy(dtype=np.int64)] = rows.iloc[:, 1:].to_numpy(dtype=np.int64)
    return blocks


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; none that is in it is missed."""
    block, masks = _bits(keys, (len(blocks) - 1).bit_length())
    return ((blocks[block] & masks) == masks).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rules`` has rule (host and path, in lower-case host) and verdict. The longest rule that
    fits holds, of equally long ones that with the longer host, and of contradicting verdicts
    the last by name, so ``block`` beats ``allow``. Without a fitting rule, and for null or
    malformed URLs, rule is null and the verdict ``otherwise``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    listed = (rules.where("rule is not null and verdict is not null")
              .groupBy("rule").agg(F.max("verdict").alias("verdict")))
    path_length = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    found = listed.agg(F.count("*"), F.collect_set(path_length)).first()
    block_bits = min(BLOCK_BITS, (found[0] // NAMES_PER_BLOCK).bit_length())
    blocks = spark.sparkContext.broadcast(bloom_filter(listed, block_bits))

    @F.pandas_udf("boolean")
    def possible(keys: pd.Series) -> pd.Series:
        return pd.Series(may_contain(blocks.value, keys.to_numpy(dtype=np.int64).view(np.uint64)))

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, sorted(found[1]))).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    starts = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    names = (parsed.select("host", "path").distinct()
             .withColumn("ending", F.explode(endings))
             .select("host", "path", "ending", F.explode(starts).alias("start"))
             .select("host", "path", F.length("ending").alias("depth"),
                     F.concat("ending", "start").alias("rule")))
    hits = names.where(possible(F.xxhash64("rule"))).join(listed, "rule")
    longest = F.struct(F.length("rule"), "depth")
    decided = hits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), longest).alias("best"))
    return (parsed.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
