"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.session import checkpoint_dir

#: Characters that separate words in whitespace-delimited text, and the same as a pattern.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of files, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Key of a document row: id and text together, so repeated ids with other texts stay apart."""
    return F.xxhash64(F.col(doc_id), F.col(text))


#: A key is busy with more than one in so many of all rows.
BUSY = 1000


def attach(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` with the one row that ``found`` has for their key.

    ``found`` also has ``n``, how many of the rows have the key. Busy keys are fewer than
    ``BUSY`` and therefore broadcast, so their rows stay where they are; only the others are
    shuffled. Rows whose key is null or not in ``found`` are left out.
    """
    busy = F.col("n") * BUSY > (found.agg(F.sum("n")).first()[0] or 0)
    few = F.broadcast(found.where(busy).drop("n"))
    others = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(found.where(~busy).drop("n"), key))


def possible(keys: DataFrame, bits: int = 24) -> Callable[..., Column]:
    """A quick test for 64-bit hashes: false only for those not in the one column of ``keys``.

    Uses a flag table of 2**bits bits, whatever the number of keys, so that most rows without
    a match can stay out of a join.
    """
    flags = keys.sparkSession.sparkContext.broadcast(sieve(keys.toDF("print"), bits))

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_sieve(flags.value, hashes.to_numpy(dtype=np.int64).view(np.uint64)))

    return test


def settle(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """``documents`` after a decision on some rows; ``judged`` has their ``row_key`` (row) and copies.

    Of the rows with such a key, ``copies`` stay: none, one, or all if null. Only texts that the
    flag table takes for judged ones are shuffled.
    """
    judged = stored(judged.select("row", "copies"), "judged-rows")
    tagged = documents.select(F.struct("*").alias("document"), row_key().alias("row"))
    maybe = possible(judged.select("row"))("row")
    doubtful = tagged.where(maybe).join(judged, "row", "left")
    single = doubtful.where("copies = 1").dropDuplicates(["row"])
    return (tagged.where(~maybe).select("document")
            .unionByName(doubtful.where("copies is null").select("document"))
            .unionByName(single.select("document")).select("document.*"))


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and int64 offsets of an Arrow string column; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 18,
                max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Split an Arrow batch so each part holds about ``max_bytes`` of text and ``max_rows`` at most.

    Bounds the memory of vectorised work whatever the length of the texts; a part has one row
    at least.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = used = 0
    for i, size in enumerate(sizes):
        if i > start and (used + size > max_bytes or i - start == max_rows):
            yield batch.slice(start, i - start)
            start, used = i, 0
        used += size
    if start < len(sizes):
        yield batch.slice(start)


def sieve(prints: DataFrame, bits: int) -> np.ndarray:
    """Flag table of 2**bits entries with those set that a hash in column ``print`` selects.

    Built by grouped bit unions, so what reaches the driver is bounded by ``bits`` alone.
    """
    slot = F.shiftrightunsigned("print", 64 - bits)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))
    words = (prints.select(F.shiftright(slot, 5).alias("word"), mask.alias("mask"))
             .groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas())
    flags = np.zeros(1 << (bits - 5), dtype="<u4")
    flags[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64)
    return flags


def in_sieve(flags: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``prints`` select a set entry of a table made by ``sieve``."""
    slot = prints >> np.uint64(64 - 5 - (len(flags).bit_length() - 1))
    mask = np.uint32(1) << (slot & np.uint64(31)).astype(np.uint32)
    return (flags[(slot >> np.uint64(5)).astype(np.int64)] & mask) != 0


class Remembered(dict):
    """Results by key, made by ``make`` for lists of new keys, for up to ``limit`` recent keys.

    Full memory moves aside as a whole and gives back what is asked for again, so frequent
    keys stay.
    """

    def __init__(self, make: Callable[[list], Iterable], limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def learn(self, keys: Iterable) -> None:
        """Make sure that all ``keys`` are there."""
        asked = set(keys)
        new = asked.difference(self)
        if len(self) + len(new) > self.limit:
            self.older = dict(self)
            self.clear()
            new = asked
        again = new.intersection(self.older)
        self.update((key, self.older[key]) for key in again)
        new = list(new - again)
        self.update(zip(new, self.make(new)))
