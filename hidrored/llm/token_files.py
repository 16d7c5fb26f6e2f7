"""Token-id files for training: ids packed into as few bits as the vocabulary needs.

A file is a Parquet file of blocks in ascending doc_id order; each partition of the write
makes one. A block holds whole documents, about ``BLOCK`` ids:

    part      number of the file; files in this order hold ascending documents
    first     ids in the file before this block
    doc_ids   the documents of the block
    ends      where each document's ids end within the block
    bits      width of an id
    packed    the ids, ``bits`` bits each, most significant bit first, padded to whole bytes

Id ``i`` of a block starts at bit ``i * bits``, so any document, or any run of ids, is found
from the offsets and unpacked without reading what lies before it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from hidrored.llm.common import Remembered, text_slices
from hidrored.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
#: Ids in a block; the last document of a block is kept whole.
BLOCK = 1 << 16
#: Distinct words that a worker remembers at least.
REMEMBERED = 600_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each."""
    flags = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(flags[:, 32 - bits:]).tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed run."""
    low, high = start * bits // 8, -(-end * bits // 8)
    flags = np.unpackbits(np.frombuffer(packed, np.uint8, high - low, low))
    skip = start * bits - 8 * low
    wide = np.zeros((end - start, 32), dtype=np.uint8)
    wide[:, 32 - bits:] = flags[skip:skip + (end - start) * bits].reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


#: How a tokenizer must split normalised text for its words to be encoded one by one, and the
#: mark of the last id of a word.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: Letters that normalisation only makes lower case, with the commas and full stops behind them.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]*")
STOPS = re.compile("(?<=[^ .,])(?=[.,])")


def splits_words(tokenizer: str) -> bool:
    """Whether a tokenizer (its JSON text) encodes words apart from each other, see ``SPLIT``."""
    config = json.loads(tokenizer)
    steps = lambda part, items: [config[part]] if items not in (config[part] or {}) else config[part][items]
    normal = [step and step["type"] for step in steps("normalizer", "normalizers")]
    split = [step and (step.get("pattern") or {}).get("Regex", step["type"])
             for step in steps("pre_tokenizer", "pretokenizers")]
    return (normal == ["NFC", "Replace", "Lowercase"] and split == [SPLIT, "ByteLevel"]
            and config["model"].get("end_of_word_suffix") == WORD_END)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Blanks and line ends separate words for the tokenizer too, so the ids of a text are
    those of its words in order. So are the ids of a word of plain letters and the commas and
    full stops behind it: these parts need no normalisation and are merged at once. Texts for
    a tokenizer that splits in other ways are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.by_words = splits_words(tokenizer)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.tokenizer.get_vocab(False).items()
                   if token.endswith(WORD_END)]] = True
        self.words = Remembered(self._new, REMEMBERED)

    def _merged(self, words: list[str]) -> Iterator[bytes]:
        """Ids of plain words; each word, and what stands behind it, ends with a marked id."""
        for i in range(0, len(words), 10_000):
            part = words[i:i + 10_000]
            text = STOPS.sub(" ", " ".join(part).lower())
            ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            pieces = np.fromiter((2 if word[-1] in ".," else 1 for word in part), np.int64, len(part))
            start, content = 0, ids.tobytes()
            for end in (4 * np.flatnonzero(self.last[ids])[np.cumsum(pieces) - 1] + 4).tolist():
                yield content[start:end]
                start = end

    def _encoded(self, parts: list[str]) -> Iterator[bytes]:
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(found.word_ids, dtype=np.int64),
                                   np.arange(len(parts)), side="right")
        start = 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end

    def _new(self, words: list[str]) -> Iterator[bytes]:
        plain = list(map(bool, map(PLAIN.fullmatch, words)))
        merged = self._merged(list(compress(words, plain)))
        others = self._encoded([word for word, simple in zip(words, plain) if not simple])
        return (next(merged if simple else others) for simple in plain)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        if not self.by_words:
            return [np.array(found.ids, dtype="<u4").tobytes()
                    for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.words.learn(chain.from_iterable(split))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@cache
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return WordEncoder(tokenizer)


BLOCKS = ("part int, first long, doc_ids array<long>, ends array<long>, bits int, packed binary")


def _blocks(tokenizer, end_id: int | None, bits: int, block: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        runs: list[bytes] = []

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(r) // 4 for r in runs], dtype=np.int64)
            packed = pack(np.frombuffer(b"".join(runs), dtype="<u4"), bits)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "first": first, "doc_ids": doc_ids, "ends": ends.tolist(),
                  "bits": bits, "packed": packed}], schema)

        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                            ("bits", pa.int32()), ("packed", pa.binary())])
        size = 0
        for batch in batches:
            for piece in text_slices(batch, "text", 4 << 20):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    runs.append(ids + end)
                    size += len(runs[-1]) // 4
                    if size >= block:
                        yield closed()
                        first, size, doc_ids, runs = first + size, 0, [], []
        if doc_ids:
            yield closed()
    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str | None = None,
                 end_id: int | None = None, block: int = BLOCK) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) into token files at ``path``.

    ``end_id`` is added after each document. Documents come in ascending doc_id order, those
    without id first; equal ids are ordered by text. Null and empty texts have no ids of
    their own. ``tokenizer_path`` names the tokenizer, by default the one in the folder
    TOKENIZER_DIR. The bit width follows from the vocabulary.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        content = file.read()
    largest = max(Tokenizer.from_str(content).get_vocab_size() - 1, end_id or 0)
    tokenizer = spark.sparkContext.broadcast(content)
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(_blocks(tokenizer, end_id, max(1, largest.bit_length()), block), BLOCKS)
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each file, whose offsets follow from the files before it.
    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = np.array(block["ends"], dtype=np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                ids = unpack(block["packed"], block["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["first"] + starts),
                     pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    moved = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("first") + F.col("offset")).alias("first"), "doc_ids", "ends", "bits", "packed")
    return moved.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
