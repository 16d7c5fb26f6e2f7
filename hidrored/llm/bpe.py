"""Byte-level BPE token ids of texts, and the texts of token ids.

Texts are split without a regular expression. Every character becomes a symbol (its class
and what follows it); each symbol maps the splitter's state to the next one. Such maps
compose associatively, so blocks of characters are scanned side by side for every possible
start state, and a second scan with the true states marks where pieces begin. Each distinct
piece is merged once and remembered.

The pieces are those of this pattern, the usual one for byte-level vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hidrored.llm.common import Remembered, text_slices
from hidrored.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Distinct pieces that a worker remembers at least.
REMEMBERED = 100_000
#: Bytes of text encoded, and rows decoded, at a time.
SLICE_BYTES, SLICE_ROWS = 1 << 19, 256

# Character classes, and symbols: a class with what follows it.
OTHER, LETTER, NUMBER, SPACE = range(4)
LAST_BLANK, LAST_SPACE, SHORT, LONG = range(4, 8)
#: ' ' before a word; other white space before a word; ' before s, t, m, d; before re, ve, ll.
SYMBOLS = 8
#: The white space characters of the pattern's \s.
WHITE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
         0x202F, 0x205F, 0x3000]

# States: between pieces, in letters, in numbers, in other characters, in white space, after
# the blank that opens a piece, one or two letters before the end of a contraction.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, OPENED, ONE_MORE, TWO_MORE = range(8)


def _rules() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by state and symbol; FREE begins every text."""
    following = np.empty((8, SYMBOLS), dtype=np.uint8)
    begins = np.ones((8, SYMBOLS), dtype=bool)
    following[:] = [IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_SPACE, OPENED, FREE, ONE_MORE, TWO_MORE]
    for state, symbol in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_OTHER, OTHER),
                          (IN_SPACE, SPACE), (OPENED, LETTER), (OPENED, NUMBER), (OPENED, OTHER)):
        begins[state, symbol] = False
    for state in (IN_OTHER, OPENED):  # here an apostrophe continues the piece
        begins[state, [SHORT, LONG]] = False
        following[state, [SHORT, LONG]] = IN_OTHER
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    following[ONE_MORE, LETTER], following[TWO_MORE, LETTER] = FREE, ONE_MORE
    return following, begins


@cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                   dtype=np.uint8)
    out[WHITE] = SPACE
    return out


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbol of every character; ends: positions of the texts' last characters."""
    symbols = _classes()[points]
    follows = np.append(symbols[1:], SPACE)
    follows[ends] = SPACE
    last = (symbols == SPACE) & (follows != SPACE)
    symbols[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points == 39)
    quotes = quotes[~np.isin(quotes, ends)]
    one = np.isin(points[quotes + 1], [ord(c) for c in "stmd"])
    symbols[quotes[one]] = SHORT
    rest = quotes[~one]
    rest = rest[(rest + 2 < len(points)) & ~np.isin(rest + 1, ends)]
    pairs = points[rest + 1].astype(np.int64) << 32 | points[np.minimum(rest + 2, len(points) - 1)]
    symbols[rest[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbols


def piece_starts(points: np.ndarray, bounds: np.ndarray, width: int = 256) -> np.ndarray:
    """Positions at which pieces begin in the joined texts; bounds: the texts' limits."""
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    following, begins = _rules()
    starts = bounds[:-1][np.diff(bounds) > 0]
    symbols = _symbols(points, np.append(starts[1:], len(points)) - 1)
    # A text's first symbol leads every state to where the free state goes.
    following = np.hstack((following, np.tile(following[FREE], (8, 1))))
    begins = np.hstack((begins, np.ones((8, SYMBOLS), dtype=bool)))
    symbols[starts] += SYMBOLS
    blocks = -(-len(symbols) // width)
    grid = np.zeros(blocks * width, dtype=np.uint8)
    grid[:len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    step = following.ravel().astype(np.intp)
    after = np.tile(np.arange(8, dtype=np.intp)[:, None], (1, blocks))  # each block as one map
    for column in grid:
        after = step[after * (2 * SYMBOLS) + column]
    state = np.empty(blocks, dtype=np.intp)
    now = FREE
    for i, block in enumerate(after.T.tolist()):
        state[i], now = now, block[now]
    marks = np.empty(grid.shape, dtype=bool)
    flags = begins.ravel()
    for i, column in enumerate(grid):
        at = state * (2 * SYMBOLS) + column
        marks[i], state = flags[at], step[at]
    return np.flatnonzero(marks.T.ravel()[:len(symbols)])


class Merger(Remembered):
    """Token ids of pieces, as little-endian 32-bit bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(self._merged, REMEMBERED)
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def _merged(self, pieces: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in map(self.merge, pieces))


def encode_texts(texts: list[str], merger: Merger) -> Iterator[np.ndarray]:
    """Token ids of each text."""
    joined = "".join(texts)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), dtype="<u4"), bounds)
    first = np.searchsorted(starts, bounds)
    starts = starts.tolist()
    pieces = [joined[i:j] for i, j in zip(starts, [*starts[1:], None])]
    merger.learn(pieces)
    for a, b in zip(first, first[1:]):
        yield np.frombuffer(b"".join(map(merger.__getitem__, pieces[a:b])), dtype="<u4")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _merger(ranks: Broadcast) -> Merger:
    """One merger for all tasks of a worker that use the same vocabulary."""
    return Merger(ranks.value)


def _ranks(spark, path: str | None):
    """The vocabulary for the executors, read once by the calling program."""
    ship_package(spark)
    return spark.sparkContext.broadcast(
        read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def encode(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every whole text: columns doc_id and ids (array of int).

    Null and empty texts have no ids. Special tokens in a text are ordinary text. Rows stay
    as they are: equal rows give equal results, an empty table gives none.
    ``ranks_path`` names the vocabulary, by default the one in the folder TOKENIZER_DIR.
    """
    ranks = _ranks(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(ranks)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = list(encode_texts(texts, merger))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, values)],
                    names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, T.StructType(
        [documents.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``: the bytes that the ids stand for.

    Null ids give null. Other columns stay.
    """
    ranks = _ranks(encoded.sparkSession, ranks_path)
    others = [f for f in encoded.schema if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: list[bytes] = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            vocabulary[rank] = token
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                decoded = [b"".join(map(vocabulary.__getitem__, ids.values.to_pylist()))
                           if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pa.array(decoded, pa.binary())],
                    names=[*(f.name for f in others), "decoded"])

    return encoded.mapInArrow(run, T.StructType([*others,
                                                 T.StructField("decoded", T.BinaryType())]))
