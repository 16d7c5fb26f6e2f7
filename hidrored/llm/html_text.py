"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each block has features of the innermost ancestors that
tell which part of the page it is in, of the text around it and of its own text, and
neighbouring blocks tend to share their label. The field is trained on labelled pages by maximum
likelihood, and the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hidrored.llm.common import text_slices
from hidrored.llm.page_blocks import SIDE_TITLES, Block, page_blocks, title_words
from hidrored.llm.sample_pages import labelled_pages
from hidrored.session import ship_package

PAGES = 800
STEPS = 250
RATE = 0.1
#: Strength of the penalty on squared weights, for each labelled page.
DECAY = 2e-4


def looks(block: Block) -> tuple:
    """What the field looks at: a block's place in the page, its surroundings and its text."""
    return (block.part, block.ancestors[-1] if block.ancestors else "",
            min(len(block.text).bit_length(), 9), round(4 * block.linked), block.text[-1] in ".!?:",
            round(4 * block.crowd), min(block.size.bit_length(), 12) // 2, block.comments,
            "©" in block.text or not SIDE_TITLES.isdisjoint(title_words(block.text)))


LOOKS = ("part", "tag", "length", "links", "ends", "room links", "room size", "under comments",
         "side title")


def features(block: Block) -> list[str]:
    """The names of a block's features."""
    return _names(looks(block))


@lru_cache(maxsize=20_000)
def _names(seen: tuple) -> list[str]:
    return ["always", *(f"{name} {value}" for name, value in zip(LOOKS, seen))]


@dataclass
class BlockField:
    """Log-odds of main text by feature, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    pairs: np.ndarray  # 2 x 2, from one block's label to the next

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling: which blocks are main text."""
        (stay_out, enter), (leave, stay_in) = self.pairs.tolist()
        outside, inside, back = 0.0, 0.0, []
        known: dict[tuple, float] = {}
        for i, block in enumerate(blocks):
            seen = looks(block)
            odds = known.get(seen)
            if odds is None:
                odds = known[seen] = sum(self.weights.get(f, 0.0) for f in _names(seen))
            if i:
                back.append((leave + inside > stay_out + outside, stay_in + inside > enter + outside))
                outside, inside = (max(stay_out + outside, leave + inside),
                                   max(enter + outside, stay_in + inside))
            inside += odds
        labels = [inside > outside]
        for came_from in reversed(back):
            labels.append(came_from[labels[-1]])
        return labels[::-1][:len(blocks)]


def _marginals(odds: np.ndarray, real: np.ndarray, pairs: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each block is main text, and expected number of each pair of labels.

    odds, real: pages x blocks, padded at the end; forward-backward over all pages at once.
    """
    pages, length = odds.shape
    emit = np.exp(np.stack((-odds / 2, odds / 2), axis=2).clip(-30, 30))
    step = np.exp(pairs)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = ahead[:, t - 1] @ step * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        after = (emit[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(real[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    joint = (ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :])
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] * real, (joint * real[:, 1:, None, None]).sum(axis=(0, 1))


def train(pages: list[str]) -> BlockField:
    """Fit the field to labelled pages (see ``page_blocks.LABEL``)."""
    read = [blocks for blocks in map(page_blocks, pages) if blocks]
    length = max(map(len, read))
    names: dict[str, int] = {}
    real = np.zeros((len(read), length), dtype=bool)
    main = np.zeros((len(read), length))
    rows, columns = [], []
    for i, blocks in enumerate(read):
        real[i, :len(blocks)] = True
        main[i, :len(blocks)] = [b.main for b in blocks]
        for t, block in enumerate(blocks):
            for name in features(block):
                rows.append(i * length + t)
                columns.append(names.setdefault(name, len(names)))
    present = np.zeros((real.size, len(names)), dtype=np.float32)
    present[rows, columns] = 1
    seen = np.array([[np.sum(real[:, 1:] & (main[:, :-1] == a) & (main[:, 1:] == b))
                      for b in (0, 1)] for a in (0, 1)], dtype=float)
    values = np.zeros(len(names) + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):  # Adam
        odds = (present @ values[:-4]).reshape(real.shape)
        chance, pairs = _marginals(odds, real, values[-4:].reshape(2, 2))
        slope = np.concatenate(((main - chance).ravel() @ present, (seen - pairs).ravel()))
        slope = slope / len(read) - DECAY * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        values += RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return BlockField(dict(zip(names, values.tolist())), values[-4:].reshape(2, 2))


def main_text(html: str | None, field: BlockField) -> str:
    """The main blocks of a page, joined by empty lines."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, field.labels(blocks)) if main)


def extract_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url and text.

    Character references are decoded, white space within a block is one space, and blocks
    are joined by empty lines. Null and empty pages, and pages without main text, give an
    empty string. ``field`` is trained on sample layouts unless given.
    """
    spark = pages.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(field or train(labelled_pages(PAGES)))
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"],
                           T.StructField("text", T.StringType())])
    return pages.select("page_id", "url", "html").mapInArrow(_extract(model), schema)


def _extract(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html", 8 << 20):
                texts = [main_text(html.as_py(), model.value) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    names=["page_id", "url", "text"])
    return run
