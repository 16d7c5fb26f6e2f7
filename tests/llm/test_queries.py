"""The corpus queries column by column against plain Python, on a small folder of odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from hidrored.llm import bpe, queries, token_files

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def documents() -> dict[int, str | None]:
    """Made-up texts: random words, near and exact copies, repeated lines and passages, odd rows."""
    rng = random.Random(3)
    words = ["agua", "Río", "NUBE", "été", "x|y", "100%", "#tag", "日本", "fin.", "it's", "a b"]
    words += [f"palabra{i}" for i in range(40)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))
    base = [text(rng.randint(1, 120)) for _ in range(30)]
    odd = [None, "", " \n\t ", "one", "two words", "same line\nsame line\n \n same line\nsame line",
           "again " * 60, "İß \U0001f600 é.", base[0], base[0], base[1] + "x", base[2].upper()]
    return dict(enumerate([*base, *odd, "before " + ITEMS["b"] + " after", ITEMS["c"].upper()]))


ITEMS = {"a": "short item", "b": " ".join(f"item{i}x" for i in range(14)), "c": "tres palabras, aqui!",
         "d": None, "e": "...", "f": "one"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "web", "es", None if t is None else len(t))
                           for i, t in documents().items()],
                          "doc_id long, text string, source string, lang string, n_chars long"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in documents()], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    return path


def compare(found, expected: dict[int, tuple], *columns: str):
    rows = found.select("doc_id", *columns).collect()
    assert len(rows) == len(expected)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected


def test_fingerprints_and_groups(spark, folder):
    prints = {}
    for i, text in documents().items():
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    compare(queries.near_duplicate_groups(spark, folder),
            {i: (f"{p:016x}", group[i]) for i, p in prints.items()}, "fingerprint", "component_id")


def test_byte_bpe_digests(spark, folder):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in documents().items():
        ids = library.encode_ordinary(text or "")
        expected[i] = len(ids), sha(" ".join(map(str, ids))), sha(text or "")
    compare(queries.byte_bpe_round_trip(spark, folder), expected, "n_tokens", "ids_sha256", "decoded_sha256")


def test_packed_token_checksums(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start, expected = 0, {}
    for i, text in sorted(documents().items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    compare(queries.packed_token_files(spark, folder), expected, "start", "n_tokens", "ids_crc32")


def test_quality_counts(spark, folder):
    expected = {}
    for i, text in documents().items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(repeated),
                       len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    found = queries.document_quality_rules(spark, folder)
    compare(found, expected, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed")
    assert found.where("base_failed AND kept").count() == 0


def test_contamination_columns(spark, folder):
    split = lambda text: BENCHMARK_WORD.findall((text or "").translate(LOWER))
    windows = {}
    for item, text in ITEMS.items():
        words = split(text)
        for j in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[j:j + 10]), set()).add(item)
    expected = {}
    for i, text in documents().items():
        words, hit, items = split(text), set(), set()
        for window, owners in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    items |= owners
        expected[i] = len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    assert sum(row[-1] for row in expected.values()) >= 3
    compare(queries.benchmark_contamination(spark, folder), expected, "n_words", "n_hit", "n_items",
            "items_sha256", "contaminated")


def test_shard_columns(spark, folder):
    found = queries.document_shards(spark, folder)
    compare(found, {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "bytes", None)
                    for i, t in documents().items()}, "size", "text_crc32", "law", "grown_shard")
    slots = {}
    for r in found.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
