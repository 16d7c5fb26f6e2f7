"""Token ids against the tokenizer libraries, decoding and packed files as exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hidrored.llm import bpe, token_files
from hidrored.llm.common import Remembered, scratch_path

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
LIBRARY = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
WORDS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))

TEXTS = [None, "", " ", "   ", "a", "It's 'tis we're'll  don't \n\n's  's ''s 'rest 'v 're",
         "x" * 5000, "tab\t\tend\t", "12 345é ²½   word  \x1c \x85x", "'", "''re",
         "مرحبا \U0001f600\U0001f600 é ΣΣ <|endoftext|> b",
         "a\x00b ﻿", "long words " * 9000]

odd_text = st.text(st.sampled_from("abst'revl ml d\n\t   19²é.,!\U0001f600́A"), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(odd_text | st.text(st.characters(exclude_categories=["Cs"]), max_size=20),
                max_size=5))
def test_pieces_match_the_pattern(texts):
    merger = bpe.Merger(RANKS)
    got = [ids.tolist() for ids in bpe.encode_texts(texts, merger)]
    assert got == [LIBRARY.encode_ordinary(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(odd_text | st.text(st.characters(exclude_categories=["Cs"]), max_size=20),
                max_size=5))
def test_words_match_the_tokenizer(texts):
    encoder = token_files.WordEncoder(WORDS.to_str())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [e.ids for e in WORDS.encode_batch(texts, add_special_tokens=False)]


def test_every_letter_before_a_stop_matches_the_tokenizer():
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and not "\u3400" <= c <= "\ud7a3"
               and c < "\U00020000"]
    texts = [f"{c}. A{c}, {c}B.," for c in letters] + ["BELEDİYESİ.", "EĞİTİMİ, ÿŸ. ×. ÷, ª. º, µ."]
    found = token_files.WordEncoder(WORDS.to_str()).encode(texts)
    wanted = WORDS.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in wanted]


def test_other_tokenizers_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    texts = ["Two  words, it's\n so.", "", "é. "]
    encoder = token_files.WordEncoder(other.to_str())
    assert not encoder.by_words and token_files.splits_words(WORDS.to_str())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == \
        [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.array([random.Random(bits).getrandbits(bits) for _ in range(100)], dtype=np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-100 * bits // 8)
    for start, end in ((0, 100), (0, 0), (3, 4), (17, 99), (100, 100)):
        assert token_files.unpack(packed, bits, start, end).tolist() == ids[start:end].tolist()


def test_memory_keeps_what_is_asked_for():
    made = []
    memory = Remembered(lambda keys: [made.append(k) or -k for k in keys], limit=4)
    for keys in ([1, 2], [2, 3, 4], [1, 5, 6], [6, 1, 7], range(9)):
        memory.learn(iter(keys))
        assert all(memory[k] == -k for k in keys)
    assert made.count(1) == 1


def test_encode_and_decode(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string")
    encoded = bpe.encode(docs)
    got = {r["doc_id"]: list(r["ids"]) for r in encoded.collect()}
    assert got == {i: LIBRARY.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    back = {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(encoded).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode(docs.limit(0)).count() == 0


def test_token_files(spark):
    rows = [(3 * i, t) for i, t in enumerate(TEXTS)] + [(6, "b"), (6, "b"), (None, "no id")]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)),
                                 "doc_id long, text string").repartition(5)
    path = scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs, path, end_id=2, block=40)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows),
                                                key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert (r["start"], r["n_tokens"]) == (at, len(ids))
        assert ids in [WORDS.encode(t or "", add_special_tokens=False).ids + [2]
                       for i, t in rows if i == r["doc_id"]]
        at += len(ids)
    empty = scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs.limit(0), empty)
    assert token_files.read_tokens(spark, empty).count() == 0
