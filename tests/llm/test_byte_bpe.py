"""Byte-level BPE against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tabaudit.llm import byte_bpe

# Texts made up for the test.
ODD = [
    None,
    "",
    " ",
    "it's  we're\n\n\nthere   x",
    "<|endoftext|> as text",
    "é🙂漢字 　 \x00 ñ" * 40,
    "a" * 700,
    "word " * 300 + "x" * 400 + " tail's " * 50,
    "\n \n  " * 90 + "end",
    "it're" * 120,
    "it's  we're\n\n\nthere   x",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return byte_bpe.read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def mixed_texts(n: int) -> list[str]:
    rng = random.Random(5)
    parts = ["the", " the", "  ", "\n", "\n\n", "'s", "'re", " 12", "345", "...", " é", "漢字", "🙂", "\t", "  ", "abc"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(600))) for _ in range(n)]


@pytest.mark.parametrize(("chunk", "overlap"), [(100, 30), (64, 12), (10_000, 100)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, chunk, overlap):
    texts = ODD + mixed_texts(60)
    docs = spark.createDataFrame([(i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    out = byte_bpe.decode(byte_bpe.encode(docs, vocabulary, chunk_chars=chunk, overlap=overlap), vocabulary).collect()
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._ranks(vocabulary), special_tokens={})
    assert len(out) == len(texts)
    for row in out:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect() == []
