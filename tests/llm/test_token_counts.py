"""Token counts against the model's library on whole texts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
import sentencepiece
from test_byte_bpe import ODD, mixed_texts

from tabaudit.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return Path(os.path.join(tokenizer_dir, "piece_bpe_32k.model")).read_bytes()


@pytest.mark.parametrize(("chunk", "overlap"), [(100, 30), (10_000, 100)])
def test_counts_equal_the_library(spark, model, chunk, overlap):
    texts = ODD + mixed_texts(60) + ["▁a ▁ b" * 60, "</s> <s> " * 50]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = count_tokens(docs, model, chunk_chars=chunk, overlap=overlap).collect()
    assert len(out) == len(texts)
    for row in out:
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_empty_table(spark, model):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
