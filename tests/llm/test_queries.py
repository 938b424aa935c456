"""Jobs over whole tables against the tokenizer libraries and plain Python, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import struct

import pytest
import sentencepiece
import tiktoken

from tabaudit.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts made up for the test, with nulls, an empty, a repeated and a very long one."""
    long = "".join(f"Wörter {i}, l'eau 🙂\n\n" + ("-" * 700 if i % 997 == 0 else "") for i in range(4_000))
    return [None, "", "  \n", "it's <|endoftext|> </s> ok", "it's <|endoftext|> </s> ok", long, long, "x" * 70_000]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_encoded_and_decoded_documents(spark, folder, texts, tokenizer_dir):
    ranks = byte_bpe._ranks(byte_bpe.read_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in queries.encode_and_decode_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_counts(spark, folder, texts, tokenizer_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    for row in queries.document_token_counts(spark, folder).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)


def test_personal_data_report(spark, folder):
    for row in queries.personal_data_report(spark, folder).collect():
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest())


def test_rule_verdicts(spark, folder, texts):
    got = {r.doc_id: r for r in queries.rule_verdicts(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert got[i].base_failed >= (len(words) < 20) and not (got[i].kept and got[i].base_failed)
