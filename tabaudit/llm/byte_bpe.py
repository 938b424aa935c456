"""Byte-level BPE encoding and decoding.

A text longer than one chunk is cut into overlapping chunks.  Every chunk is
split into pre-tokens on its own, from a start that may lie inside a
pre-token.  The split pattern never looks back, so as soon as two
neighbouring chunks share one pre-token boundary they agree on all later
ones; the text is stitched there, and the pieces between the seams are
encoded in parallel.  Where two chunks share no boundary (a run without any
break longer than the overlap), the rest of that text is encoded as one
piece, so the ids are those of the whole text in every case.

Token ids are kept as one binary value per text: unsigned 32-bit integers,
little-endian.  Decoding concatenates the bytes of the tokens, which need not
be valid text on their own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.chunks import KEY, overlapping_chunks, split_by_length, text_or_empty

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No alternative of a split pattern looks further ahead than this many characters.
LOOKAHEAD = 8
ROWS = 256  # handed on at a time, to bound what a worker holds
CODED = "__coded"


@lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(vocabulary).items()}


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file (about 1 MB); workers receive it with the job."""
    with open(path, "rb") as file:
        return file.read()


def _seam_candidates(chunk: str, pattern: regex.Pattern, chunk_chars: int, overlap: int) -> tuple[list, list]:
    """Pre-token boundaries in the first and in the last ``overlap`` characters.

    Only boundaries after a character that is not white space count: white
    space before a seam would be split differently at the end of a piece.
    """
    head, tail = [], []
    sure = len(chunk) - LOOKAHEAD
    for match in pattern.finditer(chunk):
        end = match.end()
        if end > sure:
            break
        if (end <= overlap or end >= chunk_chars) and not chunk[end - 1].isspace():
            (head if end <= overlap else tail).append(end)
    return head, tail


def _pieces(long: DataFrame, text_col: str, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Long texts as numbered pieces that start and end at true pre-token boundaries."""

    @pandas_udf("struct<head: array<int>, tail: array<int>>")
    def seams(chunk: pd.Series) -> pd.DataFrame:
        compiled = regex.compile(pattern)
        found = [_seam_candidates(c, compiled, chunk_chars, overlap) for c in chunk]
        return pd.DataFrame(found, columns=["head", "tail"])

    chunks = overlapping_chunks(long, text_col, chunk_chars, overlap)
    in_order = Window.partitionBy(KEY).orderBy("chunk_no")
    before = F.transform(F.lag("seams.tail").over(in_order), lambda x: x - chunk_chars)
    cuts = (
        chunks.select(KEY, "chunk_no", seams("chunk").alias("seams"))
        .withColumn("start", F.when(F.col("chunk_no") == 0, 0).otherwise(F.array_min(F.array_intersect("seams.head", before))))
        .withColumn("lost", F.min(F.when(F.col("start").isNull(), F.col("chunk_no"))).over(in_order))
        .withColumn("next", F.lead("start").over(in_order))
        .select(
            KEY,
            "chunk_no",
            F.least("chunk_no", F.col("lost") - 1).alias("piece_no"),
            F.when(F.col("lost").isNull(), F.col("start")).otherwise(0).alias("start"),
            F.when(F.col("lost").isNull(), F.col("next")).alias("next"),
        )
    )
    end = F.when(F.col("last"), F.length("chunk")).otherwise(chunk_chars + F.coalesce("next", F.lit(0)))
    body = F.substring(F.col("chunk"), F.col("start") + 1, end - F.col("start"))
    return (
        chunks.join(cuts, [KEY, "chunk_no"])
        .groupBy(KEY, "piece_no")
        .agg(F.array_sort(F.collect_list(F.struct("chunk_no", body.alias("body")))).alias("parts"))
        .select(KEY, "piece_no", F.array_join("parts.body", "").alias("piece"))
    )


def encode(
    docs: DataFrame,
    vocabulary: bytes,
    text_col: str = "text",
    ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap: int = 512,
    bytes_col: str | None = None,
) -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``.

    Every row gives one row, repeated rows included.  A null text counts as
    empty and an empty text has no ids.  Other columns pass unchanged; a
    column already named ``ids_col`` is replaced.  Special-token strings in a
    text are ordinary text.  With ``bytes_col``, the ids are decoded again in the
    same pass, as :func:`decode` does, and that column gets the bytes.
    """

    @pandas_udf("struct<ids: binary, bytes: binary>")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, pattern)
        for batch in texts:
            for low in range(0, len(batch), ROWS):
                ids = [encoder.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes() for t in batch.iloc[low : low + ROWS]]
                back = _decoded(ids, vocabulary) if bytes_col else [None] * len(ids)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "bytes": pd.Series(back, dtype=object)})

    @pandas_udf("binary")
    def joined(parts: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else b"".join(p) for p in parts], dtype=object)

    made = [c for c in (ids_col, bytes_col) if c]
    short, long = split_by_length(docs.drop(*made), text_col, chunk_chars)
    parts = (
        _pieces(long, text_col, pattern, chunk_chars, overlap)
        .select(KEY, "piece_no", coded("piece").alias("c"))
        .groupBy(KEY)
        .agg(F.array_sort(F.collect_list(F.struct("piece_no", "c"))).alias("parts"))
    )
    encoded = parts.select(KEY, *(joined(F.col("parts.c")[field]).alias(c) for field, c in zip(("ids", "bytes"), made, strict=False)))
    whole = short.withColumn(CODED, coded(text_or_empty(text_col)))
    fields = (F.col(CODED)[field].alias(c) for field, c in zip(("ids", "bytes"), made, strict=False))
    return whole.select(*(F.col(f"`{c}`") for c in short.columns), *fields).unionByName(long.join(encoded, KEY).drop(KEY))


def _decoded(ids: Iterable[bytes | None], vocabulary: bytes) -> list[bytes | None]:
    token = _token_bytes(vocabulary).__getitem__
    return [None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids]


def decode(encoded: DataFrame, vocabulary: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for in ``bytes_col``.

    Null ids give null; an id that the vocabulary lacks raises an error.
    """

    @pandas_udf("binary")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            for low in range(0, len(batch), ROWS):
                yield pd.Series(_decoded(batch.iloc[low : low + ROWS], vocabulary), dtype=object)

    return encoded.withColumn(bytes_col, decoded(F.col(f"`{ids_col}`")))
