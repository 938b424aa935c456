"""Token counts of a sentence-piece model, with huge texts counted in parallel.

A text longer than one chunk is encoded as overlapping chunks with the offset
of every token.  In such a model no piece reaches from a character into a
following space, and merges join neighbours inside one piece only.  A token
boundary between a character and a space is therefore the same in every
encoding that contains both sides, whatever surrounds them.  Neighbouring
chunks are spliced at the first such boundary that both report.  A text with
an overlap that has none (a long run without spaces) is encoded again with
wider chunks and overlaps, up to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.chunks import KEY, overlapping_chunks, split_by_length, text_or_empty
from tabaudit.llm.stored import stored

SPACE = "▁"  # how the model writes a space


@lru_cache(maxsize=2)
def _model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Raise unless no piece has a space after another character, which splicing relies on."""
    processor = _model(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("a piece of the model reaches across a space")


def stable_boundaries(processor, chunk: str) -> tuple[list[tuple[int, int]], int]:
    """Offsets of the spaces that follow a character, each with the tokens before it; all tokens.

    The model puts a space before every text, which the first token carries.
    A byte token stands for a part of a character.
    """
    pieces = processor.encode(chunk, out_type=str)
    found, at, pending = [], -1, 0
    for n, piece in enumerate(pieces):
        if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
            byte = int(piece[3:5], 16)
            if byte < 0x80 or byte >= 0xC0:
                at += 1
            continue
        if at > 0 and piece[0] == SPACE and chunk[at] == " " and chunk[at - 1] not in (" ", SPACE):
            found.append((at, n))
        at += len(piece)
    return found, len(pieces)


def _count_chunks(texts: DataFrame, text_col: str, model: bytes, chunk_chars: int, overlap: int) -> DataFrame:
    """Token counts by text digest; null where two chunks share no stable boundary."""

    @pandas_udf("struct<head: map<int, int>, tail: map<int, int>, total: int>")
    def spans(chunk: pd.Series) -> pd.DataFrame:
        processor, rows = _model(model), []
        for text in chunk:
            found, total = stable_boundaries(processor, text)
            head = {at: n for at, n in found if at <= overlap}
            tail = {at - chunk_chars: n for at, n in found if at >= chunk_chars}
            rows.append((head, tail, total))
        return pd.DataFrame(rows, columns=["head", "tail", "total"])

    in_order = Window.partitionBy(KEY).orderBy("chunk_no")
    seam = F.array_min(F.array_intersect(F.map_keys("s.head"), F.map_keys("before")))
    first = F.col("chunk_no") == 0
    return (
        overlapping_chunks(texts, text_col, chunk_chars, overlap)
        .select(KEY, "chunk_no", "last", spans("chunk").alias("s"))
        .withColumn("before", F.lag("s.tail").over(in_order))
        .withColumn("seam", seam)
        .withColumn("next", F.lead("seam").over(in_order))
        .withColumn("start", F.when(first, 0).otherwise(F.col("s.head")[F.col("seam")]))
        .withColumn("end", F.when(F.col("last"), F.col("s.total")).otherwise(F.col("s.tail")[F.col("next")]))
        .groupBy(KEY)
        .agg(
            F.when(F.count(F.col("end") - F.col("start")) == F.count(F.lit(1)), F.sum((F.col("end") - F.col("start")).cast("long"))).alias("n")
        )
    )


def count_tokens(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    count_col: str = "n_tokens",
    chunk_chars: int = 65_536,
    overlap: int = 512,
    widen: int = 8,
) -> DataFrame:
    """``docs`` with the number of tokens of every whole text in ``count_col``.

    Every row gives one row, repeated rows included; null and empty texts have
    no tokens.  Other columns pass unchanged; a column already named
    ``count_col`` is replaced.  ``widen`` is the factor by which chunks and
    overlaps grow for texts that could not be spliced.
    """
    check_model(model)

    @pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = _model(model)
        for batch in texts:
            found = []
            for low in range(0, len(batch), 256):  # ids of a few hundred texts at a time
                found += map(len, processor.encode(batch.iloc[low : low + 256].tolist(), num_threads=1))
            yield pd.Series(found, dtype="int64")

    short, long = split_by_length(docs.drop(count_col), text_col, chunk_chars)
    pending, found = long.select(KEY, F.col(f"`{text_col}`")), None
    while True:
        level = stored(_count_chunks(pending, text_col, model, chunk_chars, overlap))
        done = level.where("n is not null")
        found = done if found is None else found.unionByName(done)
        failed = level.where("n is null")
        if failed.isEmpty():
            break
        chunk_chars, overlap = chunk_chars * widen, overlap * widen
        pending = pending.join(failed.select(KEY), KEY, "left_semi")
    result = short.withColumn(count_col, counts(text_or_empty(text_col)))
    return result.unionByName(long.join(found.withColumnRenamed("n", count_col), KEY).drop(KEY))
