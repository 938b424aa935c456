"""Cutting long texts into overlapping chunks that are worked on in parallel.

Texts longer than one chunk are identified by a digest of their content, so
exact copies are cut and worked on once and a lost executor's work can be
repeated with the same keys.  Chunks are spread over the cluster by text and
number; no task needs a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "__text_key"
CHUNK_SCHEMA = f"{KEY} string, chunk_no int, last boolean, chunk string"


def text_or_empty(text_col: str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))


def split_by_length(docs: DataFrame, text_col: str, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose text fits one chunk, and the others with the digest of their text."""
    long = F.length(text_or_empty(text_col)) > chunk_chars
    return docs.where(~long), docs.where(long).withColumn(KEY, F.sha2(F.col(f"`{text_col}`"), 256))


def overlapping_chunks(texts: DataFrame, text_col: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Chunks of ``chunk_chars`` characters, each followed by ``overlap`` more.

    A rest that fits the overlap of the chunk before it gets none of its own.
    ``texts`` carries the digest column of :func:`split_by_length`.  Copies of
    a text give one set of chunks.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                starts = range(0, max(1, len(text) - overlap), chunk_chars)
                for low in range(0, len(starts), 64):  # a few MB at a time
                    part = starts[low : low + 64]
                    yield pd.DataFrame(
                        {
                            KEY: key,
                            "chunk_no": [s // chunk_chars for s in part],
                            "last": [s == starts[-1] for s in part],
                            "chunk": [text[s : s + chunk_chars + overlap] for s in part],
                        }
                    )

    pairs = texts.select(F.col(KEY).alias("key"), F.col(f"`{text_col}`").alias("text"))
    return (
        pairs.mapInPandas(cut, CHUNK_SCHEMA)
        .groupBy(KEY, "chunk_no")
        .agg(F.any_value("last").alias("last"), F.any_value("chunk").alias("chunk"))
    )
