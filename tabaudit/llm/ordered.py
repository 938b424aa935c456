"""Rows in a global order, numbered without passing through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabaudit.llm.stored import stored


def in_order(df: DataFrame, ranges: list[Column], within: list[Column], at_col: str) -> DataFrame:
    """``df`` sorted by ``ranges`` and then ``within``, with a number in ``at_col`` that grows in this order.

    Ranges of rows are dealt out by ``ranges``, which should be short values.
    The result is kept in the shared folder, so the numbers stay the same
    however often it is read and whatever is lost.
    """
    dealt = df.repartitionByRange(*ranges).sortWithinPartitions(*ranges, *within)
    return stored(dealt.withColumn(at_col, F.monotonically_increasing_id()))


def ranked(ordered: DataFrame, group: str, at_col: str) -> DataFrame:
    """``ordered`` rows with ``rank`` (from 0) and ``total`` within their ``group``, by which they were sorted first.

    Only the counts of each range of rows and group are shuffled.
    """
    part = F.shiftright(at_col, 33).alias("__part")
    by_part = Window.partitionBy(group).orderBy("__part")
    starts = (
        ordered.groupBy(part, group)
        .agg(F.min(at_col).alias("__from"), F.count("*").alias("__n"))
        .withColumn("__before", F.sum("__n").over(by_part) - F.col("__n"))
        .withColumn("total", F.sum("__n").over(Window.partitionBy(group)))
        .select(F.col("__part").alias("__p"), F.col(group).alias("__g"), "__from", "__before", "total")
    )
    same = (part == F.col("__p")) & F.col(group).eqNullSafe(F.col("__g"))
    rank = F.col(at_col) - F.col("__from") + F.col("__before")
    return ordered.join(starts, same).withColumn("rank", rank).drop("__p", "__g", "__from", "__before")
