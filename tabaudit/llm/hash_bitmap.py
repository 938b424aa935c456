"""A small test on the spot for whether a hash can occur in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def flag_possible(rows: DataFrame, hash_col: str, wanted: DataFrame, flag_col: str) -> DataFrame:
    """``rows`` with ``flag_col``: true where ``hash_col`` occurs in ``wanted`` (one column of hashes), and for a few others.

    The hashes travel as a bitmap of 4 MB at most.  A join of the flagged rows
    then needn't move all others.  The more hashes there are, the more rows are
    flagged without need; none is ever missed.
    """
    place = lambda c: F.pmod(c, F.lit(BITS)) + 1
    slot = place(F.col(wanted.columns[0]))
    bitmap = wanted.groupBy(F.bitmap_bucket_number(slot).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("__bits"))

    def is_set(position: Column) -> Column:
        byte = F.substring("__bits", F.floor(position / 8).cast("int") + 1, F.lit(1))
        return F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (position % 8 + 1).cast("int"))) != 0

    own = place(F.col(hash_col))
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == F.col("__bucket"), "left")
    return found.withColumn(flag_col, F.coalesce(is_set(F.bitmap_bit_position(own)), F.lit(False))).drop("__bucket", "__bits")
