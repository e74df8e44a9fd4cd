"""Telling cheaply which rows may have a partner in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**23


def mark_possible_members(rows: DataFrame, ids: DataFrame, column: str = "doc_id", mark: str = "possible") -> DataFrame:
    """Add a boolean that is true for every row whose ``column`` is in ``ids`` and for few others.

    The ids are folded into a bitmap of ``FILTER_BITS`` bits, a megabyte whatever their number,
    which is broadcast. Wide rows without a partner can so stay out of a join's shuffle. With
    far more ids than bits the mark becomes true for most rows, and only the saving is lost.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    words = (
        ids.select(place.alias("place"))
        .distinct()
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    )
    marked = rows.withColumn("place", place).withColumn("word", F.floor(F.col("place") / 64)).join(F.broadcast(words), "word", "left")
    found = F.expr("coalesce(shiftrightunsigned(bits, cast(place % 64 as int)) & 1L, 0L) = 1L")
    return marked.withColumn(mark, found).drop("place", "word", "bits")
