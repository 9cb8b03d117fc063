"""Dropping rows that have no partner before a join or an aggregation moves them.

The keys of the small side are hashed into a bitmap of fixed size, which goes to every task.
No row with a partner is lost.  A row without one may pass by chance; the join behind the
filter drops it, so results never depend on the bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 MB however many keys there are.  Up to 1.7 million keys let at most one foreign row in ten pass.
BITMAP_BITS = 1 << 24
_BITS_PER_PART = 1 << 15  # what one bitmap of the SQL functions holds


def key_bitmap(keys: DataFrame, key: Column, bits: int = BITMAP_BITS) -> DataFrame:
    """The hashed values of ``key`` as rows (part, bitmap), at most ``bits`` / 32768 of them.

    Keys are brought together by part first; merging a bitmap from every task would move more.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    part = F.floor(F.col("_slot") / _BITS_PER_PART)
    return (
        keys.select(slot.alias("_slot")).withColumn("_part", part).repartition("_part").groupBy("_part")
        .agg(F.bitmap_construct_agg(F.col("_slot") % _BITS_PER_PART).alias("_bitmap"))
    )


def with_possible_partner(df: DataFrame, key: Column, bitmap: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among those of ``bitmap``, made with the same ``bits``."""
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    slotted = df.withColumns({"_slot": slot, "_part": F.floor(slot / _BITS_PER_PART)})
    is_set = F.expr("getbit(int(conv(hex(substring(_bitmap, int(_slot % 32768 div 8) + 1, 1)), 16, 10)), int(_slot % 8)) = 1")
    return slotted.join(F.broadcast(bitmap), "_part").where(is_set).drop("_part", "_slot", "_bitmap")
