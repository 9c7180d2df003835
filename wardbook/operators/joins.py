"""Joins against tables derived from other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.session import saved

PIECE = 512  # bits of a filter that one key sets and looks at
BITMAP = 32_768  # bits of one of Spark's bitmaps
MOST_BITS = 1 << 28  # 32 MB for the whole filter


def lookup(df: DataFrame) -> DataFrame:
    """``df`` computed once into files of this run, for joining to fact or staging rows.

    Spark then knows its size in bytes and broadcasts it or shuffles both sides.
    """
    return saved(df, "lookup")


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for joins in which both sides grow with the input: neither is broadcast.

    Spark judges a table by the size of its compressed files. Rows of a few numbers take many
    times that in the driver, which builds each broadcast.
    """
    return df.hint("merge")


def with_may_match(df: DataFrame, hashed: Column, keys: DataFrame) -> DataFrame:
    """``df`` plus ``may_match``, which is false only where ``keys`` (hash) lacks the 64-bit ``hashed``.

    Rows that can't have a partner need not be shuffled for a join. A Bloom filter of bounded size tells
    them apart; of very many keys it lets more rows through. NULL matches nothing. ``keys`` is read
    twice, so it should be a saved table.
    """
    pieces = -(-min(MOST_BITS, max(1, 16 * keys.count())) // PIECE)
    piece = lambda h: F.pmod(h, F.lit(pieces))
    bits = lambda h: [F.shiftrightunsigned(F.xxhash64(h), 9 * i).bitwiseAND(PIECE - 1).cast("int") for i in range(3)]
    place = keys.select(F.explode(F.array(*[piece(F.col("hash")) * PIECE + bit for bit in bits(F.col("hash"))])).alias("place")).where("place IS NOT NULL")
    bitmaps = place.groupBy(F.floor(F.col("place") / BITMAP).alias("bitmap")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits"))
    size = PIECE // 8
    parts = F.transform(F.sequence(F.lit(0), F.lit(BITMAP // PIECE - 1)), lambda i: F.substring("bits", i * size + 1, F.lit(size)))
    found = bitmaps.select("bitmap", F.posexplode(parts).alias("at", "_bits")).select((F.col("bitmap") * (BITMAP // PIECE) + F.col("at")).alias("_piece"), "_bits")
    byte = lambda bit: F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.lit(True)
    for bit in bits(F.col("_hash")):
        hit = hit & (F.getbit(byte(bit), bit % 8) == 1)
    joined = df.withColumn("_hash", hashed).withColumn("_piece", piece(F.col("_hash"))).join(F.broadcast(saved(found, "key-filter")), "_piece", "left")
    return joined.withColumn("may_match", F.coalesce(hit, F.lit(False))).drop("_hash", "_piece", "_bits")
