"""Bloom filters made of built-in bitmap functions only.

A filter is a table of blocks of 32,768 bits.  A value belongs to one block,
chosen by its hash, and sets a few bits there, so a lookup is one join with a
table whose size is fixed by the number of blocks, however many values it holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.frames import fresh, saved_counting

BLOCK_BITS = 32_768
PROBES = 3
#: Most blocks in a filter: 4,096 bytes each, 64 MB together, which is the
#: bound on what a lookup broadcasts.
MOST_BLOCKS = 16_384
#: Values sent to every worker at most; more are joined by a shuffle.
MOST_SHARED = 500_000


def blocks_for(rows: int) -> int:
    """Blocks for about 16 bits a row, up to the bound.  Beyond it the filter
    lets more rows pass as possible matches; it never misses one."""
    return min(MOST_BLOCKS, max(1, -(-rows * 16 // BLOCK_BITS)))


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def _spots(value: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def build(df: DataFrame, value: Column, blocks: int, at_least: int = 1) -> DataFrame:
    """Filter of the values that occur ``at_least`` times: a bit is kept only
    when so many rows set it."""
    spots = df.select(_block(value, blocks).alias("block"),
                      F.explode(F.array_distinct(F.array(*_spots(value)))).alias("spot"))
    if at_least > 1:
        spots = spots.groupBy("block", "spot").count().where(F.col("count") >= at_least)
    return spots.groupBy("block").agg(F.bitmap_construct_agg("spot").alias("bits"))


def probe(df: DataFrame, value: Column, bloom: DataFrame, blocks: int, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: false only if the filter surely
    lacks the row's value."""
    block, bits = fresh(df, "bloom_block"), fresh(df, "bloom_bits")
    table = bloom.select(F.col("block").alias(block), F.col("bits").alias(bits))
    keep = df.columns

    def is_set(spot: Column) -> Column:
        byte = F.substring(F.col(bits), (F.floor(spot / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (spot % 8).cast("int")) == 1

    found = F.lit(True)
    for spot in _spots(value):
        found = found & is_set(spot)
    return (df.withColumn(block, _block(value, blocks))
              .join(F.broadcast(table), block, "left")
              .select(*[F.col(f"`{c}`") for c in keep],
                      F.coalesce(found, F.lit(False)).alias(flag)))


def mark_members(df: DataFrame, value: Column, members: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: whether ``members`` (one column, of the type
    of ``value``) holds the row's value.  Null is never a member.

    A filter finds the members and a few others.  Only values are compared to name those
    others, so that the rows of ``df`` need not be shuffled."""
    maybe, other = fresh(df, "maybe_member"), fresh(df, "other_value")
    members = members.toDF(other).where(F.col(other).isNotNull())
    blocks = blocks_for(members.count())
    table = build(members, F.col(other), blocks)
    values = probe(df.select(value.alias(other)), F.col(other), table, blocks, maybe)
    others, n = saved_counting(values.where(F.col(maybe)).select(other).join(members, other, "left_anti").distinct())
    found = probe(df, value, table, blocks, maybe).join(
        F.broadcast(others) if n <= MOST_SHARED else others, value == F.col(other), "left")
    return found.select(*[F.col(f"`{c}`") for c in df.columns],
                        (F.col(maybe) & F.col(other).isNull() & value.isNotNull()).alias(flag))
