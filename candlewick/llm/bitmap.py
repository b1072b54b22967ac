"""A bitmap of fixed size that tells which keys can be in a table.

It is built with map-side combining, takes ``BITS / 8`` bytes whatever the
number of keys, and so may be broadcast at any scale.  A key of the table is
always found; others are found rarely while the table is small against
``BITS`` and more often above it, so an exact join has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_PART = 1 << 15


def _slot(key: str | Column) -> Column:
    """The key's place, counted from 1."""
    return F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(BITS)) + 1


def bitmap_parts(table: DataFrame, key: str) -> DataFrame:
    """Columns ``part`` and ``bits``: at most ``BITS / 32768`` rows of 4 KB each."""
    slots = table.select(_slot(key).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def possible_rows(rows: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """The rows whose whole-number ``key`` can be in the table that ``parts`` was made of."""
    return _looked_up(rows, key, parts, "inner").where("_found").select(*rows.columns)


def split_rows(rows: DataFrame, key: str, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``possible_rows`` and all other rows, which need no join with the table that ``parts`` was made of."""
    others = _looked_up(rows, key, parts, "left").where("NOT coalesce(_found, false)").select(*rows.columns)
    return possible_rows(rows, key, parts), others


def _looked_up(rows: DataFrame, key: str, parts: DataFrame, how: str) -> DataFrame:
    slot = _slot(rows[key])
    at = F.bitmap_bit_position(slot)
    found = rows.withColumn("_part", F.bitmap_bucket_number(slot)).withColumn("_at", at)
    # As 32-bit numbers, so that a row's test is one array access.
    words = F.transform(
        F.sequence(F.lit(0), F.lit(_PART // 32 - 1)),
        lambda i: F.conv(F.hex(F.substring(F.col("bits"), 4 * i + 1, F.lit(4))), 16, 10).cast("long"),
    )
    found = found.join(F.broadcast(parts.select(F.col("part").alias("_bucket"), words.alias("_words"))), F.col("_part") == F.col("_bucket"), how)
    # Bytes stand in order, the bits of a byte from the lowest.
    bit = "getbit(_words[cast(_at >> 5 as int)], cast(24 - (_at & 24) + (_at & 7) as int)) = 1"
    return found.withColumn("_found", F.expr(bit))


def collected(parts: DataFrame) -> np.ndarray:
    """The whole bitmap as bytes, for ``contains``."""
    bits = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * _PART // 8
        bits[start : start + _PART // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys can be in the table."""
    slot = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
