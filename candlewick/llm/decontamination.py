"""Benchmark decontamination by templates.

Words of benchmark items and documents are made canonical: numbers, names and
units become typed placeholders.  Windows of canonical words are joined by
hash, which also finds questions whose numbers or names were replaced.  Only a
capital gives a name away, so windows are also looked for with names as plain
lower-case words.  Windows of mostly placeholders would fit anywhere; they, and
all others, are looked for word for word.  An
occurrence counts only if it is consistent: wherever the item repeats a value,
the document has to repeat its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from candlewick.llm.bitmap import bitmap_parts, collected, contains
from candlewick.llm.shingles import lower_case, mix64, span_hashes, text_blocks
from candlewick.llm.staging import Staging

WINDOW = 8
# Items with fewer words say too little to be found.
LEAST_WORDS = 4
# An item has leaked when half of its windows, or this many, occur in a document.
ENOUGH_WINDOWS = 12

# Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ton tons ml l liter liters litre litres gallon gallons "
    "ms s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degree degrees kmh mph"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_HASH = np.uint64(0x9E3779B97F4A7C15)


def _of_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return np.sort(span_hashes(data, ends - [len(w) for w in words], ends))


_UNIT_HASHES = _of_words(UNITS)


@dataclass
class Words:
    """Each word's text, canonical hash, own hash, and whether it is a placeholder, and one for a name."""

    row: np.ndarray
    canonical: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    name: np.ndarray


def canonical_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    digit = (data >= 48) & (data <= 57)
    low = lower_case(data)
    inside = digit | ((low >= 97) & (low <= 122)) | (data >= 128)
    # A point or comma between digits belongs to the number.
    inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1] & ~first[1:-1], inside[1:] & ~first[1:-1]
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    value = span_hashes(low, start, end)
    digits = np.concatenate([[0], np.cumsum(digit)])
    number = digits[end] > digits[start]
    unit = np.zeros(len(start), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1]) & np.isin(value[1:], _UNIT_HASHES)
    # A capital starts a name unless it starts a text, a line or a sentence.
    capital = (data[start] >= 65) & (data[start] <= 90) & (end - start > 1) & (data[np.minimum(start + 1, len(data) - 1)] >= 97)
    opens = (start == offsets[row]) | (data[start - 1] == 10) | np.isin(data[start - 2], np.frombuffer(b".!?:\n", np.uint8))
    name = capital & ~opens
    canonical = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
    return Words(row, canonical, value, number | unit | name, name)


@dataclass
class Windows:
    """Each window's hash, first word, whether it is at least half plain with all placeholders, and which words are slots."""

    key: np.ndarray
    begin: np.ndarray
    general: np.ndarray
    slot: np.ndarray


def windows(words: Words, size: int) -> Iterator[Windows]:
    """Every window of ``size`` words with all placeholders, with names as words, and with all as words, where these differ.

    Windows with placeholders are left out when fewer than half of their words are plain.
    """
    many = len(words.row) - size + 1
    if many < 1:
        return
    begin = np.flatnonzero(words.row[:many] == words.row[size - 1 :])

    def held(which: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(which)])
        return before[begin + size] - before[begin]

    slots, names = held(words.slot), held(words.name)
    general = 2 * slots <= size
    unnamed = np.where(words.name, words.value, words.canonical)
    for canonical, slot, use in (
        (words.canonical, words.slot, general),
        (unnamed, words.slot & ~words.name, (names > 0) & (2 * (slots - names) <= size)),
        (words.value, np.zeros_like(words.slot), slots > names),
    ):
        at = begin[use]
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = mix64(key * _HASH + canonical[at + k])
        yield Windows(key, at, general[use], slot)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``n_windows`` found and their ``share``.

    The share is that of all windows or of those that are at least half plain
    words, whichever is greater: only these can be found with other values.
    Case (A-Z), punctuation and white space don't matter.  Items of fewer than
    ``LEAST_WORDS`` words are not looked for; items shorter than a window are
    looked for as a whole.  Null and empty texts hold nothing and are in
    nothing.  Rows with equal ids count as one document or item.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "decontamination")
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).cast("string").alias("text"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    asked = staging.keep(_windows_of(items, None, None).distinct(), "asked")
    sizes = sorted(row.size for row in asked.select("size").distinct().collect())
    bits = spark.sparkContext.broadcast(collected(bitmap_parts(asked, "window")))
    hits = staging.keep(_windows_of(texts, sizes, bits), "hits")

    asked = asked.select(F.col("id").alias("item"), "window", F.col("place").alias("asked_at"), "general", F.col("slots").alias("asked_slots"))
    met = hits.drop("general").join(asked, "window").withColumn("shift", F.col("place") - F.col("asked_at"))
    met = staging.keep(met.select("id", "item", "shift", "asked_at", "general", F.arrays_zip("asked_slots", "slots").alias("slots")), "met")
    values = met.select("id", "item", "shift", F.explode("slots").alias("slot"))
    broken = values.groupBy("id", "item", "shift", "slot.asked_slots").agg(F.min("slot.slots").alias("a"), F.max("slot.slots").alias("b"))
    broken = broken.where("a < b").select("id", "item", "shift").distinct()
    found = met.join(broken, ["id", "item", "shift"], "left_anti")
    found = found.groupBy("id", "item", "asked_at").agg(F.max("general").alias("general"))
    found = found.groupBy("id", "item").agg(F.count("*").alias("n_windows"), F.count_if("general").alias("n_general"))
    whole = asked.groupBy("item", "asked_at").agg(F.max("general").alias("general"))
    whole = whole.groupBy("item").agg(F.count("*").alias("whole"), F.count_if("general").alias("whole_general"))
    share = F.greatest(F.col("n_windows") / F.col("whole"), F.try_divide("n_general", "whole_general"))
    found = found.join(whole, "item").where((share >= 0.5) | (F.col("n_windows") >= ENOUGH_WINDOWS)).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "n_windows", share.alias("share")
    )
    found = staging.keep(found, "found")
    staging.drop_before(1)
    return found


def _windows_of(texts: DataFrame, sizes: list[int] | None, bits) -> DataFrame:
    """``id``, ``size``, ``window``, ``place``, ``general`` and slot values of each window.

    With ``sizes``, windows of these sizes that ``bits`` may hold; without,
    each text's windows of ``WINDOW`` words, or all of a shorter text.
    """
    schema = StructType(
        [
            StructField("id", texts.schema["id"].dataType),
            StructField("size", IntegerType()),
            StructField("window", LongType()),
            StructField("place", LongType()),
            StructField("general", BooleanType()),
            StructField("slots", ArrayType(LongType())),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                if not len(data):
                    continue
                words = canonical_words(data, offsets)
                length = np.bincount(words.row, minlength=end - first)
                start = np.concatenate([[0], np.cumsum(length)])
                for size in sizes if sizes is not None else range(LEAST_WORDS, WINDOW + 1):
                    for found in windows(words, size):
                        row = words.row[found.begin]
                        use = contains(bits.value, found.key) if bits else (length[row] == size) | (size == WINDOW)
                        key, begin, row = found.key[use], found.begin[use], row[use]
                        slots = [words.value[b : b + size][found.slot[b : b + size]].view(np.int64) for b in begin]
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("id").slice(first, end - first).take(pa.array(row)),
                                pa.array(np.full(len(key), size, np.int32)),
                                pa.array(key.view(np.int64)),
                                pa.array(begin - start[row]),
                                pa.array(found.general[use]),
                                pa.array(slots, pa.list_(pa.int64())),
                            ],
                            ["id", "size", "window", "place", "general", "slots"],
                        )

    return texts.mapInArrow(cut, schema)
