"""Counts that describe a text's form, computed for a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.llm.shingles import mix64, span_hashes, text_blocks, word_spans
from candlewick.llm.staging import short_batches

REPEAT_WORDS = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_same_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_stops",
)


def _of_bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL = _of_bytes("#*$%&|<>")
_UPPER = _of_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _of_bytes("0123456789")
_MARK = _of_bytes("!\"'()+-/:;=?@[]^_`{}~\\")
_STOP = _of_bytes(".,")
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


def document_statistics(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` and one count per entry of ``STATISTICS`` for every row.

    Words are runs without space and control characters 9 to 13.
    ``word_chars`` counts code points in words; ``n_dup_lines`` lines that hold
    a word and equal an earlier line; ``n_repeat_words`` words inside 8-word
    windows that occur twice or more in the text; ``n_same_words`` words equal
    to the one before.  Null and empty texts have 0 everywhere.
    """
    short_batches(docs.sparkSession)
    texts = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text_column).cast("string").alias("text"))
    schema = StructType([*texts.schema.fields[:-1], *(StructField(s, LongType()) for s in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                found = measure_block(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(first, end - first) for c in batch.columns[:-1]] + [pa.array(found[s], pa.int64()) for s in STATISTICS],
                    [*batch.schema.names[:-1], *STATISTICS],
                )

    return texts.mapInArrow(measure, schema).select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), *STATISTICS)


def measure_block(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of the texts between ``offsets`` of one block of UTF-8 bytes."""
    n = len(offsets) - 1
    start, end, row = word_spans(data, offsets)
    word = span_hashes(data, start, end)
    char_at = _running(_CHAR_START[data])
    in_words = np.bincount(row, char_at[end] - char_at[start], n).astype(np.int64)
    lines, repeated_lines = _lines(data, offsets, start)
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    distinct = np.unique(_with_row(word, row), return_index=True)[1]
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": in_words,
        "n_symbols": _per_row(_SYMBOL[data], offsets),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(row[_in_repeats(word, row)], minlength=n),
        "n_lines": lines,
        "n_distinct_words": np.bincount(row[distinct], minlength=n),
        "n_same_words": np.bincount(row[same], minlength=n),
        "n_upper": _per_row(_UPPER[data], offsets),
        "n_digits": _per_row(_DIGIT[data], offsets),
        "n_marks": _per_row(_MARK[data], offsets),
        "n_stops": _per_row(_STOP[data], offsets),
    }


def _running(flags: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _with_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix64(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and how many of them equal an earlier one."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    begin = np.concatenate([offsets[:-1], breaks + 1])
    stop = np.concatenate([offsets[1:], breaks])
    # A text's last line starts after its last break and ends with the text.
    begin, stop = np.sort(begin), np.sort(stop)
    filled = np.searchsorted(word_starts, stop) > np.searchsorted(word_starts, begin)
    begin, stop = begin[filled], stop[filled]
    row = np.searchsorted(offsets, begin, "right") - 1
    first = np.unique(_with_row(span_hashes(data, begin, stop), row), return_index=True)[1]
    lines = np.bincount(row, minlength=n)
    return lines, lines - np.bincount(row[first], minlength=n)


def _in_repeats(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``REPEAT_WORDS`` words that its text holds twice or more."""
    windows = len(word) - REPEAT_WORDS + 1
    covered = np.zeros(len(word), bool)
    if windows < 1:
        return covered
    begin = np.flatnonzero(row[:windows] == row[REPEAT_WORDS - 1 :])
    key = row[begin].astype(np.uint64)
    for k in range(REPEAT_WORDS):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + word[begin + k])
    order = np.argsort(key)
    key = key[order]
    twin = np.zeros(len(key), bool)
    twin[1:] = key[1:] == key[:-1]
    twin[:-1] |= twin[1:]
    repeated = begin[order[twin]]
    for k in range(REPEAT_WORDS):
        covered[repeated + k] = True
    return covered
