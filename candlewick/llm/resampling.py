"""Importance resampling: draw documents that look like a target set of texts.

Every run of 1 to ``longest`` words is a feature; its hash picks one of
``buckets`` buckets.  How much more common a bucket is in the target texts
than in all documents is its gain, and a document's weight is the sum of the
gains of its features.  Adding Gumbel noise that depends on the document's id
alone and keeping the highest scores draws without replacement in proportion
to ``exp(weight / 1000)``.

A task joins the texts of a batch with a separator, finds all words in one
regex pass, and numbers them.  Binary search in the separators' places tells
each word's document, which masks runs that would cross from one document into
the next, and ``bincount`` sums up buckets and documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.shingles import lower_case, text_blocks
from candlewick.llm.staging import Staging
from candlewick.operators.positions import ordered_positions

# Digits, lower-case letters and all characters beyond ASCII make words; NUL separates texts.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")


def hashed_features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and document of every feature of a batch, and each document's number of words."""
    data = lower_case(data)
    data = np.where(data == 0, np.uint8(32), data)
    found = _WORD.findall(np.insert(data, offsets[1:], 0).tobytes())
    coded = pa.array(found, pa.binary()).dictionary_encode()
    names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    breaks = np.flatnonzero(code == names.index(b"\0"))
    code = np.delete(code, breaks)
    ends = breaks - np.arange(len(breaks))
    row = np.searchsorted(ends, np.arange(len(code)), "right")
    # Feature ``i`` begins at word ``i``; equal ones share a number and a checksum.
    gram, sums = code, np.array([crc32(name) for name in names], np.int64)
    found_buckets, found_rows = [sums[gram] % buckets], [row]
    for size in range(2, longest + 1):
        inside = row[size - 1 :] == row[: len(row) - size + 1]
        pairs = gram[: len(inside)] * len(names) + code[size - 1 :]
        distinct, gram = np.unique(pairs, return_inverse=True)
        last = (distinct % len(names)).tolist()
        sums = np.array(
            [crc32(b" " + names[word], start) for start, word in zip(sums[distinct // len(names)].tolist(), last)], np.int64
        )
        found_buckets.append(sums[gram[inside]] % buckets)
        found_rows.append(row[: len(inside)][inside])
    return np.concatenate(found_buckets), np.concatenate(found_rows), np.diff(ends, prepend=0)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                total += np.bincount(hashed_features(data, offsets, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        summed[row.bucket] = row.n
    return summed


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    all_source, all_target = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score``, ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` of a
    hundred are drawn; ``rank`` counts them from 1 by falling score, ties by
    smaller id, and is null for all others.  Words are runs of digits,
    letters and characters beyond ASCII, A-Z in lower case.  Null, empty and
    wordless texts have no features and weight 0.  Repeated rows count as
    often as they occur, and a document without an id is drawn like any other.
    Memory follows the longest text of a task.
    """
    staging = Staging(docs.sparkSession, "resampling")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    wanted = target.select(F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(
        bucket_counts(texts.select("text"), longest, buckets), bucket_counts(wanted, longest, buckets)
    )
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                bucket, row, words = hashed_features(data, offsets, longest, buckets)
                weight = np.zeros(end - first, np.int64)
                np.add.at(weight, row, shared.value[bucket])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, end - first),
                        pa.array(np.bincount(row, minlength=end - first)),
                        pa.array(weight),
                        pa.array(words >= least_words),
                    ],
                    ["id", "n_features", "weight", "eligible"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"id {id_type}, n_features long, weight long, eligible boolean")
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("long") + 0.5) / 4294967296)))
    scored = staging.keep(weighed.withColumn("score", F.col("weight") + noise), "scored")
    placed = ordered_positions(
        scored, [F.desc("eligible"), F.desc("score"), F.asc("id")], lambda df: staging.keep(df, "ranges")
    )
    eligible = scored.where("eligible").count()
    drawn = F.col("eligible") & (F.col("pos") < eligible * percent // 100)
    return placed.select(
        F.col("id").alias(id_column), "n_features", "weight", "score", F.when(drawn, F.col("pos") + 1).alias("rank")
    )
