"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

1. Each text becomes a set of word shingles; texts with equal sets form one
   class, so copies are never compared with each other.
2. SuperMinHash signatures of the classes are cut into bands.  Classes that
   share a band, directly or through others, form a *family*; no link leaves
   a family except with the probability that banding misses it (about three
   in a million at a similarity of 0.8, less above).
3. Inside a family every pair of classes is compared on its full sets; only
   the texts of families are read again for that.
4. Union-find over the confirmed links gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bitmap import bitmap_parts, possible_rows
from candlewick.llm.matching import similar_groups
from candlewick.llm.shingles import distinct_per_row, text_blocks, word_shingles
from candlewick.llm.staging import Staging
from candlewick.llm.superminhash import band_hashes, signatures

SLOTS = 252
BANDS = 42


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of shingles; ``component_id`` is the smallest id that links reach and
    ``kept`` marks the document that has it.  Null, empty and blank texts have
    no shingles and are linked with nothing.  Rows without an id take part but
    never name a component that has an id.  Repeated rows get equal answers.
    Ids are whole numbers.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = staging.keep(texts.mapInArrow(_signer(shingle_words), _SIGNED), "signed")

    filled = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = filled.groupBy("digest").agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")
    )
    classes = staging.keep(classes, "classes")

    def texts_of(wanted: DataFrame) -> DataFrame:
        # An id may name several rows; a class is compared by each of its texts.
        return possible_rows(texts.withColumnRenamed("id", "rep"), "rep", bitmap_parts(wanted, "rep"))

    merged = similar_groups(classes, texts_of, partial(word_shingles, size=shingle_words), percent, staging)

    named = classes.join(merged, classes.rep == merged.node, "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id")
    )
    found = signed.join(named, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
    found = staging.keep(found, "found")
    staging.drop_before(1)
    return found


_SIGNED = "id long, n_shingles long, digest binary, bands array<long>"


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                hashes, rows = distinct_per_row(*word_shingles(data, offsets, size))
                keys = band_hashes(signatures(hashes, rows, end - first, SLOTS), BANDS)
                cut = np.searchsorted(rows, np.arange(end - first + 1))
                digests = [
                    blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                    for a, b in zip(cut[:-1], cut[1:])
                ]
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(end - first + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, end - first),
                        pa.array(np.diff(cut), pa.int64()),
                        pa.array(digests, pa.binary()),
                        bands,
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return sign
