"""Line deduplication: of equal or similar lines anywhere in the corpus one stays.

Equal lines meet by their hash.  Lines of at least a shingle are also described
by their sets of character shingles.  MinHash signatures
(one hash per shingle, split over the slots) are banded for high recall,
candidates are compared on their full sets, and union-find joins the links to
components.  Each component keeps its first line, by document id and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlewick.llm.bitmap import bitmap_parts, collected, contains, split_rows
from candlewick.llm.matching import similar_groups
from candlewick.llm.shingles import inverse_powers, lower_case, mix64, prefix_hashes, span_hashes, text_blocks
from candlewick.llm.staging import Staging
from candlewick.llm.superminhash import band_hashes

SHINGLE_CHARS = 10
# Of lines with a similarity of just 0.8 about 2 pairs in 10,000 share no band, of more similar ones fewer.
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
BANDS = 16
# Texts that are hashed at once; the numbers for them fit into a processor's cache.
BLOCK_BYTES = 1 << 18
# Lines that a task keeps in mind as signed, at most about.
REMEMBERED = 100_000

_OPEN = np.uint64((1 << 64) - 1)
# Letters and digits; every byte of a character beyond ASCII counts as one.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def character_shingles(
    data: np.ndarray, begin: np.ndarray, stop: np.ndarray, total: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each span with the spans' numbers; a shorter span is one shingle.

    Spans must be in order and must not overlap.  Repeats are kept.  ``total``
    are the ``prefix_hashes`` of ``data`` if they are known.
    """
    total = prefix_hashes(data) if total is None else total
    down = inverse_powers(len(data) + 1)
    first, last = begin, stop
    if len(data) and data.max() >= 128:
        # From here on places count characters and not bytes.
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first, last = np.searchsorted(chars, begin), np.searchsorted(chars, stop)
        total, down = total[chars], down[chars]
    many = np.where(last > first, np.maximum(last - first - SHINGLE_CHARS, 0) + 1, 0)
    span = np.repeat(np.arange(len(begin)), many)
    start = np.cumsum(many) - many
    place = np.repeat(first - start, many)
    place += np.arange(len(span))
    # The shingles at all places lie side by side, which is faster than to look up the ends of each.
    sums = np.zeros(len(total), np.uint64)
    np.subtract(total[SHINGLE_CHARS:], total[:-SHINGLE_CHARS], out=sums[: max(0, len(total) - SHINGLE_CHARS)])
    sums *= down
    hashes = sums[place]
    short = np.flatnonzero((last > first) & (last - first < SHINGLE_CHARS))
    hashes[start[short]] = (total[last[short]] - total[first[short]]) * down[first[short]]
    return mix64(hashes), span


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, text and place in the text of every line that holds a word."""
    breaks = np.flatnonzero(data == 10)
    begin, stop = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))
    # Of equal positions the earlier text is the empty one.
    row = np.repeat(np.arange(len(offsets) - 1), 1 + np.diff(np.searchsorted(breaks, offsets)))
    place = np.arange(len(begin)) - np.searchsorted(row, row)
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_IN_WORD[data], out=seen[1:])
    worded = seen[stop] > seen[begin]
    return begin[worded], stop[worded], row[worded], place[worded]


def line_bands(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """Band keys of each line's MinHash signature."""
    ranks = np.full(lines * SLOTS, _OPEN, np.uint64)
    slot = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    slot += line * SLOTS
    rank = hashes << np.uint64(SLOT_BITS)
    rank >>= np.uint64(1)
    np.minimum.at(ranks, slot, rank)
    ranks = ranks.reshape(lines, SLOTS)
    # A slot that no shingle fell into takes the next one's value, marked by an odd distance.
    open_ = ranks == _OPEN
    at = np.where(open_, np.int16(2 * SLOTS), np.arange(SLOTS, dtype=np.int16))
    at = np.minimum.accumulate(np.hstack([at, at + np.int16(SLOTS)])[:, ::-1], axis=1)[:, : SLOTS - 1 : -1]
    row, slot = np.nonzero(open_)
    source = at[row, slot]
    ranks[row, slot] = ranks[row, source % SLOTS] ^ (((source - slot) & 1).astype(np.uint64) << np.uint64(63))
    return band_hashes(ranks, BANDS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its hash; the shingles of equal lines are counted and banded once, as far as a task remembers."""
    signed: set[int] = set()
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            data = lower_case(data)
            begin, stop, row, place = _lines(data, offsets)
            total = prefix_hashes(data)
            reps = span_hashes(data, begin, stop, total)
            distinct, at = np.unique(reps, return_index=True)
            new = [rep not in signed for rep in distinct.tolist()]
            long = np.zeros(len(begin), bool)
            long[at[new]] = True
            # A line shorter than a shingle is one itself, so that only an equal one is similar.
            long &= stop - begin >= SHINGLE_CHARS
            many = np.count_nonzero(long)
            if len(signed) > REMEMBERED:
                signed.clear()
            signed.update(reps[long].tolist())
            hashes, line = character_shingles(data, begin[long], stop[long], total)
            bands = line_bands(hashes, line, many) if many else np.zeros((0, BANDS), np.uint64)
            sizes = np.zeros(len(begin), np.int64)
            sizes[long] = np.bincount(line, minlength=many)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").slice(first, end - first).take(pa.array(row)),
                    pa.array(place, pa.int32()),
                    pa.array(reps.view(np.int64)),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(long) * BANDS]), pa.int32()), pa.array(bands.view(np.int64).ravel())
                    ),
                ],
                ["key", "place", "rep", "n_shingles", "bands"],
            )


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 80,
    count_column: str = "n_removed",
) -> DataFrame:
    """All rows and columns of ``docs``, ``text_column`` without repeated lines, and how many were removed.

    ``count_column`` names the number of removed lines and replaces a column of that name.

    Lines (between line breaks, A-Z in lower case) that hold a letter or digit
    are repeats when they are equal or ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``SHINGLE_CHARS``-character shingles (but for about 2 in 10,000
    pairs right at 80 %).  Texts may become empty but stay.
    Null texts stay null.  Rows that are equal in id and text count as one
    document and keep the same lines.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    text = F.col(text_column).cast("string")
    key = F.xxhash64(F.col(id_column), text)
    keyed = docs.select(F.col(id_column).alias("id"), key.alias("key"), text.alias("text"))
    lines = staging.keep(keyed.select("key", "text").mapInArrow(_sign, _SIGNED), "lines")

    def texts_of(wanted: DataFrame) -> DataFrame:
        bits = docs.sparkSession.sparkContext.broadcast(collected(bitmap_parts(wanted, "rep")))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                    data = lower_case(data)
                    begin, stop, _, _ = _lines(data, offsets)
                    reps = span_hashes(data, begin, stop)
                    at = np.unique(reps, return_index=True)[1]
                    at = at[contains(bits.value, reps[at])]
                    found = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begin[at], stop[at])]
                    yield pa.RecordBatch.from_arrays([pa.array(reps[at].view(np.int64)), pa.array(found, pa.string())], ["rep", "text"])

        picked = keyed.select("text").mapInArrow(pick, "rep long, text string")
        return picked.groupBy("rep").agg(F.min("text").alias("text"))

    long = lines.where("n_shingles > 0").select("rep", "n_shingles", "bands")
    groups = similar_groups(long, texts_of, _line_shingles, percent, staging)
    # Ids order the lines of a component; a document's key stands in for an equal id.
    ids = keyed.select("id", "key")
    first = lines.groupBy("rep").agg(F.count("*").alias("copies"))
    repeated = first.join(groups, first.rep == groups.node, "left").where("copies > 1 OR node IS NOT NULL")
    repeated = staging.keep(repeated.select("rep", F.coalesce("component", "rep").alias("component")), "repeated")
    places = lines.select("key", "place", "rep").join(repeated, "rep").join(ids.distinct(), "key")
    places = staging.keep(places.select("component", "id", "key", "place"), "places")
    keepers = places.groupBy("component").agg(F.min(F.struct("id", "key", "place")).alias("keeper"))
    dropped = places.join(staging.keep(keepers, "keepers"), "component").where(
        "NOT (key = keeper.key AND place = keeper.place)"
    )
    dropped = dropped.groupBy("key").agg(F.collect_set("place").alias("dropped"))
    dropped = staging.keep(dropped, "dropped")
    staging.drop_before(1)
    # Only texts that can lose a line are shuffled.
    whole = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    losing, others = split_rows(whole, "key", bitmap_parts(dropped, "key"))
    text = F.col("doc")[text_column].cast("string")
    shorter = F.coalesce(_shortened(F.when(F.col("dropped").isNotNull(), text), F.col("dropped")), text)

    def finished(rows: DataFrame, text: Column, removed: Column) -> DataFrame:
        kept = ((text if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns if c != count_column)
        return rows.select(*kept, removed.alias(count_column))

    losing = finished(losing.join(dropped, "key", "left"), shorter, F.coalesce(F.size("dropped"), F.lit(0)))
    return losing.union(finished(others, text, F.lit(0)))


@F.arrow_udf(StringType())
def _shortened(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines at the ``dropped`` places; null where the text is."""
    rest = []
    for whole, places in zip(text.to_pylist(), dropped.to_pylist()):
        gone = set(places or ())
        rest.append(None if whole is None else "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone))
    return pa.array(rest, pa.string())


_SIGNED = "key long, place int, rep long, n_shingles long, bands array<long>"


def _line_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return character_shingles(data, offsets[:-1], offsets[1:])
