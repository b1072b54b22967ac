"""Groups of similar texts: banding, exact verification, union-find.

Works on *classes*, one for each distinct shingle set, so that copies are
never compared with each other.  Classes that share a band, directly or
through others, form a family; inside a family every pair is compared on its
full sets.  Many small families share a task.  Large ones are dealt into
blocks, one task for a pair of blocks, and compared with a matrix product.  Each
task returns a spanning forest of the links that it confirms, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bitmap import bitmap_parts, possible_rows
from candlewick.llm.components import connected_components
from candlewick.llm.shingles import distinct_per_row, mix64, text_blocks
from candlewick.llm.staging import Staging

# A task compares two blocks of about so many classes and shingles each.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 400_000
# Families of up to so many classes are compared pair by pair.
FEW_CLASSES = 24
# Shingles that are looked up at once.
LOOKUPS = 1 << 20
# Columns of the incidence matrix that are multiplied at once.
MATRIX_COLUMNS = 4096

Shingler = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def similar_groups(
    classes: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    shingler: Shingler,
    percent: int,
    staging: Staging,
) -> DataFrame:
    """Columns ``node`` and ``component`` for the classes that have a link.

    ``classes`` has ``rep`` (long), ``n_shingles`` and ``bands``; repeated rows
    do no harm.
    ``texts_of`` is given a stored table with the column ``rep`` and returns
    ``rep`` and ``text`` for it.  Two classes are linked when
    ``100 * |A & B| >= percent * |A | B|``.
    """
    families = _families(classes, staging)
    links = _confirmed_links(texts_of(families), families, shingler, percent)
    return connected_components(staging.keep(links, "links"), staging, "merged")


def _families(classes: DataFrame, staging: Staging) -> DataFrame:
    """``rep``, ``family`` and ``block``s of the classes that share a band with another."""
    members = classes.select("rep", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    shared = staging.keep(shared.select("band", "low"), "shared")
    # Most bands are nobody else's; only rows that can have a partner are shuffled again.
    meets = possible_rows(members, "band", bitmap_parts(shared, "band")).join(shared, "band").where("rep != low")
    found = connected_components(meets.select("rep", "low"), staging, "families")
    sized = possible_rows(classes.select("rep", "n_shingles"), "rep", bitmap_parts(found, "node"))
    found = found.join(sized, found.node == sized.rep).groupBy("rep").agg(
        F.min("component").alias("family"), F.max("n_shingles").alias("n_shingles")
    )
    found = staging.keep(found, "members")
    sizes = found.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = found.join(sizes, "family").select(
        "rep", "family", "n_shingles", "blocks", F.pmod(F.xxhash64("rep"), F.col("blocks")).alias("block")
    )
    return staging.keep(dealt, "dealt")


def _confirmed_links(texts: DataFrame, families: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    whole = families.where("blocks = 1").agg(F.count("*").alias("classes"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("shingles"))
    whole = whole.first()
    # Families of one block are handed out in batches as large as a block.
    batches = 1 + max(whole.classes // BLOCK_CLASSES, whole.shingles // BLOCK_SHINGLES)
    batch = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(batches)))
    sets = texts.join(families, "rep").withColumn("batch", batch)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "rep", "batch", "family", F.when(F.col("batch").isNull(), F.col("family")).alias("alone"), "block", "text",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
    )

    def compare(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        hashes, rows = [], []
        for first, _, data, offsets in text_blocks(pa.concat_arrays(table.column("text").chunks)):
            h, r = _distinct(*shingler(data, offsets))
            hashes.append(h)
            rows.append(r + first)
        hashes, rows = np.concatenate(hashes), np.concatenate(rows)
        if table.column("batch")[0].is_valid:
            a, b = _links_in_families(hashes, rows, table.column("family").to_numpy(), percent)
        else:
            blocks = table.column("block").to_numpy()
            left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
            a, b = _links(hashes, rows, blocks == left, blocks == right, percent)
        return pa.table({"a": reps[a], "b": reps[b]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return pairs.groupBy("batch", "alone", "left", "right").applyInArrow(compare, "a long, b long")


def _links_in_families(hashes: np.ndarray, rows: np.ndarray, family: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links inside each of many families; ``hashes`` are sorted by row."""
    n = len(family)
    size = np.bincount(rows, minlength=n)
    order = np.argsort(family, kind="stable")
    family = family[order]
    start = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
    members = np.diff(np.append(start, n))
    found = []
    for first, many in zip(start[members > FEW_CLASSES].tolist(), members[members > FEW_CLASSES].tolist()):
        own = np.zeros(n, bool)
        own[order[first : first + many]] = True
        here = own[rows]
        found.append(_links(hashes[here], rows[here], own, own, percent))
    few = np.repeat(members <= FEW_CLASSES, members)
    pairs = [
        np.stack([order[:-d], order[d:]])[:, (family[d:] == family[:-d]) & few[d:]]
        for d in range(1, min(n, int(members[members <= FEW_CLASSES].max(initial=1))))
    ]
    left, right = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
    # Sets of very different size can't be similar; the smaller one is looked up in the larger.
    swap = size[left] > size[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    near = (size[left] > 0) & (100 * size[left] >= percent * size[right])
    left, right = left[near], right[near]
    common = np.zeros(len(left), np.int64)
    begin = np.cumsum(size) - size
    known = np.sort(_in_row(hashes, rows))
    cuts = np.searchsorted(np.cumsum(size[left]), np.arange(LOOKUPS, size[left].sum() + LOOKUPS, LOOKUPS))
    bounds = np.append(0, cuts + 1)
    for a, b in zip(bounds[:-1], bounds[1:]):
        many = size[left[a:b]]
        pair = np.repeat(np.arange(len(many)), many)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + begin[left[a:b]][pair]
        asked = _in_row(hashes[at], right[a:b][pair])
        place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        common[a:b] = np.bincount(pair, known[place] == asked, len(many))
    similar = 100 * common >= percent * (size[left] + size[right] - common)
    found.append((left[similar], right[similar]))
    return _forest(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]), n)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row, cut to 44 bits so that row and hash sort as one number."""
    if len(rows) and rows[-1] >= 1 << 20:
        return distinct_per_row(hashes, rows)
    both = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    return both & np.uint64((1 << 44) - 1), (both >> np.uint64(44)).astype(np.int64)


def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A hash of each shingle together with its row."""
    return mix64(hashes ^ mix64(rows.astype(np.uint64) + np.uint64(1)))


def _links(
    hashes: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between the rows of two blocks, by full sets."""
    n = len(left)
    sizes = np.bincount(rows, minlength=n)
    _, element, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = uses[element] > 1
    _, element = np.unique(element[shared], return_inverse=True)
    order = np.argsort(element, kind="stable")
    element, rows = element[order], rows[shared][order]
    lefts, rights = np.flatnonzero(left), np.flatnonzero(right)
    common = np.zeros((len(lefts), len(rights)), np.int64)
    columns = int(element[-1]) + 1 if len(element) else 0
    for start in range(0, columns, MATRIX_COLUMNS):
        a, b = np.searchsorted(element, [start, start + MATRIX_COLUMNS])
        part = np.zeros((n, min(MATRIX_COLUMNS, columns - start)), np.float32)
        part[rows[a:b], element[a:b] - start] = 1
        common += np.rint(part[lefts] @ part[rights].T).astype(np.int64)
    union = sizes[lefts][:, None] + sizes[rights][None, :] - common
    i, j = np.nonzero((common > 0) & (100 * common >= percent * union))
    return _forest(lefts[i], rights[j], n)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(k)
    return a[kept], b[kept]
