"""How the vocabularies of the sources of a language diverge.

Most different terms of a corpus are rare, and a language keeps only those that
many of its documents hold.  So the texts are read twice:

* first, documents are counted by short hashes of language and term.  A hash
  that too few documents hold can't belong to a kept term;
* then the terms of the other hashes are counted by language and source, as
  text, which also tells apart terms that share a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.bitmap import bitmap_parts, collected, contains
from candlewick.llm.shingles import lower_case, mix64, span_hashes, text_blocks, word_spans
from candlewick.llm.staging import Staging

# Terms of documents that a task remembers before it hands on their counts.
MOST_REMEMBERED = 4_000_000
# Shares are whole billionths.
WHOLE = 1_000_000_000
# Numbers in one matrix of shares.
MATRIX_CELLS = 1_000_000
# Hashes of 42 bits: the upper 10 name one of the parts that are summed up apart, the lower 32 are sent.
HASH_BITS, SENT_BITS = 42, 32
# A-Z are in lower case by then.
_OUTSIDE_TERMS = np.array([b < 97 or 122 < b < 128 for b in range(256)])


class _Terms:
    """All terms of a block of texts: bytes, spans, rows, hashes, and hashes that differ between languages."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> None:
        self.data = lower_case(data)
        self.start, self.end, self.row = word_spans(self.data, offsets, _OUTSIDE_TERMS)
        self.hash = span_hashes(self.data, self.start, self.end)
        salts = {lang: crc32(lang.encode()) for lang in set(langs)}
        salt = np.array([salts[lang] for lang in langs], np.uint64)
        self.in_lang = mix64(self.hash ^ salt[self.row])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Terms, pa.RecordBatch]]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            rows = batch.slice(first, end - first)
            yield _Terms(data, offsets, rows.column("lang").to_pylist()), rows


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _hashed_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by hash of language and term, the hashes of a part in one row."""
    seen, size = [], 0
    for terms, _ in _blocks(batches):
        # Sorted by hash, then document, each document once.
        row_bits = np.uint64(64 - HASH_BITS)
        pairs = np.sort((terms.in_lang << row_bits) | terms.row.astype(np.uint64))
        seen.append(pairs[_runs(pairs)] >> row_bits)
        size += len(seen[-1])
        if size >= MOST_REMEMBERED:
            yield _dealt(np.sort(np.concatenate(seen)))
            seen, size = [], 0
    if size:
        yield _dealt(np.sort(np.concatenate(seen)))


def _dealt(hashes: np.ndarray) -> pa.RecordBatch:
    at = _runs(hashes)
    docs = np.diff(np.append(at, len(hashes))).astype(np.uint32)
    hashes = hashes[at]
    part = (hashes >> np.uint64(SENT_BITS)).astype(np.int32)
    first = _runs(part)
    sent = zip(np.split(hashes.astype(np.uint32), first[1:]), np.split(docs, first[1:]))
    hashes, docs = zip(*((h.tobytes(), n.tobytes()) for h, n in sent))
    return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(hashes), pa.array(docs)], ["part", "hashes", "docs"])


def _common_hashes(least_docs: int) -> Callable[[pa.Table], pa.Table]:
    def common(table: pa.Table) -> pa.Table:
        hashes, docs = (
            np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column(c)]) for c in ("hashes", "docs")
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        at = _runs(hashes)
        hashes = hashes[at][np.add.reduceat(docs[order].astype(np.int64), at) >= least_docs]
        return pa.table({"hash": (table.column("part")[0].as_py() << SENT_BITS) + hashes.astype(np.int64)})

    return common


class _Counts:
    """Documents and occurrences of each term in each language and source."""

    def __init__(self) -> None:
        self.names: dict[int, str] = {}
        self.groups: dict[tuple[str, str], int] = {}
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, terms: _Terms, use: np.ndarray, groups: list[tuple[str, str]]) -> None:
        """Count the terms at the places ``use``; ``groups`` are the language and source of each row."""
        hashes, at, code = np.unique(terms.hash[use], return_index=True, return_inverse=True)
        for h, a, b in zip(hashes.tolist(), terms.start[use[at]].tolist(), terms.end[use[at]].tolist()):
            if h not in self.names:
                self.names[h] = terms.data[a:b].tobytes().decode("utf-8", "replace")
        pair, n = np.unique(terms.row[use] * max(1, len(hashes)) + code, return_counts=True)
        row, code = np.divmod(pair, max(1, len(hashes)))
        group = np.array([self.groups.setdefault(g, len(self.groups)) for g in groups], np.int64)
        self.found.append((hashes[code], group[row], n))
        self.size += len(n)

    def batch(self) -> pa.RecordBatch:
        hashes, group, n = (np.concatenate(part) for part in zip(*self.found))
        names, code = np.unique(hashes, return_inverse=True)
        pair, at = np.unique(code * len(self.groups) + group, return_inverse=True)
        code, group = np.divmod(pair, len(self.groups))
        langs, sources = (pa.array(x, pa.string()) for x in zip(*self.groups))
        terms = pa.array([self.names[h] for h in names.tolist()], pa.string())
        return pa.RecordBatch.from_arrays(
            [
                langs.take(pa.array(group)),
                sources.take(pa.array(group)),
                terms.take(pa.array(code)),
                pa.array(np.bincount(at, n, len(pair)).astype(np.int64)),
                pa.array(np.bincount(at, minlength=len(pair))),
            ],
            ["lang", "source", "term", "n", "docs"],
        )


def frequent_terms(docs: DataFrame, least_docs: int, staging: Staging) -> DataFrame:
    """Columns ``lang``, ``source``, ``term``, ``n`` and ``in_lang``, the occurrences in the source and the language.

    Only terms that ``least_docs`` documents of the language hold.  ``docs`` has
    the columns ``lang``, ``source`` and ``text`` without nulls.
    """
    hashed = docs.select("lang", "text").mapInArrow(_hashed_documents, "part int, hashes binary, docs binary")
    common = hashed.groupBy("part").applyInArrow(_common_hashes(least_docs), "hash long")
    bits = docs.sparkSession.sparkContext.broadcast(collected(bitmap_parts(common, "hash")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for terms, rows in _blocks(batches):
            use = np.flatnonzero(contains(bits.value, terms.in_lang))
            if len(use):
                counts.add(terms, use, list(zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())))
            if counts.size >= MOST_REMEMBERED:
                yield counts.batch()
                counts = _Counts()
        if counts.size:
            yield counts.batch()

    found = docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    # A task's counts are sums already; dealt by term, they need no second shuffle for the whole language.
    summed = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    whole = Window.partitionBy("lang", "term")
    summed = summed.withColumns({"in_lang": F.sum("n").over(whole), "in_docs": F.sum("docs").over(whole)})
    return staging.keep(summed.where(F.col("in_docs") >= least_docs).drop("docs", "in_docs"), "terms")


def _share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """Smoothed share in whole billionths, at least 1; exact at any size."""
    above = (count + smoothing).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    parts = F.call_function("div", above, (total + smoothing * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, parts + 1).otherwise(1)


def source_divergence(
    docs: DataFrame,
    least_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Columns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A term is a run of letters or characters beyond ASCII, A-Z in lower case.
    A language keeps the terms that at least ``least_docs`` of its documents
    hold; their smoothed shares, in billionths, describe each source of the
    language and the language itself.

    * Part ``pair``: ``item`` is another source of the language and ``value``
      the sum of the differences between the two over all kept terms.
    * Part ``term``: ``item`` is a kept term that the source uses more than its
      language does and ``value`` by how much, for the first ``top_terms``.

    ``rank`` counts from 1 within source and part by falling value, ties by item.
    Nulls count as empty texts and names.  A language without kept terms has
    pairs of value 0; one with a single source has none.
    """
    staging = Staging(docs.sparkSession, "source-audit")
    named = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()))
    used = frequent_terms(texts, least_docs, staging)

    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = staging.keep(groups.fillna(0), "groups")

    p = _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)
    q = _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"), smoothing)
    shares = used.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", p.alias("p"), q.alias("q"))
    best = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    # The terms of a language are dealt into parts whose matrix of shares stays small.
    parts = F.ceil(F.count("*").over(Window.partitionBy("lang")) * (F.col("terms") + 1) / MATRIX_CELLS)
    unused = _share(F.lit(0), F.col("total"), F.col("terms"), smoothing)
    sources = staging.keep(groups.select("lang", "source", unused.alias("p"), parts.alias("parts")), "sources")
    rest = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "source", F.lit(None).cast("string").alias("term"), "p")
    dealt = shares.join(sources.select("lang", "source", "parts"), ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"), "source", "term", "p"
    )
    halves = dealt.union(rest).groupBy("lang", "part").applyInArrow(_differences, "lang string, a string, b string, value long")
    halves = staging.keep(halves.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "pairs")
    pairs = halves.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        halves.select("lang", "b", "a", "value")
    )
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(best.withColumn("part", F.lit("term")).select(*columns))


def _differences(table: pa.Table) -> pa.Table:
    """Sums of the differences between every two sources over the terms of one part."""
    table = table.combine_chunks()
    term = table.column("term")
    rest = table.filter(term.is_null())
    used = table.filter(term.is_valid())
    names = rest.column("source").to_pylist()
    row = {name: i for i, name in enumerate(names)}
    sources = used.column("source").combine_chunks().dictionary_encode()
    terms = used.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(rest.column("p").to_numpy()[:, None], len(terms.dictionary), axis=1)
    at = np.array([row[name] for name in sources.dictionary.to_pylist()], np.int64)[sources.indices.to_numpy()]
    shares[at, terms.indices.to_numpy()] = used.column("p").to_numpy()
    a, b = np.triu_indices(len(names), 1)
    value = np.concatenate([np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(names))] or [np.zeros(0)])
    return pa.table(
        {
            "lang": pa.array(rest.column("lang").to_pylist()[:1] * len(a), pa.string()),
            "a": pa.array([names[i] for i in a], pa.string()),
            "b": pa.array([names[i] for i in b], pa.string()),
            "value": pa.array(value, pa.int64()),
        }
    )
