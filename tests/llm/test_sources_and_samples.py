"""Resampling, source audit and fingerprints against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlewick.llm import fingerprints as fp
from candlewick.llm import source_audit
from candlewick.llm.resampling import resample
from candlewick.llm.source_audit import source_divergence

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(1, 4))) for _ in range(60)]


def prose(words: int) -> str:
    parts = (RANDOM.choice(WORDS) + RANDOM.choice(["", ",", ".", "", "-" + RANDOM.choice(WORDS)]) for _ in range(words))
    return "".join(part + RANDOM.choice([" ", " ", " ", "\n"]) for part in parts).title()


TEXTS = [None, "", " \n\n ", "x", "A\0b a\0 a7 _a", "one-one One", "7" * 50 + " \U0001f600\U0001f600x é"]
TEXTS += [prose(RANDOM.choice([3, 30, 200])) for _ in range(60)]
TEXTS += [TEXTS[-1], TEXTS[-2].upper(), "ab " * 30_000]
LANGS = ["en", "de", None]


@pytest.fixture(scope="module")
def rows():
    found = [(i * 3, t, LANGS[i % 7 % 3], RANDOM.choice(["s1", "s1", "s2", "", None, "s3"])) for i, t in enumerate(TEXTS)]
    return [*found, (3 * len(found), None, "xx", "alone"), found[12]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns whose names the operators also use inside.
    return made.withColumns({c: F.lit("x") for c in ("id", "hash", "rank", "score", "term", "pos", "n", "part")}).repartition(3)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, docs, rows, longest):
    target = [prose(40), "one two three", None, "a b"]

    def features(text: str | None) -> list[int]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
        runs = (" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        return [crc32(run.encode()) % 10_000 for run in runs]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    in_s, in_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (in_s + 10_000) / ((s[b] + 1) * (in_t + 10_000)))) for b in s}
    expected = []
    for doc_id, text, *_ in rows:
        found = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        words = len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text or ""))
        expected.append([doc_id, len(found), weight, weight + noise, words >= 20])
    eligible = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0]))
    for row in expected:
        row[4] = None
    for rank, row in enumerate(eligible[: 30 * len(eligible) // 100], 1):
        row[4] = rank
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    found = resample(docs, wanted, percent=30, longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(tuple(r)) for r in expected)


def test_source_divergence_equals_a_plain_version(docs, rows):
    least, top = 4, 5
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    expected = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for source in sources:
            pairs = [(-sum(abs(own[source][t] - own[s][t]) for t in kept), s.encode()) for s in sources if s != source]
            more = [(whole[t] - own[source][t], t.encode()) for t in kept if counts[lang, source][t] and own[source][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                expected |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    found = [tuple(r) for r in source_divergence(docs, least_docs=least, top_terms=top).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_rare_terms_travel_as_hashes_in_small_rows():
    texts = [" ".join(f"{chr(97 + i)}x{'abcdefghij'[j % 10]}{chr(97 + j // 10 % 26)}{chr(97 + j // 260)}" for j in range(5000)) for i in range(8)]
    texts += ["common words, common"] * 5
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 12 + ["de"], "text": texts})
    (sent,) = source_audit._hashed_documents(iter([batch]))
    assert max(map(len, sent["hashes"].to_pylist())) < 1000
    docs = Counter(np.concatenate([np.frombuffer(x, np.uint32) for x in sent["docs"].to_pylist()]).tolist())
    assert docs == {1: 8 * 5000 + 2, 4: 2}
    kept = source_audit._common_hashes(4)
    assert sum(len(kept(pa.Table.from_batches([sent.slice(i, 1)] * 2))) for i in range(len(sent))) == 2


def test_edited_texts_and_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fp.compare_with_edits(docs).collect()}
    order = sorted({r[0]: r[1] or "" for r in rows}.items(), reverse=True)
    assert fp.compare_with_edits(docs).count() == len(rows)
    near = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        if text == after:
            assert row.near_next == 1
        elif len(text) > 400 and text.lower() != after.lower():
            near.append((row.near_edited, row.near_next))
    assert sum(a for a, _ in near) / len(near) > 0.35 > 0.2 > sum(b for _, b in near) / len(near)


def test_fingerprints_follow_inserted_and_deleted_paragraphs(spark):
    paragraphs = [prose(30).replace("\n", " ") for _ in range(6)]
    versions = {
        "whole": paragraphs,
        "turned": paragraphs[::-1],
        "shorter": paragraphs[:2] + paragraphs[3:],
        "part": [paragraphs[2]],
        "repeated": [*paragraphs, paragraphs[2]],
    }
    texts = spark.createDataFrame([(k, "\n".join(v)) for k, v in versions.items()], "name string, text string")
    prints = fp.fingerprints(texts, ["name"]).groupBy().pivot("name", list(versions)).agg(F.first("fingerprint"))
    row = prints.select(
        "*",
        fp.with_paragraphs(F.col("shorter"), F.col("part")).alias("inserted"),
        fp.without_paragraphs(F.col("whole"), F.col("part")).alias("deleted"),
        fp.likeness(F.col("whole"), F.col("turned")).alias("same"),
        fp.likeness(F.col("whole"), F.col("shorter")).alias("near"),
        fp.likeness(F.col("whole"), F.col("repeated")).alias("more"),
    ).first()
    assert row.whole == row.turned == row.inserted != row.repeated
    assert row.deleted == row.shorter
    assert row.same == 1 and 0.7 < row.near < 1 and 0.7 < row.more < 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert fp.compare_with_edits(none).count() == resample(none, none).count() == source_divergence(none).count() == 0
    assert resample(docs, none).count() == docs.count()
