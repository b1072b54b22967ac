"""Personal data: fixed patterns, and identifiers that their context gives away.

The fixed patterns' findings are seeds.  The word before a finding and the two
words before it each form a lexical pattern; Spark scores patterns by the share of known identifiers among
all that follow them, identifiers by their patterns, and so on for a few
passes.  Patterns with a high score then mark the unknown identifiers that
follow them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm.spans import FINDINGS
from candlewick.llm.staging import Staging

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"
PASSES = 2
# A pattern is trusted when this many different identifiers follow it and this share of them is known.
LEAST_SUPPORT = 5
LEAST_SCORE = 0.8
# Characters before an identifier in which its context is looked for, and the shortest identifier.
CONTEXT_CHARS = 80
LEAST_CHARS = 5

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_EDGES = "\"'()[]{}<>,.;:!?|*"


def fixed_findings(text: str) -> list[tuple[int, int, int]]:
    """``(start, stop, rank)`` of e-mail addresses, IPv4 addresses, card and phone numbers."""
    found = []
    if "@" in text:
        free = 0
        for m in _DOMAIN.finditer(text):
            free = max(free, text.rfind("@", free, m.start()) + 1)
            before = text[free : m.start()]
            size = len(before) - len(before.rstrip(_LOCAL_PART))
            if size:
                found.append((m.start() - size, m.end(), 0))
            free = m.end() if size else m.start() + 1
    if _ANY_DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split(".")):
                found.append((m.start(), m.end(), 1))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    found.append((m.start(), m.end(), 3))
    return sorted(found)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _frequencies(text: str) -> Counter[str]:
    """How often each word and each two words in a row stand in a text."""
    words = text.lower().split()
    return Counter(words) + Counter(map(" ".join, zip(words, words[1:])))


def _contexts(text: str, start: int) -> list[str]:
    """The word before ``start`` and the two words before it, as far as they exist and hold no digit."""
    words = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-2:]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1) if not _ANY_DIGIT.search("".join(words[-n:]))]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Known findings and other words with a digit, each with the patterns before it."""
    found = [(start, stop, True) for start, stop, _ in known]
    if _ANY_DIGIT.search(text):
        taken = iter(known)
        last = next(taken, None)
        for m in _WITH_DIGIT.finditer(text):
            start = m.end() - len(m[0].lstrip(_EDGES))
            stop = start + len(m[0].strip(_EDGES))
            while last and last[1] <= start:
                last = next(taken, None)
            if stop - start >= LEAST_CHARS and not (last and last[0] < stop):
                found.append((start, stop, False))
    near = [(start, stop, seed, patterns) for start, stop, seed in found if (patterns := _contexts(text, start))]
    often = _frequencies(text) if near else {}
    return [
        {
            "start": start,
            "stop": stop,
            # A label may be glued to its identifier and is no word by itself then.
            "patterns": [{"pattern": p, "uses": max(1, often.get(p, 1))} for p in patterns],
            "instance": text[start:stop],
            "seed": seed,
        }
        for start, stop, seed, patterns in near
    ]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and ``findings`` (see ``candlewick.llm.spans``).

    Kinds are those of ``KINDS`` and ``LEARNED``.  A null text counts as
    empty.  Repeated rows are returned as often as they occur.
    """
    staging = Staging(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    place = "struct<start:long,stop:long,patterns:array<struct<pattern:string,uses:long>>,instance:string,seed:boolean>"
    ddl = f"id {id_type}, fixed {FINDINGS}, near array<{place}>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, near = [], []
            for text in batch.column("text").to_pylist():
                known = fixed_findings(text or "")
                fixed.append([{"start": a, "stop": b, "rank": r, "kind": KINDS[r]} for a, b, r in known])
                near.append(candidates(text or "", known))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fixed, schema.field("fixed").type), pa.array(near, schema.field("near").type)], schema=schema
            )

    scanned = staging.keep(texts.mapInArrow(scan, ddl).withColumn("row", F.monotonically_increasing_id()), "scanned")
    places = scanned.select("row", F.explode("near").alias("near")).select("row", "near.*")
    places = places.select("*", F.inline("patterns")).drop("patterns")
    trusted = trusted_patterns(places, staging)
    learned = places.where("NOT seed").join(trusted, "pattern")
    learned = learned.groupBy("row").agg(
        F.collect_set(F.struct("start", "stop", F.lit(len(KINDS)).alias("rank"), F.lit(LEARNED).alias("kind"))).alias("learned")
    )
    return scanned.select("row", "id", "fixed").join(learned, "row", "left").select(
        F.col("id").alias(id_column),
        F.array_sort(F.concat("fixed", F.coalesce("learned", F.array().cast(FINDINGS)))).alias("findings"),
    )


def trusted_patterns(places: DataFrame, staging: Staging) -> DataFrame:
    """The ``pattern``s whose instances are known or follow other such patterns, and that little else follows."""
    in_text = places.groupBy("row", "pattern").agg(F.count("*").alias("identifiers"), F.max("uses").alias("uses"))
    share = F.sum("identifiers") / F.sum(F.greatest("identifiers", "uses"))
    followed = staging.keep(in_text.groupBy("pattern").agg(share.alias("share")), "followed")
    edges = places.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    edges = staging.keep(edges.select("pattern", F.xxhash64("instance").alias("instance"), "seed"), "edges")
    # Patterns with few instances can't be trusted and only cost joins.
    wide = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SUPPORT)
    edges = staging.keep(edges.join(staging.keep(wide.select("pattern"), "wide"), "pattern", "left_semi"), "kept")
    belief = edges.select("instance", F.col("seed").cast("double").alias("belief")).groupBy("instance").agg(F.max("belief").alias("belief"))
    for _ in range(PASSES):
        belief = staging.keep(belief, "belief")
        scores = edges.join(belief, "instance").groupBy("pattern").agg(F.avg("belief").alias("score"))
        scores = staging.keep(scores, "scores")
        belief = edges.join(scores, "pattern").groupBy("instance").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score"))).alias("belief")
        )
    return scores.join(followed, "pattern").where(F.col("score") * F.col("share") >= LEAST_SCORE).select("pattern")
