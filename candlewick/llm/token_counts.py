"""Token counts per document from pieces counted once per distinct pre-token.

A byte-level BPE tokenizer never merges across the start of a white-space
run, so a text's count is the sum over its pre-tokens (a word with what
precedes it), and a pre-token has the same count wherever it stands.

The most frequent pre-tokens of all documents (a table of fixed size) are
counted up front and summed where a document is read.  The others travel to
the task that owns the pre-token, are counted there once, and their counts go
back to the documents as sums.  No token ids are kept anywhere.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.staging import Staging

# Size of the table of frequent pre-tokens, and the longest one in it.
FREQUENT = 300_000
FREQUENT_CHARS = 48
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Runs of white space, white space at either end, or the mark used below.
_UNEVEN = re.compile(f"[{_SPACE}][{_SPACE}]|^[{_SPACE}]|[{_SPACE}]$|\\x00")
_PRE_TOKEN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def pre_tokens(text: str) -> Counter[str]:
    """Pre-tokens of a text with their frequencies, in the short form that ``spelled`` undoes.

    A word after a space stands without it; a word after a line break keeps
    the break.  Other pre-tokens follow a NUL.
    """
    if not text:
        return Counter()
    if _UNEVEN.search(text):
        return Counter("\0" + x for x in _PRE_TOKEN.findall(text))
    first, _, rest = text.replace("\n", " \n").partition(" ")
    found = Counter(rest.split(" ")) if rest else Counter()
    found["\0" + first] += 1
    return found


def spelled(short: str) -> str:
    if short[:1] == "\0":
        return short[1:]
    return short if short[:1] == "\n" else " " + short


def piece_counts(tokenizer: Tokenizer, short: list[str]) -> list[int]:
    """Number of pieces of each pre-token, as the tokenizer splits it by default."""
    counts = []
    for first in range(0, len(short), 10_000):
        some = [spelled(s) for s in short[first : first + 10_000]]
        counts += [len(x.ids) for x in tokenizer.encode_batch(some, add_special_tokens=False)]
    return counts


def new_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, for whole texts."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """The same, parsed once per process."""
    return new_tokenizer(definition)


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``tokenizer_file`` is a byte-level BPE definition for the ``tokenizers``
    library, read on the driver.  Counts equal the library's own for the whole
    text without added special tokens.  A null text counts as empty: 0 bytes,
    0 tokens.  Repeated rows are returned as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    staging = Staging(docs.sparkSession, "token-counts")
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    often = staging.keep(
        texts.select("text").mapInArrow(_frequencies, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n")),
        "frequencies",
    )
    short = [row.pre_token for row in often.where(F.col("n") > _floor(often)).select("pre_token").toLocalIterator()]
    frequent = context.broadcast(dict(zip(short, piece_counts(load_tokenizer(definition), short))))
    shared = context.broadcast(definition)

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            ids = batch.column("id")
            for first in range(0, len(batch), 256):
                rows: list[int] = []
                texts_, bytes_, copies, rare, pieces = [], [], [], [], []
                for i, text in enumerate(batch.column("text").slice(first, 256).to_pylist(), first):
                    raw = (text or "").encode()
                    digest = crc32(raw)
                    total = 0
                    for word, n in pre_tokens(text or "").items():
                        count = known.get(word)
                        if count is None:
                            rows.append(i)
                            texts_.append(digest)
                            bytes_.append(0)
                            copies.append(0)
                            rare.append(word)
                            pieces.append(n)
                        else:
                            total += n * count
                    rows.append(i)
                    texts_.append(digest)
                    bytes_.append(len(raw))
                    copies.append(1)
                    rare.append(None)
                    pieces.append(total)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(rows, pa.int64())),
                        pa.array(texts_, pa.int64()),
                        pa.array(bytes_, pa.int64()),
                        pa.array(copies, pa.int64()),
                        pa.array(rare, pa.string()),
                        pa.array(pieces, pa.int64()),
                    ],
                    ["id", "digest", "n_bytes", "copies", "pre_token", "n"],
                )

    def count_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; threads beyond it would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(shared.value)
        last, last_count = None, 0
        for batch in batches:
            words = batch.column("pre_token").dictionary_encode()
            names = words.dictionary.to_pylist()
            counts = piece_counts(tokenizer, [w for w in names if w != last])
            if last in names:
                counts.insert(names.index(last), last_count)
            if names:
                last, last_count = names[-1], counts[-1]
            each = pa.array(counts, pa.int64()).take(words.indices).fill_null(1)
            n = pc.multiply(each, batch.column("n"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "digest", "n_bytes", "copies")), n],
                ["id", "digest", "n_bytes", "copies", "n"],
            )

    columns = f"id {id_type}, digest long, n_bytes long, copies long"
    found = texts.mapInArrow(count_frequent, f"{columns}, pre_token string, n long")
    # A document's own row goes anywhere; equal pre-tokens meet, side by side.
    owner = F.when(F.col("pre_token").isNull(), F.xxhash64("id", "digest")).otherwise(F.xxhash64("pre_token"))
    found = found.repartition(owner).sortWithinPartitions("pre_token")
    counted = found.mapInArrow(count_rare, f"{columns}, n long")
    summed = counted.groupBy("id", "digest").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum("copies").alias("copies"), F.sum("n").alias("n")
    )
    return summed.select(
        F.col("id").alias(id_column),
        "n_bytes",
        (F.col("n") / F.col("copies")).cast("long").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _floor(frequencies: DataFrame) -> int:
    """The smallest frequency that at most ``FREQUENT`` pre-tokens exceed, from a table of one row per frequency."""
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    steps = frequencies.groupBy("n").agg(F.count("*").alias("words"))
    steps = steps.withColumn("more", F.coalesce(F.sum("words").over(above), F.lit(0))).where(F.col("more") <= FREQUENT)
    # If all fit, so does the rarest.
    return steps.agg(F.min(F.when(F.col("more") + F.col("words") > FREQUENT, F.col("n")))).first()[0] or 0


def _commonest(seen: Counter[str]) -> Counter[str]:
    """At most ``FREQUENT`` entries: those seen more often than the rest, and more than once."""
    floor = sorted(seen.values(), reverse=True)[FREQUENT] if len(seen) > FREQUENT else 1
    return Counter({word: n for word, n in seen.items() if n > floor})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent short pre-tokens of a partition; the table they feed only steers work.

    Rare ones are forgotten on the way, which bounds a task's memory.
    """
    seen: Counter[str] = Counter()
    for batch in batches:
        for first in range(0, len(batch), 256):
            for text in batch.column("text").slice(first, 256).to_pylist():
                seen.update(pre_tokens(text or ""))
                if len(seen) > 3 * FREQUENT:
                    seen = _commonest(seen)
    top = [(word, n) for word, n in _commonest(seen).items() if len(word) <= FREQUENT_CHARS]
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["pre_token", "n"]
    )
