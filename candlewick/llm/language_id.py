"""Language identification by sparse logistic regression on character n-grams.

Texts are lower-cased and described by hashed n-grams of one to three
characters, weighted by frequency and inverse document frequency.  A
multinomial logistic regression with elastic-net penalties is trained by
follow-the-regularised-leader, and its confidence is calibrated with one
temperature on texts that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from candlewick.llm.staging import Staging

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
# The regression is fitted on about so many texts of each language at most, drawn by a hash of id and text.
SAMPLE = 800
EPOCHS = 3
ALPHA, BETA = 0.2, 1.0
L1, L2 = 0.05, 0.01
# A text's frequencies are shares of its n-grams, scaled to a convenient size.
SCALE = 100.0
UNKNOWN = "und"
BLOCK_CHARS = 1 << 19

_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def confidence(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of each row of weighted sums, and its probability."""
        p = _softmax((sums + self.bias) / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(p)), best]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gram_blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    """Yield ``(first, end, starts, buckets)`` for runs of texts: where each text's characters start,
    and for each length of n-gram the bucket at every character."""
    first = 0
    while first < len(texts):
        parts, size, end = [], 0, first
        while end < len(texts) and (size < BLOCK_CHARS or end == first):
            # The ends keep a text's n-grams apart from the next text.
            parts.append((texts[end] or "").lower() + "\n\n")
            size += len(parts[-1])
            end += 1
        chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        buckets, key = [], np.zeros(len(chars), np.uint32)
        for n in GRAMS:
            key[: len(chars) - n + 1] += chars[n - 1 :] * _FACTORS[n - 1]
            buckets.append((((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)) >> np.uint32(16)).astype(np.int32))
        yield first, end, starts, buckets
        first = end


def _counts(starts: np.ndarray, buckets: list[np.ndarray], i: int) -> np.ndarray:
    """How often each bucket occurs in the i-th text of a block."""
    return np.bincount(np.concatenate([b[starts[i] : starts[i + 1] - 2] for b in buckets]), minlength=BUCKETS)


def train_language_model(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Learn from all rows with a text and a language.

    Document frequencies cover every row; the regression is fitted on a
    sample of ``SAMPLE`` texts for each language.  Without any such row the
    model knows no language.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string")
    place = F.pmod(F.xxhash64(F.col(id_column), text), F.lit(1_000_000)) / 1_000_000
    texts = docs.select(text.alias("text"), F.col(lang_column).cast("string").alias("lang"), place.alias("place"))
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row.lang: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    wanted = spark.createDataFrame([(k, min(1.0, SAMPLE / n)) for k, n in sizes.items()], "lang string, share double")
    drawn = texts.join(F.broadcast(wanted), "lang").select("text", "lang", (F.col("place") < F.col("share")).alias("drawn"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            langs, chosen = batch.column("lang").to_pylist(), batch.column("drawn").to_pylist()
            for first, end, starts, buckets in gram_blocks(batch.column("text").to_pylist()):
                for i in range(first, end):
                    has = np.zeros(BUCKETS, bool)
                    for b in buckets:
                        has[b[starts[i - first] : starts[i - first + 1] - 2]] = True
                    seen += has
                    if chosen[i]:
                        n = _counts(starts, buckets, i - first)
                        at = np.flatnonzero(n)
                        yield _described([langs[i]], at, n[at])
        at = np.flatnonzero(seen)
        yield _described([None], at, seen[at])

    described = drawn.mapInArrow(describe, "lang string, bucket array<int>, n array<long>")
    # The texts are read once: sampled ones are stored as they are, the others as each task's document counts.
    described = Staging(spark, "language-id").keep(described, "described")
    frequency = np.zeros(BUCKETS)
    counts = described.where("lang IS NULL").select(F.explode(F.arrays_zip("bucket", "n")).alias("x"))
    for row in counts.groupBy("x.bucket").agg(F.sum("x.n").alias("n")).toArrow().to_pylist():
        frequency[row["bucket"]] = row["n"]
    sample = described.where("lang IS NOT NULL").toArrow()
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    return _fit(_ordered(sample, languages), idf, languages)


def _described(lang: list[str | None], at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    whole = pa.array([0, len(at)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(lang, pa.string()),
            pa.ListArray.from_arrays(whole, pa.array(at, pa.int32())),
            pa.ListArray.from_arrays(whole, pa.array(n, pa.int64())),
        ],
        ["lang", "bucket", "n"],
    )


def _ordered(sample: pa.Table, languages: list[str]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, buckets and counts of each text, in an order that does not depend on how tasks finished."""
    rows = []
    for part in sample.to_batches():
        for lang, at, n in zip(part.column("lang").to_pylist(), part.column("bucket"), part.column("n")):
            if len(at):
                rows.append((languages.index(lang), at.values.to_numpy(), n.values.to_numpy().astype(float)))
    return sorted(rows, key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))


def _fit(rows: list[tuple[int, np.ndarray, np.ndarray]], idf: np.ndarray, languages: list[str]) -> LanguageModel:
    """Follow-the-regularised-leader over four fifths of the rows; the temperature from the rest."""
    k = len(languages)
    rows = [(y, at, SCALE * n / n.sum() * idf[at]) for y, at, n in rows]
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    # The last row of the tables is the bias, which has no penalty.
    z, n = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * free / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for r in used:
            y, at, x = rows[r]
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            p = _softmax((x @ w)[None, :])[0]
            p[y] -= 1
            g = x[:, None] * p
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    w = weights(slice(None))
    temperature = 1.0
    if len(held):
        logits = np.stack([rows[r][2] @ w[rows[r][1]] + w[BUCKETS] for r in held])
        truth = np.array([rows[r][0] for r in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(1, 16, 49), key=loss))
    return LanguageModel(languages, (SCALE * idf[:, None] * w[:BUCKETS]).astype(np.float32), w[BUCKETS], temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (its calibrated probability) for every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text_column).cast("string").alias("text"))
    schema = StructType([*texts.schema.fields[:-1], StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        columns = [np.ascontiguousarray(known.weights[:, j]) for j in range(len(known.languages))]
        for batch in batches:
            texts_ = batch.column("text").to_pylist()
            names: list[str] = []
            scores: list[float] = []
            for first, end, starts, buckets in gram_blocks(texts_) if columns else ():
                begin, size = starts[:-1], np.maximum(np.diff(starts) - 2, 1) * len(GRAMS)
                sums = np.empty((end - first, len(columns)))
                inside = np.ones(len(buckets[0]), np.float32)
                inside[starts[1:] - 1] = inside[starts[1:] - 2] = 0
                for j, column in enumerate(columns):
                    each = column[buckets[0]]
                    for b in buckets[1:]:
                        each += column[b]
                    sums[:, j] = np.add.reduceat(each * inside, begin, dtype=np.float64) / size
                best, score = known.confidence(sums)
                names += [known.languages[b] for b in best]
                scores += score.tolist()
            for i, text in enumerate(texts_):
                if not columns or not text or not any(map(str.isalpha, text)):
                    names[i:i + 1], scores[i:i + 1] = [UNKNOWN], [0.0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    return texts.mapInArrow(predict, schema).select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), "lang_pred", "score")
