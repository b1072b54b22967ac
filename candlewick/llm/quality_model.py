"""Quality classifier: a generalised additive model with pairwise interactions.

Every text is described by a few shares (capitals, symbols, repeats, ...),
each cut into bins.  Boosting visits the features in turn, fits a shallow tree
to the residuals of one feature and adds it to that feature's lookup table;
then the same is done for the pairs of features that explain most of what is
left.  A score is the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from candlewick.llm.shingles import text_blocks
from candlewick.llm.staging import short_batches
from candlewick.llm.text_statistics import measure_block

# The model is fitted on about so many labelled texts at most, drawn by a hash of their ids.
SAMPLE = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 200
RATE = 0.1
# A leaf needs this much weight (sum of p * (1 - p)), and leaf values are shrunk as by this much more.
LEAST_WEIGHT = 1.0
SHRINK = 1.0
# Texts from this score on count as good.
ACCEPTED_SCORE = 0.3

FEATURES = (
    "word_length",
    "words",
    "upper_share",
    "digit_share",
    "symbol_share",
    "mark_share",
    "stop_share",
    "dup_line_share",
    "repeat_share",
    "same_share",
    "distinct_share",
    "line_words",
)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text of a block."""
    n = measure_block(data, offsets)
    words, chars, lines = (np.maximum(n[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    columns = [
        n["word_chars"] / words,
        np.log1p(n["n_words"]),
        n["n_upper"] / chars,
        n["n_digits"] / chars,
        n["n_symbols"] / chars,
        n["n_marks"] / chars,
        n["n_stops"] / chars,
        n["n_dup_lines"] / lines,
        n["n_repeat_words"] / words,
        n["n_same_words"] / words,
        n["n_distinct_words"] / words,
        np.log1p(n["n_words"] / lines),
    ]
    return np.stack(columns, axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` names the two features of each pair table."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[
                np.searchsorted(self.pair_edges[i], x[:, i], "right"), np.searchsorted(self.pair_edges[j], x[:, j], "right")
            ]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on feature rows ``x`` and labels 0 or 1; without both labels every score is their share."""
    share = (y.sum() + 1) / (len(y) + 2)
    d = x.shape[1]
    edges = [_edges(x[:, k], BINS) for k in range(d)]
    coarse = [_edges(x[:, k], PAIR_BINS) for k in range(d)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [], [])
    if len(np.unique(y)) < 2:
        return model
    total = np.full(len(y), model.base)
    binned = [np.searchsorted(edges[k], x[:, k], "right") for k in range(d)]
    for _ in range(ROUNDS):
        for k in range(d):
            step = _tree(*_gradients(total, y, binned[k], len(model.tables[k])))
            model.tables[k] += RATE * step
            total += RATE * step[binned[k]]

    cells = {}
    for i, j in combinations(range(d), 2):
        width = len(coarse[j]) + 1
        cell = np.searchsorted(coarse[i], x[:, i], "right") * width + np.searchsorted(coarse[j], x[:, j], "right")
        g, h = _gradients(total, y, cell, (len(coarse[i]) + 1) * width)
        cells[i, j] = (float(np.sum(g * g / (h + SHRINK))), cell)
    model.pairs = sorted(sorted(cells, key=lambda p: -cells[p][0])[:PAIRS])
    shapes = [(len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in model.pairs]
    model.pair_tables = [np.zeros(s) for s in shapes]
    for _ in range(ROUNDS // 4):
        for p, shape, table in zip(model.pairs, shapes, model.pair_tables):
            cell = cells[p][1]
            step = _tree_2d(*(v.reshape(shape) for v in _gradients(total, y, cell, shape[0] * shape[1])))
            table += RATE * step
            total += RATE * step.ravel()[cell]
    return model


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else values


def _gradients(total: np.ndarray, y: np.ndarray, cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-total))
    return np.bincount(cell, y - p, cells), np.bincount(cell, p * (1 - p), cells)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + SHRINK) + right_g**2 / (right_h + SHRINK) - g.sum() ** 2 / (h.sum() + SHRINK)
    gain[(left_h < LEAST_WEIGHT) | (right_h < LEAST_WEIGHT)] = 0
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over one feature's bins, as its value in every bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, at, part = max((*_split(g[a:b], h[a:b]), (a, b)) for a, b in parts)
        if gain <= 0:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + at), (part[0] + at, part[1])]
    value = np.zeros(len(g))
    for a, b in parts:
        value[a:b] = g[a:b].sum() / (h[a:b].sum() + SHRINK)
    return value


def _tree_2d(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree that cuts the first feature, then the second on either side; or the other way round."""
    by_rows, by_columns = _split(g.sum(1), h.sum(1)), _split(g.sum(0), h.sum(0))
    if by_columns[0] > by_rows[0]:
        return _tree_2d_rows(g.T, h.T, by_columns[1]).T
    return _tree_2d_rows(g, h, by_rows[1])


def _tree_2d_rows(g: np.ndarray, h: np.ndarray, at: int) -> np.ndarray:
    value = np.zeros(g.shape)
    for side in (slice(0, at), slice(at, len(g))):
        if len(g[side]):
            value[side] = _tree(g[side].sum(0), h[side].sum(0), 2)
    return value


def quality_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``features``, the values of ``FEATURES``, of every row."""
    short_batches(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [text_features(data, offsets) for _, _, data, offsets in text_blocks(texts)]
        flat = np.concatenate([np.zeros((0, len(FEATURES))), *rows]).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)), pa.array(flat))

    return docs.select(id_column, features(F.col(text_column).cast("string")).alias("features"))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score of a text column; null and empty texts have one too."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(text_features(data, offsets)) for _, _, data, offsets in text_blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text.cast("string"))


def train_quality_model(
    features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality"
) -> AdditiveModel:
    """Fit on the rows of ``features`` whose id has a label 0 or 1; at most about ``SAMPLE`` of them."""
    marked = labels.select(F.col(id_column).alias("marked"), F.col(label_column).cast("int").alias("label"))
    labelled = features.join(marked.where("label IN (0, 1)"), F.col(id_column) == F.col("marked")).select("marked", "features", "label")
    many = labelled.count()
    if many > SAMPLE:
        labelled = labelled.where(F.pmod(F.xxhash64("marked"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / many))
    rows = labelled.orderBy("marked", "features", "label").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, rows["label"].to_numpy(int))


def score_quality(features: DataFrame, model: AdditiveModel, threshold: float = ACCEPTED_SCORE) -> DataFrame:
    """``features`` replaced by ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    shared = features.sparkSession.sparkContext.broadcast(model)
    kept = features.drop("features").schema.fields
    schema = StructType([*kept, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            score = shared.value.score(x)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                schema.names,
            )

    return features.mapInArrow(add, schema)
