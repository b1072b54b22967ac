"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics.  For every language and
source the minimum-covariance-determinant estimate (centre and spread of the
most concentrated three quarters of its texts) is found by concentration
steps from several starts, each step an aggregation over all texts; the result
with the smallest determinant counts.  The spread that groups have on
average steadies the small ones, and no value is taken to vary less than counts
in texts of that length do by chance.  A text is rejected when its
Mahalanobis distance from its group's estimate is improbable for a text of
the concentrated majority.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import Staging
from candlewick.llm.text_statistics import document_statistics

# Share of each group that the estimate concentrates on, and the number of steps.
CORE = 0.75
STEPS = 3
# Starts besides the medians: single texts of the group.
MORE_STARTS = 3
# The covariance of the central 75 % of a five-dimensional normal is smaller than the whole by about this factor.
CORE_SHRINKS = 0.68
# A group's own spread counts as having this many texts with the average spread of all groups besides its own.
POOLED_TEXTS = 10
# Squared distance that one in a million texts of the majority exceeds (chi-squared, five degrees of freedom).
FARTHEST = 36.0

_VALUES = [f"x{i}" for i in range(5)]


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
    least_words: int = 20,
    most_repeated_percent: int = 30,
) -> DataFrame:
    """One row per document: id, five counts, ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` marks fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of the words in repeated 8-word windows.  Such
    texts are rejected and take no part in the estimates; ``distance`` (squared)
    is null for them.  Null and empty texts have no words and fail.  Nulls in
    the group columns form groups of their own.  Repeated rows count and are
    returned as often as they occur.
    """
    staging = Staging(docs.sparkSession, "quality-rules")
    counted = document_statistics(docs, [id_column, *group_columns], text_column)
    counted = counted.withColumn(
        "base_failed",
        (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")),
    )
    group = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in group_columns))
    stored = staging.keep(
        counted.select(
            F.col(id_column).alias("id"),
            group.alias("group"),
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "base_failed"),
            *(x.alias(name) for x, name in zip(_transformed(), _VALUES)),
        ),
        "statistics",
    )
    estimates = _core_estimates(stored.where("NOT base_failed").select("group", "n_words", "n_lines", *_VALUES), staging)
    judged = stored.join(estimates, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select(
        F.col("id").alias(id_column),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"),
        (~F.col("base_failed") & (F.col("distance") <= FARTHEST)).alias("kept"),
    )


def _transformed() -> list[Column]:
    """Shares on a square-root scale, steadied so that short texts don't scatter more than long ones."""
    words, chars = F.col("n_words"), F.col("word_chars")
    share = lambda part, whole, prior: F.sqrt(F.col(part) / (whole + prior))
    return [
        F.log((chars + 100) / (words + 20)),
        share("n_symbols", chars, 100),
        share("n_dup_lines", F.col("n_lines"), 8),
        share("n_repeat_words", words, 50),
        share("n_marks", chars, 100),
    ]


def _chance() -> list[Column]:
    """Variance of each value by chance: a quarter of one over the words, lines or 8-word windows that it is made of."""
    words = F.col("n_words")
    return [0.25 / n for n in (words + 20, words + 20, F.col("n_lines") + 8, (words + 50) / 8, words + 20)]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``precision``."""
    d = len(_VALUES)
    away = [F.col(x) - F.col("centre")[i] for i, x in enumerate(_VALUES)]
    terms = [away[i] * away[j] * F.col("precision")[i * d + j] for i in range(d) for j in range(d)]
    return reduce(lambda a, b: a + b, terms)


def _core_estimates(vectors: DataFrame, staging: Staging) -> DataFrame:
    """``group``, ``centre``, ``precision`` of the most concentrated core that concentration steps lead to."""
    d = len(_VALUES)
    row = F.array(*_VALUES)
    start = vectors.groupBy("group").agg(
        F.array(
            F.array(*(F.percentile_approx(x, 0.5, 1000) for x in _VALUES)),
            *(F.min_by(row, F.xxhash64(F.lit(i), *_VALUES)) for i in range(MORE_STARTS)),
        ).alias("centres"),
        F.array(*(F.avg(x) for x in _chance())).alias("chance"),
    )
    start = staging.keep(start, "start")
    precision = F.array(*(1 / F.col("chance")[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)))
    estimates = start.select("group", F.posexplode("centres").alias("start", "centre"), precision.alias("precision"))
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    for _ in range(STEPS):
        near = vectors.join(estimates, "group").withColumn("distance", _distance())
        cut = near.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        core = near.join(staging.keep(cut, "cut"), ["group", "start"]).where("distance <= cut")
        sums = core.groupBy("group", "start").agg(
            F.count("*").alias("n"),
            F.array(*(F.avg(x) for x in _VALUES)).alias("mean"),
            F.array(*(F.avg(F.col(_VALUES[i]) * F.col(_VALUES[j])) for i, j in upper)).alias("product"),
        )
        sums = staging.keep(sums, "sums")
        within = (F.col("product")[k] - F.col("mean")[i] * F.col("mean")[j] for k, (i, j) in enumerate(upper))
        free, *pooled = sums.agg(F.sum(F.col("n") - 1), *(F.sum(F.col("n") * x) for x in within)).first()
        usual = np.array(pooled, float) / free if free else np.zeros(len(upper))
        inverted = sums.join(start.select("group", "chance"), "group").mapInPandas(
            _inverter(usual), "group long, start int, centre array<double>, precision array<double>, log_determinant double"
        )
        estimates = staging.keep(inverted, "step")
    best = estimates.groupBy("group").agg(F.min_by(F.struct("centre", "precision"), F.struct("log_determinant", "start")).alias("best"))
    return staging.keep(best.select("group", "best.*"), "best")


def _inverter(usual: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Makes means and inverse covariances of each group's moments; ``usual`` is the covariance within all groups."""
    d = len(_VALUES)
    upper = np.triu_indices(d)

    def square(parts: np.ndarray) -> np.ndarray:
        full = np.zeros((len(parts), d, d))
        full[:, upper[0], upper[1]] = full[:, upper[1], upper[0]] = parts
        return full

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            mean, n = np.stack(batch["mean"]), batch["n"].to_numpy()[:, None, None]
            own = square(np.stack(batch["product"])) - mean[:, :, None] * mean[:, None, :]
            spread = (n * own + POOLED_TEXTS * square(usual[None])) / (n - 1 + POOLED_TEXTS) / CORE_SHRINKS
            spread = spread + np.stack(batch["chance"])[:, :, None] * np.eye(d)
            yield pd.DataFrame(
                {
                    "group": batch["group"],
                    "start": batch["start"],
                    "centre": list(mean),
                    "precision": list(np.linalg.inv(spread).reshape(-1, d * d)),
                    "log_determinant": np.linalg.slogdet(spread)[1],
                }
            )

    return invert
