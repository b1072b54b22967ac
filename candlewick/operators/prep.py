"""Model-input preparation: scaling, splits, folds, vectors, quantiles.

Fitting a scaler or finding a cut date reduces the data to a handful of
scalars (one aggregation pass); applying them is a projection with literals,
so the transform side never joins or shuffles.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.hashing import uniform
from candlewick.operators.positions import dense_positions, ordered_positions
from candlewick.schema import FEATURES

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and scale (population std, or 1 when it is 0)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(1.0 if (s is None or s == 0.0) else s for s in self.stds)

    def to_frame(self, spark) -> DataFrame:
        rows = [
            (f, m, s, sc)
            for f, m, s, sc in zip(self.features, self.means, self.stds, self.scales)
        ]
        return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def scaler_stats_frame(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: mean, population std and scale — stays distributed."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = df.agg(*aggs)
    cells = [
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
        for f in features
    ]
    return (
        stats.select(F.explode(F.array(*cells)).alias("c"))
        .select("c.*")
        .withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> ScalerStats:
    """Population mean / std per feature from one aggregation; 16 scalars."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return ScalerStats(
        tuple(features),
        tuple(row[f"m_{f}"] for f in features),
        tuple(row[f"s_{f}"] for f in features),
    )


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """(x - mean) / scale for every fitted feature, as literal arithmetic."""
    return df.withColumns(
        {
            f: (F.col(f) - F.lit(m)) / F.lit(s)
            for f, m, s in zip(stats.features, stats.means, stats.scales)
        }
    )


def random_split(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test`` from a per-row hash draw of (symbol, trade_date)."""
    draw = uniform(seed, "split", "symbol", "trade_date")
    return df.withColumn("is_test", draw < F.lit(test_share))


def stratified_folds(
    df: DataFrame,
    label: str = "target",
    folds: int = FOLDS,
    seed: int = SEED,
    key_cols: Sequence[str] = ("symbol", "trade_date"),
) -> DataFrame:
    """Add ``fold`` in 0..folds-1; per label value fold sizes differ by <= 1.

    Rows are placed at dense positions within their class in a hash order of
    ``key_cols`` (the same for any partitioning) and dealt round-robin.
    """
    keys = list(key_cols)
    positioned = dense_positions(
        df.withColumn("_fold_draw", uniform(seed, "fold", *keys)),
        [label],
        ["_fold_draw", *keys],
        out="_fold_pos",
        seed=seed,
    )
    return positioned.withColumn("fold", (F.col("_fold_pos") % folds).cast("int")).drop(
        "_fold_draw", "_fold_pos"
    )


def contiguous_folds(
    df: DataFrame,
    order_cols: Sequence[str],
    store: Callable[[DataFrame], DataFrame],
    label: str = "target",
    folds: int = FOLDS,
) -> DataFrame:
    """Add ``fold`` in 0..folds-1: per label value, ``folds`` unbroken stretches in the order of ``order_cols``.

    The same folds as ``ntile(folds)`` over each label value gives, earlier
    ones one row longer when sizes differ, without a label value in one task.
    ``store`` as in :func:`candlewick.operators.positions.ordered_positions`.
    """
    placed = ordered_positions(df, order_cols, store, [label], out="_fold_pos")
    sizes = df.groupBy(F.col(label).alias("_fold_label")).agg(F.count(F.lit(1)).alias("_fold_rows"))
    pos, rows = F.col("_fold_pos"), F.col("_fold_rows")
    short, longer = F.floor(rows / folds), rows % folds
    in_longer = longer * (short + 1)
    fold = F.when(pos < in_longer, F.floor(pos / (short + 1))).otherwise(
        longer + F.floor(F.try_divide(pos - in_longer, short))
    )
    return placed.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("_fold_label"))).select(
        *df.columns, fold.cast("int").alias("fold")
    )


def exact_date_cutoff(df: DataFrame, share: float = 1 - TEST_SHARE) -> dt.date | None:
    """Smallest date d with at least ``share`` of rows on or before d.

    Rows are first reduced to one count per date (bounded by the calendar),
    and the running total runs over that small table.
    """
    frac = Fraction(str(share)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    per_day = df.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"))
    # One row per trading day: a few thousand rows for decades of data.
    running = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    cum = per_day.withColumns(
        {"cum": F.sum("n").over(running), "total": F.sum("n").over(total)}
    )
    hit = cum.where(F.col("cum") * F.lit(den) >= F.col("total") * F.lit(num))
    return hit.agg(F.min("trade_date")).first()[0]


def approx_date_cutoff(df: DataFrame, share: float = 1 - TEST_SHARE, accuracy: int = 10000) -> dt.date | None:
    """Approximate quantile of trade_date (Greenwald-Khanna sketch, merged map-side)."""
    return df.agg(F.percentile_approx("trade_date", share, accuracy)).first()[0]


def with_cutoff(df: DataFrame, cutoff: dt.date | None) -> DataFrame:
    c = F.lit(cutoff).cast("date")
    return df.withColumns({"cutoff": c, "is_test": F.col("trade_date") > c})


def feature_vector(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """symbol, trade_date, features (array<double> in model order), label."""
    return df.select(
        "symbol", "trade_date",
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col("target").alias("label"),
    )


def return_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5 / 50 / 95 % quantiles of price_change per symbol."""
    q = F.percentile_approx("price_change", [0.05, 0.5, 0.95], accuracy)
    return df.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "symbol", "rows",
        F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"),
    )
