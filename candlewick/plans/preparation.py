"""Preparation jobs: scaling, splits, folds, vectors, neighbours, balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import prep
from candlewick.operators.neighbours import minority_label, nearest_neighbours
from candlewick.operators.smote import smote
from candlewick.plans.inputs import stored_feature_table
from candlewick.plans.panels import FEATURE_FRAME_CTE
from candlewick.schema import FEATURE_COLUMNS, FEATURE_TABLE, FEATURES
from candlewick.session import dataset_key, work_path

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCALER_STATS_SQL = f"WITH RECURSIVE {FEATURE_FRAME_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0e0 ELSE stddev_pop({f}) END AS scale FROM feature_table"
    for f in FEATURES
)

STANDARD_SCALED_SQL = (
    f"WITH RECURSIVE {FEATURE_FRAME_CTE}\nSELECT symbol, trade_date, "
    + ", ".join(
        f"({f} - avg({f}) OVER ()) / CASE WHEN stddev_pop({f}) OVER () = 0 THEN 1.0e0 "
        f"ELSE stddev_pop({f}) OVER () END AS {f}"
        for f in FEATURES
    )
    + ", target FROM feature_table"
)

HASH_SPLIT_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, target,
       ('0x' || substr(md5('42|split|' || symbol || '|' || CAST(trade_date AS VARCHAR)), 1, 8))::BIGINT
           / 4294967296.0e0 < 0.2e0 AS is_test
FROM feature_table"""

TEMPORAL_SPLIT_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE},
per_day AS (SELECT trade_date, count(*) AS n FROM feature_table GROUP BY trade_date),
cum AS (SELECT trade_date, sum(n) OVER (ORDER BY trade_date) AS c, sum(n) OVER () AS t FROM per_day),
cut AS (SELECT min(trade_date) AS cutoff FROM cum WHERE c * 5 >= t * 4)
SELECT f.symbol, f.trade_date, f.target, cut.cutoff, f.trade_date > cut.cutoff AS is_test
FROM feature_table f, cut"""

FEATURE_VECTOR_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date,
       [sma_10, sma_50, rsi, price_change, macd, signal_line, bb_upper, bb_lower] AS features,
       target AS label
FROM feature_table"""

_DISTANCE = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)

MINORITY_NEIGHBOURS_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE},
cls AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1
        FROM feature_table),
pts AS (SELECT f.* FROM feature_table f, cls
        WHERE f.target = CASE WHEN cls.n1 <= cls.n0 THEN 1 ELSE 0 END),
pairs AS (
    SELECT a.symbol, a.trade_date, b.symbol AS neighbour_symbol, b.trade_date AS neighbour_date,
           sqrt({_DISTANCE}) AS distance
    FROM pts a JOIN pts b ON NOT (a.symbol = b.symbol AND a.trade_date = b.trade_date)
)
SELECT symbol, trade_date, rank, neighbour_symbol, neighbour_date, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY distance, neighbour_symbol, neighbour_date) AS rank
    FROM pairs)
WHERE rank <= 5"""

FEATURE_TABLE_ROUNDTRIP_SQL = f"WITH RECURSIVE {FEATURE_FRAME_CTE}\nSELECT * FROM feature_table"

# ---------------------------------------------------------------------------
# Jobs.


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature mean, population std and scale over the feature table."""
    return prep.scaler_stats_frame(stored_feature_table(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features scaled to mean 0 and population std 1."""
    features = stored_feature_table(spark, data_dir)
    stats = prep.fit_scaler(features)
    return prep.apply_scaler(features, stats).select("symbol", "trade_date", *FEATURES, "target")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split keyed by (symbol, trade_date), seed 42."""
    return prep.random_split(stored_feature_table(spark, data_dir)).select(
        "symbol", "trade_date", "target", "is_test"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds with per-label sizes differing by at most one row."""
    return prep.stratified_folds(stored_feature_table(spark, data_dir)).select(
        "symbol", "trade_date", "target", "fold"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80 % of rows by date for training; the same cut for all symbols."""
    features = stored_feature_table(spark, data_dir)
    cutoff = prep.exact_date_cutoff(features)
    return prep.with_cutoff(features, cutoff).select("symbol", "trade_date", "target", "cutoff", "is_test")


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date split whose 80 % cut date comes from an approximate quantile sketch."""
    features = stored_feature_table(spark, data_dir)
    cutoff = prep.approx_date_cutoff(features)
    return prep.with_cutoff(features, cutoff).select("symbol", "trade_date", "target", "cutoff", "is_test")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature array plus label per feature row."""
    return prep.feature_vector(stored_feature_table(spark, data_dir))


def feature_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headed CSV text and read it back with a schema.

    Doubles are written in Java's shortest round-trip notation, so reading
    them back gives the identical bits.
    """
    path = work_path(spark, dataset_key(data_dir), "feature_table_csv")
    stored_feature_table(spark, data_dir).select(*FEATURE_COLUMNS).write.mode("overwrite").option(
        "header", True
    ).csv(path)
    return (
        spark.read.schema(FEATURE_TABLE)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5/50/95 % quantiles of daily percent change per symbol."""
    return prep.return_quantiles(stored_feature_table(spark, data_dir))


def _minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored_feature_table(spark, data_dir)
    minority, _, _ = minority_label(features)
    return features.where(F.col("target") == minority)


def knn_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest same-class neighbours of every minority row."""
    return nearest_neighbours(_minority_rows(spark, data_dir), FEATURES, 5, exact=True)


def approx_knn_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest neighbours (the nearer cells only)."""
    return nearest_neighbours(_minority_rows(spark, data_dir), FEATURES, 5, exact=False)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows plus synthetic minority rows until both classes are equal."""
    return smote(stored_feature_table(spark, data_dir), FEATURES)
