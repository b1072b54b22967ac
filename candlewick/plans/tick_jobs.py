"""Tick jobs: unique prints, daily bars, feed quality and tick-based features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.features import feature_table
from candlewick.operators.long_series import long_feature_frame
from candlewick.plans.ingest import CLEAN_BARS_CTE
from candlewick.plans.inputs import clean_bars_of, raw_table
from candlewick.plans.panels import FEATURE_WINDOWS_CTE
from candlewick.schema import DAILY_BARS, FEATURE_TABLE, FEATURES, TICKS
from candlewick.session import dataset_key, work_path
from candlewick.sources.tables import read_parquet, write_parquet
from candlewick.sources.ticks import (
    PRICE_COLUMNS,
    daily_bars,
    minute_bars,
    prints_per_day,
    quality_counts,
    unique_prints,
    valid_price,
)
from candlewick.sources.versions import new_version

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

UNIQUE_PRINTS_CTE = """
prints AS (
    SELECT * FROM ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) = 1
)"""

UNIQUE_PRINTS_SQL = f"WITH {UNIQUE_PRINTS_CTE}\nSELECT tick_id, symbol, ts, price, size, venue, received_at FROM prints"

TICK_DAILY_BARS_CTE = UNIQUE_PRINTS_CTE + """,
tick_bars AS (
    SELECT symbol, ts::DATE AS trade_date,
           arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, tick_id)) AS close,
           sum(coalesce(size, 0))::BIGINT AS volume, count(*) AS trades
    FROM prints
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
    GROUP BY symbol, ts::DATE
)"""

TICK_DAILY_BARS_SQL = f"WITH {TICK_DAILY_BARS_CTE}\nSELECT * FROM tick_bars"

TICK_QUALITY_SQL = """
WITH copies AS (SELECT tick_id, count(*) AS copies FROM ticks GROUP BY tick_id),
prints AS (
    SELECT * FROM ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) = 1
)
SELECT p.symbol, sum(c.copies)::BIGINT AS rows, count(*) AS prints,
       (sum(c.copies) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE NOT isnan(price) AND price <= 0) AS bad_price,
       count(*) FILTER (WHERE size IS NULL) AS null_size,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 24 HOURS) AS late_prints,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM prints p JOIN copies c USING (tick_id)
GROUP BY p.symbol"""

EXACT_PRINTS_PER_DAY_SQL = """
SELECT ts::DATE AS trade_date, count(DISTINCT symbol) AS symbols, count(DISTINCT tick_id) AS prints
FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
GROUP BY ts::DATE"""

TICK_FEATURE_TABLE_SQL = (
    f"WITH RECURSIVE {TICK_DAILY_BARS_CTE},\n"
    "clean_bars AS (SELECT symbol, trade_date, close FROM tick_bars),\n"
    f"{FEATURE_WINDOWS_CTE}\nSELECT * FROM feature_table"
)

RECONCILED_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}, {TICK_DAILY_BARS_CTE}
SELECT coalesce(b.symbol, t.symbol) AS symbol, coalesce(b.trade_date, t.trade_date) AS trade_date,
       CASE WHEN t.symbol IS NULL THEN 'bar_only' WHEN b.symbol IS NULL THEN 'tick_only' ELSE 'both' END AS status,
       b.close AS bar_close, t.close AS tick_close,
       CASE WHEN b.close <> 0 THEN t.close / b.close - 1 END AS close_diff,
       b.volume AS bar_volume, t.volume AS tick_volume, t.volume - b.volume AS volume_diff
FROM (SELECT * FROM clean_bars WHERE trade_date >= (SELECT min(trade_date) FROM tick_bars)
                                 AND trade_date <= (SELECT max(trade_date) FROM tick_bars)) b
FULL JOIN tick_bars t ON b.symbol = t.symbol AND b.trade_date = t.trade_date"""

# ---------------------------------------------------------------------------
# Jobs.


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the print table with each tick_id once."""
    path = work_path(spark, dataset_key(data_dir), "unique_ticks")
    write_parquet(unique_prints(raw_table(spark, data_dir, "ticks")), path)
    return read_parquet(spark, path, TICKS)


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily OHLCV bars built from unique, valid prints, by symbol."""
    path = work_path(spark, dataset_key(data_dir), "tick_daily_bars")
    bars = daily_bars(unique_prints(raw_table(spark, data_dir, "ticks")))
    write_parquet(bars.repartition("symbol"), path, partition_by=["symbol"])
    return read_parquet(spark, path, DAILY_BARS)


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol repeats, bad prices, missing sizes and late prints."""
    return quality_counts(raw_table(spark, data_dir, "ticks"))


def approx_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols and prints per day of valid prints."""
    return prints_per_day(raw_table(spark, data_dir, "ticks"))


def tick_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from prints, then the full feature table on their closes.

    Writes the tick-derived daily bars first, then computes the features from
    that stored copy (which also cuts the lineage between the two stages).
    """
    bars = daily_bars_from_ticks(spark, data_dir)
    path = work_path(spark, dataset_key(data_dir), "tick_feature_table")
    write_parquet(feature_table(bars), path, partition_by=["symbol"])
    return read_parquet(spark, path, FEATURE_TABLE)


def reconcile_bars_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars beside bars built from prints, for all days that the prints span.

    Days missing on either side are listed too (``status``).
    """
    ticks = daily_bars_from_ticks(spark, data_dir)
    first, last = ticks.agg(F.min("trade_date"), F.max("trade_date")).first()
    # Lines of other days have no counterpart and leave before they are cleaned.
    bars = clean_bars_of(spark, data_dir).where(F.col("trade_date").between(F.lit(first), F.lit(last)))
    bars = bars.select("symbol", "trade_date", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    ticks = ticks.select("symbol", "trade_date", F.col("close").alias("tick_close"), F.col("volume").alias("tick_volume"))
    joined = bars.withColumn("in_bars", F.lit(True)).join(ticks.withColumn("in_ticks", F.lit(True)), ["symbol", "trade_date"], "full")
    status = F.when(F.col("in_ticks").isNull(), "bar_only").when(F.col("in_bars").isNull(), "tick_only").otherwise("both")
    return joined.select(
        "symbol", "trade_date", status.alias("status"), "bar_close", "tick_close",
        (F.try_divide("tick_close", "bar_close") - 1).alias("close_diff"),
        "bar_volume", "tick_volume", (F.col("tick_volume") - F.col("bar_volume")).alias("volume_diff"),
    )


def minute_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indicators and the next-minute label on minute bars built from unique, valid prints.

    A symbol's minute bars run across nights and have no bound, so its series is
    spread over tasks.
    """
    steps = work_path(spark, dataset_key(data_dir), "minute_features")

    def store(df: DataFrame) -> DataFrame:
        path = new_version(steps)
        write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    prints = unique_prints(raw_table(spark, data_dir, "ticks"), columns=PRICE_COLUMNS)
    bars = minute_bars(prints.where(valid_price()))
    return long_feature_frame(bars, "minute", store).select("symbol", "minute", "close", *FEATURES, "target")
