"""Indicator panels over clean (or gapped) bars: one row per series row.

The full feature computation lives in :mod:`candlewick.operators.features`;
these jobs project what each panel needs and Catalyst drops the rest of the
windows from the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.ewm import EmaSpec, drop_ema_helpers, with_ema
from candlewick.operators.signals import band_breaks, long_overlay
from candlewick.operators.signals import macd_crossovers as crossovers
from candlewick.plans.ingest import CLEAN_BARS_CTE
from candlewick.plans.inputs import (
    clean_bars_of, feature_frame_of, gapped_bars_of, store_feature_table, stored_feature_table,
)
from candlewick.schema import FEATURE_COLUMNS

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The EMA is an independent recursive evaluation.

# Indicator windows over a CTE named clean_bars (symbol, trade_date, close).
FEATURE_WINDOWS_CTE = r"""
series AS (
    SELECT symbol, trade_date, close,
           row_number() OVER w - 1 AS rn,
           coalesce(close - lag(close) OVER w, 0) AS d,
           lag(close) OVER w AS prev_close,
           lead(close) OVER w AS next_close
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
windows AS (
    SELECT *,
        CASE WHEN rn >= 9 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
        CASE WHEN rn >= 49 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
        CASE WHEN rn >= 13 THEN avg(greatest(d, 0.0e0)) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gain,
        CASE WHEN rn >= 13 THEN avg(greatest(-d, 0.0e0)) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS loss,
        CASE WHEN rn >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m20,
        CASE WHEN rn >= 19 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd20
    FROM series
),
ema(symbol, rn, e12, e26, sig) AS (
    SELECT symbol, rn, close, close, 0.0e0 FROM series WHERE rn = 0
    UNION ALL
    SELECT s.symbol, s.rn,
           e.e12 * (11.0e0 / 13) + s.close * (2.0e0 / 13),
           e.e26 * (25.0e0 / 27) + s.close * (2.0e0 / 27),
           e.sig * 0.8e0 + 0.2e0 * ((e.e12 * (11.0e0 / 13) + s.close * (2.0e0 / 13))
                                    - (e.e26 * (25.0e0 / 27) + s.close * (2.0e0 / 27)))
    FROM ema e JOIN series s ON s.symbol = e.symbol AND s.rn = e.rn + 1
),
feature_frame AS (
    SELECT w.symbol, w.trade_date, w.close, w.sma_10, w.sma_50,
           CASE WHEN gain = 0 AND loss = 0 THEN NULL
                WHEN loss = 0 THEN 100.0e0
                ELSE 100.0e0 - 100.0e0 / (1 + gain / loss) END AS rsi,
           CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS price_change,
           e.e12 - e.e26 AS macd, e.sig AS signal_line,
           m20 + 2 * sd20 AS bb_upper, m20 - 2 * sd20 AS bb_lower,
           CASE WHEN next_close - close > 0.01e0 THEN 1 ELSE 0 END AS target
    FROM windows w JOIN ema e ON w.symbol = e.symbol AND w.rn = e.rn
),
feature_table AS (
    SELECT * FROM feature_frame
    WHERE sma_10 IS NOT NULL AND sma_50 IS NOT NULL AND rsi IS NOT NULL
      AND price_change IS NOT NULL AND macd IS NOT NULL AND signal_line IS NOT NULL
      AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL
)"""

FEATURE_FRAME_CTE = CLEAN_BARS_CTE + ",\n" + FEATURE_WINDOWS_CTE

FEATURE_FRAME_SQL = f"WITH RECURSIVE {FEATURE_FRAME_CTE}\nSELECT * FROM feature_frame"
FEATURE_TABLE_SQL = f"WITH RECURSIVE {FEATURE_FRAME_CTE}\nSELECT * FROM feature_table"

CLOSE_DIFF_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, trade_date, close,
       close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS diff
FROM clean_bars"""

MOVING_AVERAGES_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, close, sma_10, sma_50 FROM feature_frame"""

RSI_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, close, rsi FROM feature_frame"""

MACD_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, close, macd, signal_line FROM feature_frame"""

BOLLINGER_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, close, bb_upper, bb_lower FROM feature_frame"""

DIRECTION_TARGET_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, trade_date, close, next_close,
       CASE WHEN next_close - close > 0.01e0 THEN 1 ELSE 0 END AS target
FROM (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close
      FROM clean_bars)"""

LATEST_FEATURE_ROW_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT * FROM feature_table
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1"""

NEWEST_DATES_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE},
b AS (SELECT symbol, max(trade_date) AS max_bar_date, count(*) AS bar_count
      FROM clean_bars GROUP BY symbol),
f AS (SELECT symbol, max(trade_date) AS max_feature_date FROM feature_table GROUP BY symbol)
SELECT b.symbol, b.max_bar_date, f.max_feature_date, b.bar_count
FROM b LEFT JOIN f ON b.symbol = f.symbol"""

MACD_CROSSOVERS_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE},
m AS (SELECT symbol, trade_date, macd, signal_line,
             lag(macd) OVER w AS pm, lag(signal_line) OVER w AS ps
      FROM feature_frame WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, macd, signal_line,
       CASE WHEN pm <= ps AND macd > signal_line THEN 'up' ELSE 'down' END AS cross
FROM m
WHERE (pm <= ps AND macd > signal_line) OR (pm >= ps AND macd < signal_line)"""

BOLLINGER_BREAKS_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, close, bb_upper, bb_lower,
       CASE WHEN close > bb_upper THEN 'above' ELSE 'below' END AS side
FROM feature_frame
WHERE bb_upper IS NOT NULL AND bb_lower IS NOT NULL
  AND (close > bb_upper OR close < bb_lower)"""

PRICE_OVERLAY_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, trade_date, series, value FROM (
    SELECT symbol, trade_date, 'close' AS series, close AS value FROM feature_table
    UNION ALL SELECT symbol, trade_date, 'sma_10', sma_10 FROM feature_table
    UNION ALL SELECT symbol, trade_date, 'sma_50', sma_50 FROM feature_table
    UNION ALL SELECT symbol, trade_date, 'bb_upper', bb_upper FROM feature_table
    UNION ALL SELECT symbol, trade_date, 'bb_lower', bb_lower FROM feature_table)"""

GAPPED_BARS_CTE = CLEAN_BARS_CTE + r""",
gapped_bars AS (
    SELECT symbol, parsed_date AS trade_date, close
    FROM bar_lines
    WHERE parsed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, parsed_date
        ORDER BY loaded_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                 adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST) = 1
)"""

GAPPED_ROLLING_MEAN_SQL = f"""WITH {GAPPED_BARS_CTE}
SELECT symbol, trade_date, close,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS rolling_mean
FROM gapped_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

GAPPED_ROLLING_STD_SQL = f"""WITH {GAPPED_BARS_CTE}
SELECT symbol, trade_date, close,
       CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS rolling_std
FROM gapped_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

PADDED_PCT_CHANGE_SQL = f"""WITH {GAPPED_BARS_CTE},
p AS (SELECT symbol, trade_date, close,
             last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM gapped_bars)
SELECT symbol, trade_date, close,
       CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w - 1 END AS price_change
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

GAPPED_EMA_SQL = f"""WITH RECURSIVE {GAPPED_BARS_CTE},
g AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS rn
      FROM gapped_bars),
rec(symbol, rn, ema, k) AS (
    SELECT symbol, rn, close, CASE WHEN close IS NOT NULL THEN 0 END FROM g WHERE rn = 0
    UNION ALL
    SELECT g.symbol, g.rn,
           CASE WHEN g.close IS NULL THEN r.ema
                WHEN r.ema IS NULL THEN g.close
                ELSE (pow(11.0e0 / 13, r.k + 1) * r.ema + (2.0e0 / 13) * g.close)
                     / (pow(11.0e0 / 13, r.k + 1) + 2.0e0 / 13) END,
           CASE WHEN g.close IS NOT NULL THEN 0 ELSE r.k + 1 END
    FROM rec r JOIN g ON g.symbol = r.symbol AND g.rn = r.rn + 1
)
SELECT g.symbol, g.trade_date, g.close, rec.ema
FROM g JOIN rec ON g.symbol = rec.symbol AND g.rn = rec.rn"""

# ---------------------------------------------------------------------------
# Jobs.


def diff_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day close difference per symbol."""
    w = ind.series_window()
    return clean_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", ind.diff("close", w).alias("diff")
    )


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing n-row mean over gapped bars, NULL unless the window is full."""
    w = ind.series_window()
    return gapped_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", ind.rolling_mean("close", w, n).alias("rolling_mean")
    )


def rolling_std(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing n-row sample standard deviation over gapped bars."""
    if n < 2:
        raise ValueError("rolling_std needs n >= 2")
    w = ind.series_window()
    return gapped_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", ind.rolling_std("close", w, n).alias("rolling_std")
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA 10 and SMA 50 for every clean bar, warm-up rows included."""
    w = ind.series_window()
    return clean_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close",
        ind.sma("close", w, ind.SMA_SHORT).alias("sma_10"),
        ind.sma("close", w, ind.SMA_LONG).alias("sma_50"),
    )


def rsi_panel(spark: SparkSession, data_dir: str, period: int = ind.RSI_PERIOD) -> DataFrame:
    """Simple-mean RSI for every clean bar."""
    w = ind.series_window()
    return clean_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", ind.rsi("close", w, period).alias("rsi")
    )


def pct_change_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change over gapped bars after forward-filling missing closes."""
    w = ind.series_window()
    filled = gapped_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", ind.padded("close", w).alias("_filled")
    )
    return filled.select(
        "symbol", "trade_date", "close", ind.pct_change("_filled", w).alias("price_change")
    )


def ema_panel(spark: SparkSession, data_dir: str, span: float = 12) -> DataFrame:
    """EMA of close over each symbol's full gapped history."""
    bars = gapped_bars_of(spark, data_dir).select("symbol", "trade_date", "close")
    out = with_ema(bars, [EmaSpec("close", "ema", span)], gaps=True)
    return drop_ema_helpers(out).select("symbol", "trade_date", "close", "ema")


def macd_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line and signal line for every clean bar."""
    return feature_frame_of(spark, data_dir).select(
        "symbol", "trade_date", "close", "macd", "signal_line"
    )


def bollinger_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands (20 rows, 2 sample std) for every clean bar."""
    w = ind.series_window()
    upper, lower = ind.bollinger("close", w)
    return clean_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close", upper.alias("bb_upper"), lower.alias("bb_lower")
    )


def direction_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next close and the up label (next close exceeds close by > 0.01)."""
    w = ind.series_window()
    return clean_bars_of(spark, data_dir).select(
        "symbol", "trade_date", "close",
        ind.next_value("close", w).alias("next_close"),
        ind.up_label("close", w).alias("target"),
    )


def feature_frame_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indicators and the label for every clean bar (warm-up NULLs kept)."""
    return feature_frame_of(spark, data_dir)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the feature table, partitioned by symbol.

    The write overwrites, so a rerun after a stop replaces the table.
    """
    return store_feature_table(spark, data_dir)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feature row of every symbol (per-group top-1, pruned map-side)."""
    return latest_rows(stored_feature_table(spark, data_dir))


def latest_rows(features: DataFrame) -> DataFrame:
    w = ind.series_window(order=[F.col("trade_date").desc()])
    return (
        features.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*FEATURE_COLUMNS)
    )


def max_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest bar date, newest feature date and bar count per symbol."""
    bars = clean_bars_of(spark, data_dir).groupBy("symbol").agg(
        F.max("trade_date").alias("max_bar_date"), F.count(F.lit(1)).alias("bar_count")
    )
    feats = stored_feature_table(spark, data_dir).groupBy("symbol").agg(
        F.max("trade_date").alias("max_feature_date")
    )
    return bars.join(feats, "symbol", "left").select(
        "symbol", "max_bar_date", "max_feature_date", "bar_count"
    )


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where MACD crosses its signal line, with the direction."""
    return crossovers(macd_panel(spark, data_dir))


def bollinger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the close lies outside its Bollinger bands."""
    return band_breaks(bollinger_panel(spark, data_dir))


def price_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format close, SMAs and bands per feature row, for charting."""
    return long_overlay(
        stored_feature_table(spark, data_dir), ["close", "sma_10", "sma_50", "bb_upper", "bb_lower"]
    )
