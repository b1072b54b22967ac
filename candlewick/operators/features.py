"""The feature frame: eight indicators and the next-day label per series row.

Plan shape: one hash exchange on ``symbol`` (shared with bar cleaning), one
sort by (symbol, trade_date) for the trailing windows, the row index and the
label, and one sort by (symbol, block, trade_date) for the two EMA passes of
MACD and its signal line.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.ewm import EmaSpec, block_rows, drop_ema_helpers, with_ema
from candlewick.schema import FEATURE_COLUMNS, FEATURES

KEY = ("symbol",)
ORDER = ("trade_date",)


def with_macd(
    df: DataFrame,
    source: str = "close",
    short: int = ind.MACD_SHORT,
    long: int = ind.MACD_LONG,
    signal: int = ind.MACD_SIGNAL,
    gaps: bool = False,
    by: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Add ``macd`` (EMA short - EMA long) and ``signal_line`` (EMA of macd)."""
    rows = block_rows([short, long, signal])
    df = with_ema(
        df,
        [EmaSpec(source, "_ema_short", short), EmaSpec(source, "_ema_long", long)],
        by, order, gaps=gaps, rows=rows,
    )
    df = df.withColumn("macd", F.col("_ema_short") - F.col("_ema_long"))
    df = with_ema(df, [EmaSpec("macd", "signal_line", signal)], by, order, gaps=gaps, rows=rows)
    return drop_ema_helpers(df).drop("_ema_short", "_ema_long")


def with_window_features(df: DataFrame, source: str = "close") -> DataFrame:
    """All trailing-window indicators and the label, in one Window operator."""
    return df.withColumns(ind.window_indicators(source, ind.series_window(list(KEY), list(ORDER))))


def feature_frame(bars: DataFrame) -> DataFrame:
    """Indicators and label for every bar, warm-up rows included (NULLs kept).

    ``bars`` needs ``symbol``, ``trade_date`` and a non-NULL ``close`` with one
    row per (symbol, trade_date).
    """
    df = bars.select("symbol", "trade_date", "close")
    df = with_window_features(df)
    df = with_macd(df)
    return df.select(*FEATURE_COLUMNS)


def known_outcomes(features: DataFrame, bars: DataFrame) -> DataFrame:
    """The feature rows whose symbol has a later bar, so that their label is more than a placeholder."""
    newest = bars.groupBy(F.col("symbol").alias("_bar_symbol")).agg(F.max("trade_date").alias("_newest"))
    later = (F.col("symbol") == F.col("_bar_symbol")) & (F.col("trade_date") < F.col("_newest"))
    return features.join(newest, later, "left_semi")


def drop_warmup(frame: DataFrame) -> DataFrame:
    """Keep rows whose every feature is present (the model's training rows)."""
    return frame.dropna(how="any", subset=FEATURES + ["close", "target"])


def feature_table(bars: DataFrame) -> DataFrame:
    """The stored feature table: the feature frame without warm-up rows."""
    return drop_warmup(feature_frame(bars))
