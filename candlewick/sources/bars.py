"""Vendor daily bar lines: validation, quarantine and one-row-per-day cleaning.

A raw line is usable when its text date is a real ``yyyy-MM-dd`` day and its
close is a number.  Among usable lines of one (symbol, day) the newest load
wins, then the greatest close, volume, adj_close, open, high and low (NULL
lowest), so exact repeats collapse and restated bars replace older ones.

The winning line is chosen by an aggregation on (symbol, trade_date) that
combines copies map-side, so duplicated or restated lines never pile up in
one task.  The indicator windows downstream then partition the one-row-per-
day result by ``symbol``: a series is bounded by the trading calendar (about
6,000 rows for 24 years), whatever the volume of raw lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.cleaning import coerce_date, is_missing, nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
CLEAN_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "adj_close",
    "volume", "loaded_at",
]
# Preference among lines of one (symbol, day): newest load first, then the
# greatest values in this order, NULL lowest.
PREFERENCE = ["loaded_at", "close", "volume", "adj_close", "open", "high", "low"]

DEFAULT_START = dt.date(2001, 1, 1)
DEFAULT_END = dt.date(2024, 12, 25)


def with_reason(raw: DataFrame) -> DataFrame:
    """Add ``parsed_date`` and ``reason`` (NULL for usable lines)."""
    parsed = coerce_date("trade_date")
    return raw.withColumns(
        {
            "parsed_date": parsed,
            "reason": F.when(parsed.isNull(), F.lit("bad_date")).when(
                is_missing("close"), F.lit("no_close")
            ),
        }
    )


def _latest_line_per_day(lines: DataFrame) -> DataFrame:
    """Keep the preferred line of every (symbol, trade_date).

    ``max_by`` over the preference key (a struct compares field by field with
    NULL lowest) in a (symbol, trade_date) aggregation: partial aggregation
    collapses repeated and restated lines inside each input split, so even a
    symbol carrying a large share of all lines sends at most one line per day
    and split through the shuffle.  Lines tying on the whole key are equal in
    every output column, so the choice is deterministic.
    """
    payload = [c for c in CLEAN_COLUMNS if c not in ("symbol", "trade_date")]
    best = F.max_by(F.struct(*payload), F.struct(*PREFERENCE))
    return lines.groupBy("symbol", "trade_date").agg(best.alias("_line")).select(
        "symbol", "trade_date", *[F.col(f"_line.{c}").alias(c) for c in payload]
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date) from usable lines, NaN prices as NULL."""
    usable = with_reason(raw).where(F.col("reason").isNull())
    lines = usable.select(
        "symbol",
        F.col("parsed_date").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "loaded_at",
    )
    return _latest_line_per_day(lines).select(*CLEAN_COLUMNS)


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Every rejected line, repeats kept, with the reason it was rejected."""
    return (
        with_reason(raw)
        .where(F.col("reason").isNotNull())
        .select("symbol", "trade_date", "close", "loaded_at", "reason")
    )


def gapped_bars(raw: DataFrame) -> DataFrame:
    """Bars with a valid date, one per day, keeping days whose close is missing.

    Lines without a close compete with the others for their day (NaN counts
    as NULL, so such a line only wins when it is the newest load); the result
    is a series with holes, used by the gap-aware indicators.
    """
    lines = (
        with_reason(raw)
        .where(F.col("parsed_date").isNotNull())
        .select(
            "symbol",
            F.col("parsed_date").alias("trade_date"),
            *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
            "volume",
            "loaded_at",
        )
    )
    return _latest_line_per_day(lines).select(*CLEAN_COLUMNS)


def coerced_dates(raw: DataFrame) -> DataFrame:
    """Every line with its raw text date and the parsed date (or NULL)."""
    return raw.select(
        "symbol",
        F.col("trade_date").alias("raw_date"),
        coerce_date("trade_date").alias("trade_date"),
    )


def scan_bars(
    clean: DataFrame,
    symbols: Iterable[str] | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Clean bars of ``symbols`` (all when None) with start <= day < end.

    Both bounds and the symbol set are plain predicates on stored columns, so
    they reach the Parquet scan as pushed filters (and prune symbol
    partitions of a stored clean-bar table).
    """
    cond = (F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end))
    if symbols is not None:
        wanted = sorted(set(symbols))
        if not wanted:
            return clean.where(F.lit(False))
        cond = cond & F.col("symbol").isin(wanted)
    return clean.where(cond)


def first_bars(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bars by (symbol, trade_date) — a top-k, not a full sort."""
    return clean.orderBy("symbol", "trade_date").limit(n)
