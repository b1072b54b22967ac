"""Trade prints: de-duplication, validity and daily bars.

Re-delivered prints are whole-row copies sharing a ``tick_id``.  The tick
feed is the largest table and one symbol may carry a large share of it, so
every step shuffles on keys that spread evenly (``tick_id``) or only after
map-side partial aggregation (daily bars by symbol and day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "venue", "received_at"]
# What minute bars are made of.
PRICE_COLUMNS = ["tick_id", "symbol", "ts", "price"]
LATE_AFTER_SECONDS = 24 * 3600


def valid_price(price: Column | str = "price") -> Column:
    """Price present, not NaN and above zero."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def arrival_delay_micros() -> Column:
    """received_at - ts in microseconds (time-zone free on local timestamps)."""
    return F.expr("timestampdiff(MICROSECOND, ts, received_at)")


def late_print() -> Column:
    """Print received more than 24 hours after its trade time."""
    return arrival_delay_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def unique_prints(ticks: DataFrame, with_copies: bool = False, columns: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """One row per tick_id: the copy received first (then earliest ts), with ``columns``.

    Repeats are rare, so rows are dealt out by ``tick_id`` first and sorted
    once; the key is evenly spread, so a hot symbol makes no hot partition.
    """
    rest = [c for c in columns if c != "tick_id"]
    payload = F.struct(*[F.col(c) for c in rest])
    order = F.struct(F.col("received_at"), F.col("ts"))
    aggs = [F.min_by(payload, order).alias("_p")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = ticks.repartition("tick_id").groupBy("tick_id").agg(*aggs)
    cols = ["tick_id", *[F.col(f"_p.{c}").alias(c) for c in rest]]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def daily_bars(prints: DataFrame) -> DataFrame:
    """Daily OHLCV + trade count per (symbol, calendar day) from unique prints.

    ``prints`` must already hold one row per tick_id.  open / close are the
    prices of the first / last print by (ts, tick_id).
    """
    order = F.struct(F.col("ts"), F.col("tick_id"))
    return (
        prints.where(valid_price())
        .withColumn("trade_date", F.to_date("ts"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", "trade_date", "open", "high", "low", "close", "volume", "trades")
    )


def minute_bars(prints: DataFrame) -> DataFrame:
    """Close of every (symbol, minute) that holds a print: its last one by (ts, tick_id)."""
    last = F.max_by("price", F.struct("ts", "tick_id"))
    return prints.groupBy("symbol", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute")).agg(last.alias("close"))


def quality_counts(ticks: DataFrame) -> DataFrame:
    """Per-symbol repeats, bad prices, missing sizes and late prints."""
    prints = unique_prints(ticks, with_copies=True)
    p = F.col("price")
    return prints.groupBy("symbol").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("prints"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if(p.isNull()).alias("null_price"),
        F.count_if(F.isnan(p)).alias("nan_price"),
        F.count_if(~F.isnan(p) & (p <= 0)).alias("bad_price"),
        F.count_if(F.col("size").isNull()).alias("null_size"),
        F.count_if(late_print()).alias("late_prints"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def prints_per_day(ticks: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate distinct symbols and prints per calendar day.

    A sketch is one value of at most ``2 ** bits`` bytes, whatever the number
    of prints; sketches of the same day merge map-side.  With 14 bits the
    standard error is below 1 %.
    """
    return (
        ticks.where(valid_price())
        .groupBy(F.to_date("ts").alias("trade_date"))
        .agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)).alias(name) for c, name in (("symbol", "symbols"), ("tick_id", "prints"))))
    )
