"""Streaming jobs over the trade-print feed.

Prints may be re-delivered at any later time and files may arrive in any
order, so nothing is dropped for being late: each print is stored once (see
``candlewick.streaming.once``), and daily bars are recomputed from the stored
prints of the days that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.long_series import long_crossovers
from candlewick.schema import DAILY_BARS, MINUTE_BARS, TICKS
from candlewick.sources.tables import overwrite_partitions
from candlewick.sources.ticks import arrival_delay_micros, daily_bars, late_print, minute_bars, unique_prints, valid_price
from candlewick.sources.versions import new_version, publish
from candlewick.streaming.once import FILES_PER_BATCH, read_days, run_to_end, store_new_rows

# Prints later than this don't count for minute bars.
PROMPT_SECONDS = 5 * 60


def read_tick_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Prints as a stream from a file or folder of Parquet files."""
    return spark.readStream.schema(TICKS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def counted_prints(prints: DataFrame) -> DataFrame:
    """Prints with a usable price that arrived at most 24 hours after trading."""
    return prints.where(valid_price() & ~late_print())


def _store_prints(batch: DataFrame, batch_id: int, table: str) -> list:
    day = F.to_date("ts").alias("day")
    # Copies carry the same day, so the days are known before the prints are dealt out to find copies.
    days = [row.day for row in batch.select(day).distinct().collect()]
    return store_new_rows(unique_prints(batch).select("*", day), batch_id, table, TICKS, "tick_id", days=days)


def run_dedupe_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Store each new print once; returns the stored prints."""
    stream = read_tick_stream(spark, source, files_per_batch)
    run_to_end(stream, lambda batch, batch_id: _store_prints(batch, batch_id, output), checkpoint)
    return read_days(spark, output, TICKS).select(*TICKS.names)


def run_daily_bar_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain daily bars from counted prints; a batch rewrites the days it touches."""
    prints = f"{table}_prints"

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = _store_prints(counted_prints(batch), batch_id, prints)
        if days:
            overwrite_partitions(daily_bars(read_days(spark, prints, TICKS, days)), table, ["trade_date"])

    run_to_end(read_tick_stream(spark, source, files_per_batch), apply, checkpoint)
    return spark.read.schema(DAILY_BARS).parquet(table).select(*DAILY_BARS.names)


def run_latest_price_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Latest counted print per symbol by (ts, tick_id); one state row per symbol."""
    latest = (
        counted_prints(read_tick_stream(spark, source))
        .groupBy("symbol")
        .agg(F.max(F.struct("ts", "tick_id", "price")).alias("m"))
        .select("symbol", F.col("m.ts").alias("ts"), F.col("m.price").alias("price"), F.col("m.tick_id").alias("tick_id"))
    )
    # Complete mode: a batch is the whole current result (one row per symbol).
    run_to_end(latest, lambda batch, _: batch.write.mode("overwrite").parquet(table), checkpoint, "complete")
    return spark.read.parquet(table).select("symbol", "ts", "price", "tick_id")


def run_crossover_stream(
    spark: SparkSession, source: str, folder: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep minute bars while prints stream in, then report where MACD crosses its signal line.

    Prints that arrive more than five minutes after trading are left out.  Each
    other print is stored once and a batch rewrites the minute bars of the days
    that it touches, so a restart neither loses nor repeats any.  Crossovers
    are worked out from the whole bars after the last batch, as a late print
    can move all that follow it, and replace the earlier ones in one step.
    """
    prints, bars = f"{folder}/prints", f"{folder}/minute_bars"

    def apply(batch: DataFrame, batch_id: int) -> None:
        prompt = batch.where(valid_price() & (arrival_delay_micros() <= PROMPT_SECONDS * 1_000_000))
        days = _store_prints(prompt, batch_id, prints)
        if days:
            rebuilt = minute_bars(read_days(spark, prints, TICKS, days)).withColumn("day", F.to_date("minute"))
            overwrite_partitions(rebuilt, bars, ["day"])

    run_to_end(read_tick_stream(spark, source, files_per_batch), apply, checkpoint)
    version = new_version(f"{folder}/crossovers")

    def store(df: DataFrame) -> DataFrame:
        path = new_version(f"{folder}/steps")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    long_crossovers(read_days(spark, bars, MINUTE_BARS), "minute", store).write.parquet(version)
    publish(spark, f"{folder}/crossovers", version)
    return spark.read.parquet(version)
