"""Streaming jobs over an input folder: the raw table is the stream source.

Each job keeps its output table and checkpoint under the shared work folder,
so calling it again resumes from the checkpoint: already processed input is
neither lost nor counted twice, and new files in the source are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans.inputs import stored_feature_table
from candlewick.plans.tick_jobs import UNIQUE_PRINTS_CTE
from candlewick.session import dataset_key, work_path
from candlewick.streaming.bars import run_feature_stream
from candlewick.streaming.requests import run_request_stream
from candlewick.streaming.ticks import (
    run_crossover_stream, run_daily_bar_stream, run_dedupe_stream, run_latest_price_stream,
)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state equals these batch results.

ON_TIME_DAILY_BARS_SQL = f"""WITH {UNIQUE_PRINTS_CTE}
SELECT symbol, ts::DATE AS trade_date,
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close,
       sum(coalesce(size, 0))::BIGINT AS volume, count(*) AS trades
FROM prints
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND received_at - ts <= INTERVAL 24 HOURS
GROUP BY symbol, ts::DATE"""

LATEST_PRICE_SQL = """
SELECT symbol, arg_max(ts, (ts, tick_id)) AS ts, arg_max(price, (ts, tick_id)) AS price,
       arg_max(tick_id, (ts, tick_id)) AS tick_id
FROM ticks
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND received_at - ts <= INTERVAL 24 HOURS
GROUP BY symbol"""

# ---------------------------------------------------------------------------
# Jobs.


def stream_source(data_dir: str, name: str) -> str:
    """Glob naming exactly ``<name>.parquet`` (file or folder) as a stream source.

    The file source wants a folder or a pattern; a one-character class keeps
    the pattern from matching any other file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = work_path(spark, dataset_key(data_dir), "streams", name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prints appended once each as they stream in (re-deliveries dropped)."""
    out, ckpt = _paths(spark, data_dir, "unique_ticks")
    return run_dedupe_stream(spark, stream_source(data_dir, "ticks"), out, ckpt)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars kept current from the print stream, ignoring prints > 24 h late."""
    out, ckpt = _paths(spark, data_dir, "daily_bars")
    return run_daily_bar_stream(spark, stream_source(data_dir, "ticks"), out, ckpt)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid print per symbol, kept while prints stream in."""
    out, ckpt = _paths(spark, data_dir, "latest_price")
    return run_latest_price_stream(spark, stream_source(data_dir, "ticks"), out, ckpt)


def stream_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving request resolved once against the stored feature table."""
    out, ckpt = _paths(spark, data_dir, "request_status")
    features = stored_feature_table(spark, data_dir)
    return run_request_stream(spark, stream_source(data_dir, "requests"), features, out, ckpt)


def stream_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table kept current from the bar-line stream (restatements included)."""
    out, ckpt = _paths(spark, data_dir, "feature_updates")
    return run_feature_stream(spark, stream_source(data_dir, "bars"), out, ckpt)


def stream_intraday_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a symbol's MACD line crosses its signal line, from the print stream."""
    out, ckpt = _paths(spark, data_dir, "intraday_crossovers")
    return run_crossover_stream(spark, stream_source(data_dir, "ticks"), out, ckpt)
