"""Streaming jobs: the final state after the whole stream equals the batch result."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from candlewick.plans import requests, streams, tick_jobs
from candlewick.plans.panels import FEATURE_TABLE_SQL
from candlewick.plans.inputs import stored_feature_table
from candlewick.schema import RAW_BARS, REQUESTS, TICKS
from candlewick.streaming.bars import run_feature_stream
from candlewick.streaming.requests import run_request_stream
from candlewick.streaming.ticks import run_crossover_stream, run_daily_bar_stream, run_dedupe_stream
from conftest import assert_matches, run_sql


def test_stream_dedupe_ticks(spark, sf001):
    actual = streams.stream_dedupe_ticks(spark, sf001).toPandas()
    assert_matches(actual, run_sql(sf001, tick_jobs.UNIQUE_PRINTS_SQL), ["tick_id"])


def test_stream_daily_bars(spark, sf001):
    actual = streams.stream_daily_bars(spark, sf001).toPandas()
    assert_matches(actual, run_sql(sf001, streams.ON_TIME_DAILY_BARS_SQL), ["symbol", "trade_date"])


def test_stream_latest_price(spark, sf001):
    actual = streams.stream_latest_price(spark, sf001).toPandas()
    assert_matches(actual, run_sql(sf001, streams.LATEST_PRICE_SQL), ["symbol"])


def test_stream_request_status(spark, sf001):
    actual = streams.stream_request_status(spark, sf001).toPandas()
    assert_matches(actual, run_sql(sf001, requests.RESOLVED_REQUESTS_SQL), ["request_id"])


def test_stream_feature_updates(spark, sf001):
    actual = streams.stream_feature_updates(spark, sf001).toPandas()
    assert_matches(actual, run_sql(sf001, FEATURE_TABLE_SQL), ["symbol", "trade_date"])


def _landing(spark, source, schema, chunks):
    """Split a table into ``chunks`` files in stored order, as successive arrivals."""
    folder = tempfile.mkdtemp(prefix="candlewick-landing-")
    rows = spark.read.schema(schema).parquet(source).withColumn("_pos", F.monotonically_increasing_id())
    bounds = rows.agg(F.min("_pos"), F.max("_pos")).first()
    step = (bounds[1] - bounds[0]) // chunks + 1
    for i in range(chunks):
        lo = bounds[0] + i * step
        part = rows.where((F.col("_pos") >= lo) & (F.col("_pos") < lo + step)).drop("_pos")
        part.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))
    return folder


def _publish(landing, names, target):
    """Hard-link the arrival files of ``names`` into the stream's source folder."""
    for name in names:
        for f in sorted(os.listdir(os.path.join(landing, name))):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, name, f), os.path.join(target, f"{name}-{f}"))


def test_tick_streams_over_many_batches_with_restart(spark, sf0001):
    src = os.path.join(sf0001, "ticks.parquet")
    landing = _landing(spark, src, TICKS, 6)
    feed = tempfile.mkdtemp(prefix="candlewick-feed-")
    work = tempfile.mkdtemp(prefix="candlewick-stream-")
    files = sorted(os.listdir(landing))
    # First half arrives, the job stops; the rest arrives, the job restarts.
    os.makedirs(os.path.join(feed, "in"))
    for group in (files[:3], files[3:]):
        _publish(landing, group, os.path.join(feed, "in"))
        dedup = run_dedupe_stream(spark, os.path.join(feed, "in"), f"{work}/dedup", f"{work}/dedup_ckpt", 1)
        bars = run_daily_bar_stream(spark, os.path.join(feed, "in"), f"{work}/bars", f"{work}/bars_ckpt", 1)
    assert_matches(dedup.toPandas(), run_sql(sf0001, tick_jobs.UNIQUE_PRINTS_SQL), ["tick_id"])
    assert_matches(bars.toPandas(), run_sql(sf0001, streams.ON_TIME_DAILY_BARS_SQL), ["symbol", "trade_date"])
    # A further restart with no new files changes nothing.
    again = run_dedupe_stream(spark, os.path.join(feed, "in"), f"{work}/dedup", f"{work}/dedup_ckpt", 1)
    assert again.count() == dedup.count()


def test_feature_stream_over_many_batches(spark, odd_dir):
    landing = _landing(spark, os.path.join(odd_dir, "bars.parquet"), RAW_BARS, 4)
    feed = tempfile.mkdtemp(prefix="candlewick-feed-")
    os.makedirs(os.path.join(feed, "in"))
    _publish(landing, sorted(os.listdir(landing)), os.path.join(feed, "in"))
    work = tempfile.mkdtemp(prefix="candlewick-stream-")
    out = run_feature_stream(spark, os.path.join(feed, "in"), f"{work}/root", f"{work}/ckpt", 1)
    assert_matches(out.toPandas(), run_sql(odd_dir, FEATURE_TABLE_SQL), ["symbol", "trade_date"])


def test_nothing_is_lost_when_files_arrive_out_of_order(spark, odd_dir):
    # Stored out of time order, with copies far apart; half of the files come after a restart.
    feed = tempfile.mkdtemp(prefix="candlewick-feed-")
    work = tempfile.mkdtemp(prefix="candlewick-stream-")
    landing = {}
    for name, schema in (("ticks", TICKS), ("requests", REQUESTS)):
        os.makedirs(os.path.join(feed, name))
        landing[name] = _landing(spark, os.path.join(odd_dir, f"{name}.parquet"), schema, 4)
    features = stored_feature_table(spark, odd_dir)
    for part in (slice(2, 4), slice(0, 2)):
        for name, folder in landing.items():
            _publish(folder, sorted(os.listdir(folder))[part], os.path.join(feed, name))
        prints = run_dedupe_stream(spark, f"{feed}/ticks", f"{work}/prints", f"{work}/prints_ckpt", 1)
        bars = run_daily_bar_stream(spark, f"{feed}/ticks", f"{work}/bars", f"{work}/bars_ckpt", 1)
        answers = run_request_stream(spark, f"{feed}/requests", features, f"{work}/answers", f"{work}/answers_ckpt", 1)
    assert_matches(prints.toPandas(), run_sql(odd_dir, tick_jobs.UNIQUE_PRINTS_SQL), ["tick_id"])
    assert_matches(bars.toPandas(), run_sql(odd_dir, streams.ON_TIME_DAILY_BARS_SQL), ["symbol", "trade_date"])
    assert_matches(answers.toPandas(), run_sql(odd_dir, requests.RESOLVED_REQUESTS_SQL), ["request_id"])


PROMPT_MINUTE_BARS_SQL = """
SELECT symbol, date_trunc('minute', ts) AS minute, arg_max(price, (ts, tick_id)) AS close
FROM (SELECT DISTINCT * FROM ticks)
WHERE price > 0 AND NOT isnan(price) AND received_at - ts <= INTERVAL 5 MINUTES
GROUP BY ALL ORDER BY symbol, minute"""


def test_intraday_crossovers_after_many_files_and_restarts(spark, sf001, tmp_path):
    landing = _landing(spark, f"{sf001}/ticks.parquet", TICKS, 4)
    paths = (str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    feed = tmp_path / "feed"
    feed.mkdir()
    assert run_crossover_stream(spark, str(feed), *paths).count() == 0
    files = sorted(os.listdir(landing))
    for arrived in (files[:3], files[3:]):
        _publish(landing, arrived, str(feed))
        found = run_crossover_stream(spark, str(feed), *paths, files_per_batch=2).toPandas()
    bars = run_sql(sf001, PROMPT_MINUTE_BARS_SQL)
    expected = []
    for _, part in bars.groupby("symbol"):
        macd = part["close"].ewm(span=12, adjust=False).mean() - part["close"].ewm(span=26, adjust=False).mean()
        gap = macd - macd.ewm(span=9, adjust=False).mean()
        gap = gap.where(gap.abs() > 1e-6, 0.0)
        for name, crossed in (("up", (gap > 0) & (gap.shift() <= 0)), ("down", (gap < 0) & (gap.shift() >= 0))):
            expected.append(part[crossed].assign(cross=name))
    columns = ["symbol", "minute", "close", "cross"]
    assert len(found) > 1000
    assert_matches(found[columns], pd.concat(expected)[columns], ["symbol", "minute"])
