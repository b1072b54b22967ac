"""Stored versions that survive a stop, and models judged on days that they don't know."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.operators.features import known_outcomes
from candlewick.plans import inputs, modeling
from candlewick.schema import RAW_BARS


def price_lines(days: int, last_close: float | None = None) -> list[tuple]:
    """Made-up bars of three symbols; ``last_close`` replaces the closes of the last 30 days."""
    rng = np.random.default_rng(3)
    dates = pd.bdate_range("2022-01-03", periods=days)
    rows = []
    for symbol in ("AAA", "BBB", "CCC"):
        closes = 50 + rng.normal(0, 1, 400)[:days].cumsum()
        for i, (day, close) in enumerate(zip(dates, closes)):
            close = float(close if last_close is None or i < days - 30 else last_close + i % 3)
            rows.append((symbol, f"{day:%Y-%m-%d}", close, close, close, close, close, 100, dt.datetime(2024, 1, 1)))
    return rows


@pytest.fixture
def bars(spark, tmp_path):
    def write(rows, name="input"):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, RAW_BARS).coalesce(1).write.mode("overwrite").parquet(f"{path}/bars.parquet")
        return path

    return write


def test_a_stopped_rebuild_leaves_the_old_feature_table(spark, bars, monkeypatch):
    data = bars(price_lines(60))
    old = inputs.stored_feature_table(spark, data).count()
    assert old > 0

    def stopped(df, path, partition_by=None):
        df.limit(3).write.parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(inputs, "write_parquet", stopped)
        with pytest.raises(RuntimeError):
            inputs.store_feature_table(spark, data)
    assert inputs.stored_feature_table(spark, data).count() == old
    # Changed lines lead to a new table.
    bars(price_lines(70))
    assert inputs.stored_feature_table(spark, data).count() > old


def test_a_stopped_training_leaves_the_old_model_in_service(spark, sf001, monkeypatch):
    store = modeling.ensure_trained(spark, sf001)

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(modeling.ev, "report", stopped)
    with pytest.raises(RuntimeError):
        modeling.train(spark, sf001)
    assert modeling.ensure_trained(spark, sf001) == store
    assert modeling.load_pipeline(store.pipeline).stages


def test_the_last_label_can_be_left_open(spark):
    rows = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 1.0)], "symbol string, trade_date int, close double")
    w = ind.series_window()
    found = rows.select("trade_date", ind.up_label("close", w).alias("a"), ind.up_label("close", w, unknown=None).alias("b"))
    assert [tuple(r) for r in found.orderBy("trade_date").collect()] == [(1, 1, 1), (2, 0, 0), (3, 0, None)]
    assert known_outcomes(rows, rows).agg(F.max("trade_date")).first()[0] == 2
