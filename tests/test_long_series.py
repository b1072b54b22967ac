"""Series cut into stretches give the same indicators as one window over the whole series."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pytest

from candlewick.functions import indicators as ind
from candlewick.functions.ewm import EmaSpec
from candlewick.operators import long_series as ls
from candlewick.operators.features import feature_frame


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder, numbers = tmp_path_factory.mktemp("stored"), itertools.count()

    def keep(df):
        path = str(folder / str(next(numbers)))
        df.write.parquet(path)
        return spark.read.parquet(path)

    return keep


@pytest.fixture(scope="module")
def prices():
    """One long series with holes of up to 900 rows, a constant one, one of nulls and one of a single row."""
    rng = np.random.default_rng(5)
    walk = 50 + rng.normal(0, 0.1, 9000).cumsum()
    walk[rng.random(9000) < 0.2] = np.nan
    for start, length in ((0, 3), (2000, 900), (4090, 700), (8990, 10)):
        walk[start : start + length] = np.nan
    series = {"long": walk, "same": np.full(6000, 0.1), "none": np.full(3000, np.nan), "one": np.array([7.0])}
    return pd.concat([pd.DataFrame({"symbol": k, "minute": range(len(v)), "close": v}) for k, v in series.items()])


def as_frame(spark, pdf):
    rows = [(s, int(m), None if np.isnan(c) else float(c)) for s, m, c in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, "symbol string, minute long, close double").repartition(5)


@pytest.mark.parametrize("rows", [None, 60])
def test_long_averages_equal_the_recursion(spark, store, prices, rows):
    df = ls.numbered_rows(as_frame(spark, prices), ["minute"], store)
    specs = [EmaSpec("close", "fast", 12), EmaSpec("close", "slow", 26)]
    found = ls.with_long_ema(df, specs, rows=rows).toPandas().sort_values(["symbol", "minute"])
    assert (found["minute"] == found[ls.ROW]).all() and len(found) == len(prices)
    for symbol, part in found.groupby("symbol"):
        for name, span in (("fast", 12), ("slow", 26)):
            expected = part["close"].ewm(span=span, adjust=False).mean()
            np.testing.assert_allclose(part[name], expected, rtol=1e-12)
    assert (found.loc[found["symbol"] == "same", "slow"] == 0.1).all()


def test_spans_of_very_different_length(spark, store, prices):
    df = ls.numbered_rows(as_frame(spark, prices[prices["symbol"] == "long"]), ["minute"], store)
    found = ls.with_long_ema(df, [EmaSpec("close", "fast", 2), EmaSpec("close", "slow", 400)]).toPandas().sort_values("minute")
    for name, span in (("fast", 2), ("slow", 400)):
        np.testing.assert_allclose(found[name], found["close"].ewm(span=span, adjust=False).mean(), rtol=1e-11)


@pytest.mark.parametrize("rows", [7, 50, 1000])
def test_trailing_windows_do_not_depend_on_the_stretch(spark, store, prices, rows):
    df = ls.numbered_rows(as_frame(spark, prices[prices["minute"] < 2500]), ["minute"], store)
    cut = ls.with_trailing(df, lambda w: ind.window_indicators("close", w), ind.SMA_LONG, 1, rows=rows)
    whole = df.withColumns(ind.window_indicators("close", ind.series_window("symbol", ls.ROW)))
    a, b = (x.toPandas().sort_values(["symbol", "minute"], ignore_index=True) for x in (cut, whole))
    pd.testing.assert_frame_equal(a, b, rtol=1e-12)


def test_long_feature_frame_equals_the_daily_one(spark, store, prices):
    bars = as_frame(spark, prices.dropna())
    found = ls.long_feature_frame(bars, "minute", store).toPandas()
    expected = feature_frame(bars.withColumnRenamed("minute", "trade_date")).toPandas().rename(columns={"trade_date": "minute"})
    a, b = (x.sort_values(["symbol", "minute"], ignore_index=True) for x in (found[expected.columns], expected))
    pd.testing.assert_frame_equal(a, b, rtol=1e-9, atol=1e-11)


def test_indicators_of_cut_series_equal_those_of_whole_ones(spark, store, prices):
    bars = as_frame(spark, prices.dropna())
    for jobs in (ls.long_feature_frame, ls.long_crossovers):
        cut, whole = (jobs(bars, "minute", store, rows=rows).toPandas().sort_values(["symbol", "minute"], ignore_index=True) for rows in (300, 10_000))
        assert len(whole) > 100
        pd.testing.assert_frame_equal(cut, whole, rtol=1e-9, atol=1e-11)


def test_all_indicators_share_one_shuffle(spark, store, prices):
    frame = ls.long_feature_frame(as_frame(spark, prices.dropna()), "minute", store)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, _stretch#", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_crossovers_store_the_rows_once(spark, store, prices):
    stored = []
    ls.long_crossovers(as_frame(spark, prices.dropna()), "minute", lambda df: stored.append(df) or store(df)).count()
    assert len(stored) == 1


def test_a_long_series_is_spread_over_tasks(spark, store, prices):
    df = ls.numbered_rows(as_frame(spark, prices[prices["symbol"] == "long"]), ["minute"], store)
    plan = ls.with_long_ema(df, [EmaSpec("close", "fast", 12)])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(symbol" in plan and "_stretch" in plan.split("hashpartitioning(symbol", 1)[1].split(")")[0]
