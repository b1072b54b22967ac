"""Physical-plan shape of the core jobs: shuffles, pushdown, partial aggregation."""

from __future__ import annotations

import datetime as dt

from candlewick.operators.features import with_window_features
from candlewick.plans import ingest, panels, tick_jobs
from candlewick.plans.inputs import clean_bars_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_features_share_one_exchange(spark, sf001):
    bars = clean_bars_of(spark, sf001).select("symbol", "trade_date", "close")
    plan = plan_text(with_window_features(bars))
    # One exchange for the per-day choice, one shared by every indicator window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Sort [" in plan


def test_feature_frame_shuffles_lines_once_and_days_once_without_python(spark, sf001):
    plan = plan_text(panels.feature_frame_full(spark, sf001))
    # Lines are combined per (symbol, day) first, then the days move by symbol.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max_by" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_bars_scan_pushes_filters_to_parquet(spark, sf001):
    df = ingest.bars_scan(spark, sf001, symbols=["QXV"], start=dt.date(2020, 1, 1), end=dt.date(2021, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "symbol" in plan.split("PushedFilters")[1][:300]


def test_tick_daily_bars_aggregate_partially_before_shuffle(spark, sf001):
    df = tick_jobs.approx_symbols_per_day(spark, sf001)
    plan = plan_text(df)
    assert "partial_approx_count_distinct" in plan or "partial_" in plan


def test_latest_row_prunes_per_group_before_shuffle(spark, sf001):
    from candlewick.plans.inputs import feature_table_of

    plan = plan_text(panels.latest_rows(feature_table_of(spark, sf001)))
    assert "WindowGroupLimit" in plan
