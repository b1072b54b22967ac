"""Repaired history, adjusted closes, the daily run and indicator comparison on small or real panels."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.operators.adjustments import adjusted_closes
from candlewick.plans import corrections, modeling
from candlewick.schema import BAR_REVISIONS, CORPORATE_ACTIONS, RAW_BARS, TICKS

NOON = dt.datetime(2024, 3, 1, 12)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_adjusted_closes_by_hand(spark):
    bars = spark.createDataFrame(
        [("A", day(d), c) for d, c in ((2, 10.0), (3, 20.0), (5, 40.0), (8, 50.0))] + [("B", day(2), 7.0)],
        "symbol string, trade_date date, close double",
    )
    actions = [
        (1, "A", day(4), "dividend", 4.0, None, NOON),  # no bar that day; half of it after the later split
        (1, "A", day(4), "dividend", 4.0, None, NOON),  # sent again
        (2, "A", day(4), "dividend", 2.0, None, NOON),
        (3, "A", day(5), "split", None, 2.0, NOON),
        (4, "A", day(8), "dividend", 10.0, None, NOON),
        (5, "A", day(9), "dividend", 1.0, None, NOON),  # after the newest bar
        (6, "A", day(2), "dividend", 1.0, None, NOON),  # nothing traded before
        (7, "A", day(3), "dividend", 500.0, None, NOON),  # more than the share was worth
        (8, "A", day(8), "split", None, float("nan"), NOON),
        (9, "A", day(8), "dividend", -1.0, None, NOON),
        (10, "C", day(3), "dividend", 1.0, None, NOON),  # a symbol without bars
    ]
    found = adjusted_closes(bars, spark.createDataFrame(actions, CORPORATE_ACTIONS)).collect()
    last, dividends = 0.75, 1 - 3 / 20
    expected = {("A", 2): 10 * last * dividends, ("A", 3): 20 * last * dividends, ("A", 5): 40 * last, ("A", 8): 50.0, ("B", 2): 7.0}
    assert {(r.symbol, r.trade_date.day): r.expected_adj_close for r in found} == pytest.approx(expected)


def test_prints_fill_only_days_that_nobody_deleted(spark, tmp_path):
    def bar(d, close):
        return ("A", f"{day(d)}", close, None, close, close, close, 5, NOON)

    def print_(number, symbol, d, price):
        return (number, symbol, dt.datetime(2024, 1, d, 10), price, 3, "X", NOON)

    tables = {
        "bars": ([bar(2, 1.0), bar(3, 2.0), bar(4, 3.0)], RAW_BARS),
        "bar_revisions": (
            [
                (1, "A", day(3), "delete", None, None, None, None, None, NOON),
                (2, "A", day(4), "upsert", None, None, None, 3.0, None, NOON),
                (3, "A", day(5), "upsert", 1.0, None, None, None, None, NOON),  # no close, so no bar
            ],
            BAR_REVISIONS,
        ),
        "ticks": ([print_(i, "A", i, 9.0) for i in (2, 3, 4, 5, 6)] + [print_(7, "B", 2, 8.0)] * 2, TICKS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        found = {(r.symbol, r.trade_date.day): (r.close, r.high, r.source) for r in corrections.repair_bar_history(spark, str(tmp_path)).collect()}
        assert found == {
            ("A", 2): (1.0, None, "vendor"),
            ("A", 4): (3.0, None, "revision"),
            ("A", 5): (9.0, 9.0, "ticks"),
            ("A", 6): (9.0, 9.0, "ticks"),
            ("B", 2): (8.0, 8.0, "ticks"),
        }


def test_daily_run_agrees_with_the_latest_directions(spark, sf001):
    store = modeling.ensure_trained(spark, sf001)
    latest = {r.symbol: (r.trade_date, r.direction) for r in modeling.predict_latest_direction(spark, sf001).collect()}
    run = modeling.end_of_day_run(spark, sf001, dt.datetime(2024, 9, 1)).collect()
    assert {r.symbol: (r.trade_date, r.direction) for r in run} == latest
    assert all(r.changed == (r.direction != r.previous_direction) for r in run)
    assert any(r.previous_trade_date and r.previous_trade_date < r.trade_date for r in run)
    # Nothing is new since a run that knew all lines.
    assert modeling.end_of_day_run(spark, sf001, dt.datetime(2100, 1, 1)).where("changed").isEmpty()
    assert modeling.model_in_service(spark, sf001)[0] == store
