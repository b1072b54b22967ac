"""Hand-computed vectors for the indicator, EMA, scaler, report and hash operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from candlewick.functions import indicators as ind
from candlewick.functions.cleaning import coerce_date
from candlewick.functions.ewm import EmaSpec, drop_ema_helpers, with_ema
from candlewick.operators import evaluation as ev
from candlewick.operators import prep
from candlewick.operators.features import feature_frame, feature_table

DAY0 = dt.date(2024, 1, 1)


def series(spark, closes, symbol="S"):
    rows = [(symbol, DAY0 + dt.timedelta(days=i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def by_index(df):
    pdf = df.toPandas().sort_values("trade_date").reset_index(drop=True)
    return pdf


def close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None
    return b is not None and abs(a - b) <= tol


G1 = {
    0: (100, None, None, None, None, 0.0, 0.0, None, None, 1),
    1: (107, None, None, None, 0.07, 0.558405, 0.111681, None, None, 0),
    9: (108, 105.1, None, None, 0.069307, 1.503735, 1.192364, None, None, 0),
    13: (103, 104.5, None, 52.238806, -0.037383, 0.957072, 1.119543, None, None, 1),
    19: (101, 104.7, None, 49.295775, -0.038095, 0.749793, 1.100884, 111.545933, 98.254067, 1),
    20: (108, 105.1, None, 49.295775, 0.069307, 0.967660, 1.074239, 111.661066, 98.938934, 0),
    49: (102, 104.6, 104.96, 49.295775, -0.037736, 0.049512, 0.148809, 111.340562, 98.259438, 1),
    55: (100, 104.8, 104.94, 49.295775, -0.038462, -0.329413, 0.053239, 111.680687, 98.319313, 0),
}
COLS = ["close", "sma_10", "sma_50", "rsi", "price_change", "macd", "signal_line", "bb_upper", "bb_lower", "target"]


def test_indicator_vector(spark):
    closes = [100 + (7 * i) % 11 for i in range(56)]
    frame = by_index(feature_frame(series(spark, closes)))
    for i, expected in G1.items():
        for col, want in zip(COLS, expected):
            got = frame.loc[i, col]
            got = None if got is None or (isinstance(got, float) and math.isnan(got)) else float(got)
            if want is None:
                assert got is None, (i, col, got)
            else:
                assert got is not None and abs(got - want) <= 1e-6, (i, col, got, want)
    assert feature_table(series(spark, closes)).count() == 7


@pytest.mark.parametrize(
    "closes,expected",
    [([5.0] * 20, None), ([float(i) for i in range(1, 21)], 100.0), ([float(20 - i) for i in range(20)], 0.0)],
    ids=["flat", "rising", "falling"],
)
def test_rsi_edges(spark, closes, expected):
    w = ind.series_window()
    pdf = by_index(series(spark, closes).select("trade_date", ind.rsi("close", w).alias("rsi")))
    last = pdf["rsi"].iloc[-1]
    if expected is None:
        assert last is None or math.isnan(last)
    else:
        assert abs(last - expected) < 1e-9
    assert pdf["rsi"].iloc[:13].isna().all()


def test_gaps_in_ema_pct_change_and_means(spark):
    df = series(spark, [1, 2, None, 4, 5])
    ema = by_index(drop_ema_helpers(with_ema(df, [EmaSpec("close", "ema", 3)], gaps=True)))
    for got, want in zip(ema["ema"], [1, 1.5, 1.5, 3.1666667, 4.0833333]):
        assert abs(got - want) < 1e-6
    w = ind.series_window()
    filled = df.select("symbol", "trade_date", ind.padded("close", w).alias("f"))
    pct = by_index(filled.select("trade_date", ind.pct_change("f", w).alias("p")))["p"].tolist()
    assert math.isnan(pct[0]) or pct[0] is None
    for got, want in zip(pct[1:], [1, 0, 1, 0.25]):
        assert abs(got - want) < 1e-12
    means = by_index(df.select("trade_date", ind.rolling_mean("close", w, 2).alias("m")))["m"].tolist()
    assert [None if (m is None or math.isnan(m)) else m for m in means] == [None, 1.5, None, None, 4.5]


def test_ema_matches_recursion_across_many_blocks(spark):
    # Long made-up walk with holes: the block scan must equal the plain recursion.
    import random

    rnd = random.Random(7)
    values, level = [], 50.0
    for i in range(3000):
        level *= math.exp(rnd.gauss(0, 0.02))
        values.append(None if rnd.random() < 0.2 or 1000 <= i < 1400 else level)
    df = series(spark, values)
    out = by_index(drop_ema_helpers(with_ema(df, [EmaSpec("close", "ema", 3)], gaps=True, rows=300)))
    a = 2 / 4
    ema, gap, want = None, 0, []
    for x in values:
        if x is None:
            gap += 1
        elif ema is None:
            ema, gap = x, 0
        else:
            w = (1 - a) ** (gap + 1)
            ema, gap = (w * ema + a * x) / (w + a), 0
        want.append(ema)
    with pytest.raises(ValueError):
        with_ema(df, [EmaSpec("close", "ema", 26)], gaps=True, rows=97)
    for got, exp in zip(out["ema"], want):
        if exp is None:
            assert got is None or math.isnan(got)
        else:
            assert abs(got - exp) <= 1e-9 * max(1.0, abs(exp))


def test_scaler_population_std(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0), (4.0, 3.0)], "x double, c double")
    stats = prep.fit_scaler(df, ["x", "c"])
    assert abs(stats.means[0] - 2.5) < 1e-12
    assert abs(stats.stds[0] - 1.1180340) < 1e-6
    scaled = prep.apply_scaler(df, stats).toPandas()
    assert (scaled["c"] == 0).all()
    assert abs(scaled["x"].mean()) < 1e-12


def test_classification_report_example(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1, 1, 0], [0, 1, 1, 1, 0, 0])), "target int, pred int")
    rep = ev.report(df).toPandas().set_index("label")
    for label in ("0", "1", "macro avg", "weighted avg"):
        for col in ("precision", "recall", "f1"):
            assert abs(rep.loc[label, col] - 2 / 3) < 1e-12
    assert rep.loc["0", "support"] == 3 and rep.loc["1", "support"] == 3
    assert abs(rep.loc["accuracy", "f1"] - 2 / 3) < 1e-12


def test_date_coercion(spark):
    df = spark.createDataFrame([("Ticker",), ("",), ("2024-01-02",), ("2023-02-30",), (" 2024-01-03 ",)], "t string")
    got = [r[0] for r in df.select(coerce_date("t")).collect()]
    assert got == [None, None, dt.date(2024, 1, 2), None, dt.date(2024, 1, 3)]
