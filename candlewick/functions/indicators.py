"""Technical indicators as Column expressions over one series window.

Every builder takes the series window ``w`` (``partitionBy(key).orderBy(time)``)
and returns a Column, so a caller can put all of them in one ``select`` /
``withColumns``: Catalyst then evaluates every frame in a single Window
operator over one shuffle and one sort.

Trailing means and standard deviations are NULL until the whole frame holds
values (a count guard), matching the usual "window must be full" rule.
Divisions go through ``try_divide`` because ANSI mode raises on ``x / 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Indicator parameters of the standard feature set.
SMA_SHORT = 10
SMA_LONG = 50
RSI_PERIOD = 14
MACD_SHORT = 12
MACD_LONG = 26
MACD_SIGNAL = 9
BOLLINGER_WINDOW = 20
BOLLINGER_WIDTH = 2.0
# Next-day move (absolute price step, not a percentage) that counts as "up".
TARGET_THRESHOLD = 0.01


def series_window(by: str | list[str] = "symbol", order: str | list[str] = "trade_date") -> WindowSpec:
    by = [by] if isinstance(by, str) else by
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(*by).orderBy(*order)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def diff(c: Column | str, w: WindowSpec, periods: int = 1) -> Column:
    """Value minus the value ``periods`` rows earlier (NULL at the start)."""
    x = _col(c)
    return x - F.lag(x, periods).over(w)


def rolling_mean(c: Column | str, w: WindowSpec, n: int) -> Column:
    """Mean of the last ``n`` rows; NULL unless all ``n`` rows hold a value."""
    x = _col(c)
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def rolling_std(c: Column | str, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n - 1) of the last ``n`` rows."""
    x = _col(c)
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def sma(c: Column | str, w: WindowSpec, n: int) -> Column:
    """Simple moving average over ``n`` rows (NULL during warm-up)."""
    return rolling_mean(c, w, n)


def rsi(c: Column | str, w: WindowSpec, period: int = RSI_PERIOD) -> Column:
    """Relative strength index with simple means of gains and losses.

    The first difference counts as 0, so the index is defined from row
    ``period - 1``.  Only gains gives 100, only losses 0, a flat window NULL.
    """
    x = _col(c)
    delta = F.coalesce(x - F.lag(x, 1).over(w), F.lit(0.0))
    frame = trailing(w, period)
    full = F.count(F.lit(1)).over(frame) == period
    gain = F.when(full, F.avg(F.greatest(delta, F.lit(0.0))).over(frame))
    loss = F.when(full, F.avg(F.greatest(-delta, F.lit(0.0))).over(frame))
    return rsi_from_means(gain, loss)


def rsi_from_means(gain: Column, loss: Column) -> Column:
    ratio = F.try_divide(gain, loss)
    return (
        F.when((gain == 0) & (loss == 0), F.lit(None).cast("double"))
        .when(loss == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio))
    )


def pct_change(c: Column | str, w: WindowSpec, pad: bool = False) -> Column:
    """``x_i / x_(i-1) - 1``; with ``pad`` missing values take the last known one.

    Division by zero gives NULL.  Padding needs a running ``last`` first, so
    with ``pad=True`` pass the padded column produced by :func:`padded`.
    """
    x = _col(c)
    return F.try_divide(x, F.lag(x, 1).over(w)) - F.lit(1.0)


def padded(c: Column | str, w: WindowSpec) -> Column:
    """Forward-fill: the latest non-NULL value up to this row."""
    return F.last(_col(c), True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def bollinger(
    c: Column | str, w: WindowSpec, n: int = BOLLINGER_WINDOW, k: float = BOLLINGER_WIDTH
) -> tuple[Column, Column]:
    """Upper and lower band: trailing mean plus / minus ``k`` sample std."""
    mean = rolling_mean(c, w, n)
    sd = rolling_std(c, w, n)
    return mean + F.lit(k) * sd, mean - F.lit(k) * sd


def next_value(c: Column | str, w: WindowSpec) -> Column:
    return F.lead(_col(c), 1).over(w)


def up_label(
    c: Column | str, w: WindowSpec, threshold: float = TARGET_THRESHOLD, unknown: int | None = 0
) -> Column:
    """1 when the next value exceeds this one by more than ``threshold``, else 0.

    The last row of a series has no next value yet and gets ``unknown``; with
    None it can be told apart and left out of training.
    """
    x = _col(c)
    after = next_value(x, w)
    return F.when(after.isNull(), F.lit(unknown).cast("int")).when(after - x > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def direction_text(pred: Column | str) -> Column:
    """1 -> 'Up', 0 -> 'Down', anything else NULL."""
    p = _col(pred)
    return F.when(p == 1, F.lit("Up")).when(p == 0, F.lit("Down"))


def window_indicators(source: Column | str, w: WindowSpec) -> dict[str, Column]:
    """All trailing-window indicators of the feature set and the label, by column name."""
    upper, lower = bollinger(source, w)
    return {
        "sma_10": sma(source, w, SMA_SHORT),
        "sma_50": sma(source, w, SMA_LONG),
        "rsi": rsi(source, w),
        "price_change": pct_change(source, w),
        "bb_upper": upper,
        "bb_lower": lower,
        "target": up_label(source, w),
    }
