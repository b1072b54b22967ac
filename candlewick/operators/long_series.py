"""Indicators over series that are too long for one task.

A window over ``partitionBy(symbol)`` puts a whole series into one task.  That
suits daily bars, which the calendar bounds, but not minute bars or prints.
Here a series is cut into stretches of equal numbers of rows, each a window
partition of its own:

* Trailing windows.  A stretch also receives the last rows of the stretch
  before (and, for labels, the first of the next one), as many as its longest
  window needs.  These copies feed the windows and are dropped afterwards.
* Exponential moving averages.  A row's average is an affine function of the
  average before its stretch.  Each stretch works out its own part, a small
  table with one row per stretch links them, and every row adds its share of
  the average that the stretch before ended with.  No rows are copied, however
  slowly an average forgets.

Both equal the plain window over the whole series up to rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.ewm import EmaSpec, block_rows, min_block_rows
from candlewick.operators.features import with_macd
from candlewick.operators.positions import ordered_positions

ROW = "series_row"
# Rows of a stretch for trailing windows; averages choose their own by how fast they forget.
STRETCH_ROWS = 20_000
# Rows after which a double no longer tells what MACD and its signal line started from.
MACD_MEMORY = min_block_rows([ind.MACD_SHORT, ind.MACD_LONG], False) + min_block_rows([ind.MACD_SIGNAL], False)
_STRETCH = "_stretch"

Store = Callable[[DataFrame], DataFrame]


def numbered_rows(df: DataFrame, order: Sequence[str], store: Store, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``series_row``, each row's place in its series from 0.

    ``store`` writes a table and returns the stored copy.
    """
    return ordered_positions(df, order, store, by, out=ROW)


def in_stretches(
    df: DataFrame,
    add: Callable[[DataFrame, list[str]], DataFrame],
    behind: int,
    ahead: int = 0,
    by: Sequence[str] = ("symbol",),
    rows: int = STRETCH_ROWS,
) -> DataFrame:
    """``add(df, keys)``, where ``keys`` tell the stretches apart and ``series_row`` orders their rows.

    ``df`` has ``series_row``.  What ``add`` works out for a row may depend on
    at most ``behind`` rows back and ``ahead`` rows forward; ``rows`` may be
    shorter than that.
    """
    row = F.col(ROW)
    first = F.floor(F.greatest(row - ahead, F.lit(0)) / rows)
    seen_by = F.explode(F.sequence(first, F.floor((row + behind) / rows)))
    added = add(df.withColumn(_STRETCH, seen_by), [*by, _STRETCH])
    return added.where(F.floor(row / rows) == F.col(_STRETCH)).drop(_STRETCH)


def with_trailing(
    df: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    behind: int,
    ahead: int = 0,
    by: Sequence[str] = ("symbol",),
    rows: int = STRETCH_ROWS,
) -> DataFrame:
    """Add ``columns(w)``, where ``w`` orders the rows of one stretch; see :func:`in_stretches`."""

    def add(part: DataFrame, keys: list[str]) -> DataFrame:
        return part.withColumns(columns(Window.partitionBy(*keys).orderBy(ROW)))

    return in_stretches(df, add, behind, ahead, by, rows)


def with_long_ema(
    df: DataFrame, specs: Sequence[EmaSpec], by: Sequence[str] = ("symbol",), rows: int | None = None
) -> DataFrame:
    """Add one exponential moving average per spec; rows without a value repeat the last average.

    ``df`` has ``series_row``.  ``rows`` per stretch may be chosen freely up to
    where exponents leave the range of a double.
    """
    size = rows or block_rows([s.span for s in specs])
    if size > block_rows([s.span for s in specs]):
        raise ValueError(f"a stretch of {size} rows is too long for the spans {[s.span for s in specs]}")
    if len(specs) > 1 and rows is None and block_rows([max(s.span for s in specs)]) > 8 * size:
        # Stretches that suit the shortest span would be far too many for the longest.
        for spec in specs:
            df = with_long_ema(df, [spec], by)
        return df
    row = F.col(ROW)
    w = Window.partitionBy(*by, _STRETCH).orderBy(ROW)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(_STRETCH, F.floor(row / size))
    ends, results = [], {}
    for i, s in enumerate(specs):
        a, rate, x = s.alpha, s.decay_rate, F.col(s.source)
        first, first_row, gap, slack, clock, part = (f"_ema{i}_{n}" for n in ("first", "first_row", "gap", "slack", "clock", "part"))
        valued = x.isNotNull()
        local = local.withColumns(
            {
                first: F.first(x, True).over(upto),
                first_row: F.first(F.when(valued, row), True).over(upto),
                gap: F.when(valued, row - F.last(F.when(valued, row), True).over(before)),
            }
        )
        # After a hole the last average weighs (1 - a)^gap against a, not 1 - a against a.
        holed = F.pow(F.lit(1 - a), F.col(gap)) + a
        local = local.withColumn(slack, F.sum(F.when(F.col(gap) > 1, F.log(holed)).otherwise(0.0)).over(upto))
        local = local.withColumn(clock, rate * (row - F.col(first_row)) + F.col(slack))
        weight = F.when(F.col(gap) == 1, F.lit(a)).otherwise(F.lit(a) / holed)
        # Measured from the first value, so that a constant series stays exactly constant.
        term = F.when(F.col(gap).isNotNull(), F.exp(F.col(clock)) * weight * (x - F.col(first)))
        local = local.withColumn(part, F.exp(-F.col(clock)) * F.coalesce(F.sum(term).over(upto), F.lit(0.0)))
        state = F.struct(
            row.alias("row"), F.col(first).alias("first"), F.col(first_row).alias("first_row"),
            F.exp(-F.col(clock)).alias("decay"), F.col(part).alias("part"),
        )
        ends.append(F.max(F.when(valued, state)).alias(f"_ema{i}_end"))
    # One row per stretch: where its last value stands and what it adds up to.
    links = local.groupBy(*by, _STRETCH).agg(*ends)
    series = Window.partitionBy(*by).orderBy(_STRETCH)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    for i, s in enumerate(specs):
        # What lies further back than these stretches weighs less than a double can tell.
        recent = series.rowsBetween(-math.ceil(min_block_rows([s.span], True) / size), Window.currentRow)
        total = F.aggregate(F.collect_list(f"_ema{i}_end").over(recent), F.lit(None).cast("struct<row:bigint,value:double>"), _linked(s.alpha))
        links = links.withColumn(f"_ema{i}_total", F.when(F.col(f"_ema{i}_end").isNotNull(), total))
    links = links.select(
        *(F.col(c).alias(f"_link_{c}") for c in by),
        F.col(_STRETCH).alias("_link"),
        *(F.last(f"_ema{i}_total", True).over(earlier).alias(f"_ema{i}_before") for i in range(len(specs))),
    )
    same = F.col(_STRETCH) == F.col("_link")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_link_{c}"))
    joined = local.join(links, same)
    for i, s in enumerate(specs):
        first, previous = F.col(f"_ema{i}_first"), F.col(f"_ema{i}_before")
        share = _carry(s.alpha, F.col(f"_ema{i}_first_row") - previous["row"]) * F.exp(-F.col(f"_ema{i}_clock"))
        value = first + F.col(f"_ema{i}_part") + F.coalesce(share * (previous["value"] - first), F.lit(0.0))
        results[s.target] = (F.when(F.col(s.source).isNotNull(), value), previous["value"])
    joined = joined.withColumns({name: value for name, (value, _) in results.items()})
    joined = joined.withColumns(
        {name: F.coalesce(F.last(name, True).over(upto), previous) for name, (_, previous) in results.items()}
    )
    return joined.select(*df.columns, *results)


def _linked(alpha: float) -> Callable[[Column, Column], Column]:
    """Average at the last value of a stretch, from the one before and the stretch's own part."""

    def link(before: Column, end: Column) -> Column:
        carried = _carry(alpha, end["first_row"] - before["row"]) * end["decay"] * (before["value"] - end["first"])
        value = end["first"] + end["part"] + F.coalesce(carried, F.lit(0.0))
        return F.struct(end["row"].alias("row"), value.alias("value"))

    return link


def _carry(alpha: float, gap: Column) -> Column:
    """Weight of the last average in the next one, ``gap`` rows later."""
    kept = F.pow(F.lit(1 - alpha), gap)
    return kept / (kept + alpha)


def long_feature_frame(
    bars: DataFrame, time: str, store: Store, by: Sequence[str] = ("symbol",), rows: int = STRETCH_ROWS
) -> DataFrame:
    """The indicators of :func:`candlewick.operators.features.feature_frame` for bars of any frequency.

    ``bars`` has one row per series and ``time`` with a ``close`` that is not
    null.  Adds the eight indicators and the label, warm-up rows included.
    """

    def add(part: DataFrame, keys: list[str]) -> DataFrame:
        part = part.withColumns(ind.window_indicators("close", Window.partitionBy(*keys).orderBy(ROW)))
        return with_macd(part, by=keys, order=[ROW])

    numbered = numbered_rows(bars.select(*by, time, "close"), [time], store, by)
    return in_stretches(numbered, add, max(ind.SMA_LONG, MACD_MEMORY), 1, by, rows)


def long_crossovers(
    bars: DataFrame, time: str, store: Store, tolerance: float = 1e-6, rows: int = STRETCH_ROWS
) -> DataFrame:
    """Rows at which MACD crosses its signal line ('up' or 'down'), for bars of any frequency.

    ``bars`` as in :func:`long_feature_frame`.  A distance of at most
    ``tolerance`` counts as none; a series' first row is no cross.
    """

    def add(part: DataFrame, keys: list[str]) -> DataFrame:
        gap = F.col("macd") - F.col("signal_line")
        part = with_macd(part, by=keys, order=[ROW]).withColumn("gap", F.when(F.abs(gap) <= tolerance, 0.0).otherwise(gap))
        return part.withColumn("gap_before", F.lag("gap").over(Window.partitionBy(*keys).orderBy(ROW)))

    numbered = numbered_rows(bars.select("symbol", time, "close"), [time], store)
    crossed = in_stretches(numbered, add, MACD_MEMORY + 1, rows=rows)
    up = (F.col("gap") > 0) & (F.col("gap_before") <= 0)
    down = (F.col("gap") < 0) & (F.col("gap_before") >= 0)
    cross = F.when(up, "up").when(down, "down")
    return crossed.withColumn("cross", cross).where("cross IS NOT NULL").select(
        "symbol", time, "close", "macd", "signal_line", "cross"
    )
