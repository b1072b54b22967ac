"""Dividend-adjusted closes from corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.cleaning import nan_to_null


def daily_actions(actions: DataFrame) -> DataFrame:
    """One row per symbol and ex-date: the dividends per share as paid, and the product of the split ratios.

    Repeats of an action count once; amounts and ratios that are missing or not
    above 0 don't count.
    """
    once = actions.groupBy("action_id").agg(F.min(F.struct("symbol", "ex_date", "action", "amount", "ratio")).alias("a"))
    once = once.select("a.*")
    amount, ratio = (
        F.when((F.col("action") == kind) & (nan_to_null(value) > 0), F.col(value))
        for kind, value in (("dividend", "amount"), ("split", "ratio"))
    )
    return once.groupBy("symbol", "ex_date").agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("paid"), F.coalesce(F.product(ratio), F.lit(1.0)).alias("split")
    )


def adjusted_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``bars`` with ``expected_adj_close``: the close times ``1 - dividend / close before`` of all later ex-dates.

    Closes allow for splits already, so a dividend is divided by the ratios of
    the splits after it.  Ex-dates before the first bar or after the newest
    one, and dividends of at least the close before them, change nothing.
    Bars and ex-dates of a symbol are walked through together, newest first; a
    series has at most one bar a day.
    """
    days = daily_actions(actions).select("symbol", F.col("ex_date").alias("trade_date"), "paid", "split")
    both = bars.withColumn("is_bar", F.lit(True)).unionByName(days.withColumn("is_bar", F.lit(False)), allowMissingColumns=True)
    # On its ex-date a bar is free of the dividend already, so it comes first here.
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"), F.desc("is_bar"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    oldest_first = Window.partitionBy("symbol").orderBy("trade_date", "is_bar")
    earlier = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumns(
        {
            "dividend": F.col("paid") / F.coalesce(F.product("split").over(later), F.lit(1.0)),
            "traded_later": F.coalesce(F.max("is_bar").over(later), F.lit(False)),
            "before": F.last("close", ignorenulls=True).over(earlier),
        }
    )
    counts = F.col("traded_later") & (F.col("dividend") < F.col("before"))
    both = both.withColumn("factor", F.when(counts, 1 - F.col("dividend") / F.col("before")))
    factors = F.coalesce(F.product("factor").over(later), F.lit(1.0))
    return both.withColumn("expected_adj_close", F.col("close") * factors).where("is_bar").select(*bars.columns, "expected_adj_close")
