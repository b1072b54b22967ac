"""Data-quality audits: missing values per column, symbol coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_value_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: NULL and NaN counts, from a single scan.

    All counters are plain aggregates of one ``agg`` (partial aggregation per
    task, one tiny final merge); the single result row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    cells = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"f{i}"))
            nan = F.col(f"f{i}")
        else:
            nan = F.lit(0).cast("bigint")
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                nan.alias("nan_count"),
            )
        )
    counts = df.agg(*aggs)
    return (
        counts.select("rows", F.explode(F.array(*cells)).alias("c"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("c.column_name").alias("column_name"),
            "rows",
            F.col("c.null_count").alias("null_count"),
            F.col("c.nan_count").alias("nan_count"),
        )
        .withColumn("any_missing", (F.col("null_count") + F.col("nan_count")) > 0)
    )


def symbol_coverage(clean: DataFrame, listings: DataFrame) -> DataFrame:
    """Every symbol of listings or clean bars with its bar coverage.

    Bars are reduced to one row per symbol first (partial aggregation), so the
    outer join only meets one row per symbol on each side.
    """
    bars = clean.groupBy("symbol").agg(
        F.min("trade_date").alias("first_bar"),
        F.max("trade_date").alias("last_bar"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    lst = listings.select(
        "symbol",
        F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "").alias("name"),
        "sector", "listed_on", "delisted_on",
        F.lit(True).alias("has_listing"),
    )
    return bars.join(lst, "symbol", "full_outer").select(
        "symbol", "name", "sector", "listed_on", "delisted_on", "first_bar", "last_bar",
        F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
        F.coalesce("has_listing", F.lit(False)).alias("has_listing"),
    )
