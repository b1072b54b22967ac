"""Batch resolution of "which direction on this date?" requests.

A request names a symbol (as typed) and a day.  It is rejected when either
is missing or the day lies outside the allowed window; clamped to the
symbol's newest feature row when it asks about a later day; answered from
the exact row when one exists; otherwise missing.

Plan: requests are deduplicated by ``request_id`` (whole-row copies), joined
to the per-symbol newest date (one row per symbol, broadcast after a size
check) and to the feature keys on (symbol, day) with a shuffle join whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.cleaning import normalize_symbol

# Days a request may ask about, both ends included.
REQUEST_FIRST_DAY = dt.date(2020, 1, 1)
REQUEST_LAST_DAY = dt.date(2025, 2, 1)


def distinct_requests(requests: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per request_id with the symbol trimmed and upper-cased.

    ``deduplicated`` skips the dedupe for inputs that already hold one row
    per request (for example a stream deduplicated with a watermark).
    """
    if not deduplicated:
        requests = requests.dropDuplicates(["request_id"])
    return requests.select(
        "request_id",
        normalize_symbol("symbol").alias("symbol"),
        "request_date",
    )


def newest_dates(features: DataFrame) -> DataFrame:
    """Newest feature date per symbol."""
    return features.groupBy("symbol").agg(F.max("trade_date").alias("newest_date"))


def resolve_requests(
    requests: DataFrame,
    features: DataFrame,
    first_day: dt.date = REQUEST_FIRST_DAY,
    last_day: dt.date = REQUEST_LAST_DAY,
    deduplicated: bool = False,
) -> DataFrame:
    """request_id, symbol, request_date, effective_date, status per request."""
    req = distinct_requests(requests, deduplicated)
    newest = newest_dates(features)
    keys = features.select(
        F.col("symbol").alias("_k_symbol"),
        F.col("trade_date").alias("_k_date"),
        F.lit(True).alias("_exists"),
    )
    joined = req.join(newest, "symbol", "left").join(
        keys,
        (F.col("symbol") == F.col("_k_symbol")) & (F.col("request_date") == F.col("_k_date")),
        "left",
    )
    rejected = (
        F.col("symbol").isNull()
        | F.col("request_date").isNull()
        | (F.col("request_date") < F.lit(first_day))
        | (F.col("request_date") > F.lit(last_day))
    )
    clamped = F.col("newest_date").isNotNull() & (F.col("request_date") > F.col("newest_date"))
    ok = F.col("_exists").isNotNull()
    status = (
        F.when(rejected, F.lit("rejected"))
        .when(clamped, F.lit("clamped"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("missing"))
    )
    effective = (
        F.when(rejected, F.lit(None).cast("date"))
        .when(clamped, F.col("newest_date"))
        .when(ok, F.col("request_date"))
    )
    return joined.select(
        "request_id", "symbol", "request_date",
        effective.alias("effective_date"), status.alias("status"),
    )


def membership(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Whether a feature row exists for each request's exact (symbol, day)."""
    req = distinct_requests(requests)
    keys = features.select(
        F.col("symbol").alias("_k_symbol"), F.col("trade_date").alias("_k_date"),
        F.lit(True).alias("_exists"),
    )
    joined = req.join(
        keys,
        (F.col("symbol") == F.col("_k_symbol")) & (F.col("request_date") == F.col("_k_date")),
        "left",
    )
    return joined.select(
        "request_id", "symbol", "request_date",
        F.coalesce(F.col("_exists"), F.lit(False)).alias("available"),
    )


def exact_lookup(requests: DataFrame, features: DataFrame, columns: list[str]) -> DataFrame:
    """Feature values of each request's exact (symbol, day); no row if absent."""
    req = distinct_requests(requests)
    feats = features.select(
        F.col("symbol").alias("_k_symbol"), F.col("trade_date").alias("_k_date"), *columns
    )
    joined = req.join(
        feats,
        (F.col("symbol") == F.col("_k_symbol")) & (F.col("request_date") == F.col("_k_date")),
        "inner",
    )
    return joined.select(
        "request_id", "symbol",
        F.date_format("request_date", "yyyy-MM-dd").alias("date_text"),
        *columns,
    )
