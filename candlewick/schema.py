"""Explicit schemas for every table the library reads or writes.

Reading with a declared schema skips the inference pass and pins column
types, so a vendor file with an odd column never changes downstream plans.
Timestamps in the raw files carry no time zone (exchange local time), hence
``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, DT, TS, B, I = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.IntegerType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs, as delivered.
RAW_BARS = _struct(
    ("symbol", S), ("trade_date", S), ("open", D), ("high", D), ("low", D),
    ("close", D), ("adj_close", D), ("volume", L), ("loaded_at", TS),
)
BAR_REVISIONS = _struct(
    ("revision_id", L), ("symbol", S), ("trade_date", DT), ("action", S),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ("revised_at", TS),
)
TICKS = _struct(
    ("tick_id", L), ("symbol", S), ("ts", TS), ("price", D), ("size", L),
    ("venue", S), ("received_at", TS),
)
LISTINGS = _struct(
    ("symbol", S), ("name", S), ("venue", S), ("sector", S), ("currency", S),
    ("listed_on", DT), ("delisted_on", DT),
)
REQUESTS = _struct(
    ("request_id", L), ("symbol", S), ("request_date", DT),
    ("requested_at", TS), ("channel", S),
)

CORPORATE_ACTIONS = _struct(
    ("action_id", L), ("symbol", S), ("ex_date", DT), ("action", S),
    ("amount", D), ("ratio", D), ("announced_at", TS),
)

# The tables whose missing values are audited, and all that can be read.
RAW_TABLES: dict[str, T.StructType] = {
    "bars": RAW_BARS,
    "bar_revisions": BAR_REVISIONS,
    "ticks": TICKS,
    "listings": LISTINGS,
    "requests": REQUESTS,
}
INPUT_TABLES = {**RAW_TABLES, "corporate_actions": CORPORATE_ACTIONS}

# Derived tables.
CLEAN_BARS = _struct(
    ("symbol", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D),
    ("close", D), ("adj_close", D), ("volume", L), ("loaded_at", TS),
)
QUARANTINE = _struct(
    ("symbol", S), ("trade_date", S), ("close", D), ("loaded_at", TS),
    ("reason", S),
)
DAILY_BARS = _struct(
    ("symbol", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("trades", L),
)
MINUTE_BARS = _struct(("symbol", S), ("minute", TS), ("close", D))

# The eight model inputs, in the order the model sees them.
FEATURES = [
    "sma_10", "sma_50", "rsi", "price_change",
    "macd", "signal_line", "bb_upper", "bb_lower",
]

FEATURE_TABLE = _struct(
    ("symbol", S), ("trade_date", DT), ("close", D),
    *[(f, D) for f in FEATURES],
    ("target", I),
)
FEATURE_COLUMNS = [f.name for f in FEATURE_TABLE.fields]
