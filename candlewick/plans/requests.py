"""Request jobs: exact lookups, membership, as-of clamping, the screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.indicators import direction_text
from candlewick.operators.serving import exact_lookup, membership, resolve_requests
from candlewick.plans.inputs import raw_table, stored_feature_table
from candlewick.plans.panels import FEATURE_FRAME_CTE, latest_rows
from candlewick.schema import FEATURES

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REQUESTS_CTE = FEATURE_FRAME_CTE + """,
req AS (
    SELECT DISTINCT ON (request_id) request_id, upper(trim(symbol)) AS symbol, request_date
    FROM requests ORDER BY request_id
)"""

FEATURE_LOOKUP_SQL = f"""WITH RECURSIVE {REQUESTS_CTE}
SELECT r.request_id, r.symbol, strftime(r.request_date, '%Y-%m-%d') AS date_text,
       f.sma_10, f.sma_50, f.rsi, f.price_change, f.macd, f.signal_line, f.bb_upper, f.bb_lower
FROM req r JOIN feature_table f ON f.symbol = r.symbol AND f.trade_date = r.request_date"""

REQUEST_MEMBERSHIP_SQL = f"""WITH RECURSIVE {REQUESTS_CTE}
SELECT r.request_id, r.symbol, r.request_date,
       EXISTS (SELECT 1 FROM feature_table f
               WHERE f.symbol = r.symbol AND f.trade_date = r.request_date) AS available
FROM req r"""

RESOLVED_REQUESTS_CTE = REQUESTS_CTE + """,
newest AS (SELECT symbol, max(trade_date) AS newest_date FROM feature_table GROUP BY symbol),
resolved AS (
    SELECT r.request_id, r.symbol, r.request_date,
           CASE WHEN r.symbol IS NULL OR r.request_date IS NULL
                     OR r.request_date < DATE '2020-01-01' OR r.request_date > DATE '2025-02-01'
                     THEN NULL
                WHEN n.newest_date IS NOT NULL AND r.request_date > n.newest_date THEN n.newest_date
                WHEN f.symbol IS NOT NULL THEN r.request_date END AS effective_date,
           CASE WHEN r.symbol IS NULL OR r.request_date IS NULL
                     OR r.request_date < DATE '2020-01-01' OR r.request_date > DATE '2025-02-01'
                     THEN 'rejected'
                WHEN n.newest_date IS NOT NULL AND r.request_date > n.newest_date THEN 'clamped'
                WHEN f.symbol IS NOT NULL THEN 'ok'
                ELSE 'missing' END AS status
    FROM req r
    LEFT JOIN newest n ON n.symbol = r.symbol
    LEFT JOIN feature_table f ON f.symbol = r.symbol AND f.trade_date = r.request_date
)"""

RESOLVED_REQUESTS_SQL = f"WITH RECURSIVE {RESOLVED_REQUESTS_CTE}\nSELECT * FROM resolved"

INDICATOR_SCREEN_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE},
latest AS (SELECT * FROM feature_table
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1)
SELECT l.symbol, regexp_replace(s.name, '^\\s+|\\s+$', '', 'g') AS name, s.sector,
       l.trade_date, l.close, l.rsi, l.macd, l.signal_line,
       CASE WHEN l.macd > l.signal_line THEN 'Up' ELSE 'Down' END AS direction
FROM latest l LEFT JOIN listings s ON s.symbol = l.symbol"""

# ---------------------------------------------------------------------------
# Jobs.


def date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for each request's exact symbol and date (no clamping)."""
    return exact_lookup(raw_table(spark, data_dir, "requests"), stored_feature_table(spark, data_dir), FEATURES)


def date_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request's exact symbol and date has a feature row."""
    return membership(raw_table(spark, data_dir, "requests"), stored_feature_table(spark, data_dir))


def asof_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's effective feature date and status (ok/clamped/missing/rejected)."""
    return resolve_requests(raw_table(spark, data_dir, "requests"), stored_feature_table(spark, data_dir))


def latest_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest indicators per symbol with rule direction and listing details."""
    latest = latest_rows(stored_feature_table(spark, data_dir))
    listings = (
        raw_table(spark, data_dir, "listings").select(
            "symbol",
            F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "").alias("name"),
            "sector",
        )
    )
    pred = F.when(F.col("macd") > F.col("signal_line"), F.lit(1)).otherwise(F.lit(0))
    return latest.join(listings, "symbol", "left").select(
        "symbol", "name", "sector", "trade_date", "close", "rsi", "macd", "signal_line",
        direction_text(pred).alias("direction"),
    )
