"""Bar ingestion jobs: clean bar table, quarantine, revisions, scans, audits.

Each job takes the input folder holding the raw ``<table>.parquet`` datasets
and returns a DataFrame.  Jobs that persist a table write it under the
shared work folder (``spark.checkpoint.dir``) and return the stored copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.audit import missing_value_counts, symbol_coverage
from candlewick.plans.inputs import clean_bars_of
from candlewick.schema import CLEAN_BARS, QUARANTINE, RAW_TABLES
from candlewick.session import dataset_key, work_path
from candlewick.sources.bars import (
    DEFAULT_END, DEFAULT_START, coerced_dates, first_bars, quarantined_lines, scan_bars,
)
from candlewick.sources.revisions import apply_revisions
from candlewick.sources.state import read_state, write_state
from candlewick.sources.tables import input_version, overwrite_partitions, read_parquet, read_raw, write_parquet

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

CLEAN_BARS_CTE = r"""
bar_lines AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(trim(trade_date), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(trade_date), '%Y-%m-%d')::DATE END AS parsed_date,
           trade_date AS raw_date,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           close AS raw_close,
           CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close,
           volume, loaded_at
    FROM bars
),
clean_bars AS (
    SELECT symbol, parsed_date AS trade_date, open, high, low, close, adj_close, volume, loaded_at
    FROM bar_lines
    WHERE parsed_date IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, parsed_date
        ORDER BY loaded_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                 adj_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST) = 1
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM clean_bars"

QUARANTINED_LINES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, raw_date AS trade_date, raw_close AS close, loaded_at,
       CASE WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'no_close' END AS reason
FROM bar_lines
WHERE parsed_date IS NULL OR close IS NULL"""

COERCED_DATES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, raw_date, parsed_date AS trade_date FROM bar_lines"""

MERGED_BARS_SQL = f"""WITH {CLEAN_BARS_CTE},
latest AS (
    SELECT * FROM bar_revisions
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT coalesce(b.symbol, r.symbol) AS symbol,
       coalesce(b.trade_date, r.trade_date) AS trade_date,
       CASE WHEN r.action = 'upsert' THEN coalesce(r.open, b.open) ELSE b.open END AS open,
       CASE WHEN r.action = 'upsert' THEN coalesce(r.high, b.high) ELSE b.high END AS high,
       CASE WHEN r.action = 'upsert' THEN coalesce(r.low, b.low) ELSE b.low END AS low,
       CASE WHEN r.action = 'upsert' THEN coalesce(r.close, b.close) ELSE b.close END AS close,
       b.adj_close,
       CASE WHEN r.action = 'upsert' THEN coalesce(r.volume, b.volume) ELSE b.volume END AS volume,
       CASE WHEN r.action = 'upsert' THEN r.revised_at ELSE b.loaded_at END AS loaded_at
FROM clean_bars b
FULL OUTER JOIN latest r ON b.symbol = r.symbol AND b.trade_date = r.trade_date
WHERE r.action IS NULL
   OR (r.action = 'upsert' AND (b.symbol IS NOT NULL OR r.close IS NOT NULL))"""

SCANNED_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean_bars
WHERE trade_date >= DATE '2001-01-01' AND trade_date < DATE '2024-12-25'"""

FIRST_FIVE_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean_bars ORDER BY symbol, trade_date LIMIT 5"""

LISTING_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE},
cov AS (SELECT symbol, min(trade_date) AS first_bar, max(trade_date) AS last_bar,
               count(*) AS bar_count FROM clean_bars GROUP BY symbol)
SELECT coalesce(c.symbol, l.symbol) AS symbol,
       regexp_replace(l.name, '^\\s+|\\s+$', '', 'g') AS name,
       l.sector, l.listed_on, l.delisted_on, c.first_bar, c.last_bar,
       coalesce(c.bar_count, 0) AS bar_count,
       l.symbol IS NOT NULL AS has_listing
FROM cov c FULL OUTER JOIN listings l ON c.symbol = l.symbol"""


def _null_audit_sql() -> str:
    parts = []
    for table, schema in RAW_TABLES.items():
        for field in schema.fields:
            is_double = field.dataType.typeName() == "double"
            nan = f"count(*) FILTER (WHERE isnan({field.name}))" if is_double else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count, {nan} AS nan_count "
                f"FROM {table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, rows, null_count, nan_count, "
        f"null_count + nan_count > 0 AS any_missing FROM (\n{body}\n)"
    )


MISSING_VALUE_COUNTS_SQL = _null_audit_sql()

# ---------------------------------------------------------------------------
# Stored table locations.


def clean_bar_table_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, dataset_key(data_dir), "clean_bars")


def quarantine_table_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, dataset_key(data_dir), "quarantine_bars")


def _merge_state_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, dataset_key(data_dir), "clean_bars_state")


# ---------------------------------------------------------------------------
# Jobs.


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw bar lines and store the clean one-row-per-day bar table.

    Writes the clean table partitioned by symbol (rows are hash partitioned
    by symbol first, so each symbol's files come from one task) and the
    rejected lines to their own table.  Both
    writes overwrite, so a rerun after a stop replaces the output.
    """
    clean_path, state_path = clean_bar_table_path(spark, data_dir), _merge_state_path(spark, data_dir)
    version = input_version(spark, data_dir, "bars")
    # A merge that finds this record ingests anew.
    write_state(spark, state_path, {"phase": "ingesting"})
    # One task per symbol partition: each symbol's files are written once.
    write_parquet(clean_bars_of(spark, data_dir).repartition("symbol"), clean_path, partition_by=["symbol"])
    write_parquet(
        quarantined_lines(read_raw(spark, data_dir, "bars")),
        quarantine_table_path(spark, data_dir),
    )
    write_state(spark, state_path, {"applied_revision_id": None, "bars": version})
    return read_parquet(spark, clean_path, CLEAN_BARS)


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar lines that cannot be used, each with its reason, in a table."""
    path = quarantine_table_path(spark, data_dir)
    write_parquet(quarantined_lines(read_raw(spark, data_dir, "bars")), path)
    return read_parquet(spark, path, QUARANTINE)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar line with its text date parsed to a date (NULL if invalid)."""
    return coerced_dates(read_raw(spark, data_dir, "bars"))


def merge_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bar_revisions to the stored clean bar table, latest revision winning.

    Only symbols with revisions newer than the recorded watermark are
    rewritten: their merged rows are staged, then swapped in with a dynamic
    partition overwrite, and the highest applied ``revision_id`` is recorded.
    A dynamic overwrite cannot empty a partition, so when deletes remove every
    bar of some symbol the whole table is staged instead and written back
    with a static overwrite (rare: a delisting purge).  A restart re-runs the
    idempotent merge (or re-applies the staged copy), so every revision takes
    effect exactly once.  When bar lines have arrived or changed since the table
    was made, it is ingested anew and all revisions are applied to it.
    """
    clean_path = clean_bar_table_path(spark, data_dir)
    state_path = _merge_state_path(spark, data_dir)
    state = read_state(spark, state_path)
    version = input_version(spark, data_dir, "bars")
    if state is None or state.get("bars") != version:
        ingest_bars(spark, data_dir)
        state = {"applied_revision_id": None}
    staged_path = work_path(spark, dataset_key(data_dir), "clean_bars_staged")
    whole_path = work_path(spark, dataset_key(data_dir), "clean_bars_staged_whole")
    if state.get("phase") != "staged":
        revisions = read_raw(spark, data_dir, "bar_revisions")
        newest = revisions.agg(F.max("revision_id")).first()[0]
        done = state.get("applied_revision_id")
        if newest is None or (done is not None and newest <= done):
            return read_parquet(spark, clean_path, CLEAN_BARS)
        pending = revisions if done is None else revisions.where(F.col("revision_id") > done)
        touched = pending.select("symbol").distinct()
        # From the raw lines, not from the merged table: what an earlier merge replaced may count again.
        current = clean_bars_of(spark, data_dir).join(touched, "symbol", "left_semi")
        merged = apply_revisions(current, revisions.join(touched, "symbol", "left_semi"))
        write_parquet(merged.repartition("symbol"), staged_path, partition_by=["symbol"])
        staged = read_parquet(spark, staged_path, CLEAN_BARS)
        emptied = not touched.join(staged.select("symbol"), "symbol", "left_anti").isEmpty()
        if emptied:
            untouched = read_parquet(spark, clean_path, CLEAN_BARS).join(touched, "symbol", "left_anti")
            write_parquet(
                untouched.unionByName(staged).repartition("symbol"), whole_path, partition_by=["symbol"]
            )
        state = {
            "phase": "staged",
            "applied_revision_id": done,
            "staged_revision_id": newest,
            "whole": emptied,
            "bars": version,
        }
        write_state(spark, state_path, state)
    if state.get("whole"):
        write_parquet(read_parquet(spark, whole_path, CLEAN_BARS), clean_path, partition_by=["symbol"])
    else:
        overwrite_partitions(read_parquet(spark, staged_path, CLEAN_BARS), clean_path, ["symbol"])
    write_state(
        spark, state_path,
        {"phase": "applied", "applied_revision_id": state["staged_revision_id"], "bars": version},
    )
    return read_parquet(spark, clean_path, CLEAN_BARS)


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with every revision applied, as a lazy plan (nothing stored)."""
    return apply_revisions(
        clean_bars_of(spark, data_dir), read_raw(spark, data_dir, "bar_revisions")
    )


def bars_scan(
    spark: SparkSession,
    data_dir: str,
    symbols: Iterable[str] | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Clean bars for a symbol set and a [start, end) date range."""
    return scan_bars(clean_bars_of(spark, data_dir), symbols, start, end)


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five clean bars by (symbol, trade_date)."""
    return first_bars(clean_bars_of(spark, data_dir), 5)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL / NaN counts for every column of the five raw tables."""
    parts = [missing_value_counts(read_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of listings or clean bars with first / last bar and bar count."""
    return symbol_coverage(clean_bars_of(spark, data_dir), read_raw(spark, data_dir, "listings"))
