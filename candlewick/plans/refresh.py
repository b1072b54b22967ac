"""Incremental refresh of a stored feature table.

The store keeps the feature table (partitioned by symbol) and a state record
with the newest ``loaded_at`` of the bar lines and the highest
``revision_id`` already reflected in it.  A refresh:

1. reads the watermarks and finds the lines loaded later and the revisions
   issued later;
2. takes the symbols they touch (a distinct symbol list, semi-joined, never
   collected);
3. recomputes those symbols from all their lines and all their revisions —
   a change on an early day moves every later EMA value, window and label;
4. stages the recomputed rows, then replaces only those symbols'
   partitions (dynamic partition overwrite) and advances the watermarks.

A dynamic overwrite cannot empty a partition, so when a touched symbol has
no feature rows left (every bar deleted by revisions) the whole table is
staged instead and written back with a static overwrite.  A refresh stopped
before staging finishes is redone in full by the next run (the
recomputation is a pure function of the inputs); one stopped after it
re-applies the staged copy.  No line or revision is skipped or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.features import feature_table
from candlewick.schema import FEATURE_COLUMNS, FEATURE_TABLE
from candlewick.sources.bars import clean_bars
from candlewick.sources.revisions import apply_revisions
from candlewick.sources.state import read_state, write_state
from candlewick.sources.tables import overwrite_partitions, read_parquet, write_parquet


def _table(root: str) -> str:
    return f"{root}/feature_table"


def _state(root: str) -> str:
    return f"{root}/_watermarks"


def _staged(root: str) -> str:
    return f"{root}/_staged"


def _staged_whole(root: str) -> str:
    return f"{root}/_staged_whole"


def _watermarks(lines: DataFrame, revisions: DataFrame | None) -> dict:
    loaded = lines.agg(F.max("loaded_at")).first()[0]
    revised = revisions.agg(F.max("revision_id")).first()[0] if revisions is not None else None
    return {
        "loaded_at": loaded.isoformat() if loaded is not None else None,
        "revision_id": revised,
    }


def _features_for(lines: DataFrame, revisions: DataFrame | None) -> DataFrame:
    bars = clean_bars(lines)
    if revisions is not None:
        bars = apply_revisions(bars, revisions)
    return feature_table(bars).select(*FEATURE_COLUMNS)


def build_store(spark: SparkSession, lines: DataFrame, root: str, revisions: DataFrame | None = None) -> DataFrame:
    """Full build of the stored feature table and its watermarks."""
    marks = _watermarks(lines, revisions)
    write_parquet(_features_for(lines, revisions), _table(root), partition_by=["symbol"])
    write_state(spark, _state(root), marks)
    return spark.read.schema(FEATURE_TABLE).parquet(_table(root)).select(*FEATURE_COLUMNS)


def refresh_store(spark: SparkSession, lines: DataFrame, revisions: DataFrame, root: str) -> DataFrame:
    """Bring the stored table up to date with ``lines`` and ``revisions``."""
    state = read_state(spark, _state(root))
    if state is None:
        return build_store(spark, lines, root, revisions)
    if state.get("phase") != "staged":
        marks = _watermarks(lines, revisions)
        new_lines = lines
        if state.get("loaded_at") is not None:
            # Lines of the newest load may still have arrived after the last refresh.
            new_lines = lines.where(F.col("loaded_at") >= F.lit(state["loaded_at"]).cast("timestamp_ntz"))
        new_revisions = revisions
        if state.get("revision_id") is not None:
            new_revisions = revisions.where(F.col("revision_id") > F.lit(state["revision_id"]))
        touched = new_lines.select("symbol").union(new_revisions.select("symbol")).distinct()
        rows = _features_for(
            lines.join(touched, "symbol", "left_semi"),
            revisions.join(touched, "symbol", "left_semi"),
        )
        write_parquet(rows.repartition("symbol"), _staged(root), partition_by=["symbol"])
        staged = read_parquet(spark, _staged(root), FEATURE_TABLE)
        emptied = not touched.join(staged.select("symbol"), "symbol", "left_anti").isEmpty()
        if emptied:
            kept = read_parquet(spark, _table(root), FEATURE_TABLE).join(touched, "symbol", "left_anti")
            write_parquet(
                kept.unionByName(staged).repartition("symbol"), _staged_whole(root), partition_by=["symbol"]
            )
        state = {**marks, "phase": "staged", "whole": emptied}
        write_state(spark, _state(root), state)
    if state.get("whole"):
        write_parquet(read_parquet(spark, _staged_whole(root), FEATURE_TABLE), _table(root), partition_by=["symbol"])
    else:
        overwrite_partitions(read_parquet(spark, _staged(root), FEATURE_TABLE), _table(root), ["symbol"])
    write_state(spark, _state(root), {"loaded_at": state["loaded_at"], "revision_id": state["revision_id"]})
    return spark.read.schema(FEATURE_TABLE).parquet(_table(root)).select(*FEATURE_COLUMNS)
