"""Revision merges on hand-built bars, including a symbol that loses every bar."""

from __future__ import annotations

import datetime as dt

from candlewick.plans.ingest import merge_bar_revisions
from candlewick.schema import BAR_REVISIONS, RAW_BARS


def _bars(spark, path):
    t = dt.datetime(2024, 1, 10, 18, 0)
    rows = [
        ("AAA", "2024-01-02", 10.0, 11.0, 9.0, 10.5, 10.5, 100, t),
        ("AAA", "2024-01-03", 10.5, 12.0, 10.0, 11.0, 11.0, 120, t),
        ("BBB", "2024-01-02", 5.0, 5.5, 4.5, 5.2, 5.2, 50, t),
        ("BBB", "2024-01-03", 5.2, 5.6, 5.0, 5.4, 5.4, 60, t),
        ("CCC", "2024-01-02", 20.0, 21.0, 19.0, 20.5, 20.5, 10, t),
    ]
    spark.createDataFrame(rows, RAW_BARS).write.mode("overwrite").parquet(f"{path}/bars.parquet")


def _revisions(spark, path, rows):
    spark.createDataFrame(rows, BAR_REVISIONS).write.mode("overwrite").parquet(
        f"{path}/bar_revisions.parquet"
    )


def _closes(df):
    return {(r.symbol, str(r.trade_date)): r.close for r in df.collect()}


def test_merge_drops_a_symbol_whose_bars_are_all_deleted(spark, tmp_path):
    data = str(tmp_path / "input")
    _bars(spark, data)
    r = dt.datetime(2024, 1, 11, 9, 0)
    d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    _revisions(spark, data, [
        (1, "BBB", d2, "delete", None, None, None, None, None, r),
        (2, "BBB", d3, "delete", None, None, None, None, None, r),
        (3, "AAA", d3, "upsert", None, None, None, 11.5, None, r),
    ])
    merged = _closes(merge_bar_revisions(spark, data))
    assert merged == {
        ("AAA", "2024-01-02"): 10.5,
        ("AAA", "2024-01-03"): 11.5,
        ("CCC", "2024-01-02"): 20.5,
    }


def test_merge_rewrites_only_revised_symbols_and_is_repeatable(spark, tmp_path):
    data = str(tmp_path / "input")
    _bars(spark, data)
    r = dt.datetime(2024, 1, 11, 9, 0)
    _revisions(spark, data, [
        (1, "CCC", dt.date(2024, 1, 2), "upsert", None, None, None, 21.0, None, r),
        (2, "CCC", dt.date(2024, 1, 4), "upsert", 21.0, 22.0, 20.0, 21.5, 5, r),
        # an upsert without a close for a day with no bar adds nothing
        (3, "AAA", dt.date(2024, 1, 5), "upsert", 1.0, None, None, None, None, r),
    ])
    first = _closes(merge_bar_revisions(spark, data))
    again = _closes(merge_bar_revisions(spark, data))
    expected = {
        ("AAA", "2024-01-02"): 10.5,
        ("AAA", "2024-01-03"): 11.0,
        ("BBB", "2024-01-02"): 5.2,
        ("BBB", "2024-01-03"): 5.4,
        ("CCC", "2024-01-02"): 21.0,
        ("CCC", "2024-01-04"): 21.5,
    }
    assert first == expected
    assert again == expected


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_equals_a_full_rebuild_when_a_symbol_is_purged(spark, sf001, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from candlewick.plans.refresh import build_store, refresh_store
    from candlewick.sources.bars import clean_bars
    from candlewick.sources.tables import read_raw

    lines = read_raw(spark, sf001, "bars")
    revisions = read_raw(spark, sf001, "bar_revisions")
    cut = lines.agg(F.percentile_approx("loaded_at", 0.6, 10000)).first()[0]
    purged = lines.select("symbol").where(F.col("symbol").isNotNull()).orderBy("symbol").first()[0]
    top = revisions.agg(F.max("revision_id")).first()[0] or 0
    stamp = revisions.agg(F.max("revised_at")).first()[0]
    # made-up delisting purge: a delete revision for every day the symbol has a bar
    purge = (
        clean_bars(lines).where(F.col("symbol") == purged)
        .select("symbol", "trade_date")
        .select(
            (F.lit(top) + F.row_number().over(Window.orderBy("trade_date"))).cast("long").alias("revision_id"),
            "symbol", "trade_date", F.lit("delete").alias("action"),
            *[F.lit(None).cast(t).alias(c) for c, t in
              [("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"), ("volume", "long")]],
            (F.lit(stamp) + F.expr("INTERVAL 1 DAY")).alias("revised_at"),
        )
    )
    all_revisions = revisions.unionByName(purge)

    build_store(spark, lines.where(F.col("loaded_at") <= F.lit(cut)), str(tmp_path / "store"))
    refreshed = refresh_store(spark, lines, all_revisions, str(tmp_path / "store"))
    rebuilt = build_store(spark, lines, str(tmp_path / "fresh"), all_revisions)

    assert refreshed.where(F.col("symbol") == purged).isEmpty()
    assert _rows(refreshed) == _rows(rebuilt)


def test_merge_follows_new_bar_lines_and_later_revisions(spark, tmp_path):
    data = str(tmp_path / "input")
    _bars(spark, data)
    r = dt.datetime(2024, 1, 11, 9, 0)
    first = (1, "CCC", dt.date(2024, 1, 2), "upsert", None, None, None, 21.0, None, r)
    _revisions(spark, data, [first])
    assert _closes(merge_bar_revisions(spark, data))["CCC", "2024-01-02"] == 21.0
    # New lines without a new revision: another symbol, and a restated day that was revised before.
    t = dt.datetime(2024, 1, 12, 18, 0)
    rows = [
        ("DDD", "2024-01-04", 1.0, 1.0, 1.0, 1.5, 1.5, 5, t),
        ("CCC", "2024-01-02", 20.0, 21.0, 19.0, 20.7, 20.7, 10, t),
    ]
    spark.createDataFrame(rows, RAW_BARS).write.mode("append").parquet(f"{data}/bars.parquet")
    merged = _closes(merge_bar_revisions(spark, data))
    assert len(merged) == 6 and merged["DDD", "2024-01-04"] == 1.5 and merged["CCC", "2024-01-02"] == 21.0
    # A second delivery of revisions, without new lines.
    _revisions(spark, data, [first, (2, "AAA", dt.date(2024, 1, 2), "delete", None, None, None, None, None, r)])
    merged = _closes(merge_bar_revisions(spark, data))
    assert len(merged) == 5 and ("AAA", "2024-01-02") not in merged and merged["CCC", "2024-01-02"] == 21.0
