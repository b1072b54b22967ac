"""Jobs around corrected data: repaired bar history, what corrections overturn, and adjusted closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.adjustments import adjusted_closes
from candlewick.operators.features import feature_table
from candlewick.operators.signals import macd_call
from candlewick.plans.ingest import CLEAN_BARS_CTE, MERGED_BARS_SQL, merged_bars
from candlewick.plans.inputs import clean_bars_of, raw_table, stored_feature_table
from candlewick.plans.panels import FEATURE_TABLE_SQL, FEATURE_WINDOWS_CTE
from candlewick.plans.tick_jobs import TICK_DAILY_BARS_SQL
from candlewick.session import dataset_key, work_path
from candlewick.sources.revisions import apply_revisions, latest_revisions
from candlewick.sources.tables import write_parquet
from candlewick.sources.ticks import daily_bars, unique_prints
from candlewick.sources.versions import new_version, publish

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_COUNTING_REVISIONS = """
    SELECT symbol, trade_date, arg_max(action, (revised_at, revision_id)) AS action
    FROM bar_revisions GROUP BY symbol, trade_date"""

REPAIRED_BARS_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}), printed AS ({TICK_DAILY_BARS_SQL}), counting AS ({_COUNTING_REVISIONS})
SELECT symbol, trade_date, m.open, m.high, m.low, m.close, m.volume,
       CASE WHEN c.action = 'upsert' THEN 'revision' ELSE 'vendor' END AS source
FROM merged m LEFT JOIN counting c USING (symbol, trade_date)
UNION ALL
SELECT symbol, trade_date, p.open, p.high, p.low, p.close, p.volume, 'ticks'
FROM printed p
WHERE NOT EXISTS (FROM merged m WHERE m.symbol = p.symbol AND m.trade_date = p.trade_date)
  AND NOT EXISTS (FROM counting c WHERE c.symbol = p.symbol AND c.trade_date = p.trade_date AND c.action = 'delete')"""

REVISION_IMPACT_SQL = f"""
WITH old AS ({FEATURE_TABLE_SQL}),
new AS (WITH RECURSIVE clean_bars AS ({MERGED_BARS_SQL}), {FEATURE_WINDOWS_CTE} SELECT * FROM feature_table),
pairs AS (
    SELECT coalesce(o.symbol, n.symbol) AS symbol, coalesce(o.trade_date, n.trade_date) AS trade_date,
           o.symbol IS NOT NULL AS was, n.symbol IS NOT NULL AS is_now,
           was AND is_now AND o.close <> n.close AS other_close,
           was AND is_now AND o.target <> n.target AS other_label,
           was AND is_now AND (o.macd > o.signal_line) <> (n.macd > n.signal_line) AS other_rule
    FROM old o FULL JOIN new n ON o.symbol = n.symbol AND o.trade_date = n.trade_date
)
SELECT symbol, count_if(was)::BIGINT AS rows_before, count_if(is_now)::BIGINT AS rows_after,
       count_if(NOT was)::BIGINT AS added, count_if(NOT is_now)::BIGINT AS removed,
       count_if(other_close)::BIGINT AS changed_closes, count_if(other_label)::BIGINT AS changed_labels,
       count_if(other_rule)::BIGINT AS changed_rules,
       min(trade_date) FILTER (WHERE NOT was OR NOT is_now OR other_close OR other_label OR other_rule) AS first_change
FROM pairs GROUP BY symbol"""

ADJUSTED_CLOSES_SQL = f"""
WITH {CLEAN_BARS_CTE},
actions AS (SELECT DISTINCT action_id, symbol, ex_date, action, amount, ratio FROM corporate_actions),
splits AS (SELECT * FROM actions WHERE action = 'split' AND ratio > 0 AND NOT isnan(ratio)),
paid AS (
    SELECT a.symbol, a.ex_date, a.action_id, any_value(a.amount) / coalesce(product(s.ratio), 1) AS amount
    FROM actions a LEFT JOIN splits s ON s.symbol = a.symbol AND s.ex_date > a.ex_date
    WHERE a.action = 'dividend' AND a.amount > 0 AND NOT isnan(a.amount)
    GROUP BY ALL
),
days AS (SELECT symbol, ex_date, sum(amount) AS dividend FROM paid GROUP BY ALL),
priced AS (
    SELECT d.symbol, d.ex_date, d.dividend, arg_max(b.close, b.trade_date) FILTER (WHERE b.trade_date < d.ex_date) AS before
    FROM days d JOIN clean_bars b ON b.symbol = d.symbol
    GROUP BY ALL HAVING max(b.trade_date) >= d.ex_date
),
factors AS (SELECT symbol, ex_date, 1 - dividend / before AS factor FROM priced WHERE dividend < before),
adjusted AS (
    SELECT b.symbol, b.trade_date, b.close, b.adj_close, b.close * coalesce(product(f.factor), 1) AS expected_adj_close
    FROM clean_bars b LEFT JOIN factors f ON f.symbol = b.symbol AND f.ex_date > b.trade_date
    GROUP BY b.symbol, b.trade_date, b.close, b.adj_close
)
SELECT *, CASE WHEN expected_adj_close <> 0 THEN adj_close / expected_adj_close - 1 END AS deviation FROM adjusted"""

# ---------------------------------------------------------------------------
# Jobs.


def repair_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily history from vendor lines, corrections and trade prints, with the ``source`` of each bar.

    Prints fill days that have no bar at all, unless a correction deleted it;
    they never alter a bar.  The table is stored anew and put into service once
    it is complete.
    """
    key = ["symbol", "trade_date"]
    values = [*key, "open", "high", "low", "close", "volume"]
    counting = latest_revisions(raw_table(spark, data_dir, "bar_revisions")).select(*key, "action")
    source = F.when(F.col("action") == "upsert", "revision").otherwise("vendor")
    merged = merged_bars(spark, data_dir).select(*values).join(counting, key, "left").select(*values, source.alias("source"))
    # Days that prints may not fill.
    deleted = counting.where("action = 'delete'").select(*key)
    taken = merged.select(*key).union(deleted)
    printed = daily_bars(unique_prints(raw_table(spark, data_dir, "ticks"))).select(*values)
    filled = printed.join(taken, key, "left_anti").withColumn("source", F.lit("ticks"))
    root = work_path(spark, dataset_key(data_dir), "repaired_bars")
    repaired, path = merged.unionByName(filled), new_version(root)
    write_parquet(repaired.repartition("symbol"), path, partition_by=["symbol"])
    publish(spark, root, path)
    return spark.read.schema(repaired.schema).parquet(path).select(*values, "source")


def revision_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the feature rows, labels and rule directions that the bar corrections overturn.

    Only symbols with corrections are computed anew; the others can't change.
    """
    before = stored_feature_table(spark, data_dir)
    revisions = raw_table(spark, data_dir, "bar_revisions")
    touched = revisions.select("symbol").distinct()
    bars = clean_bars_of(spark, data_dir).join(touched, "symbol", "left_semi")
    after = feature_table(apply_revisions(bars, revisions))

    def described(features: DataFrame, name: str) -> DataFrame:
        return features.select("symbol", "trade_date", F.struct("close", "target", macd_call().alias("pred")).alias(name))

    pairs = described(before.join(touched, "symbol", "left_semi"), "old").join(
        described(after, "new"), ["symbol", "trade_date"], "full"
    )
    changes = {
        "added": F.col("old").isNull(),
        "removed": F.col("new").isNull(),
        "changed_closes": F.col("old.close") != F.col("new.close"),
        "changed_labels": F.col("old.target") != F.col("new.target"),
        "changed_rules": F.col("old.pred") != F.col("new.pred"),
    }
    any_change = F.greatest(*(F.coalesce(c, F.lit(False)) for c in changes.values()))
    report = pairs.groupBy("symbol").agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        *(F.count_if(c).alias(name) for name, c in changes.items()),
        F.min(F.when(any_change, F.col("trade_date"))).alias("first_change"),
    )
    same = before.join(touched, "symbol", "left_anti").groupBy("symbol").agg(F.count("*").alias("rows_before"))
    same = same.withColumns({"rows_after": F.col("rows_before"), **{name: F.lit(0).cast("long") for name in changes}})
    return report.unionByName(same.withColumn("first_change", F.lit(None).cast("date")))


def rebuild_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's dividend-adjusted close by the corporate actions, and how far the vendor's is off."""
    bars = clean_bars_of(spark, data_dir).select("symbol", "trade_date", "close", "adj_close")
    adjusted = adjusted_closes(bars, raw_table(spark, data_dir, "corporate_actions"))
    return adjusted.withColumn("deviation", F.try_divide("adj_close", "expected_adj_close") - 1)
