"""MACD-rule predictions and their evaluation, plus label balance reports.

The rule (up when MACD is above its signal line) gives every feature row a
prediction that SQL can reproduce, so the evaluation jobs are checked
exactly; the same evaluation operators score the trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import evaluation as ev
from candlewick.operators.signals import macd_rule
from candlewick.plans.inputs import stored_feature_table
from candlewick.plans.panels import FEATURE_FRAME_CTE

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RULE_CTE = FEATURE_FRAME_CTE + """,
rule AS (
    SELECT symbol, trade_date, target,
           CASE WHEN macd > signal_line THEN 1 ELSE 0 END AS pred
    FROM feature_table
)"""

RULE_DIRECTION_SQL = f"""WITH RECURSIVE {RULE_CTE}
SELECT symbol, trade_date, target, pred,
       CASE WHEN pred = 1 THEN 'Up' ELSE 'Down' END AS direction
FROM rule"""

RULE_ACCURACY_SQL = f"""WITH RECURSIVE {RULE_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE pred = target) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE pred = target)) / count(*) END AS accuracy
FROM rule"""

RULE_CONFUSION_SQL = f"""WITH RECURSIVE {RULE_CTE},
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT c.actual, c.predicted,
       (SELECT count(*) FROM rule WHERE target = c.actual AND pred = c.predicted) AS count
FROM cells c"""

RULE_REPORT_SQL = f"""WITH RECURSIVE {RULE_CTE},
k AS (SELECT count(*) FILTER (WHERE target = 0 AND pred = 0) AS n00,
             count(*) FILTER (WHERE target = 0 AND pred = 1) AS n01,
             count(*) FILTER (WHERE target = 1 AND pred = 0) AS n10,
             count(*) FILTER (WHERE target = 1 AND pred = 1) AS n11 FROM rule),
c AS (SELECT *, n00 + n01 + n10 + n11 AS total,
             CASE WHEN n00 + n10 = 0 THEN 0 ELSE n00 / (n00 + n10) END AS p0,
             CASE WHEN n00 + n01 = 0 THEN 0 ELSE n00 / (n00 + n01) END AS r0,
             CASE WHEN n11 + n01 = 0 THEN 0 ELSE n11 / (n11 + n01) END AS p1,
             CASE WHEN n10 + n11 = 0 THEN 0 ELSE n11 / (n10 + n11) END AS r1
      FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN total = 0 THEN 0 ELSE (n00 + n01) / total END AS w0,
                CASE WHEN total = 0 THEN 0 ELSE (n10 + n11) / total END AS w1,
                CASE WHEN total = 0 THEN 0 ELSE (n00 + n11) / total END AS acc
      FROM c)
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, n00 + n01 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, n10 + n11 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total FROM f"""

RULE_ACCURACY_BY_SYMBOL_SQL = f"""WITH RECURSIVE {RULE_CTE}
SELECT symbol, count(*) AS rows,
       (count(*) FILTER (WHERE pred = target)) / count(*) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE pred = 1) > 0
            THEN (count(*) FILTER (WHERE pred = 1 AND target = 1)) / (count(*) FILTER (WHERE pred = 1)) END AS up_precision,
       (count(*) FILTER (WHERE target = 1)) / count(*) AS up_share
FROM rule GROUP BY symbol"""

LABEL_BALANCE_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM feature_table GROUP BY target ORDER BY rows DESC, target"""

LABEL_BALANCE_BY_SYMBOL_SQL = f"""WITH RECURSIVE {FEATURE_FRAME_CTE}
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS up_rows,
       count(*) FILTER (WHERE target = 0) AS down_rows,
       (count(*) FILTER (WHERE target = 1)) / count(*) AS up_share
FROM feature_table GROUP BY symbol"""

# ---------------------------------------------------------------------------
# Jobs.


def rule_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD-above-signal prediction and Up/Down text per feature row."""
    return macd_rule(stored_feature_table(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feature rows where the MACD rule matches the label."""
    return ev.accuracy(rule_direction(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actual, predicted, count) for the MACD rule, all four cells."""
    return ev.confusion(rule_direction(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class for the MACD rule."""
    return ev.report(rule_direction(spark, data_dir))


def per_symbol_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule accuracy, up-precision and up-share per symbol."""
    return ev.rule_accuracy_by_symbol(rule_direction(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value of the feature table with shares, largest first."""
    return ev.class_counts(stored_feature_table(spark, data_dir))


def class_balance_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up / down label counts per symbol."""
    return ev.class_counts_by_symbol(stored_feature_table(spark, data_dir))
