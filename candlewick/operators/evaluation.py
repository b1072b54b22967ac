"""Classification quality: accuracy, confusion matrix and per-class report.

All of it is computed from one aggregation pass over (label, prediction)
pairs: four counters with map-side partial aggregation, then a few scalar
expressions on the single result row.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (the report's convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def pair_counts(df: DataFrame, label: str = "target", pred: str = "pred") -> DataFrame:
    """Single row with tp / tn / fp / fn counters for the positive class 1."""
    y, p = F.col(label), F.col(pred)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("n00"),
        F.count_if((y == 0) & (p == 1)).alias("n01"),
        F.count_if((y == 1) & (p == 0)).alias("n10"),
        F.count_if((y == 1) & (p == 1)).alias("n11"),
    )


def confusion(df: DataFrame, label: str = "target", pred: str = "pred") -> DataFrame:
    """Four rows (actual, predicted, count), zero counts included."""
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"n{a}{b}").alias("count"))
        for a in (0, 1)
        for b in (0, 1)
    ]
    return pair_counts(df, label, pred).select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def accuracy(df: DataFrame, label: str = "target", pred: str = "pred") -> DataFrame:
    """rows, correct and accuracy (NULL on no rows)."""
    y, p = F.col(label), F.col(pred)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(y == p).alias("correct"))
    return out.withColumn(
        "accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    )


def report(df: DataFrame, label: str = "target", pred: str = "pred") -> DataFrame:
    """Per-class precision / recall / f1 / support, accuracy, macro and weighted avg."""
    c = pair_counts(df, label, pred)
    n00, n01, n10, n11 = (F.col(x) for x in ("n00", "n01", "n10", "n11"))
    total = n00 + n01 + n10 + n11
    stats = {}
    for cls, tp, pred_n, sup in (
        (0, n00, n00 + n10, n00 + n01),
        (1, n11, n11 + n01, n10 + n11),
    ):
        prec = _ratio(tp, pred_n)
        rec = _ratio(tp, sup)
        stats[cls] = (prec, rec, sup)
    c = c.select(
        "*",
        *[stats[k][0].alias(f"p{k}") for k in (0, 1)],
        *[stats[k][1].alias(f"r{k}") for k in (0, 1)],
        *[stats[k][2].alias(f"s{k}") for k in (0, 1)],
        total.alias("total"),
        (n00 + n11).alias("correct"),
    )
    f1 = {k: _ratio(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")) for k in (0, 1)}
    c = c.select("*", f1[0].alias("f0"), f1[1].alias("f1"))
    p0, p1, r0, r1, f0, f1c = (F.col(x) for x in ("p0", "p1", "r0", "r1", "f0", "f1"))
    s0, s1, tot = F.col("s0"), F.col("s1"), F.col("total")
    w0, w1 = _ratio(s0, tot), _ratio(s1, tot)
    acc = _ratio(F.col("correct"), tot)
    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1c, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, tot),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1c) / 2, tot),
        ("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1c * w1, tot),
    ]
    structs = [
        F.struct(
            F.lit(name).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("bigint").alias("support"),
        )
        for name, prec, rec, f, sup in rows
    ]
    return c.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def class_counts(features: DataFrame, label: str = "target") -> DataFrame:
    """Rows per label value with its share, most frequent first (ties by label)."""
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class after the aggregation, so the global total is a
    # window over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total).orderBy(
        F.col("rows").desc(), F.col(label).asc()
    )


def class_counts_by_symbol(features: DataFrame, label: str = "target") -> DataFrame:
    y = F.col(label)
    return (
        features.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(y == 1).alias("up_rows"),
            F.count_if(y == 0).alias("down_rows"),
        )
        .withColumn("up_share", F.col("up_rows") / F.col("rows"))
    )


def rule_accuracy_by_symbol(rules: DataFrame) -> DataFrame:
    y, p = F.col("target"), F.col("pred")
    agg = rules.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("_correct"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pred_up"),
        F.count_if(y == 1).alias("_up"),
    )
    return agg.select(
        "symbol", "rows",
        (F.col("_correct") / F.col("rows")).alias("accuracy"),
        F.when(F.col("_pred_up") > 0, F.col("_tp") / F.col("_pred_up")).alias("up_precision"),
        (F.col("_up") / F.col("rows")).alias("up_share"),
    )
