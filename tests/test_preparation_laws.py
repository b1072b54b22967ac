"""Jobs whose exact rows are open, checked by their laws and error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import prep
from candlewick.plans import preparation, tick_jobs
from candlewick.schema import FEATURES
from conftest import run_sql
from candlewick.plans.panels import FEATURE_TABLE_SQL


def test_stratified_folds_balance_and_stability(spark, sf001):
    folds = preparation.stratified_folds(spark, sf001).toPandas()
    feats = run_sql(sf001, FEATURE_TABLE_SQL)
    assert len(folds) == len(feats)
    assert folds["fold"].between(0, 4).all()
    sizes = folds.groupby(["target", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    # Same assignment after reshuffling the input partitions.
    again = preparation.stratified_folds(spark, sf001).toPandas()
    merged = folds.merge(again, on=["symbol", "trade_date"], suffixes=("", "_2"))
    assert (merged["fold"] == merged["fold_2"]).all()


def test_train_test_split_share(spark, sf001):
    split = preparation.train_test_split(spark, sf001).toPandas()
    share = split["is_test"].mean()
    assert 0.15 <= share <= 0.25


def test_approx_temporal_split_within_tolerance(spark, sf001):
    out = preparation.approx_temporal_split(spark, sf001).toPandas()
    assert out["cutoff"].nunique() == 1
    cutoff = out["cutoff"].iloc[0]
    share = (out["trade_date"] <= cutoff).mean()
    per_day = out.groupby("trade_date").size().sort_index().cumsum() / len(out)
    if ((per_day - 0.8).abs() <= 0.01).any():
        assert abs(share - 0.8) <= 0.01
    else:
        assert cutoff == per_day[per_day >= 0.8].index[0]
    assert (out["is_test"] == (out["trade_date"] > cutoff)).all()


def test_approx_return_quantiles_rank_error(spark, sf001):
    out = preparation.approx_return_quantiles(spark, sf001).toPandas()
    feats = run_sql(sf001, FEATURE_TABLE_SQL)
    for _, row in out.iterrows():
        values = np.sort(feats.loc[feats["symbol"] == row["symbol"], "price_change"].to_numpy())
        n = len(values)
        assert row["rows"] == n
        assert row["q05"] <= row["q50"] <= row["q95"]
        for q, v in ((0.05, row["q05"]), (0.5, row["q50"]), (0.95, row["q95"])):
            exact_rank = math.ceil(q * n)
            ranks = np.flatnonzero(values == v) + 1
            assert len(ranks), "returned value must be one of the symbol's values"
            assert np.min(np.abs(ranks - exact_rank)) <= 0.01 * n + 1


def test_approx_symbols_per_day_error(spark, sf001):
    approx = tick_jobs.approx_symbols_per_day(spark, sf001).toPandas()
    exact = run_sql(sf001, tick_jobs.EXACT_PRINTS_PER_DAY_SQL)
    approx["trade_date"] = pd.to_datetime(approx["trade_date"])
    exact["trade_date"] = pd.to_datetime(exact["trade_date"])
    merged = approx.merge(exact, on="trade_date", suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(approx)
    for col in ("symbols", "prints"):
        rel = (merged[col] - merged[f"{col}_exact"]).abs() / merged[f"{col}_exact"]
        assert rel.max() <= 0.05


def test_approx_knn_recall_and_true_distances(spark, sf001):
    approx = preparation.approx_knn_minority(spark, sf001).toPandas()
    exact = run_sql(sf001, preparation.MINORITY_NEIGHBOURS_SQL)
    for frame in (approx, exact):
        for c in ("trade_date", "neighbour_date"):
            frame[c] = pd.to_datetime(frame[c])
    key = ["symbol", "trade_date", "neighbour_symbol", "neighbour_date"]
    hits = exact.merge(approx, on=key, how="inner")
    assert len(hits) / len(exact) >= 0.9
    assert np.allclose(hits["distance_x"], hits["distance_y"], rtol=1e-9)
    assert not ((approx["symbol"] == approx["neighbour_symbol"]) & (approx["trade_date"] == approx["neighbour_date"])).any()
    ordered = approx.sort_values(["symbol", "trade_date", "rank"])
    assert (ordered.groupby(["symbol", "trade_date"])["distance"].diff().dropna() >= 0).all()


def test_smote_balances_and_interpolates(spark, sf001):
    out = preparation.smote_balance(spark, sf001).toPandas()
    feats = run_sql(sf001, FEATURE_TABLE_SQL)
    real = out[~out["is_synthetic"]]
    synth = out[out["is_synthetic"]]
    assert len(real) == len(feats)
    counts = out.groupby("target").size()
    assert counts.nunique() == 1
    assert synth["symbol"].isna().all() and synth["trade_date"].isna().all()
    minority = synth["target"].iloc[0]
    pts = feats.loc[feats["target"] == minority, FEATURES].to_numpy()
    lo, hi = pts.min(axis=0), pts.max(axis=0)
    values = synth[FEATURES].to_numpy()
    assert (values >= lo - 1e-9).all() and (values <= hi + 1e-9).all()
    again = preparation.smote_balance(spark, sf001).toPandas()
    a = out[out["is_synthetic"]][FEATURES].round(9).sort_values(FEATURES).reset_index(drop=True)
    b = again[again["is_synthetic"]][FEATURES].round(9).sort_values(FEATURES).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_contiguous_folds_equal_ntile_per_class(spark, tmp_path):
    rows = [(i % 97, f"k{i * 37 % 1013:04d}", None if i % 50 == 0 else int(i % 3 == 0)) for i in range(1013)]
    rows += [(5, "last", 7), (5, "last2", 7)]
    df = spark.createDataFrame(rows, "day int, key string, target int").repartition(5)

    def store(frame):
        path = str(tmp_path / "ranges")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    found = prep.contiguous_folds(df, [F.desc("day"), "key"], store)
    whole = Window.partitionBy("target").orderBy(F.desc("day"), "key")
    expected = df.withColumn("fold", F.ntile(5).over(whole) - 1)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
