"""Direction-model jobs checked by their laws (trees are not reproducible by SQL)."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from candlewick.plans import modeling, preparation, requests
from candlewick.schema import FEATURES


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.ensure_trained(spark, sf001)


def test_grid_search_picks_one_best(spark, sf001, trained):
    grid = modeling.grid_search(spark, sf001).toPandas()
    assert len(grid) == 8
    assert grid["is_best"].sum() == 1
    assert grid["mean_accuracy"].between(0, 1).all()
    best = grid[grid["is_best"]].iloc[0]
    top = grid[grid["mean_accuracy"] == grid["mean_accuracy"].max()]
    top = top.sort_values(["learning_rate", "max_depth", "trees"]).iloc[0]
    assert (best["trees"], best["learning_rate"], best["max_depth"]) == (
        top["trees"], top["learning_rate"], top["max_depth"]
    )
    assert set(grid["trees"]) == {100, 200}
    assert set(grid["learning_rate"]) == {0.05, 0.1}
    assert set(grid["max_depth"]) == {3, 5}


def test_cv_f1_scores(spark, sf001, trained):
    f1 = modeling.cv_f1_scores(spark, sf001).toPandas()
    assert sorted(f1["fold"]) == [0, 1, 2, 3, 4]
    assert f1["f1"].between(0, 1).all()


def test_feature_importance_normalised(spark, sf001, trained):
    imp = modeling.feature_importance(spark, sf001).toPandas()
    assert sorted(imp["feature"]) == sorted(FEATURES)
    assert (imp["importance"] >= 0).all()
    assert math.isclose(imp["importance"].sum(), 1.0, abs_tol=1e-9)
    assert sorted(imp["rank"]) == list(range(1, 9))
    ordered = imp.sort_values("rank")
    assert ordered["importance"].is_monotonic_decreasing


def test_train_report_laws(spark, sf001, trained):
    report = modeling.train_direction_model(spark, sf001).toPandas().set_index("label")
    assert list(sorted(report.index)) == sorted(["0", "1", "accuracy", "macro avg", "weighted avg"])
    vals = report[["precision", "recall", "f1"]].stack()
    assert vals.between(0, 1).all()
    assert report.loc["0", "support"] + report.loc["1", "support"] == report.loc["accuracy", "support"]
    majority = max(report.loc["0", "support"], report.loc["1", "support"]) / report.loc["accuracy", "support"]
    assert report.loc["accuracy", "f1"] >= majority - 0.1


def test_gbt_fit_predict_laws(spark, sf001):
    first = modeling.gbt_fit_predict(spark, sf001).toPandas()
    assert not first.duplicated(["symbol", "trade_date"]).any()
    assert ((first["probability"] > 0.5).astype(int) == first["prediction"]).all()
    split = preparation.temporal_split(spark, sf001).toPandas()
    assert len(first) == int(split["is_test"].sum())
    second = modeling.gbt_fit_predict(spark, sf001).toPandas()
    merged = first.merge(second, on=["symbol", "trade_date"])
    assert (merged["prediction_x"] == merged["prediction_y"]).all()


def test_model_roundtrip_is_exact(spark, sf001, trained):
    out = modeling.model_roundtrip(spark, sf001).toPandas()
    assert len(out) > 0
    assert (out["probability_before"] == out["probability_after"]).all()
    assert (out["prediction_before"] == out["prediction_after"]).all()


def test_serving_agrees_with_history_and_latest(spark, sf001, trained):
    served = modeling.serve_direction_requests(spark, sf001).toPandas()
    clamp = requests.asof_clamp(spark, sf001).toPandas()
    assert len(served) == len(clamp) == clamp["request_id"].nunique()
    merged = served.merge(clamp, on="request_id", suffixes=("", "_c"))
    assert (merged["status"] == merged["status_c"]).all()
    answered = merged["status"].isin(["ok", "clamped"])
    assert merged.loc[answered, "prediction"].notna().all()
    assert merged.loc[~answered, "prediction"].isna().all()
    assert set(merged.loc[answered, "direction"]) <= {"Up", "Down"}
    history = modeling.score_feature_history(spark, sf001).toPandas()
    for frame in (history, merged):
        for c in ("trade_date", "effective_date"):
            if c in frame:
                frame[c] = pd.to_datetime(frame[c])
    joined = merged[answered].merge(
        history, left_on=["symbol", "effective_date"], right_on=["symbol", "trade_date"]
    )
    assert len(joined) == int(answered.sum())
    assert (joined["prediction_x"] == joined["prediction_y"]).all()
    latest = modeling.predict_latest_direction(spark, sf001).toPandas()
    latest["trade_date"] = pd.to_datetime(latest["trade_date"])
    assert latest["symbol"].is_unique
    check = latest.merge(history, on=["symbol", "trade_date"])
    assert len(check) == len(latest)
    assert (check["prediction_x"] == check["prediction_y"]).all()


def test_reference_parity_training_reports_every_printed_figure(spark, sf001):
    out = modeling.reference_parity_training(spark, sf001).toPandas()
    sections = set(out["section"])
    assert {"resampled", "best_params", "cv_f1", "test_report", "prediction"} <= sections
    counts = out[out["section"] == "resampled"]["value"]
    assert counts.nunique() == 1
    params = out[out["section"] == "best_params"].set_index("item")["value"]
    assert params["trees"] in (100, 200) and params["learning_rate"] in (0.05, 0.1)
    assert params["max_depth"] in (3, 5)
    f1 = out[out["section"] == "cv_f1"]
    assert len(f1) == 6 and f1["value"].between(0, 1).all()
    calls = out[out["section"] == "prediction"]
    assert calls["item"].is_unique and set(calls["text"]) <= {"Up", "Down"}


def test_training_partitions_grow_in_size_before_they_grow_in_number():
    few, usual, many = (modeling._full_partitions(rows) for rows in (120_000, 20_000_000, 300_000_000))
    assert (few, usual, many) == (2, 24, 300)
