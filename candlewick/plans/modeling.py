"""Direction-model jobs: training, tuning, evaluation, persistence and scoring.

Training (``train_direction_model``) stores its artefacts under the shared
work folder:

* the fitted pipeline (scaler literals, feature list, boosted trees),
* mean fold accuracy per grid combination, five fold F1 scores of label 1,
  feature importances and the test classification report.

Every training has a folder of its own, and one record, written last, tells which
is in service.  A training that stops midway leaves the old model in place.
The other jobs read the artefacts in service and train only when there are none
or the input has changed.

Steps: hold out the latest 20 % of real rows by date (never synthetic rows);
balance the training part with SMOTE; fit the scaler on the balanced rows;
assign stratified folds; tune over trees x learning rate x depth, one task per
fold and setting; the best combination — highest mean accuracy, ties to the
smaller learning rate, depth, then tree count — is refitted on all training
rows by Spark ML.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import evaluation as ev
from candlewick.operators import model as mdl
from candlewick.operators import prep
from candlewick.operators.serving import resolve_requests
from candlewick.operators.smote import smote
from candlewick.operators.tuning import Tuned, tune_boosted_trees
from candlewick.plans.inputs import feature_table_as_of, raw_table, stored_feature_table
from candlewick.plans.panels import latest_rows
from candlewick.schema import FEATURES
from candlewick.session import dataset_key, work_path
from candlewick.sources.tables import input_version, write_parquet
from candlewick.sources.versions import new_version, publish, published, stored

# Hyper-parameter grid of the direction model.
TREES = (100, 200)
LEARNING_RATES = (0.05, 0.1)
MAX_DEPTHS = (3, 5)
FOLDS = 5
SEED = 42
# When the end-of-day run before the present one took place.
PREVIOUS_RUN = dt.datetime(2024, 12, 25)
# Rows per partition of the cached training matrix; beyond so many partitions they grow up to so many rows.
ROWS_PER_PARTITION = 50_000
USUAL_PARTITIONS = 24
MOST_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class ModelStore:
    """Where one training keeps its artefacts; ``cutoff`` is the last date it was fitted on."""

    root: str
    cutoff: dt.date | None

    @property
    def pipeline(self) -> str:
        return f"{self.root}/pipeline"

    @property
    def grid(self) -> str:
        return f"{self.root}/grid_search"

    @property
    def cv_f1(self) -> str:
        return f"{self.root}/cv_f1"

    @property
    def importances(self) -> str:
        return f"{self.root}/feature_importance"

    @property
    def report(self) -> str:
        return f"{self.root}/test_report"

    @property
    def balanced(self) -> str:
        return f"{self.root}/balanced_training_rows"


def _model_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, dataset_key(data_dir), "direction_model")


def _tuned(folded: DataFrame) -> Tuned:
    return tune_boosted_trees(folded, FEATURES, "sample_id", TREES, LEARNING_RATES, MAX_DEPTHS, FOLDS)


def _full_partitions(rows: int) -> int:
    """Partitions of a training matrix of ``rows`` rows, 0 for a small one.

    Boosting runs a thousand short jobs over the matrix, and every task of each
    reports to the driver, so more partitions than cores cost more than they save.
    """
    return max(min(rows // ROWS_PER_PARTITION, USUAL_PARTITIONS), rows // MOST_ROWS_PER_PARTITION)


def _training_matrix(df: DataFrame, rows: int) -> DataFrame:
    return df.repartition(max(1, _full_partitions(rows))).persist(StorageLevel.MEMORY_AND_DISK)


def temporal_parts(features: DataFrame, cutoff: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    split = prep.with_cutoff(features, cutoff or prep.exact_date_cutoff(features))
    return split.where(~F.col("is_test")).drop("cutoff", "is_test"), split.where(F.col("is_test")).drop(
        "cutoff", "is_test"
    )


def fit_trees(
    known: DataFrame, features: Sequence[str], rows: int, trees: int = 100, rate: float = 0.1, depth: int = 3
) -> PipelineModel:
    """Boosted trees on unscaled ``features`` of the ``rows`` rows of ``known``.

    The rows are dealt and sorted by key, so the model depends on nothing but
    their keys, labels and ``features``.
    """
    assembler = mdl.assembler(features, scaled=False)
    dealt = known.repartition(1 + _full_partitions(rows), "symbol", "trade_date")
    dealt = dealt.sortWithinPartitions("symbol", "trade_date")
    data = assembler.transform(mdl.with_label(dealt)).select(mdl.VECTOR_COLUMN, mdl.LABEL_COLUMN).persist()
    model = mdl.gbt(trees, rate, depth).fit(data)
    data.unpersist()
    return PipelineModel(stages=[assembler, model])


def train(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> ModelStore:
    """Run the full training, store every artefact and put the model into service.

    ``features`` defaults to the stored feature table of ``data_dir``.
    """
    version = input_version(spark, data_dir, "bars") if features is None else "other features"
    features = stored_feature_table(spark, data_dir) if features is None else features
    root = _model_root(spark, data_dir)
    store = ModelStore(new_version(root), prep.exact_date_cutoff(features))
    train_rows, test_rows = temporal_parts(features, store.cutoff)

    balanced = smote(train_rows, FEATURES, with_key=True)
    write_parquet(balanced, store.balanced)
    balanced = spark.read.parquet(store.balanced)
    stats = prep.fit_scaler(balanced)
    folded = prep.stratified_folds(balanced, key_cols=["sample_id"])
    scaled = mdl.scaler_stage(stats).transform(mdl.with_label(folded))
    vectors = mdl.assembler(FEATURES).transform(scaled).select(
        mdl.VECTOR_COLUMN, mdl.LABEL_COLUMN
    )
    n = balanced.count()
    tuned = _tuned(folded)
    write_parquet(
        spark.createDataFrame(
            tuned.grid, "trees int, learning_rate double, max_depth int, mean_accuracy double, is_best boolean"
        ).coalesce(1),
        store.grid,
    )
    write_parquet(spark.createDataFrame(list(enumerate(tuned.f1)), "fold int, f1 double").coalesce(1), store.cv_f1)

    data = _training_matrix(vectors, n)
    model = mdl.gbt(tuned.trees, tuned.learning_rate, tuned.max_depth).fit(data)
    pipeline = mdl.direction_pipeline(stats, model)
    pipeline.write().overwrite().save(store.pipeline)

    importances = model.featureImportances.toArray().tolist()
    imp = spark.createDataFrame(
        [(f, float(v)) for f, v in zip(FEATURES, importances)], "feature string, importance double"
    )
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    write_parquet(imp.withColumn("rank", rank.cast("int")).coalesce(1), store.importances)

    scored = mdl.score(pipeline, test_rows, ["symbol", "trade_date", "target"])
    report = ev.report(scored.select("target", F.col("prediction").alias("pred")))
    write_parquet(report.coalesce(1), store.report)
    data.unpersist()
    publish(spark, root, store.root, input=version, cutoff=store.cutoff)
    return store


def model_in_service(spark: SparkSession, data_dir: str) -> tuple[ModelStore, str] | None:
    """The saved model and the version of the input that it was trained on, or None."""
    record = published(spark, _model_root(spark, data_dir))
    if record is None:
        return None
    cutoff = record["cutoff"]
    # A record keeps dates as text.
    return ModelStore(record["path"], None if cutoff in (None, "None") else dt.date.fromisoformat(cutoff)), record["input"]


def ensure_trained(spark: SparkSession, data_dir: str) -> ModelStore:
    """The model in service; trained first when there is none or the bar lines have changed."""
    found = model_in_service(spark, data_dir)
    if found and found[1] == input_version(spark, data_dir, "bars"):
        return found[0]
    return train(spark, data_dir)


def load_pipeline(path: str, expected: list[str] | None = None, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline (through ``spark``'s reader when given); refuse
    one whose feature list differs."""
    pipeline = PipelineModel.read().session(spark).load(path) if spark is not None else PipelineModel.load(path)
    if expected is not None and mdl.model_features(pipeline) != list(expected):
        raise ValueError(
            f"saved model features {mdl.model_features(pipeline)} differ from {list(expected)}"
        )
    return pipeline


# ---------------------------------------------------------------------------
# Jobs.


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end training; returns the classification report on test rows.

    Every call trains anew and replaces the artefacts that the other jobs read.
    """
    store = train(spark, data_dir)
    return spark.read.parquet(store.report).select("label", "precision", "recall", "f1", "support")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold accuracy per grid combination and the chosen one."""
    store = ensure_trained(spark, data_dir)
    return spark.read.parquet(store.grid).select("trees", "learning_rate", "max_depth", "mean_accuracy", "is_best")


def cv_f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of label 1 on each held-out fold for the chosen settings."""
    store = ensure_trained(spark, data_dir)
    return spark.read.parquet(store.cv_f1).select(F.col("fold").cast("int"), "f1")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importances of the saved model, ranked for display."""
    store = ensure_trained(spark, data_dir)
    return spark.read.parquet(store.importances).select("feature", "importance", "rank")


def gbt_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 trees, rate 0.1, depth 3) fit on the date-split training rows."""
    train_rows, test_rows = temporal_parts(stored_feature_table(spark, data_dir))
    pipeline = fit_trees(train_rows, FEATURES, train_rows.count())
    p1 = vector_to_array(F.col("probability"))[1]
    return pipeline.transform(test_rows).select(
        "symbol", "trade_date", "target",
        p1.alias("probability"),
        F.when(p1 > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def score_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the saved pipeline; stored by symbol."""
    store = ensure_trained(spark, data_dir)
    pipeline = load_pipeline(store.pipeline, FEATURES)
    scored = mdl.score(pipeline, stored_feature_table(spark, data_dir), ["symbol", "trade_date"])
    path = work_path(spark, dataset_key(data_dir), "scored_history")
    write_parquet(scored.repartition("symbol"), path, partition_by=["symbol"])
    return spark.read.parquet(path).select("symbol", "trade_date", "probability", "prediction", "direction")


def predict_latest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day direction for every symbol from its newest feature row."""
    store = ensure_trained(spark, data_dir)
    pipeline = load_pipeline(store.pipeline, FEATURES)
    latest = latest_rows(stored_feature_table(spark, data_dir))
    return mdl.score(pipeline, latest, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "prediction", "direction"
    )


def end_of_day_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = PREVIOUS_RUN) -> DataFrame:
    """Every symbol's next-day direction from all lines loaded by now, beside the one known at ``as_of``.

    Both come from the model in service, which the run leaves as it is.  A
    symbol without an earlier answer counts as changed.  The answers are stored
    under one name, so a rerun replaces them.
    """
    found = model_in_service(spark, data_dir)
    pipeline = load_pipeline((found[0] if found else train(spark, data_dir)).pipeline, FEATURES)

    def answers(features: DataFrame) -> DataFrame:
        return mdl.score(pipeline, latest_rows(features), ["symbol", "trade_date", "close"])

    before = answers(feature_table_as_of(spark, data_dir, as_of)).select(
        "symbol", F.col("trade_date").alias("previous_trade_date"), F.col("direction").alias("previous_direction")
    )
    now = answers(stored_feature_table(spark, data_dir)).select("symbol", "trade_date", "close", "direction")
    run = now.join(before, "symbol", "left")
    run = run.withColumn("changed", ~F.col("direction").eqNullSafe(F.col("previous_direction")))
    root = work_path(spark, dataset_key(data_dir), "end_of_day")
    path = new_version(root)
    write_parquet(run, path)
    publish(spark, root, path, previous=as_of)
    return spark.read.schema(run.schema).parquet(path)


def serve_direction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requests (ok / clamped / missing / rejected) and predict ok and clamped ones.

    The resolved requests join the feature rows at their effective date
    (shuffle join on (symbol, day)); only those rows go through the model.
    Answers are written to a table and returned from it.
    """
    store = ensure_trained(spark, data_dir)
    pipeline = load_pipeline(store.pipeline, FEATURES)
    features = stored_feature_table(spark, data_dir)
    resolved = resolve_requests(raw_table(spark, data_dir, "requests"), features)
    rows = features.select(
        F.col("symbol").alias("_f_symbol"), F.col("trade_date").alias("_f_date"), *FEATURES
    )
    answerable = resolved.where(F.col("status").isin("ok", "clamped")).join(
        rows,
        (F.col("symbol") == F.col("_f_symbol")) & (F.col("effective_date") == F.col("_f_date")),
        "inner",
    )
    scored = mdl.score(pipeline, answerable, ["request_id"]).select(
        "request_id", "prediction", "direction"
    )
    answers = resolved.join(scored, "request_id", "left").select(
        "request_id", "symbol", "request_date", "effective_date", "status",
        F.col("prediction").cast("int").alias("prediction"), "direction",
    )
    path = work_path(spark, dataset_key(data_dir), "served_requests")
    write_parquet(answers, path)
    return spark.read.parquet(path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained pipeline to a folder, reload it in a new session, compare scores."""
    store = ensure_trained(spark, data_dir)
    before = load_pipeline(store.pipeline, FEATURES)
    copy_path = work_path(spark, dataset_key(data_dir), "direction_model_copy")
    before.write().overwrite().save(copy_path)
    other = spark.newSession()
    after = load_pipeline(copy_path, FEATURES, other)
    features = stored_feature_table(spark, data_dir)
    b = mdl.score(before, features, ["symbol", "trade_date"]).select(
        "symbol", "trade_date",
        F.col("probability").alias("probability_before"), F.col("prediction").alias("prediction_before"),
    )
    a = mdl.score(after, features, ["symbol", "trade_date"]).select(
        "symbol", "trade_date",
        F.col("probability").alias("probability_after"), F.col("prediction").alias("prediction_after"),
    )
    return b.join(a, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "probability_before", "prediction_before",
        "probability_after", "prediction_after",
    )


def reference_parity_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's order of steps and its printed results, on the whole panel.

    Unlike ``train_direction_model`` (split first, date-based test part),
    this follows the original sequence for comparison: balance all rows with
    SMOTE, tune the grid by five-fold accuracy on the balanced rows, report
    the best combination's five fold F1 scores (trees split on order, so
    scaling the rows does not change them and the tuning run's per-fold
    models are reused), split the balanced rows 80/20 at random (seed 42),
    refit the best combination on the 80 %, report accuracy and the
    classification report on the 20 %, and call the next day from each
    symbol's newest feature row.

    Output: section, item, value (numbers) and text (labels), one row per
    printed figure.  Stored until the input changes.
    """
    root = work_path(spark, dataset_key(data_dir), "parity_training")
    version = input_version(spark, data_dir, "bars")
    path = stored(spark, root, version, lambda path: _run_parity(spark, data_dir, path))
    return spark.read.parquet(path).select("section", "item", "value", "text")


def _run_parity(spark: SparkSession, data_dir: str, path: str) -> None:
    features = stored_feature_table(spark, data_dir)
    balanced_path = f"{path}_balanced"
    write_parquet(smote(features, FEATURES, with_key=True), balanced_path)
    balanced = spark.read.parquet(balanced_path)
    folded = prep.stratified_folds(balanced, key_cols=["sample_id"])
    vectors = mdl.assembler(FEATURES, scaled=False).transform(mdl.with_label(folded))
    n = balanced.count()
    split = _training_matrix(
        vectors.select(
            mdl.VECTOR_COLUMN, mdl.LABEL_COLUMN,
            (prep.uniform(SEED, "split", "sample_id") < F.lit(prep.TEST_SHARE)).alias("is_test"),
        ),
        n,
    )

    tuned = _tuned(folded)
    rows = []
    counts = balanced.groupBy("target").count().collect()
    for r in sorted(counts, key=lambda r: r["target"]):
        rows.append(("resampled", f"rows_class_{r['target']}", float(r["count"]), None))
    rows += [
        ("best_params", "trees", float(tuned.trees), None),
        ("best_params", "learning_rate", tuned.learning_rate, None),
        ("best_params", "max_depth", float(tuned.max_depth), None),
        ("best_params", "mean_accuracy", tuned.accuracy, None),
    ]
    rows += [("cv_f1", f"fold_{fold}", f1, None) for fold, f1 in enumerate(tuned.f1)]
    rows.append(("cv_f1", "mean", sum(tuned.f1) / len(tuned.f1), None))

    model = mdl.gbt(tuned.trees, tuned.learning_rate, tuned.max_depth).fit(split.where(~F.col("is_test")))
    tested = model.transform(split.where(F.col("is_test"))).select(
        F.col(mdl.LABEL_COLUMN).cast("int").alias("target"), F.col("prediction").cast("int").alias("pred")
    )
    for r in ev.report(tested).collect():
        for metric in ("precision", "recall", "f1"):
            if r[metric] is not None:
                rows.append(("test_report", f"{r['label']}.{metric}", float(r[metric]), None))
        rows.append(("test_report", f"{r['label']}.support", float(r["support"]), None))
    latest = mdl.assembler(FEATURES, scaled=False).transform(latest_rows(features))
    calls = model.transform(latest).select(
        F.lit("prediction").alias("section"), F.col("symbol").alias("item"),
        F.col("prediction").cast("double").alias("value"),
        F.when(F.col("prediction") == 1, F.lit("Up")).otherwise(F.lit("Down")).alias("text"),
    )
    split.unpersist()
    printed = spark.createDataFrame(rows, "section string, item string, value double, text string")
    write_parquet(printed.unionByName(calls), path)
