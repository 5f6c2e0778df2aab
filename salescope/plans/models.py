"""Repeat-buyer models: fit on the training split, check on validation, score the template.

All model jobs share one hold-out split of the labelled feature rows, by a seeded
hash of the pair (about 80% training), and the 'core' feature preset unless told
otherwise. Each job fits its model once and uses that one fit for every output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import evaluation
from salescope.operators import model as ml
from salescope.operators import submission as sub
from salescope.operators.features import one_row_per_label
from salescope.operators.ordering import with_running_totals
from salescope.plans.common import run_dir
from salescope.plans.customers import monthly_training_pairs
from salescope.plans.features import FeatureBuild
from salescope.plans.ingest import pair_stats_refresh
from salescope.sources import sinks, tables
from salescope.sources.log_lines import parse_log_lines
from salescope.sources.schemas import SCORES
from salescope.sources.workspace import is_complete, parquet_stage, stage, write_marker


@dataclass
class FittedRun:
    """A fitted pipeline with the data it was fitted and checked on."""

    folder: str
    model: PipelineModel
    train: DataFrame
    valid: DataFrame
    valid_rows: DataFrame
    test: DataFrame | None
    preset: str


def fit_run(spark: SparkSession, data_dir: str, classifier: str = "forest", preset: str = "core",
            seed: int = ml.DEFAULT_SEED, out_dir: str | None = None, job: str = "repeat_buyer",
            scoring: bool = True) -> FittedRun:
    """Builds (or resumes) the feature tables, splits them and fits one classifier.

    Without ``scoring`` the template is neither read nor given features.
    """
    folder = run_dir(spark, job, out_dir)
    build = FeatureBuild(spark, data_dir, f"{folder}/features", ("train_pairs", "test_pairs") if scoring else ("train_pairs",))
    labelled = build.train_features()
    pairs = tables.train_pairs(spark, data_dir)
    train, _ = ml.split_train_valid(one_row_per_label(pairs, labelled), seed=seed)
    _, valid = ml.split_train_valid(labelled, seed=seed)
    train = ml.spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    make = ml.CLASSIFIERS[classifier]
    estimator = make(seed=seed) if classifier == "forest" else make()
    try:
        fitted = ml.fit(train, estimator, preset)
    finally:
        train.unpersist()
    valid_rows = ml.with_split(pairs, seed=seed).where(F.col("split") == "valid")
    return FittedRun(folder, fitted, train, valid, valid_rows, build.test_features() if scoring else None, preset)


def _test_scores(run: FittedRun) -> DataFrame:
    return ml.score_lines(run.model, run.test, run.preset).select("line_no", "user_id", "merchant_id", "prob")


def _validation(run: FittedRun) -> DataFrame:
    return ml.score_validation(run.model, run.valid, run.valid_rows, run.preset)


def _report(spark: SparkSession, run: FittedRun) -> None:
    """Writes the validation accuracy and (for a forest) the feature importances, once."""
    if not is_complete(spark, f"{run.folder}/accuracy"):
        sinks.write_csv(ml.accuracy(_validation(run)), f"{run.folder}/accuracy", single_file=True)
    if hasattr(run.model.stages[-1], "featureImportances") and not is_complete(spark, f"{run.folder}/importances"):
        sinks.write_csv(importances_frame(spark, run), f"{run.folder}/importances", single_file=True)


def importances_frame(spark: SparkSession, run: FittedRun) -> DataFrame:
    rows = ml.feature_importances(run.model, run.preset)
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def _scores_job(spark, data_dir, classifier, out_dir, job):
    run = fit_run(spark, data_dir, classifier, out_dir=out_dir, job=job)
    _report(spark, run)
    scores = _test_scores(run)
    if classifier == "logistic":
        scores = scores.withColumn("prob", ml.strictly_inside_unit("prob"))
    return stage(spark, f"{run.folder}/scores", lambda: scores, sinks.write_csv,
                 lambda p: sinks.read_csv(spark, p, SCORES))


def repeat_buyer_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest probability of label 1 for every template line, written as CSV with a header.

    The validation accuracy and feature importances of the same fit are written
    next to the scores.
    """
    return _scores_job(spark, data_dir, "forest", out_dir, "repeat_buyer_scores")


def logistic_regression_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic-regression probability of label 1 for every template line."""
    return _scores_job(spark, data_dir, "logistic", out_dir, "logistic_regression_scores")


def naive_bayes_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial naive-Bayes probability of label 1 for every template line."""
    return _scores_job(spark, data_dir, "bayes", out_dir, "naive_bayes_scores")


def validation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows and the share whose predicted class equals the label."""
    run = fit_run(spark, data_dir, job="validation_accuracy", scoring=False)
    return parquet_stage(spark, f"{run.folder}/accuracy", lambda: ml.accuracy(_validation(run)))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each input of the fitted forest."""
    run = fit_run(spark, data_dir, job="feature_importances", scoring=False)
    return importances_frame(spark, run)


def positive_class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with their label, probability of label 1 and predicted class."""
    run = fit_run(spark, data_dir, job="positive_class_probability", scoring=False)
    return parquet_stage(spark, f"{run.folder}/validation", lambda: _validation(run))


def repeat_buyer_gain_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many of the real repeat buyers are reached by contacting only the best-scored validation pairs.

    The exact area under the ROC curve of the same rows is written next to the curve, as
    ``roc_area``.
    """
    run = fit_run(spark, data_dir, job="repeat_buyer_gain_curve", scoring=False, out_dir=out_dir)
    validation = parquet_stage(spark, f"{run.folder}/validation", lambda: _validation(run))
    ordered = evaluation.best_first(validation)
    stage(spark, f"{run.folder}/roc_area", lambda: evaluation.roc_area(ordered), lambda df, p: sinks.write_csv(df, p, single_file=True),
          lambda p: sinks.read_csv(spark, p))
    return parquet_stage(spark, f"{run.folder}/gain_curve", lambda: evaluation.gain_curve(ordered))


def merchant_target_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each merchant's template users, most likely to come back first, with the returns to expect."""
    scores = repeat_buyer_scores(spark, data_dir, out_dir)
    # A pair has one score, on however many template lines it stands.
    pairs = scores.groupBy("merchant_id", "user_id").agg(F.max("prob").alias("prob"))
    ranked = with_running_totals(pairs, "merchant_id", [(-F.col("prob")).alias("prob"), F.col("user_id")], "prob", "rank", "expected_returns")
    return ranked.select("merchant_id", "rank", "user_id", "prob", "expected_returns")


def _month_scores(rows: DataFrame, month: int, seed: int) -> DataFrame:
    """The rows of one month, scored by a forest fitted on all earlier ones."""
    earlier, scored = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
    classes = earlier.agg(F.min("label"), F.max("label")).first()
    if classes[0] == classes[1]:
        # Only one answer has been seen so far.
        scored = scored.withColumn("prob", F.lit(float(classes[0])))
    else:
        train = ml.equal_rows_together(earlier)
        if train is earlier:
            # Rows are dealt and ordered by their keys, so later months of the log cannot change the fit.
            parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            train = earlier.repartition(parts, "user_id", "merchant_id").sortWithinPartitions("month", "user_id", "merchant_id")
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = ml.score_pairs(ml.fit(train, ml.random_forest(seed=seed)), scored)
        finally:
            train.unpersist()
    return scored.select("month", "user_id", "merchant_id", "label", "prob")


def repeat_buyer_backtest(spark: SparkSession, data_dir: str, seed: int = ml.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Each month's buyers scored by a model that has seen only earlier months.

    The area under the ROC curve of each month is written next to the scores, as ``roc_area``.
    """
    folder = run_dir(spark, "repeat_buyer_backtest", out_dir)
    rows = parquet_stage(spark, f"{folder}/pairs", lambda: monthly_training_pairs(spark, data_dir, folder))
    months = sorted(row.month for row in rows.select("month").distinct().collect())
    none = rows.limit(0).select("month", "user_id", "merchant_id", "label", F.lit(0.0).alias("prob"))
    scores = reduce(DataFrame.unionByName, [
        parquet_stage(spark, f"{folder}/scores/{month:02d}", lambda month=month: _month_scores(rows, month, seed)) for month in months[1:]
    ], none)
    stage(spark, f"{folder}/roc_area", lambda: evaluation.roc_area_by_group(scores, "month"),
          lambda df, p: sinks.write_csv(df, p, single_file=True), lambda p: sinks.read_csv(spark, p))
    return scores


def stored_model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored at ``path``, fitted and stored first if there is none."""

    def write(model: PipelineModel, target: str) -> None:
        model.save(target)
        write_marker(spark, f"{target}/_SUCCESS")

    return stage(spark, path, fit, write, PipelineModel.load)


def score_new_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everyone who bought in the new raw line delivery, scored by the stored model for coming back to that merchant.

    The model is fitted without the delivery. With the same ``out_dir`` it is only loaded, and
    the stored history counts take in a delivery once.
    """
    folder = run_dir(spark, "score_new_purchases", out_dir)
    model = stored_model(spark, f"{folder}/model", lambda: fit_run(spark, data_dir, scoring=False, out_dir=f"{folder}/fit").model)
    delivered = parse_log_lines(tables.log_lines(spark, data_dir))
    buyers = delivered.where(codes.is_action(codes.PURCHASE)).select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
    history = pair_stats_refresh(spark, data_dir, out_dir=f"{folder}/history").select("user_id", "merchant_id", *ml.preset_columns("core"))
    scored = ml.score_pairs(model, history.join(buyers, ["user_id", "merchant_id"], "left_semi"))
    return parquet_stage(spark, f"{folder}/scores", lambda: scored.drop("prob_0", "prediction"))


def test_probability_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both class probabilities and the predicted class for every template line."""
    run = fit_run(spark, data_dir, job="test_probability_vectors")
    scored = ml.score_lines(run.model, run.test)
    out = scored.select(
        "line_no", "user_id", "merchant_id", F.col("prob_0"), F.col("prob").alias("prob_1"), "prediction"
    )
    return stage(spark, f"{run.folder}/probabilities", lambda: out, sinks.write_csv,
                 lambda p: sinks.read_csv(spark, p, out.schema))


def model_comparison(spark: SparkSession, data_dir: str, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Validation accuracy of forest, logistic regression and naive Bayes on each preset."""
    folder = run_dir(spark, "model_comparison")
    labelled = FeatureBuild(spark, data_dir, f"{folder}/features", ("train_pairs",)).train_features()
    pairs = tables.train_pairs(spark, data_dir)
    train, _ = ml.split_train_valid(one_row_per_label(pairs, labelled), seed=seed)
    _, valid = ml.split_train_valid(labelled, seed=seed)
    train = ml.spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = ml.with_split(pairs, seed=seed).where(F.col("split") == "valid")
    rows = []
    try:
        for name, make in ml.CLASSIFIERS.items():
            for preset in ml.PRESETS:
                estimator = make(seed=seed) if name == "forest" else make()
                fitted = ml.fit(train, estimator, preset)
                acc = ml.accuracy(ml.score_validation(fitted, valid, valid_rows, preset)).first()
                rows.append((name, preset, int(acc["n_valid"]), float(acc["accuracy"] or 0.0)))
    finally:
        train.unpersist()
        valid.unpersist()
    return spark.createDataFrame(rows, "model string, preset string, n_valid long, accuracy double")


def submission_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest scores put back into template line order, written as the submission CSV."""
    run = fit_run(spark, data_dir, out_dir=out_dir, job="submission_file")
    scores = parquet_stage(spark, f"{run.folder}/line_scores", lambda: _test_scores(run))
    template = tables.test_pairs(spark, data_dir)
    return stage(spark, f"{run.folder}/submission", lambda: sub.align_scores(template, scores),
                 sub.write_submission, lambda p: sub.read_submission(spark, p))


def submission_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the submission."""
    return submission_file(spark, data_dir).where(F.col("row_id") < n)


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the written submission file against its template before upload."""
    run = fit_run(spark, data_dir, job="submission_check")
    scores = parquet_stage(spark, f"{run.folder}/line_scores", lambda: _test_scores(run))
    template = tables.test_pairs(spark, data_dir)
    path = f"{run.folder}/submission"
    sub.write_submission(sub.align_scores(template, scores), path)
    return sub.submission_checks(spark, path, template)
