"""Model jobs: training matrix, splits, base learners, the stacked classifier,
its evaluation, scoring and attributions.

The final stacked model (seed 42, all labelled rows) is fitted once per version
of the input tables and kept in the state folder, with the names and order of its
features. Every job that scores or explains with it loads it from there, in later
processes too.

Repeated cross-validation runs 5 seeds x 5 folds. The stacked classifier needs 24
base fits and a meta fit for each of them, so its reports are long jobs to be run
on their own. Finished folds are kept, and a run that was stopped goes on with the
rest. The same reports exist for the logistic learner alone.
"""

from __future__ import annotations

import os
import threading
import uuid
from functools import reduce

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.functions.arith import ieee_divide, round_percent
from paneljet.jobs.common import INPUTS, digest, input_version, job_dir, materialized, tables, write_parquet
from paneljet.jobs.data import feature_table
from paneljet.models import attributions as A
from paneljet.models.evaluation import (
    FoldStore,
    calibration_table,
    cv_means,
    cv_seed_means,
    fold_metrics,
    holdout_scores,
    repeated_cv_many,
    stacked_fit,
)
from paneljet.models.forecast import features_before, forecast_by_year
from paneljet.models.features import (
    FEATURE_SETS,
    FULL_SET,
    KEY,
    LABEL,
    feature_matrix as matrix_of,
    present_features,
    training_frame,
)
from paneljet.models.learners import (
    FULL_PROFILE,
    LearnerProfile,
    bayes_learner,
    boosted_learner,
    forest_learner,
    logistic_learner,
)
from paneljet.models.logistic import score_folds
from paneljet.models.metrics import confusion_aggs, evaluation_metrics
from paneljet.models.splits import fold_table, stratified_split as split_of
from paneljet.models.stacking import StackedModel, StackedClassifier
from paneljet.operators.spec import PROVINCE_MONTH
from paneljet.plans.doses import clean_dose_series
from paneljet.plans.panel import canonical_weather_monthly
from paneljet.plans.reports import EXPORT_FLAGS, scored_with_exposure
from paneljet.plans.storms import storm_flags
from paneljet.session import checkpoint_dir, run_dir, state_dir

FINAL_SEED = 42
CV_SEEDS = (0, 1, 2, 3, 4)
CV_FOLDS = 5
THRESHOLD_LABELS = {"drop_5": 0.05, "drop_10": None, "drop_15": 0.15, "drop_20": 0.20}

_LOCK = threading.Lock()
_FITTING = threading.Lock()
_MODELS: dict = {}


def _key(spark: SparkSession, data_dir: str, *parts) -> tuple:
    return (spark.sparkContext.applicationId, input_version(spark, data_dir), *parts)


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    feats = feature_table(spark, data_dir)
    return feats, present_features(feats, FULL_SET)


def _train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    checkpoint_dir(spark)
    feats, names = _features(spark, data_dir)
    return training_frame(feats, names), names


def final_model(spark: SparkSession, data_dir: str) -> StackedModel:
    """The seed-42 stacked model on all labelled rows, loaded if it is stored and else fitted and stored."""
    key = _key(spark, data_dir, "final")
    with _FITTING:
        if key not in _MODELS:
            stored = state_dir(spark, f"final_model-{digest((key[1], FULL_SET, FULL_PROFILE))}")
            try:
                folder = spark.read.parquet(os.path.join(stored, "current")).first()["folder"]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                train, names = _train(spark, data_dir)
                folder = os.path.join(stored, uuid.uuid4().hex)
                StackedClassifier(FINAL_SEED, 5, FULL_PROFILE).fit(train, names).save(folder)
                # Named only when complete; a run that fails before leaves no half model to load.
                spark.range(1).select(F.lit(folder).alias("folder")).write.mode("append").parquet(os.path.join(stored, "current"))
            _MODELS[key] = StackedModel.load(spark, folder)
        return _MODELS[key]


# --- matrix, splits ---------------------------------------------------------------------


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the present full-set features as a zero-filled array and an int label."""
    feats, names = _features(spark, data_dir)
    return matrix_of(feats, names)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train/test parts that keep each class's share (seed 42)."""
    m = feature_matrix(spark, data_dir)
    return split_of(m, "label", KEY, 0.3, FINAL_SEED).select(*KEY, "label", "part")


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds per seed 0..4."""
    m = feature_matrix(spark, data_dir)
    return fold_table(m, "label", KEY, CV_SEEDS, CV_FOLDS).select("seed", *KEY, "label", "fold")


# --- single learners ----------------------------------------------------------------------


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression (inverse strength 1, unscaled)."""
    train, names = _train(spark, data_dir)
    n = train.count()
    model = logistic_learner(n).fit(train)
    rows = list(zip(names, [float(c) for c in model.coefficients.toArray()])) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors, per-class means and padded variances of Gaussian naive Bayes."""
    train, names = _train(spark, data_dir)
    model = bayes_learner().fit(train)
    priors = np.exp(model.pi.toArray())
    theta, sigma = model.theta.toArray(), model.sigma.toArray()
    labels = [int(x) for x in range(len(priors))]
    rows = [
        (labels[c], names[j], float(priors[c]), float(theta[c, j]), float(sigma[c, j]))
        for c in range(len(priors))
        for j in range(len(names))
    ]
    return spark.createDataFrame(rows, "label int, feature string, prior double, mean double, variance double")


def _holdout_single(spark: SparkSession, data_dir: str, make) -> DataFrame:
    train, _ = _train(spark, data_dir)
    split = split_of(train, "label", KEY, 0.3, FINAL_SEED).persist()
    try:
        model = make().fit(split.where(F.col("part") == "train"))
        scored = model.transform(split.where(F.col("part") == "test"))
        from pyspark.ml.functions import vector_to_array

        scored = scored.withColumn("proba", vector_to_array("probability")[1])
        scored = scored.withColumn("predicted", (F.col("proba") > 0.5).cast("int")).checkpoint(eager=True)
    finally:
        split.unpersist()
    return evaluation_metrics(scored, "label", "proba", "predicted").select("metric", "value")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part metrics of the 200-tree forest trained on the holdout train part."""
    return _holdout_single(spark, data_dir, lambda: forest_learner(FINAL_SEED))


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part metrics of the boosted trees trained on the holdout train part."""
    return _holdout_single(spark, data_dir, lambda: boosted_learner(FINAL_SEED))


# --- stacked classifier -----------------------------------------------------------------------


def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base learner's out-of-fold class-1 probability per labelled row (seed-42 folds)."""
    oof = final_model(spark, data_dir).oof
    return oof.select(*KEY, F.col("fold").cast("int").alias("fold"), "p_logistic", "p_forest", "p_boosted", "p_bayes")


def stacked_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the final stacked model's logistic meta-model."""
    return final_model(spark, data_dir).coefficients(spark)


def final_model_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample confusion matrix of the final model (leaks the label; not a quality measure)."""
    train, _ = _train(spark, data_dir)
    scored = final_model(spark, data_dir).transform(train)
    hard = (F.col("proba") > 0.5).cast("int")
    return scored.agg(*confusion_aggs(F.col("label"), hard))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and both hard labels for every feature row, unlabelled ones included."""
    feats, names = _features(spark, data_dir)
    rows = training_frame(feats.withColumn("__any", F.lit(1.0)), names, label="__any")
    scored = final_model(spark, data_dir).transform(rows)
    return scored.select(
        *KEY,
        "proba",
        (F.col("proba") > 0.5).cast("int").alias("predicted_gt"),
        (F.col("proba") >= 0.5).cast("int").alias("predicted_ge"),
    )


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, names = _features(spark, data_dir)
    rows = training_frame(feats, names, extra=list(EXPORT_FLAGS))
    scored = final_model(spark, data_dir).transform(rows)
    return scored_with_exposure(scored.withColumn("actual", F.col("label").cast("int")))


def predictions_with_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return scored labelled rows with storm exposure windows."""
    path = write_parquet(_predictions(spark, data_dir), job_dir(spark, "predictions", data_dir))
    return spark.read.parquet(path)


def overlap_shares(preds: DataFrame) -> DataFrame:
    """Percent of true positives, and of all rows, in each exposure window, with the confusion counts."""
    windows = {"concurrent": "cyclone_exposure", "lag1": "cyclone_lag1", "conc_or_lag1": "cyclone_conc_or_lag1", "pm1": "cyclone_pm1"}
    hit = (F.col("actual") == 1) & (F.col("predicted") == 1)
    hits = [round_percent(F.count_if(hit & (F.col(c) == 1)), F.count_if(hit)).alias(f"tp_with_{n}_pct") for n, c in windows.items()]
    rates = [round_percent(F.sum(c), F.count(c)).alias(f"exposure_{n}_rate_pct") for n, c in windows.items()]
    return preds.agg(F.count_if(hit).alias("tp_total"), *hits, *rates, *confusion_aggs(F.col("actual"), F.col("predicted")))


def true_positive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of true positives, and of all scored rows, in four exposure windows."""
    out = overlap_shares(predictions_with_exposure(spark, data_dir)).select(
        "tp_total", *[f"tp_with_{n}_pct" for n in ("concurrent", "lag1", "conc_or_lag1", "pm1")],
        *[f"exposure_{n}_rate_pct" for n in ("concurrent", "lag1", "conc_or_lag1", "pm1")], "tn", "fp", "fn", "tp",
    )
    path = write_parquet(out, job_dir(spark, "true_positive_overlap", data_dir))
    return spark.read.parquet(path)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the stored final model; write and return the scores."""
    feats = feature_table(spark, data_dir)
    model = final_model(spark, data_dir)
    missing = [name for name in model.feature_names if name not in feats.columns]
    if missing:
        raise ValueError(f"the table lacks features of the model: {', '.join(missing)}")
    rows = training_frame(feats.withColumn("__any", F.lit(1.0)), model.feature_names, extra=[LABEL], label="__any")
    scored = model.transform(rows).select(
        *KEY, F.col(LABEL).cast("int").alias("actual"), "proba", (F.col("proba") > 0.5).cast("int").alias("predicted")
    )
    return spark.read.parquet(write_parquet(scored, job_dir(spark, "saved_model_scores", data_dir)))


def holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part scores of the stacked model fitted on the 70% part (seed 42),
    computed once per process and data folder."""
    key = _key(spark, data_dir, "holdout")
    with _LOCK:
        path = _MODELS.get(key)
    if path is None:
        train, names = _train(spark, data_dir)
        scored = holdout_scores(train, stacked_fit(names, FULL_PROFILE, parallelism=None), FINAL_SEED, 0.3, inclusive=True)
        path = write_parquet(scored, job_dir(spark, "holdout_scores", data_dir))
        with _LOCK:
            _MODELS[key] = path
    return spark.read.parquet(path)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of a stacked model fitted on the 70% part, on the 30% part (inclusive threshold)."""
    return evaluation_metrics(holdout_scored(spark, data_dir), "label", "proba", "predicted").select("metric", "value")


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the holdout model's probabilities on the 30% part:
    per tenth of the probability range, rows, mean predicted probability and
    observed drop share. Shows what the in-sample confusion matrix hides."""
    return calibration_table(holdout_scored(spark, data_dir))


# --- attributions ------------------------------------------------------------------------------


def final_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree-path attributions of the final model's boosted-tree learner."""
    key = _key(spark, data_dir, "attributions")
    with _LOCK:
        path = _MODELS.get(key)
    if path is None:
        model = final_model(spark, data_dir)
        trees_path = run_dir(spark, f"final_model_boosted_trees-{uuid.uuid4().hex[:8]}")
        ensemble, base = A.tree_ensemble(spark, model.base["boosted"], trees_path)
        if not ensemble:
            raise RuntimeError("the boosted-tree learner has no trees to explain")
        train, names = _train(spark, data_dir)
        attrs = A.attributions(train.select(*KEY, *names), ensemble, base, names, KEY)
        path = write_parquet(attrs, job_dir(spark, "final_model_attributions", data_dir))
        with _LOCK:
            _MODELS[key] = path
    return spark.read.parquet(path)


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution of the final boosted-tree learner."""
    return A.attribution_ranking(final_model_attributions(spark, data_dir)).select("feature", "mean_abs_phi", "rank")


# --- forecast of facility drops ----------------------------------------------------------------


def facility_drop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast for 2018 to 2024 which facility reports will show a drop, from earlier months alone."""

    def build() -> DataFrame:
        checkpoint_dir(spark)
        doses, facilities, weather, storms = tables(spark, data_dir, "dose_reports", "facilities", "weather_readings", "storm_events")
        features = features_before(clean_dose_series(doses), facilities, canonical_weather_monthly(weather), storm_flags(storms))
        return forecast_by_year(features)

    return materialized(spark, data_dir, "facility_drop_forecast", build, (*INPUTS, "facilities"))


def facility_forecast_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC, accuracy, F1, recall and precision of the facility forecast in each test year."""
    scored = facility_drop_forecast(spark, data_dir).where("proba IS NOT NULL")
    scored = scored.withColumn("predicted", (F.col("proba") > 0.5).cast("int"))
    return evaluation_metrics(scored, "actual", "proba", "predicted", ["year"])


# --- repeated cross-validation -------------------------------------------------------------------


def with_threshold_labels(feats: DataFrame) -> DataFrame:
    """drop_5/15/20 from the change of completion rate over all rows; drop_10 is the label."""
    if "completion_rate" not in feats.columns:
        return feats.withColumn("drop_10", F.col(LABEL))
    prev = F.lag("completion_rate", 1).over(PROVINCE_MONTH.window())
    change = ieee_divide(F.col("completion_rate"), prev) - F.lit(1.0)
    out = feats.withColumn("__change", change)
    for name, t in THRESHOLD_LABELS.items():
        if t is None:
            out = out.withColumn(name, F.col(LABEL))
        else:
            out = out.withColumn(name, F.when(F.col(LABEL).isNull(), None).otherwise(F.when(F.col("__change") <= -t, 1).otherwise(0)))
    return out.drop("__change")


def cross_validate_many(
    spark: SparkSession,
    data_dir: str,
    experiments: list[tuple[str, str]],
    profile: LearnerProfile = FULL_PROFILE,
    seeds=CV_SEEDS,
    k: int = CV_FOLDS,
) -> dict[tuple[str, str], DataFrame]:
    """Per (seed, fold, metric) results for (feature set, label) experiments.

    Their fits share one pool of concurrent jobs. Each finished fold is kept in the state
    folder under the version of the input tables, the features and the learners' settings,
    so a run that was stopped goes on from there, and reports that share an experiment fit
    it once.
    """
    checkpoint_dir(spark)
    version = input_version(spark, data_dir)
    feats = with_threshold_labels(feature_table(spark, data_dir))
    runs, stores = {}, {}
    for feature_set, label in experiments:
        names = present_features(feats, FEATURE_SETS[feature_set])
        runs[feature_set, label] = (training_frame(feats, names, label=label), stacked_fit(names, profile))
        settings = digest((version, names, label, profile, k))
        stores[feature_set, label] = FoldStore(spark, state_dir(spark, f"cross_validation-{settings}"))
    return repeated_cv_many(runs, seeds, k, stores=stores)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = "full",
    label: str = "drop_10",
    profile: LearnerProfile = FULL_PROFILE,
    seeds=CV_SEEDS,
    k: int = CV_FOLDS,
) -> DataFrame:
    """Per (seed, fold, metric) results for one experiment."""
    return cross_validate_many(spark, data_dir, [(feature_set, label)], profile, seeds, k)[(feature_set, label)]


def repeated_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean metrics of repeated stratified CV of the stacked classifier."""
    return cross_validate(spark, data_dir, "full", "drop_10")


def evaluate_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV metrics of the stacked classifier on the full and weather-only feature sets."""
    results = cross_validate_many(spark, data_dir, [("full", "drop_10"), ("weather_only", "drop_10")])
    parts = [
        cv_means(results[(name, "drop_10")]).select(F.lit(name).alias("feature_set"), "metric", "value")
        for name in ("full", "weather_only")
    ]
    return parts[0].unionByName(parts[1])


def feature_sets_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 and ROC AUC of the stacked classifier per feature set and seed.

    It reads the fits of :func:`evaluate_feature_sets`, and fits what those lack.
    """
    results = cross_validate_many(spark, data_dir, [("full", "drop_10"), ("weather_only", "drop_10")])
    parts = [cv_seed_means(result).select(F.lit(name).alias("feature_set"), "seed", "f1", "roc_auc") for (name, _), result in results.items()]
    return reduce(DataFrame.unionByName, parts)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV metrics of the stacked classifier for drop labels at 5, 10, 15 and 20 percent.

    A label that cannot be computed (no completion rate to derive it from) is
    left out rather than evaluated on nulls.
    """
    columns = set(feature_table(spark, data_dir).columns)
    usable = [
        label
        for label, t in THRESHOLD_LABELS.items()
        if LABEL in columns and (t is None or "completion_rate" in columns)
    ]
    results = cross_validate_many(spark, data_dir, [("full", label) for label in usable])
    out = None
    for label in usable:
        part = cv_means(results[("full", label)]).select(F.lit(label).alias("label"), "metric", "value")
        out = part if out is None else out.unionByName(part)
    return out


def _logistic_cv(spark: SparkSession, data_dir: str, experiments: list[tuple[str, str]]) -> DataFrame:
    """Repeated cross-validation of the logistic learner: per (feature_set, label, seed, fold, metric), means with null seed."""
    feats = with_threshold_labels(feature_table(spark, data_dir))
    trains = [training_frame(feats, present_features(feats, FEATURE_SETS[feature_set]), label=label) for feature_set, label in experiments]
    results = fold_metrics(score_folds(trains, CV_SEEDS, CV_FOLDS), by=["table"])
    name = F.array(*(F.array(F.lit(feature_set), F.lit(label)) for feature_set, label in experiments))[F.col("table")]
    return results.select(name[0].alias("feature_set"), name[1].alias("label"), "seed", "fold", "metric", "value")


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the logistic learner on every fold of 5 seeds x 5 folds, and their two-level means."""
    return _logistic_cv(spark, data_dir, [("full", "drop_10")]).select("seed", "fold", "metric", "value")


def logistic_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated metrics of the logistic learner on all features and on weather alone."""
    results = _logistic_cv(spark, data_dir, [("full", "drop_10"), ("weather_only", "drop_10")])
    return results.where("seed IS NULL").select("feature_set", "metric", "value")


def logistic_drop_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated metrics of the logistic learner for drops of 5, 10, 15 and 20 percent."""
    results = _logistic_cv(spark, data_dir, [("full", label) for label in THRESHOLD_LABELS])
    return results.where("seed IS NULL").select("label", "metric", "value")


def select_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full and weather-only feature lists restricted to the feature table's
    columns, in their defined order, with 1-based positions among present names."""
    feats = feature_table(spark, data_dir)
    rows = F.array(
        *[
            F.struct(F.lit(set_name).alias("feature_set"), F.lit(i + 1).alias("position"), F.lit(name).alias("feature"))
            for set_name, wanted in FEATURE_SETS.items()
            for i, name in enumerate(present_features(feats, wanted))
        ]
    )
    # The rows come from the feature table's schema, one per present feature.
    return spark.range(1).select(F.explode(rows).alias("r")).select("r.*")
