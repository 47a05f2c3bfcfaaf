"""Standalone reports for each of the scorer's modelling steps."""

from pyspark.sql import DataFrame, SparkSession

from fleetodds.model import evaluation
from fleetodds.model.preparation import fit_cohorts
from fleetodds.model.risk_model import FitSpec
from fleetodds.model.store import save_model
from fleetodds.model.training import fit_models, train_model
from fleetodds.operators.calibration import calibration_groups
from fleetodds.operators.metrics import auc_interval, with_overall_group
from fleetodds.operators.splits import TUNING, VALIDATION, in_period
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.plans.inputs import fit_current_model, staged_training
from fleetodds.settings import DEFAULTS
from fleetodds.sources.folders import child, resolve_output_dir


def risk_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the claim model on all labelled data, save it as ``model`` and return its weights."""
    path = child(resolve_output_dir(spark, output_dir), "model")
    model_table = save_model(spark, fit_current_model(spark, data_dir), path)
    return model_table.selectExpr(
        "input_name", "coefficient", "exp(coefficient) AS odds_ratio"
    )


def regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select C by fitting each candidate on the tuning period and validating on the next."""
    training = staged_training(spark, data_dir)
    (tuning,) = fit_cohorts(training, [in_period(TUNING)])
    candidates = evaluation.grid_search_regularization(training, tuning)
    best_c = evaluation.select_best_c(candidates)
    rows = [(*candidate, candidate.c == best_c) for candidate in candidates]
    return create_local_dataframe(
        spark, rows, f"{evaluation.CANDIDATE_SCHEMA}, selected boolean"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by refitting on growing, time-ordered subsets of the tuning data."""
    training = staged_training(spark, data_dir)
    percents = DEFAULTS.history_percents
    cohorts = fit_cohorts(training, evaluation.history_conditions(training, percents))
    models = fit_models(
        training, [FitSpec(cohort, DEFAULTS.standard_c) for cohort in cohorts]
    )
    curve = evaluation.compute_learning_curve(
        training, dict(zip(percents, cohorts, strict=True)), models
    )
    return create_local_dataframe(spark, curve, evaluation.LEARNING_CURVE_SCHEMA)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ranking and calibration metrics, per coverage line and overall."""
    return evaluation.metrics_by_coverage(_score_holdout(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed claim rates by risk decile in the holdout period."""
    return calibration_groups(_score_holdout(spark, data_dir), 10, "risk_decile")


def holdout_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ROC AUC with its 95% confidence interval, per coverage line and overall."""
    scored = with_overall_group(_score_holdout(spark, data_dir), "coverage_type")
    return auc_interval(scored, ["coverage_type"])


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    training = staged_training(spark, data_dir)
    model = train_model(training, in_period(TUNING, VALIDATION))
    return evaluation.score_test_period(training, model)
