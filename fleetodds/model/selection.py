"""Select, test and refit the model using chronological splits to avoid data leakage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetodds.errors import FitError
from fleetodds.model import evaluation
from fleetodds.model.evaluation import Candidate, LearningCurvePoint
from fleetodds.model.preparation import Cohort, fit_cohorts
from fleetodds.model.risk_model import FitSpec, RiskModel
from fleetodds.model.training import fit_models
from fleetodds.operators.splits import TEST, TUNING, in_period
from fleetodds.operators.staging import run_concurrently
from fleetodds.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class SelectionResult:
    """The final model and the evaluation results from model selection.

    Attributes:
        model: The model refitted on the full history with the best C.
        candidates: Validation metrics for each C.
        curve: Learning curve for the best C over increasing fractions of the tuning period.
        test: Holdout metrics for a model fitted with the best C, excluding the test period.
        test_by_coverage: Holdout metrics per coverage type.
    """

    model: RiskModel
    candidates: list[Candidate]
    curve: list[LearningCurvePoint]
    test: Row
    test_by_coverage: list[Row]


def select_and_refit(
    training_df: DataFrame, settings: Settings = DEFAULTS
) -> SelectionResult:
    """Tune, test and refit on cleaned policies. Each period must contain both classes.

    Training runs in two rounds: first all candidates, then all models that use the best C.
    Preprocessing for the second round doesn't depend on C, so it is fitted concurrently.
    """
    spark = training_df.sparkSession
    percents = [percent for percent in settings.history_percents if percent < 100]

    def tune_regularization() -> tuple[Cohort, dict[Candidate, RiskModel]]:
        (cohort,) = fit_cohorts(training_df, [in_period(TUNING)])
        return cohort, evaluation.grid_search_regularization(
            training_df, cohort, settings
        )

    def prepare_cohorts() -> list[Cohort]:
        prefix_conditions = evaluation.history_conditions(training_df, percents)
        return fit_cohorts(
            training_df, [F.lit(True), ~in_period(TEST), *prefix_conditions]
        )

    (tuning_cohort, candidates), (full_cohort, pre_test_cohort, *prefix_cohorts) = (
        run_concurrently(spark, tune_regularization, prepare_cohorts)
    )
    cohorts_by_percent = {
        100: tuning_cohort,
        **dict(zip(percents, prefix_cohorts, strict=True)),
    }
    history_cohorts = {
        percent: cohorts_by_percent[percent] for percent in settings.history_percents
    }
    best_c = evaluation.select_best_c(candidates)
    best_model = next(model for model in candidates.values() if model.c == best_c)
    fits = [
        FitSpec(cohort, best_c, similar=best_model)
        for cohort in (full_cohort, pre_test_cohort, *history_cohorts.values())
    ]
    final_model, holdout_model, *curve_models = fit_models(training_df, fits, settings)
    curve, (overall, by_coverage) = run_concurrently(
        spark,
        lambda: evaluation.compute_learning_curve(
            training_df, history_cohorts, curve_models
        ),
        lambda: _evaluate_on_test_period(training_df, holdout_model),
    )
    return SelectionResult(final_model, list(candidates), curve, overall, by_coverage)


def _evaluate_on_test_period(
    training_df: DataFrame, model: RiskModel
) -> tuple[Row, list[Row]]:
    metrics_df = evaluation.metrics_by_coverage(
        evaluation.score_test_period(training_df, model)
    )
    # Safe to collect: there are no more coverage types than coefficients in the final model.
    by_coverage = {row.coverage_type: row for row in metrics_df.collect()}
    overall = by_coverage.pop(None, None)
    if overall is None or overall.roc_auc is None:
        raise FitError("the test policies need both classes")
    return overall, sorted(by_coverage.values())
