"""Out-of-time model evaluation."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.errors import FitError
from fleetodds.model.preparation import Cohort
from fleetodds.model.risk_model import FitSpec, RiskModel
from fleetodds.model.scoring import score_with_models, with_risk_score
from fleetodds.model.training import fit_models, require_both_classes
from fleetodds.operators.metrics import classification_metrics, with_overall_group
from fleetodds.operators.splits import (
    TEST,
    TUNING,
    VALIDATION,
    in_period,
    with_time_prefix,
)
from fleetodds.settings import DEFAULTS, Settings

# Candidates within this tolerance of the best validation AUC are treated as tied.
AUC_TIE_TOLERANCE = 1e-6


class Metrics(NamedTuple):
    """Classification metrics for a model; null if there is no model or no rows to evaluate."""

    policy_count: int = 0
    claim_rate: float | None = None
    mean_predicted_risk: float | None = None
    roc_auc: float | None = None
    average_precision: float | None = None
    brier_score: float | None = None


class Candidate(NamedTuple):
    """A candidate C (inverse regularization strength) and its validation metrics."""

    c: float
    validation_roc_auc: float
    validation_average_precision: float
    validation_brier_score: float


class LearningCurvePoint(NamedTuple):
    """Metrics for a model fitted on the earliest ``history_percent`` of the tuning period."""

    history_percent: int
    training_rows: int
    training_roc_auc: float | None
    validation_roc_auc: float | None


METRICS_SCHEMA = """policy_count bigint, claim_rate double, mean_predicted_risk double,
    roc_auc double, average_precision double, brier_score double"""
CANDIDATE_SCHEMA = """c double, validation_roc_auc double, validation_average_precision double,
    validation_brier_score double"""
LEARNING_CURVE_SCHEMA = """history_percent int, training_rows bigint, training_roc_auc double,
    validation_roc_auc double"""


def evaluate_models(
    labelled_df: DataFrame, model_conditions: Sequence[tuple[RiskModel | None, Column]]
) -> list[Metrics]:
    """Evaluate each model on the rows matching its condition, in a single pass."""
    results = [Metrics()] * len(model_conditions)
    fitted_indices = [i for i, (model, _) in enumerate(model_conditions) if model]
    if fitted_indices:
        scored_df = score_with_models(
            labelled_df, [model_conditions[i] for i in fitted_indices]
        )
        for use_no, *metric_values in classification_metrics(
            scored_df, ["use_no"]
        ).collect():
            results[fitted_indices[use_no]] = Metrics(*metric_values)
    return results


def grid_search_regularization(
    training_df: DataFrame, tuning_cohort: Cohort, settings: Settings = DEFAULTS
) -> dict[Candidate, RiskModel]:
    """Fit a model per C in the grid on the tuning cohort and evaluate on the validation period."""
    require_both_classes(tuning_cohort, "the tuning policies")
    models = fit_models(
        training_df, [FitSpec(tuning_cohort, c) for c in settings.c_grid], settings
    )
    results = evaluate_models(
        training_df, [(model, in_period(VALIDATION)) for model in models]
    )
    if results[0].roc_auc is None:
        raise FitError("the validation policies need both classes")
    return {
        Candidate(
            model.c, result.roc_auc, result.average_precision, result.brier_score
        ): model
        for model, result in zip(models, results, strict=True)
    }


def select_best_c(candidates: Collection[Candidate]) -> float:
    """Return the C with the highest validation AUC, breaking ties by strongest regularization."""
    best_auc = max(candidate.validation_roc_auc for candidate in candidates)
    return min(
        candidate.c
        for candidate in candidates
        if best_auc - candidate.validation_roc_auc <= AUC_TIE_TOLERANCE
    )


def history_conditions(training_df: DataFrame, percents: Sequence[int]) -> list[Column]:
    """Build a filter per percentage that selects that earliest fraction of the tuning period.

    Only dates and IDs are ranked; each filter uses the last policy in its fraction as the cutoff.
    """
    keys_df = training_df.filter(in_period(TUNING)).select("snapshot_date", "policy_id")
    cutoffs = (
        with_time_prefix(keys_df, [*percents, 100])
        .groupBy("first_percent")
        .agg(F.expr("max(struct(string(snapshot_date) AS day, policy_id))"))
        .collect()
    )

    def build_condition(percent: int) -> Column:
        eligible_cutoffs = [
            cutoff for first_percent, cutoff in cutoffs if first_percent <= percent
        ]
        if not eligible_cutoffs:
            return F.lit(False)
        last_date, last_id = max(eligible_cutoffs)
        date_col = F.col("snapshot_date")
        return (date_col < last_date) | (
            (date_col == last_date) & (F.col("policy_id") <= last_id)
        )

    return [build_condition(percent) for percent in percents]


def compute_learning_curve(
    training_df: DataFrame,
    history_cohorts: Mapping[int, Cohort],
    models: Sequence[RiskModel | None],
) -> list[LearningCurvePoint]:
    """Evaluate each history cohort's model on its training rows and on the validation period."""
    cohort_models = list(zip(history_cohorts.items(), models, strict=True))
    train_evals = [(model, cohort.condition) for (_, cohort), model in cohort_models]
    results = evaluate_models(
        training_df, train_evals + [(model, in_period(VALIDATION)) for model in models]
    )
    return [
        LearningCurvePoint(
            percent,
            cohort.rows,
            results[i].roc_auc,
            results[i + len(train_evals)].roc_auc,
        )
        for i, (percent, cohort) in enumerate(history_cohorts.items())
    ]


def score_test_period(training_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return the held-out test policies with a ``risk_score`` column."""
    return with_risk_score(training_df.filter(in_period(TEST)), model)


def metrics_by_coverage(scored_df: DataFrame) -> DataFrame:
    """Compute metrics per coverage type, plus an overall row with a null ``coverage_type``."""
    return classification_metrics(
        with_overall_group(scored_df, "coverage_type"), ["coverage_type"]
    )
