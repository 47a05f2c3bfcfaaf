"""End-to-end scoring pipeline that produces an audited claim probability for each current policy.

It validates and cleans both raw inputs, measures drift, tunes C on the validation period, computes
the learning curve, evaluates on the test period, refits on all history and scores. Only then does
it write to the output directory, overwriting the outputs of any previous run:

* ``model``: the refitted model with its preprocessing parameters
* ``unknown_business_types``: business types that cleaning mapped to 'other'
* ``new_categories``: scoring categories not seen in training
* ``rejected_rows``: the quarantined rows
* ``metadata``: the audit record, as JSON
* ``predictions``: ``policy_id`` and ``risk_score``, as CSV with a header
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.model.risk_model import RiskModel
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.selection import select_and_refit
from fleetodds.model.store import save_model
from fleetodds.operators.policies import (
    ValidationResult,
    validate_scoring,
    validate_training,
)
from fleetodds.operators.reshape import labelled_union
from fleetodds.operators.staging import run_concurrently, materialize
from fleetodds.operators.validation import check_predictions, raise_for_violations
from fleetodds.plans import run_record
from fleetodds.plans.drift import drift_report
from fleetodds.plans.inputs import read_raw_scoring, read_raw_training
from fleetodds.plans.quality import write_quarantine
from fleetodds.schema import REQUIRED_COLUMNS, SCORE, TRAIN
from fleetodds.settings import DEFAULTS, Settings
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_table, write_csv
from fleetodds.sources.tables import Input, read_input


@dataclass(frozen=True)
class ScorerRun:
    """The outputs of a scoring run: predictions, fitted model and audit record.

    The lists of unknown business types and new categories appear only in the saved JSON record.
    """

    predictions: DataFrame
    model: RiskModel
    record: dict


def run_scorer(
    spark: SparkSession,
    train: Input,
    score: Input,
    output_dir: str,
    settings: Settings = DEFAULTS,
    quarantine: bool = False,
) -> ScorerRun:
    """Train on labelled policy lines and score the current ones.

    A row that fails a date, key or label check raises an ``InputError``, or is quarantined if
    ``quarantine`` is enabled. A missing column or a period without both classes always fails the
    run. Drift is reported but never fails the run.
    """
    training, scoring = run_concurrently(
        spark,
        lambda: validate_training(
            read_input(spark, train, REQUIRED_COLUMNS[TRAIN]), settings
        ),
        lambda: validate_scoring(read_input(spark, score, REQUIRED_COLUMNS[SCORE])),
    )
    validation_results = {TRAIN: training, SCORE: scoring}
    if not quarantine:
        _raise_for_rejections(validation_results)
    selection, drift, period_section = run_concurrently(
        spark,
        lambda: select_and_refit(training.policies, settings),
        lambda: drift_report(training.policies, scoring.policies, settings),
        lambda: run_record.build_period_section(training.policies, settings),
    )
    scores_df = with_risk_score(scoring.policies, selection.model).select(
        "policy_id", "risk_score"
    )
    predictions_df = materialize(scores_df)
    check_predictions(predictions_df, scoring.accepted_count)
    record = {
        **run_record.build_model_section(selection, settings),
        **period_section,
        **run_record.build_cleaning_section(training, scoring, selection.model),
        **run_record.build_drift_section(drift),
    }
    unknown_types_df = labelled_union(
        "dataset",
        {name: result.unknown_types for name, result in validation_results.items()},
    )
    build_path = partial(child, output_dir)
    run_concurrently(
        spark,
        lambda: save_model(spark, selection.model, build_path("model")),
        lambda: overwrite_table(unknown_types_df, build_path("unknown_business_types")),
        lambda: overwrite_table(drift.new_categories, build_path("new_categories")),
        lambda: write_quarantine(_rejected_rows(validation_results), output_dir),
        lambda: run_record.write_record(
            record, unknown_types_df, drift.new_categories, build_path("metadata")
        ),
    )
    write_csv(predictions_df, build_path("predictions"))
    return ScorerRun(predictions_df, selection.model, record)


def train_and_score_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scorer on the datasets in ``data_dir``, quarantining invalid rows."""
    train = read_raw_training(spark, data_dir)
    score = read_raw_scoring(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return run_scorer(spark, train, score, output_path, quarantine=True).predictions


def run_metadata_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scorer and return a single-row summary of its saved audit record."""
    output_path = resolve_output_dir(spark, output_dir)
    train_and_score_policies(spark, data_dir, output_path)
    return run_record.read_record(spark, child(output_path, "metadata")).select(
        "model_type",
        "model_selection_metric",
        "validation_cutoff",
        "test_cutoff",
        "training_period",
        "training_rows_before_deduplication",
        "deduplicated_training_rows",
        "invalid_training_premiums",
        "invalid_scoring_premiums",
        F.expr("model_config.C AS selected_c"),
        "test_roc_auc",
        "test_average_precision",
        "test_brier_score",
        "test_mean_predicted_risk",
        "test_observed_claim_rate",
        F.expr(
            "filter(scoring_feature_drift.numeric, f -> f.alert).feature numeric_drift_alerts"
        ),
    )


def _raise_for_rejections(validation_results: Mapping[str, ValidationResult]) -> None:
    raise_for_violations(
        (dataset, reason, row_count)
        for dataset, result in validation_results.items()
        for reason, row_count in result.rejections.items()
    )


def _rejected_rows(validation_results: Mapping[str, ValidationResult]) -> DataFrame:
    return labelled_union(
        "dataset",
        {name: result.rejected_rows for name, result in validation_results.items()},
    )
