"""The original prototype, kept as a baseline for the scorer. Do not use it for underwriting.

It skips data validation, imputes missing values with 0, encodes each dataset's categories
independently, splits randomly rather than by time, uses three columns with target leakage, and
writes class labels instead of probabilities.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.numbers import exceeds, finite_or_zero
from fleetodds.model.preparation import Cohort, Preparation
from fleetodds.model.risk_model import FitSpec, RiskModel
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.training import fit_models, require_both_classes
from fleetodds.operators.categories import (
    category_codes,
    find_code_mismatches,
    with_ordinal_codes,
)
from fleetodds.operators.cleaning import with_target
from fleetodds.operators.metrics import LABEL_THRESHOLD
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.reshape import labelled_union
from fleetodds.operators.splits import with_random_subset
from fleetodds.operators.staging import run_concurrently
from fleetodds.operators.validation import require_columns
from fleetodds.plans.inputs import read_raw_scoring, read_raw_training
from fleetodds.schema import LEAKING_COLUMNS, NUMERIC_COLUMNS, SCORE, TRAIN
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import write_csv
from fleetodds.sources.tables import Input, read_input

log = logging.getLogger(__name__)

# Holdout percentage for the random split, and the seed that makes it reproducible.
TEST_PERCENT = 20
DEFAULT_SEED = 42

# The untuned inverse regularization strength, and the 20 unscaled features.
_C = 1.0
_CODE_COLUMNS = {
    "coverage_type": "coverage_code",
    "business_type": "business_code",
    "state": "state_code",
}
_NUMERIC_INPUTS = (*NUMERIC_COLUMNS, *LEAKING_COLUMNS)
_INPUTS = (*_CODE_COLUMNS.values(), *_NUMERIC_INPUTS)
_ACCURACY = "avg(int(label = target))"


@dataclass(frozen=True)
class PrototypeRun:
    """The predicted labels, the training data's positive class rate and the training accuracy."""

    labels: DataFrame
    positive_rate: float
    accuracy: float


def run_prototype(
    spark: SparkSession,
    train: Input,
    score: Input,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> PrototypeRun:
    """Train on a random 80% split and write a 0/1 label per scoring row to ``predictions``.

    Labels are indexed by ``row_no``, or by row order if the input has no such column.
    """
    (train_predictions_df, model), score_features_df = run_concurrently(
        spark,
        lambda: _fit(_read_raw_input(spark, train, TRAIN, "claim_count"), seed),
        lambda: _build_features(_read_raw_input(spark, score, SCORE)),
    )
    metrics_df = train_predictions_df.selectExpr(
        "avg(target)", f"{_ACCURACY} FILTER (WHERE subset = 'fit')"
    )
    (positive_rate, accuracy), labels_df = run_concurrently(
        spark,
        metrics_df.first,
        lambda: _write_labels(
            _with_predicted_label(score_features_df, model), output_dir
        ),
    )
    log.info(
        "positive rate %.3f, accuracy on the fitted rows %.4f", positive_rate, accuracy
    )
    return PrototypeRun(labels_df, positive_rate, accuracy)


def prototype_label_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the prototype on the datasets in ``data_dir``."""
    train = read_raw_training(spark, data_dir)
    score = read_raw_scoring(spark, data_dir)
    return run_prototype(
        spark, train, score, resolve_output_dir(spark, output_dir)
    ).labels


def prototype_accuracy(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the prototype's training and holdout accuracy with a majority-class baseline.

    ``majority_accuracy`` is the accuracy of always predicting the most frequent class.
    """
    predictions_df, _ = _fit(read_raw_training(spark, data_dir), seed)
    return predictions_df.groupBy("subset").agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(target) AS positive_rate"),
        F.expr(f"{_ACCURACY} AS accuracy"),
        F.expr("greatest(avg(target), 1 - avg(target)) AS majority_accuracy"),
    )


def prototype_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prototype features for every raw row, zero-imputed and ordinal-encoded per dataset."""
    train, score = run_concurrently(
        spark,
        lambda: _build_training_features(read_raw_training(spark, data_dir)),
        lambda: _build_features(read_raw_scoring(spark, data_dir)),
    )
    return labelled_union("dataset", {TRAIN: train, SCORE: score})


def random_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the prototype's reproducible, exact-size random 80/20 split of the raw rows."""
    return _split_train_test(
        read_raw_training(spark, data_dir).select("row_no", "policy_id"), seed
    )


def category_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring categories whose codes differ from training due to per-dataset encoding."""
    features = list(_CODE_COLUMNS)
    train_codes, score_codes = run_concurrently(
        spark,
        lambda: category_codes(read_raw_training(spark, data_dir), features),
        lambda: category_codes(read_raw_scoring(spark, data_dir), features),
    )
    return find_code_mismatches(train_codes, score_codes)


def _read_raw_input(
    spark: SparkSession, source: Input, dataset: str, *extra_columns: str
) -> DataFrame:
    required_columns = ("policy_id", *_CODE_COLUMNS, *_NUMERIC_INPUTS, *extra_columns)
    raw_df = read_input(spark, source, required_columns, numbered=True)
    require_columns(raw_df, dataset, required_columns)
    return raw_df


def _build_features(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    encoded_df = with_ordinal_codes(raw_df, _CODE_COLUMNS)
    imputed_df = encoded_df.withColumns(
        {name: finite_or_zero(name) for name in _NUMERIC_INPUTS}
    )
    return imputed_df.selectExpr("row_no", "policy_id", *passthrough_columns, *_INPUTS)


def _build_training_features(train: DataFrame, *passthrough_columns: str) -> DataFrame:
    return _build_features(
        with_target(train).fillna(0, "target"), "target", *passthrough_columns
    )


def _split_train_test(df: DataFrame, seed: int) -> DataFrame:
    return with_random_subset(df, "row_no", TEST_PERCENT, seed)


def _fit(train: DataFrame, seed: int) -> tuple[DataFrame, RiskModel]:
    """Return the training rows with ``subset`` and predicted ``label``, and the fitted model."""
    features_df = _build_training_features(_split_train_test(train, seed), "subset")
    in_fit_subset = F.col("subset") == "fit"
    row_count, positive_count = (
        features_df.filter(in_fit_subset)
        .selectExpr("count(*)", "count_if(target = 1)")
        .first()
    )
    cohort = Cohort(
        in_fit_subset, row_count, positive_count, Preparation.unscaled(_INPUTS)
    )
    require_both_classes(cohort, "the rows to be fitted")
    (model,) = fit_models(features_df, [FitSpec(cohort, _C)])
    return _with_predicted_label(features_df, model), model


def _with_predicted_label(features_df: DataFrame, model: RiskModel) -> DataFrame:
    label = exceeds("risk_score", LABEL_THRESHOLD)
    return with_risk_score(features_df, model).withColumn("label", label)


def _write_labels(scored_df: DataFrame, output_dir: str) -> DataFrame:
    numbered_df = row_numbers(
        scored_df.select("row_no", "policy_id", "label"), ["row_no"], "number"
    )
    labels_df = numbered_df.selectExpr(
        "number - 1 AS row_index", "policy_id", "label AS risk_score"
    )
    write_csv(
        labels_df.withColumnRenamed("row_index", ""), child(output_dir, "predictions")
    )
    return labels_df
