"""Benchmarks of the external risk score, over the raw labelled rows whose score is in range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.operators.calibration import isotonic_calibration
from fleetodds.operators.cleaning import with_target
from fleetodds.operators.metrics import (
    METRIC_NAMES,
    classification_metrics,
    threshold_curve,
)
from fleetodds.plans.inputs import read_raw_training
from fleetodds.schema import MISSING, MAX_RATING


def external_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's evaluation metrics for the external score, treated as a probability."""
    return classification_metrics(
        _load_external_scores(spark, data_dir), measures=(*METRIC_NAMES, "accuracy")
    )


def external_score_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external score's ranking and calibration metrics by coverage type and state."""
    segment_keys = ["coverage_type", "state"]
    return classification_metrics(
        _load_external_scores(spark, data_dir).fillna(MISSING, segment_keys),
        segment_keys,
    )


def external_score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external score as a threshold for referring all policies at or above it."""
    return threshold_curve(
        _load_external_scores(spark, data_dir), "risk_score_external"
    )


def external_score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the external score to a claim probability using isotonic regression."""
    return isotonic_calibration(
        _load_external_scores(spark, data_dir), "risk_score_external"
    )


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    external_score = F.col("risk_score_external")
    labelled = with_target(
        read_raw_training(spark, data_dir).filter("claim_count IS NOT NULL")
    )
    return labelled.filter(external_score.between(0, MAX_RATING)).withColumn(
        "risk_score", external_score / MAX_RATING
    )
