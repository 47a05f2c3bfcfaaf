"""Inputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetodds.model.risk_model import RiskModel
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.training import train_model
from fleetodds.operators.policies import scoring_policies, training_policies
from fleetodds.operators.staging import run_concurrently
from fleetodds.schema import SCORE, TRAIN
from fleetodds.sources.scratch import stage_table
from fleetodds.sources.tables import SCORE_TABLE, TRAIN_TABLE, read_table


def read_raw_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled policy records."""
    return read_table(spark, data_dir, TRAIN_TABLE)


def read_raw_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw policy records to be scored."""
    return read_table(spark, data_dir, SCORE_TABLE)


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both raw tables, keyed by dataset name."""
    return {
        TRAIN: read_raw_training(spark, data_dir),
        SCORE: read_raw_scoring(spark, data_dir),
    }


def staged_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid training policies, partitioned by period, for jobs that reread them."""
    return stage_table(
        training_policies(read_raw_training(spark, data_dir)), ["period"]
    )


def staged_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid scoring policies."""
    return stage_table(scoring_policies(read_raw_scoring(spark, data_dir)))


def staged_policies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Stage the valid training and scoring policies concurrently."""
    return run_concurrently(
        spark,
        lambda: staged_training(spark, data_dir),
        lambda: staged_scoring(spark, data_dir),
    )


def fit_current_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Fit the claim model on all labelled data with the standard C."""
    return train_model(staged_training(spark, data_dir))


def scored_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scoring policies with the current model's ``risk_score``."""
    policies = scoring_policies(read_raw_scoring(spark, data_dir))
    return with_risk_score(policies, fit_current_model(spark, data_dir))
