"""Build the cleaned datasets used for model training and scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetodds.operators.cleaning import clean_records, with_target
from fleetodds.operators.joins import fill_missing_keys
from fleetodds.operators.policies import scoring_policies, training_policies
from fleetodds.operators.reshape import labelled_union
from fleetodds.operators.splits import (
    PERIODS,
    TEST,
    TUNING,
    in_period,
    with_time_prefix,
)
from fleetodds.operators.staging import run_concurrently, materialize
from fleetodds.operators.validation import require_columns
from fleetodds.plans.inputs import read_raw_scoring, read_raw_tables, read_raw_training
from fleetodds.schema import FEATURES, SCORE, SOURCE_TYPES, TRAIN
from fleetodds.settings import DEFAULTS
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_table
from fleetodds.sources.tables import Input, read_input


def ingest_inputs(spark: SparkSession, train: Input, score: Input) -> DataFrame:
    """Union the training and scoring inputs into one typed table, without cleaning or filtering.

    ``record_no`` preserves each input's source order; for CSV it counts records, not lines, from 1.
    Source columns missing from an input are filled with null.
    """
    read = partial(read_input, spark, numbered=True)
    train, score = run_concurrently(spark, lambda: read(train), lambda: read(score))
    records = labelled_union("dataset", {TRAIN: train, SCORE: score})
    columns = (
        name if name in records.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in SOURCE_TYPES.items()
    )
    return records.selectExpr("dataset", "row_no AS record_no", *columns)


def clean_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all rows of both inputs, keeping only the features known at underwriting time."""
    cleaned = clean_records(
        with_target(labelled_union("dataset", read_raw_tables(spark, data_dir)))
    )
    return cleaned.selectExpr(
        "dataset",
        "row_no",
        "policy_id",
        "insured_id",
        "snapshot_date",
        "target",
        *FEATURES,
    )


def training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table: one labelled record per valid policy, partitioned by period."""
    path = child(resolve_output_dir(spark, output_dir), "training_set")
    return overwrite_table(
        training_policies(read_raw_training(spark, data_dir)), path, ["period"]
    )


def scoring_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring table: current policies, cleaned with the same rules as training data."""
    policies = scoring_policies(read_raw_scoring(spark, data_dir))
    require_columns(policies, SCORE, FEATURES)
    return overwrite_table(
        policies, child(resolve_output_dir(spark, output_dir), "scoring_set")
    )


def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, claim rate and date range; 'train' is tuning plus validation.

    ``returning_policies`` counts policies whose insured appears in an earlier period, showing how
    much of a later period is repeat rather than new business.
    """
    insured_stats = (
        training_policies(read_raw_training(spark, data_dir))
        .groupBy("insured_id", "period")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("sum(target) AS claims"),
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("max(snapshot_date) AS last_date"),
        )
    )
    split_names = f"IF(period = '{TEST}', array(period), array(period, '{TRAIN}'))"
    is_returning = "insured_id IS NOT NULL AND first_seen < first_date"
    # The window has at most one row per insured and period, regardless of the policy count.
    first_seen = F.min("first_date").over(Window.partitionBy("insured_id"))
    summary = (
        insured_stats.withColumn("first_seen", first_seen)
        .withColumn("split_name", F.expr(f"explode({split_names})"))
        .groupBy("split_name")
        .agg(
            F.expr("sum(policies) AS policies"),
            F.expr("sum(claims) / sum(policies) AS claim_rate"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("count(DISTINCT insured_id) AS insureds"),
            F.expr(f"sum(IF({is_returning}, policies, 0)) AS returning_policies"),
        )
    )
    all_splits = fill_missing_keys(summary, "split_name", [*PERIODS, TRAIN])
    return all_splits.fillna(0, ["policies", "insureds", "returning_policies"])


def time_ordered_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tuning policies by time and add the smallest learning-curve prefix containing each."""
    tuning_df = training_policies(read_raw_training(spark, data_dir)).filter(
        in_period(TUNING)
    )
    keys = materialize(tuning_df.select("policy_id", "snapshot_date"))
    return with_time_prefix(keys, DEFAULTS.history_percents)
