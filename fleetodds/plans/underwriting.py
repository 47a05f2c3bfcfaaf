"""Underwriting reports based on the current model's risk scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.text import fill_missing_category
from fleetodds.model.scoring import top_reasons
from fleetodds.operators.policies import scoring_policies
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.staging import materialize
from fleetodds.plans.inputs import fit_current_model, read_raw_scoring, scored_policies
from fleetodds.schema import CATEGORICAL_FEATURES, NUMERIC_COLUMNS, with_log_features

REASONS_PER_POLICY = 3
REVIEW_PERCENT = 5


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's top risk-increasing features, grouped with their log transforms."""
    feature_groups = {
        name: with_log_features(name)
        for name in (*NUMERIC_COLUMNS, *CATEGORICAL_FEATURES)
    }
    policies_df = scoring_policies(read_raw_scoring(spark, data_dir))
    return top_reasons(
        policies_df,
        fit_current_model(spark, data_dir),
        feature_groups,
        REASONS_PER_POLICY,
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5% of policies per state (rounded up), ranked by descending risk score."""
    state = fill_missing_category("state").alias("state")
    scores_df = materialize(
        scored_policies(spark, data_dir).select(state, "policy_id", "risk_score")
    )
    sort_keys = [F.desc("risk_score"), "policy_id"]
    ranked_df = row_numbers(
        scores_df, sort_keys, "queue_rank", by=["state"], size_into="policies"
    )
    queue_df = ranked_df.filter(f"(queue_rank - 1) * 100 < policies * {REVIEW_PERCENT}")
    return queue_df.select("state", "queue_rank", "policy_id", "risk_score")


def insured_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk scores per insured company across its liability and physical-damage lines."""
    weighted_risk_sql = (
        "try_divide(sum(risk_score * annual_premium), sum(annual_premium))"
    )
    return (
        scored_policies(spark, data_dir)
        .filter("insured_id IS NOT NULL")
        .groupBy("insured_id")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("sum(risk_score) AS expected_claiming_policies"),
            F.expr("max(risk_score) AS max_risk"),
            F.expr(
                "avg(risk_score) FILTER (WHERE coverage_type = 'AL') AS al_mean_risk"
            ),
            F.expr(
                "avg(risk_score) FILTER (WHERE coverage_type = 'APD') AS apd_mean_risk"
            ),
            F.expr(f"{weighted_risk_sql} AS premium_weighted_risk"),
        )
    )
