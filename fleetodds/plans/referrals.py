"""Backtest and fairness audit for referring the highest-risk policies to underwriters.

The model and thresholds are fitted on data before the test period and evaluated on the test period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.numbers import bucketize, finite_or_null
from fleetodds.model.evaluation import score_test_period
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.store import save_model
from fleetodds.model.training import train_model
from fleetodds.operators.policies import training_policies
from fleetodds.operators.ranking import running_totals
from fleetodds.operators.splits import TEST, in_period
from fleetodds.operators.staging import create_local_dataframe, materialize
from fleetodds.plans.inputs import read_raw_training, staged_training
from fleetodds.schema import MISSING
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.scratch import stage_table
from fleetodds.sources.sinks import overwrite_table

REFERRAL_PERCENTS = (5, 10, 20)
AUDITED_PERCENT = 5

# Average driver age buckets. Limits are exclusive upper bounds; the last bucket is unbounded.
AGE_LIMITS = (30, 55)
AGE_LABELS = ("under 30", "30-54", "55+")


def referral_value_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare holdout claim and loss capture rates for referrals by model and external score.

    A policy is referred when its score is at or above the scorer's threshold. Loss ratios are
    computed separately for referred and accepted policies, using only those with both a loss and
    a premium. Writes ``model``, ``thresholds`` and this report (``backtest``) under ``referral``.
    """
    referral_dir = child(resolve_output_dir(spark, output_dir), "referral")
    score_columns = ["model", "external"]
    policies_df = training_policies(
        read_raw_training(spark, data_dir), carry=["total_loss_amount"]
    )
    training_df = stage_table(policies_df, ["period"])
    model = train_model(training_df, ~in_period(TEST))
    scored_df = with_risk_score(training_df, model, "model").withColumns(
        {
            "external": F.col("risk_score_external"),
            "loss": finite_or_null("total_loss_amount"),
        }
    )
    fitted_thresholds_df = referral_thresholds(
        scored_df.filter(~in_period(TEST)), score_columns, REFERRAL_PERCENTS
    )
    save_model(spark, model, child(referral_dir, "model"))
    thresholds_df = overwrite_table(
        fitted_thresholds_df, child(referral_dir, "thresholds")
    )

    def build_capture_rate_sql(column: str) -> str:
        return f"try_divide(sum(IF(referred, {column}, 0)), sum({column}))"

    def build_loss_ratio_sql(condition: str) -> str:
        filter_clause = (
            f"FILTER (WHERE {condition} AND loss + annual_premium IS NOT NULL)"
        )
        return f"try_divide(sum(loss) {filter_clause}, sum(annual_premium) {filter_clause})"

    join_keys = ["scorer", "referral_percent"]
    metrics_df = (
        scored_df.filter(in_period(TEST))
        .unpivot(["target", "loss", "annual_premium"], score_columns, "scorer", "score")
        .join(F.broadcast(thresholds_df), "scorer")
        .withColumn("referred", F.expr("coalesce(score >= threshold, false)"))
        .groupBy(*join_keys)
        .agg(
            F.expr("count_if(referred) AS referred_policies"),
            F.expr(f"{build_capture_rate_sql('target')} AS claim_capture"),
            F.expr(f"{build_capture_rate_sql('loss')} AS loss_capture"),
            F.expr(f"{build_loss_ratio_sql('referred')} AS referred_loss_ratio"),
            F.expr(f"{build_loss_ratio_sql('NOT referred')} AS accepted_loss_ratio"),
        )
    )
    report_df = thresholds_df.join(metrics_df, join_keys, "left").fillna(
        0, "referred_policies"
    )
    return overwrite_table(report_df, child(referral_dir, "backtest"))


def referral_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's referral and error rates by state, business type and driver age.

    ``referral_ratio`` is a group's referral rate divided by the overall holdout referral rate.
    """
    training_df = staged_training(spark, data_dir)
    model = train_model(training_df, ~in_period(TEST))
    history_df = with_risk_score(training_df.filter(~in_period(TEST)), model)
    threshold = (
        referral_thresholds(history_df, ["risk_score"], [AUDITED_PERCENT])
        .first()
        .threshold
    )
    attributes = ["state", "business_type", "driver_age"]
    metrics_df = materialize(
        score_test_period(training_df, model)
        .withColumn("driver_age", bucketize("driver_avg_age", AGE_LIMITS, AGE_LABELS))
        .fillna(MISSING, attributes)
        .unpivot(["target", "risk_score"], attributes, "attribute", "group_name")
        .withColumn("referred", (F.col("risk_score") >= threshold).cast("int"))
        .groupBy("attribute", "group_name")
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("avg(target) AS claim_rate"),
            F.expr("avg(risk_score) AS mean_predicted_risk"),
            F.expr("avg(referred) AS referral_rate"),
            F.expr("avg(referred) FILTER (WHERE target = 1) AS recall_rate"),
            F.expr("avg(referred) FILTER (WHERE target = 0) AS false_positive_rate"),
        )
    )
    (overall_rate,) = metrics_df.selectExpr(
        "sum(referral_rate * policy_count) / sum(policy_count)"
    ).first()
    return metrics_df.withColumn(
        "referral_ratio", F.try_divide("referral_rate", F.lit(overall_rate))
    )


def referral_thresholds(
    history_df: DataFrame, score_columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the minimum score in the top N percent of each column, rounding the row count up.

    The result has one row per score column and percentage, so it can be broadcast. Null scores
    are ignored.
    """
    scores_df = history_df.unpivot([], list(score_columns), "scorer", "score")
    counts_df = scores_df.groupBy("scorer", "score").agg(
        F.count("score").alias("policies")
    )
    counts_df = counts_df.filter("policies > 0")
    cumulative_df = running_totals(
        counts_df, [F.desc("score")], ["policies"], ["scorer"]
    )
    pairs = [(column, percent) for column in score_columns for percent in percents]
    pairs_df = create_local_dataframe(
        history_df.sparkSession, pairs, "scorer string, referral_percent int"
    )
    candidates_df = cumulative_df.join(F.broadcast(pairs_df), "scorer").filter(
        "running_policies * 100 >= total_policies * referral_percent"
    )
    thresholds_df = candidates_df.groupBy(*pairs_df.columns).agg(
        F.max("score").alias("threshold")
    )
    return pairs_df.join(thresholds_df, pairs_df.columns, "left")
