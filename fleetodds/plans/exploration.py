"""Exploratory analysis of the training data, to review before building or interpreting a model."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import year_label
from fleetodds.functions.numbers import bucketize, finite_or_null
from fleetodds.operators import profiling
from fleetodds.operators.cleaning import with_target
from fleetodds.operators.drift import binned_values, numeric_baseline
from fleetodds.operators.joins import join_on_group_keys
from fleetodds.operators.metrics import classification_metrics
from fleetodds.operators.policies import training_policies
from fleetodds.operators.quantiles import exact_medians
from fleetodds.operators.ranking import running_totals
from fleetodds.operators.reshape import restore_feature_names, unpivot_numeric
from fleetodds.operators.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from fleetodds.plans.inputs import read_raw_scoring, read_raw_training, staged_training
from fleetodds.schema import (
    LEAKING_COLUMNS,
    MISSING,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    RISK_BAND_LABELS,
    RISK_BAND_LIMITS,
)

_SCREENED_COLUMNS = (
    *NUMERIC_COLUMNS,
    "has_safety_program",
    *LEAKING_COLUMNS,
    "total_loss_amount",
)


def numeric_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature's range, spread and skewness to assess the log transforms."""
    policies = training_policies(read_raw_training(spark, data_dir))
    return profiling.distribution_stats(policies, NUMERIC_FEATURES)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features, over rows where both are non-null."""
    policies = training_policies(read_raw_training(spark, data_dir))
    return profiling.correlations(
        policies, list(combinations(sorted(NUMERIC_FEATURES), 2))
    )


def claim_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim rate per decile of each numeric feature; bin -1 holds missing values."""
    training = staged_training(spark, data_dir)
    baseline = numeric_baseline(training, NUMERIC_FEATURES)
    binned = binned_values(training, baseline, NUMERIC_FEATURES, ["target"]).fillna(
        -1, ["bin"]
    )
    rates = binned.groupBy("feature_no", "bin").agg(
        F.count("*").alias("policies"),
        F.avg("target").alias("claim_rate"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return restore_feature_names(rates, NUMERIC_FEATURES)


def claim_rate_by_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim rates by year, coverage, business type and risk band, with all subtotals."""
    dimensions = ["snapshot_year", "coverage_type", "business_type", "risk_band"]
    policies = training_policies(read_raw_training(spark, data_dir)).withColumns(
        {
            "snapshot_year": year_label("snapshot_date"),
            "risk_band": bucketize(
                "risk_score_external", RISK_BAND_LIMITS, RISK_BAND_LABELS
            ),
        }
    )
    return profiling.claim_rate_cube(policies.fillna(MISSING, dimensions), dimensions)


def claim_rate_by_insured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each insured's claim experience across coverage lines and its portfolio share."""
    policies = materialize(
        training_policies(read_raw_training(spark, data_dir)).selectExpr(
            "insured_id", "coverage_type", "target", "annual_premium AS value"
        )
    )
    accounts = policies.groupBy("insured_id").agg(
        F.expr("count(*) AS policies"),
        F.expr("count_if(coverage_type = 'AL') AS al_policies"),
        F.expr("count_if(coverage_type = 'APD') AS apd_policies"),
        F.expr("avg(target) AS claim_rate"),
    )
    medians, size_ranks = run_concurrently(
        spark,
        lambda: exact_medians(policies, ["insured_id"]),
        lambda: _rank_account_sizes(accounts),
    )
    premiums = medians.withColumnRenamed("median", "median_premium")
    with_median = join_on_group_keys(accounts, premiums, ["insured_id"], "inner")
    # Safe to broadcast: n policies in total yield at most sqrt(2n) distinct account sizes.
    return join_on_group_keys(
        with_median, F.broadcast(size_ranks), ["policies"], "inner"
    )


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric column's value or missingness predicts the target.

    A predictive column that is absent from the scoring data indicates target leakage.
    """
    labelled = with_target(read_raw_training(spark, data_dir)).dropna(subset="target")
    values = _unpivot_finite_values(labelled, ["target"])
    auc = classification_metrics(values, ["feature_no"], ["roc_auc"], "value")
    value_auc = auc.selectExpr("feature_no", "roc_auc AS value_auc")
    is_present = "int(value IS NOT NULL)"
    training_presence = values.groupBy("feature_no").agg(
        F.expr(f"avg({is_present}) FILTER (WHERE target = 1) AS present_rate_positive"),
        F.expr(f"avg({is_present}) FILTER (WHERE target = 0) AS present_rate_negative"),
    )
    scoring_presence = (
        _unpivot_finite_values(read_raw_scoring(spark, data_dir))
        .groupBy("feature_no")
        .agg(F.expr(f"avg({is_present}) AS present_rate_scoring"))
    )
    report = create_local_dataframe(
        spark, enumerate(_SCREENED_COLUMNS), "feature_no int, column_name string"
    )
    for column_stats in (value_auc, training_presence, scoring_presence):
        report = report.join(F.broadcast(column_stats), "feature_no", "left")
    return report.drop("feature_no")


def _rank_account_sizes(accounts: DataFrame) -> DataFrame:
    """Compute an account's ``portfolio_share`` and ``size_rank`` for each distinct policy count."""
    sizes = accounts.groupBy("policies").agg(
        F.count("*").alias("accounts"), F.sum("policies").alias("lines")
    )
    return running_totals(
        sizes, [F.desc("policies")], ["accounts", "lines"]
    ).selectExpr(
        "policies",
        "policies / total_lines AS portfolio_share",
        "running_accounts - accounts + 1 AS size_rank",
    )


def _unpivot_finite_values(raw: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    columns = {
        c: finite_or_null(c) if c in raw.columns else F.lit(None)
        for c in _SCREENED_COLUMNS
    }
    return unpivot_numeric(raw.withColumns(columns), _SCREENED_COLUMNS, id_columns)
