"""Cheaper, approximate profiling and drift reports with guaranteed error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.numbers import finite_or_null
from fleetodds.operators import sketches
from fleetodds.operators.drift import numeric_baseline, numeric_stability
from fleetodds.operators.policies import scoring_policies, training_policies
from fleetodds.operators.reshape import (
    labelled_union,
    restore_feature_names,
    unpivot_numeric,
)
from fleetodds.plans.inputs import read_raw_scoring, read_raw_tables, read_raw_training
from fleetodds.schema import NUMERIC_COLUMNS, NUMERIC_FEATURES

PROFILE_PERCENTS = (1, *range(10, 100, 10), 99)
MAX_RANK_ERROR = 0.001
MAX_AUC_ERROR = 0.002


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric column's finite raw values, within 0.1% rank error."""
    raw = labelled_union("dataset", read_raw_tables(spark, data_dir))
    finite_only = raw.withColumns(
        {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )
    values = unpivot_numeric(finite_only, NUMERIC_COLUMNS, ["dataset"])
    probabilities = [percent / 100 for percent in PROFILE_PERCENTS]
    percentile_map = F.map_from_arrays(F.lit(list(PROFILE_PERCENTS)), "estimates")
    estimates = sketches.approx_quantiles(
        values, ["dataset", "feature_no"], probabilities, MAX_RANK_ERROR
    )
    return (
        restore_feature_names(estimates, NUMERIC_COLUMNS)
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select("dataset", "feature", "percent", "value_count", "estimate")
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift using approximate decile edges and exact bin counts."""
    training = training_policies(read_raw_training(spark, data_dir))
    baseline = numeric_baseline(training, NUMERIC_FEATURES, rank_error=MAX_RANK_ERROR)
    scoring = scoring_policies(read_raw_scoring(spark, data_dir))
    return numeric_stability(baseline, scoring, NUMERIC_FEATURES).selectExpr(
        "feature",
        "training_values",
        "scoring_values",
        "quantiles AS deciles",
        "population_stability_index",
        "alert",
    )


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the univariate ROC AUC of each numeric feature per period."""
    policies = training_policies(read_raw_training(spark, data_dir))
    values = unpivot_numeric(policies, NUMERIC_FEATURES, ["period", "target"])
    estimates = sketches.approx_auc(values, ["period", "feature_no"], MAX_AUC_ERROR)
    return restore_feature_names(estimates, NUMERIC_FEATURES)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each source column, for sizing keys and category lists."""
    tables = read_raw_tables(spark, data_dir).items()
    counts = {
        name: sketches.approx_distinct_counts(raw.drop("row_no"))
        for name, raw in tables
    }
    return labelled_union("dataset", counts)
