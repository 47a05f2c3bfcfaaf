"""Drift reports that compare the scoring policies with the training policies."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import month_label, quarter_start
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.training import train_model
from fleetodds.operators import drift
from fleetodds.operators.policies import scoring_policies, training_policies
from fleetodds.operators.reshape import unpivot_categorical, restore_feature_names
from fleetodds.operators.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from fleetodds.plans.inputs import (
    read_raw_scoring,
    read_raw_training,
    staged_policies,
    staged_training,
)
from fleetodds.schema import (
    CATEGORICAL_FEATURES,
    CATEGORY_COLUMNS,
    MISSING,
    NUMERIC_FEATURES,
)
from fleetodds.settings import DEFAULTS, Settings
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_partitions, overwrite_table

log = logging.getLogger(__name__)

_NUMERIC_SCHEMA = """feature string, population_stability_index double, alert boolean,
    training_missing_rate double, scoring_missing_rate double"""


@dataclass(frozen=True)
class DriftReport:
    """Drift metrics for all features.

    Attributes:
        numeric: The rows of ``numeric_drift``, in feature order.
        distances: The total variation distance of each categorical feature.
        new_categories: The rows of ``unseen_scoring_categories``, materialized.
    """

    numeric: list[Row]
    distances: dict[str, float | None]
    new_categories: DataFrame


def drift_report(
    training: DataFrame, scoring: DataFrame, settings: Settings = DEFAULTS
) -> DriftReport:
    """Compare all features of two materialized sets of cleaned policies, and log any alerts."""
    baseline = materialize(drift.category_baseline(training, CATEGORICAL_FEATURES))
    distances = drift.category_drift(baseline, scoring, CATEGORICAL_FEATURES)
    return DriftReport(
        _collect_numeric_drift(training, scoring, settings),
        dict(distances.select("feature", "total_variation_distance").collect()),
        materialize(drift.new_categories(baseline, scoring, CATEGORICAL_FEATURES)),
    )


def decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's exact, distinct training decile edges, from min to max."""
    baseline = drift.numeric_baseline(
        staged_training(spark, data_dir), NUMERIC_FEATURES
    )
    return baseline.selectExpr("feature", "posexplode(edges) AS (edge_no, edge)")


def drift_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and scoring row counts and shares per numeric feature and training decile.

    The first and last bins are unbounded, so their outer edges are null.
    """
    training, scoring = staged_policies(spark, data_dir)
    baseline = drift.numeric_baseline(training, NUMERIC_FEATURES)
    return (
        drift.numeric_stability(baseline, scoring, NUMERIC_FEATURES)
        .filter("size(edges) >= 3 AND scoring_values > 0")
        .withColumn("bin", F.expr("explode(sequence(0, size(edges) - 2))"))
        .selectExpr(
            "feature",
            "bin",
            "IF(bin > 0, edges[bin], NULL) AS lower_edge",
            "IF(bin < size(edges) - 2, edges[bin + 1], NULL) AS upper_edge",
            "training_bins[bin] AS training_rows",
            "scoring_bins[bin] AS scoring_rows",
            "training_shares[bin] AS training_share",
            "scoring_shares[bin] AS scoring_share",
        )
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI, alert flag and missing rates of each numeric feature, and log any alerts."""
    return create_local_dataframe(
        spark,
        _collect_numeric_drift(*staged_policies(spark, data_dir)),
        _NUMERIC_SCHEMA,
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each categorical feature's drift and its categories unseen in training."""
    training = training_policies(read_raw_training(spark, data_dir))
    baseline = materialize(drift.category_baseline(training, CATEGORICAL_FEATURES))
    scoring = scoring_policies(read_raw_scoring(spark, data_dir))
    return drift.category_drift(baseline, scoring, CATEGORICAL_FEATURES)


def unseen_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring policies in each category that the model has no coefficient for."""
    training = training_policies(read_raw_training(spark, data_dir))
    baseline = drift.category_baseline(training, CATEGORICAL_FEATURES)
    scoring = scoring_policies(read_raw_scoring(spark, data_dir))
    return drift.new_categories(baseline, scoring, CATEGORICAL_FEATURES)


def numeric_drift_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state with its own training deciles to find drift that overall metrics mask."""
    training, scoring = (
        df.fillna(MISSING, "state") for df in staged_policies(spark, data_dir)
    )
    baseline = drift.numeric_baseline(training, NUMERIC_FEATURES, within=["state"])
    return drift.numeric_stability(
        baseline, scoring, NUMERIC_FEATURES, within=["state"]
    ).select(
        "state",
        "feature",
        "training_values",
        "scoring_values",
        "population_stability_index",
        "alert",
    )


def monthly_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the training baseline, then compute every feature's monthly drift against it."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    training, scoring = staged_policies(spark, data_dir)
    store_baseline(training, resolved_dir)
    return update_monthly_drift(scoring, resolved_dir)


def store_baseline(training: DataFrame, output_dir: str) -> None:
    """Write the numeric and categorical training baselines used by ``update_monthly_drift``."""
    run_concurrently(
        training.sparkSession,
        lambda: overwrite_table(
            drift.numeric_baseline(training, NUMERIC_FEATURES).coalesce(1),
            child(output_dir, "numeric_baseline"),
        ),
        lambda: overwrite_table(
            drift.category_baseline(training, CATEGORY_COLUMNS),
            child(output_dir, "category_baseline"),
        ),
    )


def update_monthly_drift(scoring: DataFrame, output_dir: str) -> DataFrame:
    """Compare complete months of cleaned policies with the stored baseline.

    Overwrites only those months' partitions in ``monthly_drift`` and returns the full table.
    """
    spark = scoring.sparkSession
    keys = ["scoring_month"]
    with_month = scoring.withColumn("scoring_month", month_label("snapshot_date"))
    numeric_baseline = spark.read.parquet(child(output_dir, "numeric_baseline"))
    numeric = drift.numeric_stability(
        numeric_baseline, with_month, NUMERIC_FEATURES, keys
    ).selectExpr(
        *keys,
        "feature",
        "'psi' AS measure",
        "population_stability_index AS drift",
        "alert",
        "scoring_rows AS policies",
        "scoring_missing_rate AS missing_rate",
    )
    category_baseline = spark.read.parquet(child(output_dir, "category_baseline"))
    distances = drift.category_drift(
        category_baseline, with_month, CATEGORY_COLUMNS, keys
    ).selectExpr(
        *keys,
        "feature",
        "'tvd' AS measure",
        "total_variation_distance AS drift",
        "false AS alert",
    )
    missing_rates = (
        unpivot_categorical(with_month, CATEGORY_COLUMNS, keys)
        .groupBy(*keys, "feature_no")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("avg(int(category IS NULL)) AS missing_rate"),
        )
    )
    categorical = distances.join(
        restore_feature_names(missing_rates, CATEGORY_COLUMNS), [*keys, "feature"]
    )
    report = numeric.unionByName(categorical).repartition(*keys)
    return overwrite_partitions(report, child(output_dir, "monthly_drift"), keys)


def risk_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly drift of predicted risk from its training distribution.

    Requires no labels, so it can alert long before claim outcomes are available.
    """
    training, scoring = staged_policies(spark, data_dir)
    model = train_model(training)
    training_scores = materialize(with_risk_score(training, model).select("risk_score"))
    quarter = quarter_start("snapshot_date").alias("quarter_start")
    scores = materialize(with_risk_score(scoring, model).select(quarter, "risk_score"))
    baseline = drift.numeric_baseline(training_scores, ["risk_score"])
    stability = drift.numeric_stability(
        baseline, scores, ["risk_score"], by=["quarter_start"]
    )
    quarterly_stats = scores.groupBy("quarter_start").agg(
        F.count("*").alias("policies"),
        F.avg("risk_score").alias("mean_predicted_risk"),
        F.lit(training_scores.agg(F.avg("risk_score")).first()[0]).alias(
            "training_mean_risk"
        ),
    )
    psi = stability.select("quarter_start", "population_stability_index", "alert")
    return quarterly_stats.join(psi, "quarter_start")


def _collect_numeric_drift(
    training: DataFrame, scoring: DataFrame, settings: Settings = DEFAULTS
) -> list[Row]:
    baseline = drift.numeric_baseline(training, NUMERIC_FEATURES, settings=settings)
    report = drift.numeric_stability(
        baseline, scoring, NUMERIC_FEATURES, settings=settings
    ).select(
        "feature",
        "population_stability_index",
        "alert",
        "training_missing_rate",
        "scoring_missing_rate",
    )
    rows = sorted(report.collect(), key=lambda row: NUMERIC_FEATURES.index(row.feature))
    if drifted_features := [row.feature for row in rows if row.alert]:
        log.warning("numeric drift in %s", ", ".join(drifted_features))
    return rows
