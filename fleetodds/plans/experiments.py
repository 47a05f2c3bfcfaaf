"""Experiments that compare the standard model with alternative models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import half_year_start
from fleetodds.functions.numbers import finite_or_null
from fleetodds.functions.text import fill_missing_category
from fleetodds.model.challenger import Challenger
from fleetodds.model.evaluation import (
    METRICS_SCHEMA,
    evaluate_models,
    score_test_period,
)
from fleetodds.model.preparation import fit_cohorts
from fleetodds.model.risk_model import FitSpec
from fleetodds.model.scoring import score_per_group, with_risk_score
from fleetodds.model.training import (
    fit_models,
    require_both_classes,
    train_per_condition,
    train_model,
    train_per_group,
)
from fleetodds.operators.joins import lookup_join
from fleetodds.operators.metrics import classification_metrics
from fleetodds.operators.policies import training_policies
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.reshape import labelled_union
from fleetodds.operators.splits import TEST, TUNING, VALIDATION, in_period
from fleetodds.operators.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from fleetodds.plans.inputs import read_raw_training, staged_training
from fleetodds.schema import LEAKING_COLUMNS, NUMERIC_FEATURES, with_log_features
from fleetodds.settings import DEFAULTS
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.scratch import stage_table
from fleetodds.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

# Underwriting feature groups and their source columns.
FEATURE_GROUPS = {
    "fleet": (
        "vehicle_count",
        "vehicle_avg_age",
        "prior_year_mileage_000",
        "num_heavy_vehicles",
    ),
    "driver": ("driver_count", "driver_avg_age"),
    "prior_claims": (
        "prior_apd_claim_count",
        "prior_al_claim_count",
        "prior_loss_amount",
    ),
    "premium": ("annual_premium",),
    "coverage": ("coverage_type", "deductible", "coverage_limit_000"),
    "geography": ("state",),
    "payment": ("payment_frequency",),
    "external": ("risk_score_external",),
}

# Maps each segment key to its source feature. The keys replace null with a placeholder.
_SEGMENT = {"segment_coverage": "coverage_type", "segment_business": "business_type"}
_COMPARED_MODELS = ["segment", "pooled"]


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each half-year after tuning with a model trained on all earlier policies."""
    training = staged_training(spark, data_dir)
    half_year = half_year_start("snapshot_date")
    # Safe to collect: there is one row per half-year, regardless of the number of policies.
    periods = (
        training.groupBy(half_year.alias("start"))
        .agg(F.count("*").alias("policies"), F.avg("target").alias("claim_rate"))
        .collect()
    )
    folds = sorted(
        period for period in periods if period.start >= DEFAULTS.validation_cutoff
    )
    models = train_per_condition(
        training, [F.col("snapshot_date") < fold.start for fold in folds]
    )
    eval_specs = [
        (model, half_year == fold.start)
        for model, fold in zip(models, folds, strict=True)
    ]
    rows = [
        (
            fold.start,
            sum(period.policies for period in periods if period.start < fold.start),
            *metrics._replace(policy_count=fold.policies, claim_rate=fold.claim_rate),
        )
        for fold, metrics in zip(
            folds, evaluate_models(training, eval_specs), strict=True
        )
    ]
    return create_local_dataframe(
        spark, rows, f"period_start date, training_rows bigint, {METRICS_SCHEMA}"
    )


def models_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model per coverage and business type with the pooled model on the holdout set.

    All segments train in the same passes over the data, and task counts scale with segment size.
    """
    training = staged_training(spark, data_dir)
    is_holdout = in_period(TEST)
    keyed = training.withColumns(
        {key: fill_missing_category(name) for key, name in _SEGMENT.items()}
    )
    keys = list(_SEGMENT)
    segments = materialize(
        keyed.groupBy(*keys).agg(
            F.count_if(~is_holdout).alias("training_rows"),
            F.count_if(is_holdout).alias("test_rows"),
            F.count_if(~is_holdout & (F.col("target") == 1)).alias("claims"),
        )
    ).filter("test_rows > 0")
    trainable_segments = segments.filter(
        "0 < claims AND claims < training_rows"
    ).select(*keys)
    scores = run_concurrently(
        spark,
        lambda: _score_by_segment_model(keyed, trainable_segments),
        lambda: _score_by_pooled_model(keyed),
    )
    metrics = classification_metrics(
        labelled_union("model", dict(zip(_COMPARED_MODELS, scores, strict=True))),
        [*keys, "model"],
    )
    pivoted = metrics.groupBy(*keys).pivot("model", _COMPARED_MODELS)
    comparison = pivoted.agg(
        *(F.first(name).alias(name) for name in ("roc_auc", "brier_score"))
    )
    return (
        segments.drop("claims")
        .join(comparison, keys, "left")
        .withColumnsRenamed(_SEGMENT)
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each underwriting feature group and report the validation metrics."""
    training = staged_training(spark, data_dir)
    (tuning,) = fit_cohorts(training, [in_period(TUNING)])
    require_both_classes(tuning, "the tuning policies")
    groups = {"none": (), **FEATURE_GROUPS}
    fit_specs = [
        FitSpec(tuning, DEFAULTS.standard_c, with_log_features(*columns))
        for columns in groups.values()
    ]
    eval_specs = [
        (model, in_period(VALIDATION)) for model in fit_models(training, fit_specs)
    ]
    rows = [
        (group, metrics.roc_auc, metrics.brier_score)
        for group, metrics in zip(
            groups, evaluate_models(training, eval_specs), strict=True
        )
    ]
    schema = (
        "dropped_group string, validation_roc_auc double, validation_brier_score double"
    )
    return create_local_dataframe(spark, rows, schema)


def leakage_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage in the prototype's inputs inflates the test metrics.

    Also evaluates the leaky model without those inputs, which are unknown at policy inception.
    """
    policies = training_policies(
        read_raw_training(spark, data_dir), carry=LEAKING_COLUMNS
    )
    cleaned = policies.withColumns(
        {name: finite_or_null(name) for name in LEAKING_COLUMNS}
    )
    training = stage_table(cleaned, ["period"])
    (cohort,) = fit_cohorts(
        training, [~in_period(TEST)], (*NUMERIC_FEATURES, *LEAKING_COLUMNS)
    )
    require_both_classes(cohort, "the tuning and validation policies")
    c = DEFAULTS.standard_c
    baseline, leaky = fit_models(
        training, [FitSpec(cohort, c, without=LEAKING_COLUMNS), FitSpec(cohort, c)]
    )
    test = training.filter(in_period(TEST))
    views = labelled_union(
        "view", {"hindsight": test, "inception": test.drop(*LEAKING_COLUMNS)}
    )
    variants = {
        "underwriting": (baseline, F.col("view") == "inception"),
        "leaky": (leaky, F.col("view") == "hindsight"),
        "leaky_at_inception": (leaky, F.col("view") == "inception"),
    }
    results = evaluate_models(views, list(variants.values()))
    rows = [
        (variant, *metrics) for variant, metrics in zip(variants, results, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, f"variant string, {METRICS_SCHEMA}"
    ).select(
        "variant", "roc_auc", "average_precision", "brier_score", "mean_predicted_risk"
    )


def nonlinear_challenger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout policies with the logistic model and with a random forest.

    Metrics for both models are logged and written to ``challenger_comparison``.
    """
    training = staged_training(spark, data_dir)
    logistic = train_model(training, ~in_period(TEST))
    challenger = Challenger.fit(training.filter(~in_period(TEST)), logistic)
    test = challenger.with_score(training.filter(in_period(TEST)), "challenger_score")
    score_columns = ["logistic_score", "challenger_score"]
    scores = materialize(
        with_risk_score(test, logistic, "logistic_score").select(
            "policy_id", "target", *score_columns
        )
    )
    scores_by_model = scores.unpivot("target", score_columns, "model", "risk_score")
    metrics = classification_metrics(scores_by_model, ["model"])
    path = child(resolve_output_dir(spark, output_dir), "challenger_comparison")
    for row in overwrite_table(metrics, path).collect():
        log.info("held-out measures: %s", row.asDict())
    return scores


def _score_by_segment_model(policies: DataFrame, segments: DataFrame) -> DataFrame:
    """Train a model for each given segment and score that segment's holdout policies with it."""
    segment_ids = row_numbers(segments, segments.columns, "place")
    segment_ids = segment_ids.selectExpr(
        *segments.columns, "int(place - 1) AS segment_no"
    )
    if not (num_segments := segment_ids.count()):
        return _empty_scores(policies)
    segmented = lookup_join(policies, segment_ids, segments.columns, "inner")
    partitioned = segmented.filter(~in_period(TEST)).repartitionByRange(
        "segment_no", "policy_id"
    )
    training = stage_table(partitioned.sortWithinPartitions("segment_no"))
    models = train_per_group(training, "segment_no", num_segments)
    return score_per_group(segmented.filter(in_period(TEST)), models, "segment_no")


def _score_by_pooled_model(policies: DataFrame) -> DataFrame:
    (model,) = train_per_condition(policies, [~in_period(TEST)])
    return score_test_period(policies, model) if model else _empty_scores(policies)


def _empty_scores(policies: DataFrame) -> DataFrame:
    return policies.filter("false").withColumn("risk_score", F.lit(None).cast("double"))
