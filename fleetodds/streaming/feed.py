"""Streaming jobs on the feed of new and corrected policy records, deduplicated by ``event_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import month_label
from fleetodds.functions.text import normalize_text
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.store import load_model, save_model
from fleetodds.operators import drift
from fleetodds.operators.cleaning import clean_records, has_unknown_business
from fleetodds.operators.policies import training_policies
from fleetodds.operators.reshape import unpivot_categorical, restore_feature_names
from fleetodds.operators.validation import row_checks
from fleetodds.plans.inputs import fit_current_model, read_raw_training, staged_training
from fleetodds.schema import CATEGORY_COLUMNS, MISSING, NUMERIC_FEATURES, SCORE
from fleetodds.sources.folders import child, is_write_complete, resolve_output_dir
from fleetodds.sources.sinks import write_once
from fleetodds.sources.tables import stream_feed
from fleetodds.streaming.job import (
    StreamJob,
    append_job,
    deduplicate_messages,
    upsert_job,
)

LATE_AFTER_HOURS = 24


def scoring_job(feed: DataFrame, model_path: str, job_dir: str) -> StreamJob:
    """Score messages with a saved model; invalid ones get their first failed check as ``status``."""
    model = load_model(feed.sparkSession, model_path)
    failed_checks = (
        F.when(has_failed, check) for check, has_failed in row_checks(SCORE).items()
    )
    results = (
        with_risk_score(clean_records(feed), model)
        .withColumn("status", F.coalesce(*failed_checks, F.lit("scored")))
        .withColumn("risk_score", F.expr("IF(status = 'scored', risk_score, NULL)"))
        .select("event_id", "policy_id", "status", "risk_score")
    )
    return append_job(deduplicate_messages(results, "event_id"), job_dir)


def audit_job(feed: DataFrame, job_dir: str) -> StreamJob:
    """Count messages per day, in total and for each data-quality issue."""
    checks = row_checks(SCORE)
    issue_conditions = {
        "late_messages": F.expr(
            f"received_at > sent_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
        ),
        "null_keys": checks["null_key"],
        "bad_dates": checks["bad_date"],
        "negative_premiums": F.expr("annual_premium < 0"),
        "unknown_business_messages": has_unknown_business(),
    }
    flags = feed.withColumns(issue_conditions).selectExpr(
        "event_id", "date(sent_at) AS sent_day", *issue_conditions
    )
    daily_counts = (
        deduplicate_messages(flags, "event_id")
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("messages"),
            *(F.count_if(name).alias(name) for name in issue_conditions),
        )
    )
    return upsert_job(daily_counts, ["sent_day"], job_dir)


def drift_job(feed: DataFrame, baseline: DataFrame, job_dir: str) -> StreamJob:
    """Compute monthly drift of the numeric features against a baseline, which must not change."""
    cleaned = clean_records(feed).withColumn("sent_month", month_label("sent_at"))
    messages = cleaned.selectExpr("event_id", "sent_month", *NUMERIC_FEATURES)
    bin_counts = drift.count_bins(
        deduplicate_messages(messages, "event_id"),
        baseline,
        NUMERIC_FEATURES,
        by=["sent_month"],
    )
    # The baseline has one row per feature, so it is small enough to broadcast.
    monthly_drift = drift.with_stability(
        bin_counts.join(F.broadcast(baseline), "feature")
    ).selectExpr(
        "sent_month",
        "feature",
        "scoring_rows AS messages",
        "scoring_missing_rate AS missing_rate",
        "population_stability_index",
        "alert",
    )
    return upsert_job(monthly_drift, ["sent_month", "feature"], job_dir)


def new_category_job(
    feed: DataFrame, known_categories: DataFrame, job_dir: str
) -> StreamJob:
    """Track the message count and first occurrence of each unseen ``feature``/``category`` pair.

    Unknown business types aren't mapped to 'other' here, so that they are reported.
    """
    key_columns = ["feature", "category"]
    messages = (
        feed.select("event_id", "sent_at", *CATEGORY_COLUMNS)
        .withColumn("business_type", normalize_text("business_type"))
        .fillna(MISSING, CATEGORY_COLUMNS)
    )
    unpivoted = unpivot_categorical(
        deduplicate_messages(messages, "event_id"),
        CATEGORY_COLUMNS,
        ["event_id", "sent_at"],
    )
    # Aggregate first so the join sees one row per category, regardless of its frequency.
    counts = unpivoted.groupBy("feature_no", "category").agg(
        F.expr("count(*) AS messages"),
        F.expr("min(struct(sent_at, event_id)) AS earliest"),
    )
    unseen_categories = (
        restore_feature_names(counts, CATEGORY_COLUMNS)
        .join(known_categories, key_columns, "anti")
        .selectExpr(
            *key_columns,
            "messages",
            "earliest.event_id AS first_event_id",
            "date(earliest.sent_at) AS first_sent_day",
        )
    )
    return upsert_job(unseen_categories, key_columns, job_dir)


def stream_policy_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all available messages with the saved ``model``, fitting one first if none exists."""
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = child(base_dir, "model")
    if not is_write_complete(spark, model_path):
        save_model(spark, fit_current_model(spark, data_dir), model_path)
    job = scoring_job(
        stream_feed(spark, data_dir), model_path, child(base_dir, "feed_scores")
    )
    return job.catch_up()


def stream_feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feed's daily data-quality counts."""
    job_dir = child(resolve_output_dir(spark, output_dir), "feed_audit")
    return audit_job(stream_feed(spark, data_dir), job_dir).catch_up()


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feed's monthly drift metrics against the baseline saved on the first run."""
    job_dir = child(resolve_output_dir(spark, output_dir), "feed_drift")
    baseline = write_once(
        spark,
        child(job_dir, "baseline"),
        lambda: drift.numeric_baseline(
            staged_training(spark, data_dir), NUMERIC_FEATURES
        ),
    )
    return drift_job(stream_feed(spark, data_dir), baseline, job_dir).catch_up()


def stream_new_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the list of feed categories that are absent from the training data."""
    job_dir = child(resolve_output_dir(spark, output_dir), "feed_categories")

    def build_category_baseline() -> DataFrame:
        training = training_policies(read_raw_training(spark, data_dir))
        return drift.category_baseline(training, CATEGORY_COLUMNS)

    known_categories = write_once(
        spark, child(job_dir, "baseline"), build_category_baseline
    )
    return new_category_job(
        stream_feed(spark, data_dir), known_categories, job_dir
    ).catch_up()
