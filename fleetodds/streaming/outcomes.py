"""Streaming jobs on claim outcomes.

Each statement is a full snapshot of a policy's outcome and the latest wins, so redeliveries and
late arrivals need no special handling. An outcome can arrive arbitrarily long after its policy, so
policy state is retained indefinitely rather than in join state that a watermark would expire.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import year_label
from fleetodds.functions.text import fill_missing_category
from fleetodds.operators.reshape import union_all
from fleetodds.operators.staging import create_local_dataframe, materialize
from fleetodds.operators.updates import (
    MESSAGE_ORDER,
    STATEMENT_ORDER,
    filter_valid_messages,
    filter_valid_statements,
)
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.keyed_table import KeyedTable
from fleetodds.sources.tables import stream_feed, stream_outcomes
from fleetodds.streaming.job import StreamJob
from fleetodds.streaming.policy_state import state_changes

_OUTCOME = ("claim_count", "total_loss_amount", "claim_status_current_period", "target")

_GROUP = ("snapshot_year", "coverage_type")
_COUNTS = ("policies", "labelled_policies", "claiming_policies")
_RATES_SCHEMA = """snapshot_year string, coverage_type string, policies bigint,
    labelled_policies bigint, claiming_policies bigint, claim_rate double, batch_id bigint"""


def latest_outcome_job(outcomes: DataFrame, job_dir: str) -> StreamJob:
    """Upsert each policy's latest outcome and label; a withdrawn claim resets the label to 0."""
    statements = filter_valid_statements(outcomes).select(
        "policy_id", *STATEMENT_ORDER, *_OUTCOME
    )
    path = child(job_dir, "table")
    table = KeyedTable.latest_wins(statements, path, ["policy_id"], STATEMENT_ORDER)

    def read_outcomes() -> DataFrame:
        valued_day_expr = "date(valued_at) AS valued_day"
        return table.read().selectExpr(
            "policy_id", "outcome_id", valued_day_expr, *_OUTCOME
        )

    writer = statements.writeStream.foreachBatch(table.upsert)
    return StreamJob(outcomes.sparkSession, job_dir, writer, read_outcomes)


def claim_rate_job(feed: DataFrame, outcomes: DataFrame, job_dir: str) -> StreamJob:
    """Maintain claim rates by year and coverage type from each policy's latest record and label.

    Each micro-batch retracts its policies' previous contributions and adds their current ones. The
    rates table is read as of before the batch, so replaying a batch is idempotent.
    """
    spark = feed.sparkSession
    # A valid date has a four-digit year, so the year and coverage type need no separator.
    group_key = F.concat(
        year_label("snapshot_date"), fill_missing_category("coverage_type")
    )
    record_events = _to_policy_events(
        filter_valid_messages(feed), 0, MESSAGE_ORDER, group_key
    )
    label_events = _to_policy_events(
        filter_valid_statements(outcomes), 1, STATEMENT_ORDER, F.col("target")
    )
    changes = state_changes(record_events.union(label_events)).selectExpr(
        "left(record, 4) AS snapshot_year",
        "substring(record, 5) AS coverage_type",
        "sign AS policies",
        "IF(label IS NULL, 0, sign) AS labelled_policies",
        "IF(label = '1', sign, 0) AS claiming_policies",
    )
    empty_rates = create_local_dataframe(spark, [], _RATES_SCHEMA)
    rates_table = KeyedTable.latest_wins(
        empty_rates, child(job_dir, "table"), _GROUP, ["batch_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = materialize(_totals(batch_df))
        totals = (
            _totals(union_all([rates_table.read_keys(deltas, before=batch_id), deltas]))
            .withColumn(
                "claim_rate", F.try_divide("claiming_policies", "labelled_policies")
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        rates_table.upsert(totals, batch_id)

    def read_rates() -> DataFrame:
        current_rates = rates_table.read().filter("policies > 0")
        return current_rates.select(
            *_GROUP, "policies", "labelled_policies", "claim_rate"
        )

    return StreamJob(
        spark, job_dir, changes.writeStream.foreachBatch(upsert_batch), read_rates
    )


def stream_latest_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each policy's current claim outcome and label."""
    job_dir = child(resolve_output_dir(spark, output_dir), "latest_outcomes")
    return latest_outcome_job(stream_outcomes(spark, data_dir), job_dir).catch_up()


def stream_outcome_claim_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the claim rates of the feed's policies with all available outcomes."""
    job_dir = child(resolve_output_dir(spark, output_dir), "outcome_claim_rates")
    feed = stream_feed(spark, data_dir)
    outcomes = stream_outcomes(spark, data_dir)
    return claim_rate_job(feed, outcomes, job_dir).catch_up()


def _to_policy_events(
    df: DataFrame, side: int, order: Sequence[str], content: Column
) -> DataFrame:
    timestamp_column, sequence_column = order
    return df.select(
        "policy_id",
        F.lit(side).alias("side"),
        F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_column}) AS at"
        ),
        F.col(sequence_column).alias("number"),
        content.cast("string").alias("content"),
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP).agg(*(F.sum(name).alias(name) for name in _COUNTS))
