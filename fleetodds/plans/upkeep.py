"""Update the policy tables and model as corrections and claim outcomes arrive."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import quarter_start
from fleetodds.functions.text import fill_missing_category
from fleetodds.model.evaluation import METRICS_SCHEMA, evaluate_models
from fleetodds.model.risk_model import RiskModel
from fleetodds.model.store import save_model
from fleetodds.model.training import train_model
from fleetodds.operators.development import development_triangle
from fleetodds.operators.metrics import METRIC_NAMES, classification_metrics
from fleetodds.operators.policies import (
    accepted_scoring_rows,
    scoring_policies,
    training_policies,
)
from fleetodds.operators.reshape import latest_per_key, union_all
from fleetodds.operators.sieve import split_by_bloom_filter
from fleetodds.operators.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from fleetodds.operators.updates import (
    MESSAGE_ORDER,
    STATEMENT_ORDER,
    get_latest_labels,
    filter_valid_messages,
)
from fleetodds.plans.inputs import (
    read_raw_scoring,
    read_raw_training,
    scored_policies,
    staged_policies,
)
from fleetodds.schema import CATEGORY_COLUMNS, FEATURES, NUMERIC_COLUMNS
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.keyed_table import KeyedTable
from fleetodds.sources.scratch import stage_table
from fleetodds.sources.tables import FEED_TABLE, OUTCOME_TABLE, read_table

BATCH_PERIODS = ("year", "quarter", "month", "week")

# Retraining fits on policies before this date and evaluates on those on or after it.
RETRAINING_CUTOFF = "2024-01-01"

_SCORING_RECORD = ("insured_id", "snapshot_date", *CATEGORY_COLUMNS, *NUMERIC_COLUMNS)


def scoring_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_period: str = "year",
) -> DataFrame:
    """Write the accepted scoring rows to ``scoring_table`` and merge the feed into it.

    The feed is replayed in arrival order, one batch per year, quarter, month or week.
    """
    path = child(resolve_output_dir(spark, output_dir), "scoring_table")
    table = open_scoring_table(read_raw_scoring(spark, data_dir), path)
    for batch_df in _iter_arrival_batches(
        read_table(spark, data_dir, FEED_TABLE), batch_period
    ):
        merge_feed_batch(table, batch_df)
    action_expr = """CASE WHEN event_id IS NULL THEN 'kept'
                     WHEN original THEN 'updated' ELSE 'inserted' END"""
    return table.read().selectExpr(
        "policy_id", f"{action_expr} AS merge_action", "event_id", *_SCORING_RECORD
    )


def open_scoring_table(scoring_df: DataFrame, path: str) -> KeyedTable:
    """Open or create the table of current raw policies.

    An existing table must have been initialized from the same scoring rows.
    """
    initial_df = accepted_scoring_rows(scoring_df).selectExpr(
        "policy_id",
        "true AS original",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS event_id",
        *_SCORING_RECORD,
    )
    spark = scoring_df.sparkSession
    table = KeyedTable(
        spark, path, initial_df.schema, ["policy_id"], _get_latest_records
    )
    table.start_from(initial_df, merged=True)
    return table


def merge_feed_batch(table: KeyedTable, messages_df: DataFrame) -> None:
    """Upsert valid messages, replacing each policy's full record unless the stored one is newer."""
    columns = ["policy_id", "false AS original", *MESSAGE_ORDER, *_SCORING_RECORD]
    table.upsert(filter_valid_messages(messages_df).selectExpr(*columns))


def training_label_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training policies to ``training_table`` and merge the known outcomes into it."""
    path = child(resolve_output_dir(spark, output_dir), "training_table")
    table = open_training_table(
        training_policies(read_raw_training(spark, data_dir)), path
    )
    scoring_df = scoring_policies(read_raw_scoring(spark, data_dir))
    merged_df = merge_outcomes(
        table, scoring_df, read_table(spark, data_dir, OUTCOME_TABLE)
    )
    action_expr = """CASE WHEN original_target IS NULL THEN 'inserted'
                     WHEN original_target = target THEN 'kept' ELSE 'relabelled' END"""
    return merged_df.selectExpr(
        "policy_id",
        f"{action_expr} AS merge_action",
        "snapshot_date",
        "target",
        *FEATURES,
    )


def open_training_table(training_df: DataFrame, path: str) -> KeyedTable:
    """Open or create the table of labelled policies.

    ``training_df`` must have one row per policy, as returned by ``training_policies``. An existing
    table must have been initialized from the same training data.
    """
    initial_df = _as_history(training_df)
    table = KeyedTable.latest_wins(initial_df, path, ["policy_id"], STATEMENT_ORDER)
    table.start_from(initial_df, merged=True)
    return table


def merge_outcomes(
    table: KeyedTable, scoring_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Update restated labels, insert newly labelled scoring policies, and return the table."""
    labels_df = stage_table(get_latest_labels(outcomes_df))

    def get_newer_records(history_df: DataFrame) -> DataFrame:
        return (
            _label_changes(history_df, scoring_df, labels_df)
            .filter("is_newer")
            .drop("is_newer")
        )

    return table.update(labels_df, get_newer_records)


def outcome_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate issued scores against subsequent claims, by quarter and coverage type.

    A policy without an outcome counts as scored, but is never treated as claim-free.
    """
    group_cols = ["quarter_start", "coverage_type"]
    labels_df = get_latest_labels(read_table(spark, data_dir, OUTCOME_TABLE))
    scored_df = materialize(
        scored_policies(spark, data_dir)
        .join(labels_df, "policy_id", "left")
        .select(
            quarter_start("snapshot_date").alias("quarter_start"),
            fill_missing_category("coverage_type").alias("coverage_type"),
            "risk_score",
            "target",
        )
    )
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("scored_policies"),
        F.count("target").alias("labelled_policies"),
    )
    return counts_df.join(
        classification_metrics(scored_df, group_cols).select(
            *group_cols, *METRIC_NAMES
        ),
        group_cols,
        "left",
    )


def claim_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label, claim and loss development to show when each quarterly cohort matures."""
    policies_df = scoring_policies(read_raw_scoring(spark, data_dir)).select(
        "policy_id", "snapshot_date"
    )
    return development_triangle(
        materialize(policies_df), read_table(spark, data_dir, OUTCOME_TABLE)
    )


def retrain_with_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = RETRAINING_CUTOFF,
) -> DataFrame:
    """Retrain on the history merged with later outcomes and compare with the current model.

    Both models are evaluated on policies dated on or after ``cutoff``. The new model is saved as
    ``retrained_model``; the active ``model`` is not modified.
    """
    training_df, scoring_df = staged_policies(spark, data_dir)
    is_holdout = F.col("snapshot_date") >= cutoff

    def retrain() -> tuple[DataFrame, RiskModel]:
        outcomes_df = read_table(spark, data_dir, OUTCOME_TABLE)
        merged_df = stage_table(
            _upsert_history(_as_history(training_df), scoring_df, outcomes_df)
        )
        return merged_df, train_model(merged_df, ~is_holdout)

    (merged_df, retrained_model), current_model = run_concurrently(
        spark, retrain, lambda: train_model(training_df)
    )
    save_model(
        spark,
        retrained_model,
        child(resolve_output_dir(spark, output_dir), "retrained_model"),
    )
    models = {"current": current_model, "retrained": retrained_model}
    results = evaluate_models(
        merged_df, [(model, is_holdout) for model in models.values()]
    )
    rows = [
        (name, model.training_rows, *result)
        for (name, model), result in zip(models.items(), results, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, f"model_name string, training_rows bigint, {METRICS_SCHEMA}"
    )


def _iter_arrival_batches(feed_df: DataFrame, period: str) -> Iterator[DataFrame]:
    """Yield one batch per calendar period of arrival, using range filters for predicate pushdown."""
    if period not in BATCH_PERIODS:
        raise ValueError(f"the batch period must be one of {', '.join(BATCH_PERIODS)}")
    # Safe to collect: the number of periods is bounded by the date range, not the message count.
    periods_df = feed_df.select(
        F.trunc(F.col("received_at").cast("date"), period)
    ).distinct()
    period_starts = [
        f"TIMESTAMP_NTZ '{day}'" for (day,) in sorted(periods_df.collect())
    ]
    for start, end in pairwise([*period_starts, None]):
        remaining_df = feed_df.filter(f"received_at >= {start}")
        yield remaining_df.filter(f"received_at < {end}") if end else remaining_df


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_expr = f"max(struct({', '.join(MESSAGE_ORDER + _SCORING_RECORD)})) AS newest"
    latest_df = rows.groupBy("policy_id").agg(
        F.expr("any(original) AS original"), F.expr(latest_expr)
    )
    return latest_df.select("policy_id", "original", "newest.*")


def _as_history(training_df: DataFrame) -> DataFrame:
    return training_df.selectExpr(
        "policy_id",
        "snapshot_date",
        *FEATURES,
        "target AS original_target",
        "target",
        "CAST(NULL AS timestamp_ntz) AS valued_at",
        "bigint(NULL) AS outcome_id",
    )


def _upsert_history(
    history_df: DataFrame, scoring_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return the history with labels updated and newly labelled policies inserted."""
    labels_df = stage_table(get_latest_labels(outcomes_df))
    matched_keys_df = history_df.select("policy_id").join(
        labels_df, "policy_id", "semi"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        history_df, matched_keys_df, ["policy_id"]
    )
    changes_df = stage_table(
        _label_changes(candidates_df, scoring_df, labels_df).drop("is_newer")
    )
    updated_keys_df = changes_df.filter("original_target IS NOT NULL").select(
        "policy_id"
    )
    return union_all(
        [
            unmatched_df,
            candidates_df.join(updated_keys_df, "policy_id", "anti"),
            changes_df,
        ]
    )


def _label_changes(
    history_df: DataFrame, scoring_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Build an updated row for each known policy with a label, preferring features from history.

    ``is_newer`` is true if the policy has no current label or the incoming label is more recent.
    All of ``history_df`` is shuffled, so filter out policies with no incoming label beforehand.
    """
    label_struct = F.struct(*STATEMENT_ORDER, "target")
    existing_df = history_df.withColumn("present", label_struct).drop(
        "target", *STATEMENT_ORDER
    )
    policies_df = union_all(
        [existing_df, scoring_df.select("policy_id", "snapshot_date", *FEATURES)]
    )
    # Scoring rows have no current label, so the history row takes precedence in deduplication.
    changes_df = latest_per_key(
        policies_df.join(labels_df, "policy_id"), ["policy_id"], ["present"]
    )
    is_newer = F.isnull("present") | (label_struct > F.col("present"))
    return changes_df.select(*history_df.columns, is_newer.alias("is_newer"))
