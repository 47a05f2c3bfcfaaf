"""Validation and deduplication of raw tables into one cleaned record per accepted policy.

For large tables, only ID hashes and candidate duplicate rows are shuffled. Both are partially
aggregated first, so even a placeholder ID shared by a third of the rows produces only one shuffle
row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.dates import parse_strict_date
from fleetodds.functions.fingerprints import row_hash
from fleetodds.functions.text import normalize_text
from fleetodds.operators.cleaning import (
    clean_records,
    derive_features,
    has_unknown_business,
    repair_values,
    with_target,
)
from fleetodds.operators.sieve import split_duplicate_candidates
from fleetodds.operators.splits import in_period, with_period
from fleetodds.operators.staging import materialize
from fleetodds.operators.validation import (
    RECORD_COLUMNS,
    require_columns,
    with_rejection_reason,
)
from fleetodds.schema import FEATURES, REQUIRED_COLUMNS, SCORE, TRAIN
from fleetodds.settings import DEFAULTS, Settings
from fleetodds.sources.scratch import stage_table

# Optional columns that are passed through when present in the input.
_LINEAGE_COLUMNS = ("row_no", "insured_id")

# Date and label are part of the record, so matching duplicates are accepted or rejected together.
_VALID_TRAINING_CONDITION = (
    "NOT conflicting AND snapshot_date IS NOT NULL AND target IS NOT NULL"
)

# Sentinel period for staged policies that fail validation.
_REJECTED = "rejected"


def training_policies(
    train: DataFrame, settings: Settings = DEFAULTS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each valid training policy, cleaned and assigned to a period.

    ``carry`` lists additional raw columns to pass through from that row.
    """
    carried = [*_get_lineage_columns(train), *carry]
    accepted_df = _deduplicate_training_rows(train, carried).filter(
        _VALID_TRAINING_CONDITION
    )
    return _as_training_policies(with_period(accepted_df, settings), carried)


def accepted_scoring_rows(score: DataFrame) -> DataFrame:
    """Return the raw scoring rows with a valid date and a unique policy ID."""
    return _filter_valid_scoring_rows(_deduplicate_with_counts(score))


def scoring_policies(score: DataFrame) -> DataFrame:
    """Return the valid scoring policies, cleaned in the same way as the training data."""
    return _as_scoring_policies(clean_records(accepted_scoring_rows(score)))


def accepted_row_counts(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Return one row counting accepted ``policies`` and ``accepted_rows`` before deduplication."""
    if dataset == SCORE:
        accepted_df = accepted_scoring_rows(raw_df).withColumn("copies", F.lit(1))
    else:
        accepted_df = _deduplicate_training_rows(raw_df, carried=()).filter(
            _VALID_TRAINING_CONDITION
        )
    return accepted_df.selectExpr(
        "count(*) AS policies", "coalesce(sum(copies), 0) AS accepted_rows"
    )


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating an input table.

    Attributes:
        rows: All raw rows with a rejection ``reason``, which is null for accepted rows.
        policies: One cleaned record per accepted policy, backed by a staged table.
        rejections: The number of rejected rows by reason.
        accepted_count: The number of accepted rows, including duplicates.
        negative_premiums: The number of accepted rows with a negative premium.
        unknown_types: The unknown business types in accepted rows, with their ``row_count``.
    """

    rows: DataFrame
    policies: DataFrame
    rejections: dict[str, int]
    accepted_count: int
    negative_premiums: int
    unknown_types: DataFrame

    @property
    def rejected_rows(self) -> DataFrame:
        # Avoid rescanning the table when there are no rejections.
        return self.rows.filter("reason IS NOT NULL" if self.rejections else "false")


def validate_training(
    train: DataFrame, settings: Settings = DEFAULTS
) -> ValidationResult:
    """Validate and clean the training table, detecting conflicts once for both steps."""
    deduped_df = with_period(_deduplicate_training_rows(train, carried=()), settings)
    period = F.expr(f"IF({_VALID_TRAINING_CONDITION}, period, '{_REJECTED}')")
    staged_df = stage_table(deduped_df.withColumn("period", period), ["period"])
    conflicts_df = (
        staged_df.filter(in_period(_REJECTED)).filter("conflicting").select("policy_id")
    )
    policies_df = _as_training_policies(
        staged_df.filter(~in_period(_REJECTED)), carried=()
    )
    return _build_validation_result(
        with_rejection_reason(train, TRAIN, conflicts_df), policies_df
    )


def validate_scoring(score: DataFrame) -> ValidationResult:
    """Validate and clean the scoring table, detecting duplicate IDs once for both steps."""
    staged_df = stage_table(clean_records(_deduplicate_with_counts(score)))
    flagged_df = with_rejection_reason(
        score, SCORE, staged_df.filter("copies > 1").select("policy_id")
    )
    return _build_validation_result(
        flagged_df, _as_scoring_policies(_filter_valid_scoring_rows(staged_df))
    )


def _build_validation_result(
    flagged_df: DataFrame, policies_df: DataFrame
) -> ValidationResult:
    """Compute all validation counts in a single pass over a few columns of the raw rows."""
    is_unknown = F.isnull("reason") & has_unknown_business()
    unknown_type = F.when(is_unknown, normalize_text("business_type")).alias(
        "business_type"
    )
    counts_df = materialize(
        flagged_df.groupBy("reason", unknown_type).agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(annual_premium < 0) AS negative"),
        )
    )
    reason_counts_df = counts_df.groupBy("reason").sum("row_count", "negative")
    counts_by_reason = {
        reason: counts for reason, *counts in reason_counts_df.collect()
    }
    accepted_count, negative_premiums = counts_by_reason.pop(None, (0, 0))
    rejections = {reason: count for reason, (count, _) in counts_by_reason.items()}
    unknown_df = counts_df.filter("business_type IS NOT NULL").select(
        "business_type", "row_count"
    )
    return ValidationResult(
        flagged_df,
        policies_df,
        rejections,
        accepted_count,
        negative_premiums,
        unknown_df,
    )


def _deduplicate_with_counts(score: DataFrame) -> DataFrame:
    """Deduplicate raw rows by policy ID, recording each ID's row count in ``copies``."""
    require_columns(score, SCORE, REQUIRED_COLUMNS[SCORE])
    fields = [
        *_get_lineage_columns(score),
        *(c for c in REQUIRED_COLUMNS[SCORE] if c != "policy_id"),
    ]
    candidates_df, unique_df = split_duplicate_candidates(
        score.filter("policy_id IS NOT NULL"), ["policy_id"]
    )
    return (
        candidates_df.groupBy("policy_id")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"first(struct({', '.join(fields)})) AS row"),
        )
        .select("policy_id", "row.*", "copies")
        .unionByName(unique_df.selectExpr("policy_id", *fields, "1L AS copies"))
    )


def _filter_valid_scoring_rows(deduped_df: DataFrame) -> DataFrame:
    has_valid_date = parse_strict_date("snapshot_date").isNotNull()
    return deduped_df.filter((F.col("copies") == 1) & has_valid_date).drop("copies")


def _as_scoring_policies(cleaned_df: DataFrame) -> DataFrame:
    date_expr = "date(snapshot_date) AS snapshot_date"
    return cleaned_df.selectExpr(
        "policy_id", *_get_lineage_columns(cleaned_df), date_expr, *FEATURES
    )


def _get_lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in df.columns]


def _deduplicate_training_rows(train: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one cleaned row per policy ID, flagged as ``conflicting`` if its records differ.

    Rows are compared by record first, so the minimum of matching duplicates has the lowest row
    number. Only that row is shuffled, along with the min and max of the 64-bit record hashes.
    """
    require_columns(train, TRAIN, REQUIRED_COLUMNS[TRAIN])
    fields = [f"struct({', '.join(RECORD_COLUMNS)}) AS record", *carried]
    candidates_df, unique_df = split_duplicate_candidates(
        train.filter("policy_id IS NOT NULL"), ["policy_id"]
    )
    cleaned_unique_df = repair_values(with_target(unique_df)).selectExpr(
        "policy_id", *carried, *RECORD_COLUMNS, "1L AS copies", "false AS conflicting"
    )
    deduped_df = (
        repair_values(with_target(candidates_df))
        .withColumn("hash", row_hash(*RECORD_COLUMNS))
        .selectExpr("policy_id", "hash", f"struct({', '.join(fields)}) AS row")
        .groupBy("policy_id")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(row) AS least"),
            F.expr("min(hash) < max(hash) AS conflicting"),
        )
        .selectExpr(
            "policy_id",
            *(f"least.{name}" for name in carried),
            "least.record.*",
            "copies",
            "conflicting",
        )
        .unionByName(cleaned_unique_df)
    )
    return derive_features(deduped_df).withColumn(
        "snapshot_date", parse_strict_date("snapshot_date")
    )


def _as_training_policies(accepted_df: DataFrame, carried: Sequence[str]) -> DataFrame:
    return accepted_df.select(
        "policy_id", *carried, "snapshot_date", "period", "target", *FEATURES
    )
