"""Data quality checks for inputs and predictions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.errors import InputError, PredictionError
from fleetodds.functions.dates import parse_strict_date
from fleetodds.operators.cleaning import repair_values, with_target
from fleetodds.operators.joins import lookup_join
from fleetodds.operators.staging import materialize
from fleetodds.schema import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    SCORE,
    SOURCE_TYPES,
    TRAIN,
)

# Columns of a cleaned training row that the model uses; derived features are computed from these.
RECORD_COLUMNS = ("snapshot_date", "target", *CATEGORY_COLUMNS, *NUMERIC_COLUMNS)

# Training data allows duplicate policy ids if the records match; scoring ids must be unique.
KEY_CHECKS = {TRAIN: "conflict", SCORE: "repeated_key"}

# Precedence of rejection reasons when a row fails multiple checks.
REASON_ORDER = ("bad_date", "null_key", "repeated_key", "conflict", "no_label")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from the DataFrame, in alphabetical order."""
    return sorted(set(required).difference(df.columns))


def require_columns(df: DataFrame, dataset: str, required: Iterable[str]) -> None:
    """Raise an ``InputError`` listing the missing required columns, if any."""
    if missing := missing_columns(df, required):
        raise InputError(f"{dataset} fails missing_columns: {', '.join(missing)}")


def row_checks(dataset: str) -> dict[str, Column]:
    """Map each row-level check name to a predicate that is true when a raw row fails it."""
    checks = {
        "bad_date": parse_strict_date("snapshot_date").isNull(),
        "null_key": F.isnull("policy_id"),
    }
    if dataset == TRAIN:
        checks["no_label"] = F.isnull("claim_count")
    return checks


def invalid_dates(df: DataFrame, column: str) -> DataFrame:
    """Return each value that is null or not a strict ISO date, with its ``row_count``."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.filter(parse_strict_date(column).isNull())


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate value of the key column, with its ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(f"row_count > 1 OR {key} IS NULL")


def conflicting_policies(train_df: DataFrame) -> DataFrame:
    """Return policies whose rows conflict after cleaning, with distinct and total row counts."""
    records = repair_values(with_target(train_df.filter("policy_id IS NOT NULL")))
    return (
        records.groupBy("policy_id", *RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("policy_id")
        .agg(F.count("*").alias("record_count"), F.sum("copies").alias("row_count"))
        .filter("record_count > 1")
    )


def find_invalid_keys(raw: DataFrame, dataset: str) -> DataFrame:
    """Return the policy ids that fail the dataset's key check."""
    violations = (
        conflicting_policies(raw)
        if dataset == TRAIN
        else key_violations(raw, "policy_id")
    )
    return violations.filter("policy_id IS NOT NULL").select("policy_id")


def with_rejection_reason(
    raw: DataFrame, dataset: str, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``reason``: the first check that a raw row fails, or null if the row is valid.

    Pass the result of ``find_invalid_keys`` as ``keys`` to avoid recomputing it.
    """
    keys = materialize(find_invalid_keys(raw, dataset) if keys is None else keys)
    flagged = lookup_join(raw, keys.withColumn("_faulty", F.lit(True)), ["policy_id"])
    checks = {**row_checks(dataset), KEY_CHECKS[dataset]: F.col("_faulty")}
    reason = F.coalesce(
        *(F.when(checks[name], name) for name in REASON_ORDER if name in checks)
    )
    return flagged.withColumn("reason", reason).drop("_faulty")


def count_violations(raw: DataFrame, dataset: str) -> DataFrame:
    """Return one row per ``check_name`` with its ``violations`` count and ``passed`` flag.

    Missing required columns are treated as all null in the other checks.
    """
    missing = missing_columns(raw, REQUIRED_COLUMNS[dataset])
    raw = raw.withColumns(
        {name: F.lit(None).cast(SOURCE_TYPES[name]) for name in missing}
    )
    row_results = raw.agg(
        F.lit(len(missing)).cast("bigint").alias("missing_columns"),
        *(
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in row_checks(dataset).items()
        ),
    ).unpivot([], None, "check_name", "violations")
    key_results = find_invalid_keys(raw, dataset).agg(
        F.lit(KEY_CHECKS[dataset]).alias("check_name"), F.count("*").alias("violations")
    )
    return row_results.unionByName(key_results).withColumn(
        "passed", F.expr("violations = 0")
    )


def raise_for_violations(counts: Iterable[Sequence]) -> None:
    """Raise an ``InputError`` listing any ``(dataset, check, violations)`` with a nonzero count."""
    failures = [
        f"{dataset} fails {check} ({count})"
        for dataset, check, count in counts
        if count
    ]
    if failures:
        raise InputError("; ".join(sorted(failures)))


def check_predictions(predictions: DataFrame, expected_rows: int) -> None:
    """Raise a ``PredictionError`` unless the row count matches and all scores are in [0, 1]."""
    counts = predictions.selectExpr(
        "count(*)", "count_if(risk_score >= 0 AND risk_score <= 1)"
    )
    total_rows, valid_rows = counts.first()
    if not total_rows == valid_rows == expected_rows:
        raise PredictionError(
            f"expected {expected_rows} scores, got {valid_rows} valid in {total_rows} rows"
        )
