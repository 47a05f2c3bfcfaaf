"""Row-level cleaning shared by training data, scoring data, deliveries and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.dates import parse_strict_date
from fleetodds.functions.numbers import (
    clipped_log1p,
    exceeds,
    finite_or_null,
    non_negative_or_null,
)
from fleetodds.functions.text import normalize_text
from fleetodds.schema import (
    BUSINESS_TYPES,
    LOG_FEATURES,
    NUMERIC_COLUMNS,
    OTHER_BUSINESS,
)


def with_target(df: DataFrame) -> DataFrame:
    """Add ``target``: 1 if the policy has a claim, 0 if it has none, and null if unknown."""
    return df.withColumn("target", exceeds("claim_count", 0))


def repair_values(df: DataFrame) -> DataFrame:
    """Set non-finite numbers and negative premiums to null, and normalize business types.

    Unknown business types are mapped to ``OTHER_BUSINESS``.
    """
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in NUMERIC_COLUMNS and dtype in ("float", "double")
    ]
    normalized_df = df.withColumns(
        {
            "business_type": normalize_text("business_type"),
            **{name: finite_or_null(name) for name in float_cols},
        }
    )
    business_type = F.col("business_type")
    mapped_type = F.when(
        ~business_type.isin(*BUSINESS_TYPES), OTHER_BUSINESS
    ).otherwise(business_type)
    return normalized_df.withColumns(
        {
            "business_type": mapped_type,
            "annual_premium": non_negative_or_null("annual_premium"),
        }
    )


def derive_features(repaired_df: DataFrame) -> DataFrame:
    """Add the log features and ``snapshot_month``, which is null for an invalid date."""
    month = F.when(
        parse_strict_date("snapshot_date").isNotNull(),
        F.substring("snapshot_date", 6, 2),
    )
    log_features = {
        feature: clipped_log1p(source) for source, feature in LOG_FEATURES.items()
    }
    return repaired_df.withColumns({"snapshot_month": month, **log_features})


def clean_records(df: DataFrame) -> DataFrame:
    """Clean raw policy records and derive the model features without dropping any rows."""
    return derive_features(repair_values(df))


def has_unknown_business() -> Column:
    """Return a predicate for unknown business types, which cleaning maps to ``OTHER_BUSINESS``."""
    return ~normalize_text("business_type").isin(*BUSINESS_TYPES)


def unknown_business_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each unknown business type after text normalization."""
    unknown_df = df.filter(has_unknown_business())
    normalized_type = normalize_text("business_type").alias("business_type")
    return unknown_df.groupBy(normalized_type).agg(F.count("*").alias("row_count"))
