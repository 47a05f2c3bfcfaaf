"""Data quality checks and cleaning audits for the raw inputs."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.numbers import any_non_finite
from fleetodds.operators import validation
from fleetodds.operators.cleaning import has_unknown_business, unknown_business_counts
from fleetodds.operators.dictionary import dictionary_faults
from fleetodds.operators.policies import accepted_row_counts
from fleetodds.operators.reshape import labelled_union, union_all
from fleetodds.plans.inputs import read_raw_scoring, read_raw_tables, read_raw_training
from fleetodds.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS, SCORE, TRAIN
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_table
from fleetodds.sources.tables import Input, read_input

log = logging.getLogger(__name__)


def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count per dataset for each of the scorer's blocking checks."""
    return _union_dataset_reports(
        read_raw_tables(spark, data_dir), validation.count_violations
    )


def enforce_input_gate(spark: SparkSession, train: Input, score: Input) -> None:
    """Raise an ``InputError`` listing each failed check and its dataset, if any check fails."""
    sources = {TRAIN: train, SCORE: score}
    tables = {
        name: read_input(spark, source, REQUIRED_COLUMNS[name])
        for name, source in sources.items()
    }
    checks_df = _union_dataset_reports(tables, validation.count_violations)
    validation.raise_for_violations(checks_df.drop("passed").collect())


def invalid_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and malformed snapshot dates with row counts, so they can be fixed upstream."""
    tables = read_raw_tables(spark, data_dir)
    return _union_dataset_reports(
        tables, lambda df, _: validation.invalid_dates(df, "snapshot_date")
    )


def scoring_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate keys in the scoring table, which must have one row per policy."""
    return validation.key_violations(read_raw_scoring(spark, data_dir), "policy_id")


def conflicting_training_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training policies whose duplicates conflict on date, label or a cleaned feature."""
    return validation.conflicting_policies(read_raw_training(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail a blocking check and list them with their rejection reasons."""
    validated_df = _union_dataset_reports(
        read_raw_tables(spark, data_dir), validation.with_rejection_reason
    )
    quarantined_df = write_quarantine(
        validated_df, resolve_output_dir(spark, output_dir)
    )
    return quarantined_df.select("dataset", "row_no", "policy_id", "reason")


def write_quarantine(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows with a non-null ``reason`` to ``rejected_rows``, preserving all columns."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return overwrite_table(rejected_df, child(output_dir, "rejected_rows"), ["dataset"])


def unknown_business_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business types that cleaning maps to 'other', with their row counts."""
    return _union_dataset_reports(
        read_raw_tables(spark, data_dir), lambda df, _: unknown_business_counts(df)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input row counts as rejected, duplicate or retained, and count corrections."""
    return _union_dataset_reports(read_raw_tables(spark, data_dir), _audit_row_counts)


def data_dictionary_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report unrecognized, out-of-range or inconsistent raw values, so they can be fixed upstream.

    Unlike the input gate, this audit never fails a run. Violations are written to
    ``dictionary_faults`` with their policy and value. Their counts are logged and written to
    ``dictionary_fault_counts``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    raw_tables = read_raw_tables(spark, data_dir)
    violations_df = _union_dataset_reports(
        raw_tables, lambda df, _: dictionary_faults(df, "row_no", "policy_id")
    )
    saved_df = overwrite_table(violations_df, child(output_path, "dictionary_faults"))
    # Safe to collect: there is at most one row per dataset and rule.
    counts_df = saved_df.groupBy("dataset", "column_name", "fault").agg(
        F.count("*").alias("row_count")
    )
    for row in sorted(
        overwrite_table(
            counts_df, child(output_path, "dictionary_fault_counts")
        ).collect()
    ):
        log.info("%s: %s is %s in %d rows", *row)
    return saved_df.select("dataset", "row_no", "column_name", "fault")


def _audit_row_counts(raw: DataFrame, dataset: str) -> DataFrame:
    cleaning_counts_df = raw.agg(
        F.count("*").alias("raw_rows"),
        F.expr("count_if(annual_premium < 0) AS negative_premiums"),
        F.count_if(has_unknown_business()).alias("unknown_business_rows"),
        F.count_if(any_non_finite(NUMERIC_COLUMNS)).alias("non_finite_rows"),
    )
    counts_df = union_all([cleaning_counts_df, accepted_row_counts(raw, dataset)])
    return counts_df.selectExpr(
        *(f"max({name}) AS {name}" for name in counts_df.columns)
    ).selectExpr(
        "raw_rows",
        "raw_rows - accepted_rows AS rejected",
        "accepted_rows - policies AS duplicates_removed",
        "policies AS kept",
        "negative_premiums",
        "unknown_business_rows",
        "non_finite_rows",
    )


def _union_dataset_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    return labelled_union(
        "dataset", {name: build_report(df, name) for name, df in tables.items()}
    )
