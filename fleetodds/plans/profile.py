"""Data profiling reports on the raw inputs, including duplicate and invalid rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.dates import year_label
from fleetodds.functions.numbers import bucketize, finite_or_zero
from fleetodds.functions.text import normalize_text
from fleetodds.operators import profiling
from fleetodds.operators.cleaning import with_target
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.reshape import labelled_union
from fleetodds.operators.staging import run_concurrently
from fleetodds.plans.inputs import read_raw_scoring, read_raw_training
from fleetodds.schema import (
    NUMERIC_COLUMNS,
    POST_OUTCOME_COLUMNS,
    RISK_BAND_LABELS,
    RISK_BAND_LIMITS,
    SCORE,
    TRAIN,
)
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_table
from fleetodds.sources.tables import Input, read_input

# Minimum sample size for ranking a business type; smaller groups have unreliable claim rates.
MIN_BUSINESS_POLICIES = 50

# Number of equal-width bins in the external score histogram.
HISTOGRAM_BINS = 25


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, snapshot date range and overall claim rate of both datasets."""
    return _overview(
        read_raw_training(spark, data_dir), read_raw_scoring(spark, data_dir)
    )


def claim_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim rate per snapshot year (the first four characters of the date)."""
    return _claim_rates_by_year(read_raw_training(spark, data_dir))


def claim_rate_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim rate per coverage type."""
    return _claim_rates_by_coverage(read_raw_training(spark, data_dir))


def claim_rate_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank business types with enough policies by descending claim rate, including unknown ones."""
    return _claim_rates_by_business(read_raw_training(spark, data_dir))


def claim_rate_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim rate per external risk score band."""
    return _claim_rates_by_risk_band(read_raw_training(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each raw numeric column with the target, imputing missing values with 0."""
    return _correlations(read_raw_training(spark, data_dir))


def external_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's external risk score histogram, binned over that dataset's range."""
    return _histogram(
        read_raw_training(spark, data_dir), read_raw_scoring(spark, data_dir)
    )


def post_outcome_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null rates for the post-outcome columns, showing that scoring cannot rely on them."""
    return _post_outcome_null_rates(
        read_raw_training(spark, data_dir), read_raw_scoring(spark, data_dir)
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and scoring null rates of every column that contains nulls."""
    return _missingness(
        read_raw_training(spark, data_dir), read_raw_scoring(spark, data_dir)
    )


def portfolio_profile_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the profiler on the datasets in ``data_dir``."""
    train = read_raw_training(spark, data_dir)
    score = read_raw_scoring(spark, data_dir)
    return run_profiler(spark, train, score, resolve_output_dir(spark, output_dir))


@dataclass(frozen=True)
class _ReportSpec:
    """A report builder with SQL expressions for each row's label and summary metric."""

    build: Callable[[], DataFrame]
    item: str
    figure: str = "claim_rate"

    def publish(self, path: str) -> DataFrame:
        report_df = overwrite_table(self.build(), path)
        return report_df.selectExpr(
            f"{self.item} AS item", f"double({self.figure}) AS figure"
        )


def run_profiler(
    spark: SparkSession, train: Input, score: Input, output_dir: str
) -> DataFrame:
    """Overwrite all nine report tables and return their summary metrics."""
    train, score = read_input(spark, train), read_input(spark, score)
    reports = {
        "dataset_overview": _ReportSpec(
            lambda: _overview(train, score), "dataset", "row_count"
        ),
        "claim_rate_by_year": _ReportSpec(
            lambda: _claim_rates_by_year(train), "snapshot_year"
        ),
        "claim_rate_by_coverage": _ReportSpec(
            lambda: _claim_rates_by_coverage(train), "coverage_type"
        ),
        "claim_rate_by_business": _ReportSpec(
            lambda: _claim_rates_by_business(train), "business_type"
        ),
        "claim_rate_by_risk_band": _ReportSpec(
            lambda: _claim_rates_by_risk_band(train), "risk_band"
        ),
        "target_correlations": _ReportSpec(
            lambda: _correlations(train), "feature", "correlation"
        ),
        "external_score_histogram": _ReportSpec(
            lambda: _histogram(train, score), "dataset || ':' || bin", "density"
        ),
        "post_outcome_availability": _ReportSpec(
            lambda: _post_outcome_null_rates(train, score),
            "column_name",
            "score_null_rate",
        ),
        "missingness_report": _ReportSpec(
            lambda: _missingness(train, score), "column_name", "train_null_rate"
        ),
    }
    writes = [
        partial(report.publish, child(output_dir, name))
        for name, report in reports.items()
    ]
    return labelled_union(
        "report", dict(zip(reports, run_concurrently(spark, *writes), strict=True))
    )


def _overview(train: DataFrame, score: DataFrame) -> DataFrame:
    tables = {TRAIN: with_target(train), SCORE: score}
    return labelled_union(
        "dataset",
        {name: profiling.overview(df.drop("row_no")) for name, df in tables.items()},
    )


def _claim_rates_by_year(train: DataFrame) -> DataFrame:
    year = year_label("snapshot_date").alias("snapshot_year")
    return profiling.claim_rates(with_target(train), [year]).orderBy("snapshot_year")


def _claim_rates_by_coverage(train: DataFrame) -> DataFrame:
    return profiling.claim_rates(with_target(train), ["coverage_type"]).orderBy(
        "coverage_type"
    )


def _claim_rates_by_business(train: DataFrame) -> DataFrame:
    business_type = normalize_text("business_type").alias("business_type")
    rates_df = profiling.claim_rates(with_target(train), [business_type])
    eligible_df = rates_df.filter(F.col("policies") >= MIN_BUSINESS_POLICIES)
    ranked_df = row_numbers(
        eligible_df, [F.desc_nulls_first("claim_rate"), "business_type"], "rate_rank"
    )
    return ranked_df.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def _claim_rates_by_risk_band(train: DataFrame) -> DataFrame:
    risk_band = bucketize(
        "risk_score_external", RISK_BAND_LIMITS, RISK_BAND_LABELS
    ).alias("risk_band")
    scored_df = with_target(train).dropna(subset="risk_score_external")
    return profiling.claim_rates(scored_df, [risk_band]).orderBy("risk_band")


def _correlations(train: DataFrame) -> DataFrame:
    imputed_df = with_target(train).withColumns(
        {c: finite_or_zero(c) for c in NUMERIC_COLUMNS}
    )
    return (
        profiling.correlations(
            imputed_df, [(name, "target") for name in NUMERIC_COLUMNS]
        )
        .selectExpr(
            "feature_a AS feature",
            "correlation",
            "abs(correlation) absolute_correlation",
        )
        .orderBy(F.desc_nulls_first("absolute_correlation"))
    )


def _histogram(train: DataFrame, score: DataFrame) -> DataFrame:
    build_histogram = partial(
        profiling.density_histogram, column="risk_score_external", bins=HISTOGRAM_BINS
    )
    return labelled_union(
        "dataset", {TRAIN: build_histogram(train), SCORE: build_histogram(score)}
    )


def _post_outcome_null_rates(train: DataFrame, score: DataFrame) -> DataFrame:
    return profiling.compare_null_rates(
        train.select(*POST_OUTCOME_COLUMNS), score.select(*POST_OUTCOME_COLUMNS)
    )


def _missingness(train: DataFrame, score: DataFrame) -> DataFrame:
    return (
        profiling.compare_null_rates(
            with_target(train).drop("row_no"), score.drop("row_no")
        )
        .filter("train_null_rate > 0 OR score_null_rate > 0")
        .orderBy(F.desc_nulls_first("train_null_rate"))
    )
