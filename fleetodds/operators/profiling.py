"""Descriptive statistics, each computed for all of its columns in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.constants import constant
from fleetodds.functions.dates import parse_strict_date
from fleetodds.functions.numbers import finite_or_null
from fleetodds.functions.text import quoted
from fleetodds.operators.joins import fill_missing_keys
from fleetodds.operators.reshape import restore_feature_names, unpivot_numeric
from fleetodds.operators.staging import create_local_dataframe


def claim_rates(frame: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Return each group's row count as ``policies`` and its ``claim_rate`` over labelled rows."""
    return frame.groupBy(*by).agg(
        F.count("*").alias("policies"), F.avg("target").alias("claim_rate")
    )


def claim_rate_cube(policies: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute claim rates for every subset of the dimensions; rolled-up dimensions are null."""
    # Pre-aggregate at the finest grain so the cube expands groups rather than individual policies.
    base_counts = policies.groupBy(*dimensions).agg(
        F.count("*").alias("rows"), F.sum("target").alias("claims")
    )
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.sum("rows").alias("policies"), F.sum("claims").alias("claiming_policies")
        )
        .withColumn("claim_rate", F.expr("claiming_policies / policies"))
    )


def overview(frame: DataFrame) -> DataFrame:
    """Return one row with the shape, snapshot date range and claim rate (if ``target`` exists)."""
    valid_date = parse_strict_date("snapshot_date")
    claim_rate = (
        F.avg("target") if "target" in frame.columns else F.lit(None).cast("double")
    )
    return frame.agg(
        F.count("*").alias("row_count"),
        F.lit(len(frame.columns)).alias("column_count"),
        F.min("snapshot_date").alias("min_snapshot"),
        F.max("snapshot_date").alias("max_snapshot"),
        F.min(valid_date).alias("first_valid_date"),
        F.max(valid_date).alias("last_valid_date"),
        claim_rate.alias("claim_rate"),
    )


def null_rates(frame: DataFrame, output_col: str) -> DataFrame:
    """Return the fraction of null values per ``column_name``, or null if the input is empty."""
    columns = [quoted(name) for name in frame.columns]
    rates = frame.selectExpr(
        *(f"try_divide(count(*) - count({c}), count(*)) {c}" for c in columns)
    )
    return rates.unpivot([], None, "column_name", output_col)


def compare_null_rates(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Compare each training column's null rate with its scoring null rate (null if missing)."""
    score_rates = F.broadcast(null_rates(score_df, "score_null_rate"))
    return null_rates(train_df, "train_null_rate").join(
        score_rates, "column_name", "left"
    )


def distribution_stats(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, min, max, mean, population standard deviation and skewness."""
    # Merging partial moments introduces rounding error, so detect constants from min and max.
    is_constant = "min(value) = max(value)"
    stats = (
        unpivot_numeric(frame, features)
        .groupBy("feature_no")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr(f"IF({is_constant}, 0, stddev_pop(value)) AS std_dev"),
            F.expr(f"IF({is_constant}, NULL, skewness(value)) AS skewness"),
        )
    )
    all_stats = fill_missing_keys(
        restore_feature_names(stats, features), "feature", features
    )
    return all_stats.fillna(0, ["value_count"])


def correlations(frame: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute each column pair's Pearson ``correlation`` over rows where both are non-null.

    ``pair_rows`` counts those rows. The correlation is null if either column is constant on them.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = [{"i": columns.index(a), "j": columns.index(b)} for a, b in pairs]
    # Spark's corr raises an error on a constant column when ANSI mode is on.
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    both_non_constant = "min(a) < max(a) AND min(b) < max(b)"
    pair_stats = (
        frame.selectExpr(
            f"array({', '.join(f'double({name})' for name in columns)}) AS row"
        )
        .select(
            "row", F.posexplode(constant(pair_indices, "array<struct<i int, j int>>"))
        )
        .selectExpr("pos AS pair", "row[col.i] AS a", "row[col.j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_rows"),
            F.expr(f"IF({both_non_constant}, {pearson}, NULL) AS r"),
        )
    )
    pair_names = create_local_dataframe(
        frame.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, feature_a string, feature_b string",
    )
    return pair_names.join(F.broadcast(pair_stats), "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "IF(abs(r) > 1, signum(r), r) AS correlation",
    )


def density_histogram(frame: DataFrame, column: str, bins: int) -> DataFrame:
    """Build an equal-width histogram of the column's finite values, including empty bins.

    Each bin includes its lower edge; the last bin also includes the maximum.
    """
    values = frame.select(finite_or_null(column).cast("double").alias("value")).dropna()
    count, low, high = values.selectExpr("count(*)", "min(value)", "max(value)").first()
    if not count:
        low = high = 0.0
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [low + i * width for i in range(bins)] + [high]
    # Compare against the edges instead of dividing by the width, so bins match the reported edges.
    cases = " ".join(
        f"WHEN value < {edge!r}D THEN {i}" for i, edge in enumerate(edges[1:])
    )
    bin_counts = values.groupBy(F.expr(f"CASE {cases} ELSE {bins - 1} END AS bin")).agg(
        F.count("*").alias("row_count")
    )
    bin_bounds = create_local_dataframe(
        frame.sparkSession,
        zip(range(bins if count else 0), edges, edges[1:]),
        "bin int, lower_edge double, upper_edge double",
    )
    histogram = bin_bounds.join(F.broadcast(bin_counts), "bin", "left").fillna(
        0, ["row_count"]
    )
    return histogram.withColumn(
        "density", F.try_divide("row_count", F.lit(count * width))
    )
