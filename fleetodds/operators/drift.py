"""Drift detection against the training data.

A *baseline* summarizes the training data and can be persisted, so later checks don't need that
data. ``by`` columns group only the scoring rows, and every group is compared to the same baseline.
``within`` columns group both datasets, and each group is compared to its own baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.stability import (
    bin_index,
    bin_shares,
    population_stability_index,
)
from fleetodds.operators.categories import category_counts
from fleetodds.operators.joins import join_on_group_keys, lookup_join, fill_missing_keys
from fleetodds.operators.quantiles import exact_quantiles, bounded_error_quantiles
from fleetodds.operators.reshape import restore_feature_names, unpivot_numeric
from fleetodds.operators.staging import create_local_dataframe, materialize
from fleetodds.schema import MISSING
from fleetodds.settings import DEFAULTS, Settings


def numeric_baseline(
    training_df: DataFrame,
    features: Sequence[str],
    within: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute each feature's ``quantiles``, bin ``edges`` (distinct quantiles) and histogram.

    The counts ``training_rows``, ``training_values`` (non-null) and ``training_bins`` are exact
    even with a nonzero ``rank_error``. Fewer than three edges produce a single bin.
    The baseline must be used with the same settings it was built with.
    """
    long_df = unpivot_numeric(training_df, features, within)
    keys = [*within, "feature_no"]
    if rank_error:
        quantiles_df = bounded_error_quantiles(
            long_df, keys, settings.drift_bins, rank_error
        )
    else:
        quantiles_df = exact_quantiles(long_df, keys, settings.drift_bins)
    cum_counts = (
        "slice(distinct_quantiles.below, 2, greatest(size(distinct_quantiles) - 2, 0))"
    )
    baseline_df = (
        restore_feature_names(quantiles_df, features)
        .withColumn("distinct_quantiles", F.array_distinct("quantiles"))
        .selectExpr(
            *within,
            "feature",
            "quantiles.value AS quantiles",
            "distinct_quantiles.value AS edges",
            "row_count AS training_rows",
            "value_count AS training_values",
            f"""zip_with({cum_counts} || array(value_count), array(0L) || {cum_counts},
                         (through, before) -> through - before) AS training_bins""",
        )
    )
    if within:
        return materialize(baseline_df)
    rows_by_feature = {row.feature: row for row in baseline_df.collect()}
    rows = [rows_by_feature.get(name, (name, [], [], 0, 0, [0])) for name in features]
    return create_local_dataframe(training_df.sparkSession, rows, baseline_df.schema)


def binned_values(
    df: DataFrame,
    baseline_df: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    within: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply ``unpivot_numeric`` and assign each value a ``bin`` using the baseline's edges."""
    long_df = unpivot_numeric(df, features, [*passthrough_cols, *within])
    feature_index = f"find_in_set(feature, '{','.join(features)}') - 1 AS feature_no"
    edges_df = baseline_df.selectExpr(*within, feature_index, "edges")
    if within:
        long_df = lookup_join(long_df, edges_df, [*within, "feature_no"])
    else:
        # The baseline has one row per feature, so it is safe to broadcast.
        long_df = long_df.join(F.broadcast(edges_df), "feature_no", "left")
    return long_df.withColumn(
        "bin", bin_index("value", "edges", settings.drift_bins)
    ).drop("edges")


def count_bins(
    df: DataFrame,
    baseline_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute scoring row, non-null and bin counts per group and feature. Supports streaming."""
    bin_counts = ", ".join(f"count_if(bin = {i})" for i in range(settings.drift_bins))
    counts_df = (
        binned_values(df, baseline_df, features, by, within, settings)
        .groupBy(*by, *within, "feature_no")
        .agg(
            F.expr("count(*) AS scoring_rows"),
            F.expr("count(value) AS scoring_values"),
            F.expr(f"array({bin_counts}) AS scoring_bins"),
        )
    )
    return restore_feature_names(counts_df, features)


def with_stability(counts_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add bin shares, missing rates, the population stability index (PSI) and an ``alert`` flag.

    Requires ``edges`` and the training and scoring counts. The PSI is null if either dataset has
    no values, and 0 if there is only one bin.
    """
    for dataset in ("training", "scoring"):
        used_bins = f"slice({dataset}_bins, 1, greatest(size(edges) - 1, 1))"
        missing_rate = f"try_divide({dataset}_rows - {dataset}_values, {dataset}_rows)"
        counts_df = counts_df.withColumns(
            {
                f"{dataset}_values": F.zeroifnull(f"{dataset}_values"),
                f"{dataset}_shares": bin_shares(used_bins, f"{dataset}_values"),
                f"{dataset}_missing_rate": F.expr(missing_rate),
            }
        )
    is_comparable = F.expr("training_values > 0 AND scoring_values > 0")
    psi = F.when(
        is_comparable, population_stability_index("training_shares", "scoring_shares")
    )
    alert = F.expr(
        f"(population_stability_index >= {settings.drift_alert_level!r}D) IS TRUE"
    )
    return counts_df.withColumn("population_stability_index", psi).withColumn(
        "alert", alert
    )


def numeric_stability(
    baseline_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the ``with_stability`` metrics for each feature and group of scoring rows."""
    counts_df = count_bins(scoring_df, baseline_df, features, by, within, settings)
    if within:
        joined_df = join_on_group_keys(
            counts_df, baseline_df, [*within, "feature"], "left"
        )
    elif by:
        joined_df = counts_df.join(F.broadcast(baseline_df), "feature")
    else:
        # Every feature is reported, even if there are no scoring rows.
        joined_df = baseline_df.join(F.broadcast(counts_df), "feature", "left")
    return with_stability(joined_df, settings)


def category_baseline(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count ``training_policies`` per feature and category, treating null as a category."""
    counts_df = _counts_with_missing(training_df, features)
    return counts_df.withColumnRenamed("policies", "training_policies")


def new_categories(
    baseline_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count ``policies`` for each ``feature`` and ``category`` not seen in training."""
    return _counts_with_missing(scoring_df, features).join(
        baseline_df, ["feature", "category"], "anti"
    )


def category_drift(
    baseline_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``total_variation_distance`` and ``new_scoring_categories`` per group and feature.

    The distance is null if either dataset is empty. The ``by`` columns must have low cardinality,
    such as months.
    """
    keys = [*by, "feature"]
    counts_df = materialize(_counts_with_missing(scoring_df, features, by))
    # Both totals have one row per group and feature, so they can be broadcast.
    scoring_totals_df = counts_df.groupBy(*keys).agg(
        F.expr("sum(policies) AS scoring_rows")
    )
    training_totals_df = baseline_df.groupBy("feature").agg(
        F.expr("sum(training_policies) AS training_rows")
    )
    share_diff = (
        "abs(policies / scoring_rows - coalesce(training_policies, 0) / training_rows)"
    )
    # Categories absent from a scoring group contribute their full training share.
    absent_share = "(max(training_rows) - coalesce(sum(training_policies), 0)) / max(training_rows)"
    unseen_category = "IF(training_policies IS NULL, category, NULL)"
    drift_df = (
        counts_df.join(baseline_df, ["feature", "category"], "left")
        .join(F.broadcast(scoring_totals_df), keys)
        .join(F.broadcast(training_totals_df), "feature", "left")
        .groupBy(*keys)
        .agg(
            F.expr(f"(sum({share_diff}) + {absent_share}) / 2 AS distance"),
            F.expr(f"sort_array(collect_list({unseen_category})) AS unseen"),
        )
    )
    return (
        drift_df if by else fill_missing_keys(drift_df, "feature", features)
    ).selectExpr(
        *keys,
        "IF(distance > 1, 1, distance) AS total_variation_distance",
        "coalesce(unseen, array()) AS new_scoring_categories",
    )


def _counts_with_missing(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return category_counts(
        df.select(*by, *features).fillna(MISSING, features), features, by
    )
