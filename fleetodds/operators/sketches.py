"""Single-pass approximations with known error, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetodds.functions.numbers import log_bucket_index
from fleetodds.functions.text import quoted
from fleetodds.operators.joins import join_on_group_keys, lookup_join
from fleetodds.operators.metrics import classification_metrics
from fleetodds.operators.staging import materialize

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_BITS = 15

_AUC_CELL_RESOLUTION = 2048


def approx_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each group's exact ``value_count`` and quantile ``estimates`` for ``value``."""
    percentiles = ", ".join(f"{p!r}D" for p in probabilities)
    # Target half the allowed error to leave a margin for the sketch's rank rounding.
    accuracy = math.ceil(2 / rank_error)
    return values.groupBy(*by).agg(
        F.expr("count(value) AS value_count"),
        F.expr(
            f"approx_percentile(value, array({percentiles}), {accuracy}) AS estimates"
        ),
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count ``filled_rows`` and ``distinct_estimate`` per column."""

    def build_counts_expr(name: str) -> str:
        sketch = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_HLL_BITS})"
        )
        estimate = f"least(hll_sketch_estimate({sketch}), count({name}))"
        return f"struct(count({name}) AS filled_rows, {estimate} AS distinct_estimate) AS {name}"

    wide_counts = df.selectExpr(
        *(build_counts_expr(quoted(name)) for name in df.columns)
    )
    return wide_counts.unpivot([], None, "column_name", "counts").select(
        "column_name", "counts.*"
    )


def approx_auc(values: DataFrame, by: Sequence[str], max_error: float) -> DataFrame:
    """Return each group's exact class counts and the ``roc_auc`` of ``value`` within ``max_error``.

    Values in the same cell of a fine grid are treated as ties. Only pairs within a cell that has
    multiple distinct values contribute error, at most 0.5 each, so the same pass also yields an
    error bound. Groups whose bound exceeds ``max_error`` are recomputed exactly.
    """
    cell = log_bucket_index("value", _AUC_CELL_RESOLUTION).alias("cell")
    cells = values.groupBy(*by, cell).agg(
        F.expr("count_if(target = 1 AND value IS NOT NULL) AS pos"),
        F.expr("count_if(target = 0 AND value IS NOT NULL) AS neg"),
        F.expr("min(value) < max(value) AS mixed"),
    )
    pair_count = "double(sum(pos)) * sum(neg)"
    estimates = materialize(
        cells.withColumn(
            "neg_so_far", F.sum("neg").over(Window.partitionBy(*by).orderBy("cell"))
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(pos) AS positives"),
            F.expr("sum(neg) AS negatives"),
            F.expr(
                f"try_divide(sum(pos * (neg_so_far - neg / 2)), {pair_count}) AS roc_auc"
            ),
            F.expr(
                f"sum(IF(mixed, pos / 2 * neg, 0)) > {max_error!r}D * {pair_count} AS too_coarse"
            ),
        )
    )
    fallback_groups = estimates.filter("too_coarse").drop("roc_auc")
    if not fallback_groups.isEmpty():
        fallback_values = lookup_join(values, fallback_groups, by, "semi")
        exact_auc = classification_metrics(
            fallback_values, by, ["roc_auc"], "value"
        ).drop("policy_count")
        recomputed = join_on_group_keys(fallback_groups, exact_auc, by, "inner")
        estimates = estimates.filter("NOT too_coarse").unionByName(recomputed)
    return estimates.drop("too_coarse")
