"""Per-group quantiles without a full sort.

Spark's ``percentile`` collects all distinct values of a group in one task. Instead, the first pass
here counts values in narrow *buckets* to locate the few that contain a target rank. Later passes
refine only those: oversized buckets are split again, and the rest are resolved into their distinct
values. Two passes usually handle about ten million rows per group, and four handle trillions.

Each bucket has ``low`` and ``high`` bounds, a ``size``, the count of values ``below`` it, and its
group's ``totals``. The input column ``value`` must be finite or null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.numbers import log_bucket_index
from fleetodds.operators.joins import MAX_BROADCAST_BYTES, lookup_join, total_bytes
from fleetodds.operators.reshape import explode_bitmask
from fleetodds.operators.staging import materialize

# Maximum number of values from one bucket to sort in a single task.
MAX_SORTED_VALUES = 1_000_000

# Maximum number of values per group that an aggregate may collect in memory.
MAX_COLLECTED_VALUES = 1000

# First-pass resolutions: coarse is cheap, while fine rarely needs a second pass for estimates.
_COARSE_GRID = 64
_FINE_GRID = 8192

_SPLITS_PER_BUCKET = 4096

_BUCKET_AGGREGATES = ("count(value) AS size", "min(value) AS low", "max(value) AS high")


def exact_quantiles(
    values: DataFrame, by: Sequence[str], parts: int, bits: str | None = None
) -> DataFrame:
    """Compute the exact quantiles that divide each group into ``parts`` equal-frequency bins.

    ``quantiles`` runs from minimum to maximum and is empty for all-null groups. Each element has
    the linearly interpolated ``value`` and the number of values ``below`` it. The first pass also
    yields ``row_count``, the non-null ``value_count``, ``mean`` and the population ``variance``.

    For overlapping groups, ``bits`` names a bitmask column in ``by`` with bit ``n`` set if the
    value belongs to group ``n``. In the result, that column holds the group index.
    """
    buckets = _refine_buckets(
        values, by, parts, _COARSE_GRID, rank_error=0.0, bits=bits
    )
    value = f"q.lower.low + (q.upper.low - q.lower.low) * q.remainder / {parts}"
    below = f"IF({value} > q.lower.low, q.upper.below, q.lower.below)"
    return _extract_quantiles(buckets, by, parts, value, below)


def bounded_error_quantiles(
    values: DataFrame, by: Sequence[str], parts: int, rank_error: float
) -> DataFrame:
    """Approximate ``exact_quantiles`` within a relative ``rank_error``, usually in one pass.

    Each quantile is an input value. The minimum, maximum and all counts remain exact, except for
    the count below the maximum.
    """
    buckets = _refine_buckets(values, by, parts, _FINE_GRID, rank_error)
    value = f"IF(q.k = {parts}, q.lower.high, q.lower.low)"
    return _extract_quantiles(buckets, by, parts, value, below="q.lower.below")


def exact_medians(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per group for high-cardinality, possibly skewed keys.

    Bucket refinement isn't worth the overhead for small groups, so they use Spark's ``median``.
    """
    group_sizes = values.groupBy(*by).agg(F.expr("count(*) AS size"))
    large_groups = materialize(
        group_sizes.filter(f"size > {MAX_COLLECTED_VALUES}").select(*by)
    )
    flagged = lookup_join(values, large_groups.withColumn("is_large", F.lit(True)), by)
    small_groups = flagged.filter("is_large IS NULL").repartition(*by).groupBy(*by)
    large_group_quantiles = exact_quantiles(flagged.filter("is_large"), by, 2)
    return small_groups.agg(F.median("value").alias("median")).unionByName(
        large_group_quantiles.selectExpr(*by, "get(quantiles, 1).value AS median")
    )


def _refine_buckets(
    values: DataFrame,
    by: Sequence[str],
    parts: int,
    resolution: int,
    rank_error: float,
    bits: str | None = None,
) -> DataFrame:
    """Refine the buckets at target ranks until each is single-valued or within ``rank_error``."""
    values = values.select(
        *by, "value", log_bucket_index("value", resolution).alias("cell")
    )
    needs_split = f"(low < high AND size > {rank_error!r}D * totals.value_count)"
    buckets = _filter_quantile_buckets(_build_initial_buckets(values, by, bits), parts)
    has_oversized_bucket = True
    while has_oversized_bucket:
        buckets = materialize(
            buckets.withColumn("span_no", F.monotonically_increasing_id())
        )
        unresolved = buckets.filter(needs_split)
        max_bucket_size, bucket_bytes = unresolved.select(
            F.max("size"), total_bytes()
        ).first()
        if max_bucket_size is None:
            break
        has_oversized_bucket = max_bucket_size > MAX_SORTED_VALUES
        sub_buckets = _split_buckets(values, unresolved, bucket_bytes, by, bits)
        resolved = buckets.filter(f"NOT {needs_split}").drop("span_no")
        buckets = resolved.unionByName(_filter_quantile_buckets(sub_buckets, parts))
    return buckets


def _build_initial_buckets(
    values: DataFrame, by: Sequence[str], bits: str | None
) -> DataFrame:
    """Build one bucket per group and grid cell."""
    moments = ("count(*) AS rows", "sum(value) AS total", "var_pop(value) AS spread")
    cells = values.groupBy(*by, "cell").agg(*map(F.expr, _BUCKET_AGGREGATES + moments))
    if bits:
        cells = _merge_partial_cells(explode_bitmask(cells, bits), by)
    # The number of grid cells bounds the size of each window partition.
    running_window = f"PARTITION BY {', '.join(by)} ORDER BY cell"
    group_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    sum_squares = (
        f"sum(size * (spread + pow(total / size - mean, 2))) OVER ({group_window})"
    )
    return cells.selectExpr(
        "*",
        f"sum(size) OVER ({running_window}) - size AS below",
        f"sum(rows) OVER ({group_window}) AS row_count",
        f"sum(size) OVER ({group_window}) AS value_count",
        f"sum(total) OVER ({group_window}) / sum(size) OVER ({group_window}) AS mean",
    ).selectExpr(
        *by,
        "cell",
        "size",
        "low",
        "high",
        "below",
        f"struct(row_count, value_count, mean, {sum_squares} / value_count AS variance) AS totals",
    )


def _merge_partial_cells(partial_cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per group and cell."""
    window = f"OVER (PARTITION BY {', '.join(by)}, cell)"
    mean_delta = F.expr(
        f"try_divide(total, size) - try_divide(sum(total) {window}, sum(size) {window})"
    )
    return (
        partial_cells.repartition(*by)
        .withColumn("gap", mean_delta)
        .groupBy(*by, "cell")
        .agg(
            *(F.sum(name).alias(name) for name in ("size", "rows", "total")),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr("try_divide(sum(size * (spread + gap * gap)), sum(size)) AS spread"),
        )
    )


def _split_buckets(
    values: DataFrame,
    buckets: DataFrame,
    bucket_bytes: int,
    by: Sequence[str],
    bits: str | None,
) -> DataFrame:
    """Split each bucket, aggregating by ``span_no`` before joining the bucket metadata back."""
    join_keys = [name for name in (*by, "cell") if name != bits]
    bounds = buckets.selectExpr(
        *join_keys, "span_no", "size", "low", "high", f"{bits or 0} AS bit"
    )
    candidates = lookup_join(values, bounds, join_keys, "inner", bucket_bytes)
    in_group = f"getbit({bits}, bit) = 1" if bits else "true"
    bucket_values = candidates.filter(f"{in_group} AND value >= low AND value <= high")
    sub_bucket_key = f"""IF(size <= {MAX_SORTED_VALUES}, value,
                  floor((value - low) / (high - low) * {_SPLITS_PER_BUCKET})) AS part"""
    sub_buckets = (
        bucket_values.groupBy("span_no", F.expr(sub_bucket_key))
        .agg(*map(F.expr, _BUCKET_AGGREGATES))
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY span_no ORDER BY part) - size AS before"
        )
    )
    metadata = buckets.select("span_no", *by, "cell", "totals", "below")
    can_broadcast = bucket_bytes <= MAX_BROADCAST_BYTES
    joined = sub_buckets.join(
        F.broadcast(metadata) if can_broadcast else metadata, "span_no"
    )
    return joined.withColumn("below", F.expr("below + before")).drop(
        "span_no", "part", "before"
    )


def _filter_quantile_buckets(buckets: DataFrame, parts: int) -> DataFrame:
    """Keep buckets less than one rank away from a quantile, plus those of all-null groups.

    Quantile ``k`` is at rank ``k * max_rank / parts``. Only the last quantile before the next
    bucket needs checking. Ranks are scaled by ``parts`` to use exact integer arithmetic.
    """
    max_rank = "greatest(totals.value_count - 1, 1)"
    k = f"((below + size) * {parts} - 1) DIV {max_rank}"
    has_target_rank = f"size > 0 AND ({k}) * {max_rank} > (below - 1) * {parts}"
    return buckets.filter(f"totals.value_count = 0 OR ({has_target_rank})")


def _extract_quantiles(
    buckets: DataFrame, by: Sequence[str], parts: int, value: str, below: str
) -> DataFrame:
    """Compute each quantile from the one or two buckets around its rank.

    The SQL expressions ``value`` and ``below`` can reference a struct ``q`` with the quantile index
    ``k``, its ``lower`` and ``upper`` buckets, and ``remainder``, the fractional part of its rank
    in units of ``1 / parts``.
    """
    scaled_rank = "(totals.value_count - 1) * k"
    neighbours = f"""transform(sequence(0, {parts}), k -> named_struct(
        'k', k,
        'lower', array_max(filter(spans, s -> s.below <= ({scaled_rank}) DIV {parts})),
        'upper', array_max(filter(spans, s -> s.below <= ({scaled_rank} + {parts - 1}) DIV {parts})),
        'remainder', {scaled_rank} % {parts}))"""
    quantiles = f"transform({neighbours}, q -> named_struct('value', {value}, 'below', {below}))"
    grouped = buckets.groupBy(*by).agg(
        F.expr("first(totals) AS totals"),
        F.expr("collect_list(struct(below, low, high)) AS spans"),
    )
    quantiles_or_empty = (
        f"IF(totals.value_count = 0, array(), {quantiles}) AS quantiles"
    )
    return grouped.selectExpr(*by, "totals.*", quantiles_or_empty)
