"""Reshape DataFrames so that a single aggregation can cover many columns or subsets."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bits in a bigint, excluding the sign bit.
MAX_CONDITION_BITS = 63


def unpivot_numeric(
    frame: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to long format: ``id_cols``, ``feature_no`` and a double ``value``.

    Grouping by index is much faster than by name; call ``restore_feature_names`` afterwards.
    """
    values = ", ".join(f"double({name})" for name in features)
    return frame.selectExpr(
        *id_cols, f"posexplode(array({values})) AS (feature_no, value)"
    )


def unpivot_categorical(
    frame: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical features to long format: ``id_cols``, ``feature_no`` and ``category``."""
    values = ", ".join(features)
    return frame.selectExpr(
        *id_cols, f"posexplode(array({values})) AS (feature_no, category)"
    )


def restore_feature_names(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with the corresponding ``feature`` name."""
    name_literals = ", ".join(f"'{name}'" for name in features)
    feature_expr = f"array({name_literals})[feature_no] AS feature"
    return frame.selectExpr(
        *(feature_expr if c == "feature_no" else c for c in frame.columns)
    )


def explode_by_condition(
    frame: DataFrame, conditions: Sequence[Column], output_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's 0-based index."""
    # Unlike the filter after the explode, this one can be pushed down to the scan.
    matched = frame.filter(reduce(or_, conditions))
    exploded = matched.select(
        "*", F.posexplode(F.array(*conditions)).alias(output_col, "_met")
    )
    return exploded.filter("_met").drop("_met")


def with_condition_bitmask(
    frame: DataFrame, conditions: Sequence[Column], output_col: str
) -> DataFrame:
    """Keep rows matching any condition and add a bitmask where bit ``n`` marks condition ``n``.

    Aggregating by the bitmask before ``explode_bitmask`` duplicates aggregates, not input rows.
    """
    bits = (
        F.when(condition, 1 << n).otherwise(0) for n, condition in enumerate(conditions)
    )
    return frame.filter(reduce(or_, conditions)).withColumn(
        output_col, sum(bits).cast("bigint")
    )


def explode_bitmask(frame: DataFrame, column: str) -> DataFrame:
    """Emit one row per set bit in ``column``, replacing the bitmask with the bit's index."""
    set_bits = (
        f"filter(sequence(0, length(bin({column})) - 1), n -> getbit({column}, n) = 1)"
    )
    return frame.withColumn(column, F.explode(F.expr(set_bits)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def labelled_union(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's key in ``frames``."""
    return union_all(
        frame.drop(label_col).select(F.lit(key).alias(label_col), "*")
        for key, frame in frames.items()
    )


def latest_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns; nulls sort lowest.

    Unlike a window function, an aggregate reduces hot keys map-side before the shuffle.
    """
    other_cols = [name for name in frame.columns if name not in (*key, *order)]
    latest = F.expr(f"max(struct({', '.join([*order, *other_cols])})) AS latest")
    return (
        frame.groupBy(*key)
        .agg(latest)
        .select(*key, "latest.*")
        .selectExpr(*frame.columns)
    )
