"""Row numbers and running totals over groups of any size.

A window function sends each group to a single task. These operators instead range-partition rows by
the sort order, process each partition independently, and offset it by the total of the preceding
partitions. The partitions are materialized because Spark resamples range boundaries every time a
plan is executed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetodds.operators.joins import join_on_group_keys
from fleetodds.operators.staging import materialize

# Runs of up to this many rows are never treated as skewed, however small the other runs are.
MAX_RUN_ROWS = 1_000_000


def row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    by: Sequence[str] = (),
    size_into: str | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, optionally adding the group's size.

    ``order`` should end in a unique column: tied rows share a partition and are numbered in
    arbitrary order.

    Alternatively, set ``in_runs`` if tied rows are contiguous within one partition, like the rows
    of a file split. They then keep their input order, and each such run is used as is, without
    range partitioning. This requires an ascending sort order and far fewer runs than rows.
    """
    if in_runs:
        ordered = df.withColumn("_run", F.struct(*order))
        run_key = ["_run"]
    else:
        ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        run_key = []
    keys = [*run_key, "_piece"]
    position_exprs = (
        "spark_partition_id() AS _piece",
        "monotonically_increasing_id() AS _place",
    )
    staged = materialize(ordered.selectExpr("*", *position_exprs))
    sizes = _aggregate_by_partition(
        staged, [*run_key, *by], "count(*) AS rows", "max(_place) AS last_place"
    )
    if in_runs:
        sizes = materialize(sizes).coalesce(1)
        if _has_oversized_partition(sizes):
            staged = staged.repartition("_place")
    ordered_window = f"{_group_window(by)} ORDER BY {', '.join(keys)}"
    offsets = sizes.selectExpr(
        *keys,
        *by,
        f"sum(rows) OVER ({ordered_window}) - last_place AS _shift",
        f"sum(rows) OVER ({_group_window(by)}) AS _size",
    )
    # Broadcast only when ungrouped (one offset per partition or run); groups make it unbounded.
    joined = join_on_group_keys(
        staged, offsets if by else F.broadcast(offsets), [*keys, *by], "inner"
    )
    numbered = joined.withColumn(output_col, F.expr("_place + _shift"))
    if size_into:
        numbered = numbered.withColumn(size_into, F.col("_size"))
    return numbered.drop(*keys, "_place", "_shift", "_size")


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    amount_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<amount>``, which includes the current row, and the group's ``total_<amount>``.

    The sort key must be unique within each group.
    """
    partitioned = df.repartitionByRange(*by, *order)
    staged = materialize(partitioned.withColumn("_piece", F.spark_partition_id()))
    group = _group_window(by)
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = (
        _aggregate_by_partition(
            staged, by, *(f"sum({name}) AS {name}" for name in amount_cols)
        )
        .selectExpr(
            "_piece",
            *by,
            f"count(*) OVER ({group}) AS _pieces",
            *(
                f"sum({c}) OVER ({group} ORDER BY _piece) - {c} AS running_{c}"
                for c in amount_cols
            ),
            *(f"sum({c}) OVER ({group}) AS total_{c}" for c in amount_cols),
        )
        .filter("_pieces > 1")
    )
    window = Window.partitionBy(*by, "_piece").orderBy(*order)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {}
    for name in amount_cols:
        totals[f"running_{name}"] = F.zeroifnull(f"running_{name}") + F.sum(name).over(
            cumulative
        )
        totals[f"total_{name}"] = F.coalesce(
            f"total_{name}", F.sum(name).over(unbounded)
        )
    # Hashing the partition IDs would assign several partitions to some tasks and none to others.
    max_partition_id = max(
        (row["_piece"] for row in staged.select("_piece").tail(1)), default=0
    )
    repartitioned = staged.repartitionById(max_partition_id + 1, "_piece")
    joined = join_on_group_keys(
        repartitioned, F.broadcast(offsets), ["_piece", *by], "left"
    )
    return joined.withColumns(totals).drop("_piece", "_pieces")


def _aggregate_by_partition(
    pieces: DataFrame, by: Sequence[str], *aggregates: str
) -> DataFrame:
    return pieces.groupBy("_piece", *by).agg(*map(F.expr, aggregates))


def _has_oversized_partition(sizes: DataFrame) -> bool:
    """Check for a skewed run, such as a large unsplittable file, that would delay later stages."""
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows, total_rows = sizes.select(F.max("rows"), F.sum("rows")).first()
    return total_rows is not None and max_rows > max(
        MAX_RUN_ROWS, 2 * total_rows / num_partitions
    )


def _group_window(by: Sequence[str]) -> str:
    """Build the window clause for a group's partial aggregates (at most one row per partition)."""
    return f"PARTITION BY {', '.join(by) or '_piece >= 0'}"
