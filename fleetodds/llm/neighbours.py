"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Rows are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. Each task searches one shard for one query block and emits only that shard's top-k rows
per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetodds.llm.vantage_tree import TreeSearch, VantagePointTree
from fleetodds.sources.scratch import stage_table

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class TreeSettings:
    """Search settings. A ``relaxation`` of 1 is exact; larger values prune more and lower recall.

    Relaxed search only bounds distances on the tree's sphere, not inner products or recall. A
    single large-norm vector makes those distances nearly equal within its shard, causing most
    neighbours to be missed, so use it only for vectors with similar norms.
    """

    relaxation: float = 1.0
    leaf_size: int = 128
    shard_rows: int = 16_384
    block_queries: int = 2_048

    def __post_init__(self):
        if (
            min(self.relaxation, self.leaf_size, self.shard_rows, self.block_queries)
            < 1
        ):
            raise ValueError("the relaxation and all sizes must be at least 1")


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query excludes the
    row with its own id, and returns all other rows if there are fewer than ``k``. Scores are
    computed in double precision on the original vectors, with ties broken by ascending id. With the
    default settings the search is exact regardless of vector norms.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. For duplicate ids, the lexicographically smallest vector is kept. Only
    vectors of the same dimension are compared. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = stage_table(_clean_vectors(rows))
    queries = stage_table(_clean_vectors(queries))
    n_shards = max(math.ceil(rows.count() / settings.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)
    group_keys = "length", "shard", "block"
    grouped_rows = _partition_and_replicate(
        rows, "shard", n_shards, "block", n_blocks
    ).groupBy(*group_keys)
    grouped_queries = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(*group_keys)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        query_ids, query_vectors = _as_arrays(block)
        tree = VantagePointTree(*_as_arrays(shard), settings.leaf_size)
        top_k = TreeSearch(tree, query_ids, query_vectors, k, settings.relaxation)
        columns = np.repeat(query_ids, k), top_k.ids.ravel(), top_k.scores.ravel()
        return pa.table(list(columns), schema=_NEIGHBOUR_SCHEMA).filter(
            top_k.scores.ravel() > -np.inf
        )

    candidates = grouped_rows.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each vector a hash partition and replicate it to every partition of the other side."""
    return vectors.select(
        "*",
        F.size("embedding").alias("length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return table["vec_id"].to_numpy(), np.asfortranarray(values.reshape(len(table), -1))
