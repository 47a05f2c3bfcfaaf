"""Compute connected components from a table of links or from pairwise comparisons within groups."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.batches import run_bounds, rebatch_by_block
from fleetodds.operators.joins import lookup_join
from fleetodds.sources.scratch import Stage

# Takes a block's payloads and returns a function selecting the later members linked to a given one.
LinkPredicate = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(
    links: DataFrame, stage: Stage, links_per_task: int
) -> DataFrame:
    """Map each non-root node to its smallest reachable ``root``, from staged (``node``, ``root``) links.

    Each iteration contracts shards of about ``links_per_task`` links, which merges a node's roots,
    and then points every node at its root's root (pointer jumping). Links are sharded by their
    larger endpoint, so the many links that end at one root are distributed across all shards.
    """
    while True:
        n_shards = math.ceil(links.count() / links_per_task)
        shard = F.pmod(F.xxhash64(F.greatest("node", "root")), F.lit(max(n_shards, 1)))
        sharded = links.withColumn("shard", shard).groupBy("shard")
        forest = stage(sharded.applyInArrow(_contract_links, "node long, root long"))
        if n_shards <= 1:
            return forest
        parent_aggs = F.min("root").alias("above"), (
            F.min("root") < F.max("root")
        ).alias("is_forked")
        parents = stage(
            forest.groupBy("node").agg(*parent_aggs).withColumnRenamed("node", "root")
        )
        compressed = lookup_join(forest, parents.drop("is_forked"), ["root"])
        compressed = compressed.groupBy(
            "node", F.coalesce("above", "root").alias("root")
        )
        compressed = stage(compressed.agg((F.count("above") > 0).alias("has_moved")))
        links = compressed.drop("has_moved")
        if (
            compressed.filter("has_moved").isEmpty()
            and parents.filter("is_forked").isEmpty()
        ):
            return links


def group_layout(weight: Column, block_weight: int) -> list[Column]:
    """Return the aggregates that ``links_in_groups`` uses to split a group into blocks.

    The pivot is the member with the highest ``centrality``.
    """
    return [
        F.count("*").alias("n_rows"),
        F.count_if("is_anchor").alias("n_anchors"),
        F.least(F.ceil(F.sum(weight) / block_weight), F.count("*")).alias("n_blocks"),
        F.max_by("node", "centrality").alias("pivot"),
    ]


def links_in_groups(
    members: DataFrame, test: LinkPredicate, blocks_per_side: int, stage: Stage
) -> DataFrame:
    """Return (``node``, ``root``) links spanning exactly the components ``test`` forms in each group.

    ``members`` must have ``group``, ``node``, ``payload``, the ``group_layout`` columns, and
    ``is_anchor``, which must be true for at least one endpoint of every required link.

    The first pass connects each block independently, together with the pivot. This resolves a group
    of near-duplicates of any size in linear time. The second pass compares the members not connected
    to the pivot, or the anchors if there are fewer, against the rest of their group so that no link
    is missed, using ``blocks_per_side`` blocks on each side. A task emits at most one link per member.
    """
    n_blocks = F.col("n_blocks")
    hashed_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
    block_ids = F.when(
        F.col("node") == F.col("pivot"), _index_range(n_blocks)
    ).otherwise(hashed_block)
    first_pass = members.select(
        "*", F.explode(block_ids).alias("part"), F.lit(True).alias("probes")
    )
    first_pass = stage(_connect_parts(first_pass, test))
    links = first_pass.filter("node != root").select("node", "root")
    unmatched = first_pass.filter("is_stray").select("group", "node")
    if unmatched.isEmpty():
        return links
    second_pass = _connect_parts(
        _pair_unmatched_with_members(members, unmatched, blocks_per_side, stage), test
    )
    return links.union(
        stage(second_pass.filter("node != root").select("node", "root").distinct())
    )


def _pair_unmatched_with_members(
    members: DataFrame, unmatched: DataFrame, blocks_per_side: int, stage: Stage
) -> DataFrame:
    """Pair each bucket of a group's unmatched members or anchors with each bucket of all its members."""
    counts = stage(unmatched.groupBy("group").agg(F.count("*").alias("n_strays")))
    flagged = lookup_join(
        members.filter("n_anchors > 0"), counts, ["group"], "inner"
    ).join(unmatched.withColumn("is_stray", F.lit(True)), ["group", "node"], "left")
    n_member_buckets = F.ceil(F.col("n_blocks") / blocks_per_side)
    n_probe_buckets = F.ceil(
        F.expr("least(n_strays, n_anchors) / n_rows * n_blocks") / blocks_per_side
    )
    is_probe = F.expr("IF(n_anchors < n_strays, is_anchor, is_stray)")
    member_bucket, probe_bucket = (
        F.pmod(F.xxhash64("node"), count)
        for count in (n_member_buckets, n_probe_buckets)
    )

    def assign_part(
        probe_bucket_id: Column, member_bucket_id: Column, is_probe_side: bool
    ) -> Column:
        return F.struct(
            F.xxhash64(probe_bucket_id, member_bucket_id).alias("part"),
            F.lit(is_probe_side).alias("probes"),
        )

    member_parts = F.transform(
        _index_range(n_probe_buckets),
        lambda bucket: assign_part(bucket, member_bucket, False),
    )
    probe_parts = F.transform(
        _index_range(n_member_buckets),
        lambda bucket: assign_part(probe_bucket, bucket, True),
    )
    assignments = F.when(is_probe, F.concat(member_parts, probe_parts)).otherwise(
        member_parts
    )
    return flagged.select("*", F.inline(assignments))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _connect_parts(assigned_members: DataFrame, test: LinkPredicate) -> DataFrame:
    rows = assigned_members.select(
        F.xxhash64("group", "part").alias("block"),
        F.octet_length("payload").alias("weight"),
        (F.col("node") == F.col("pivot")).alias("is_pivot"),
        (F.col("n_blocks") > 1).alias("is_split"),
        *("probes", "group", "node", "payload"),
    )
    sort_keys = "block", F.desc("probes"), F.desc("is_pivot"), "node"
    sorted_rows = rows.repartition("block").sortWithinPartitions(*sort_keys)
    schema = "group long, node long, root long, is_stray boolean"
    return sorted_rows.mapInArrow(partial(_connect_blocks, test), schema)


def _connect_blocks(
    test: LinkPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_block(batches):
        nodes = batch["node"].to_numpy()
        payloads = batch["payload"]
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        is_unmatched = batch["is_split"].to_numpy(zero_copy_only=False).copy()
        for start, stop in pairwise(run_bounds(batch["block"].to_numpy())):
            block_roots = roots[start:stop]
            _union_linked_members(
                block_roots,
                np.count_nonzero(is_probe[start:stop]),
                test(payloads[start:stop]),
            )
            is_unmatched[start:stop] &= block_roots != block_roots[0]
        columns = {
            "group": batch["group"],
            "node": nodes,
            "root": roots,
            "is_stray": is_unmatched,
        }
        yield pa.record_batch(columns)


def _union_linked_members(
    roots: np.ndarray, n_probes: int, find_linked: Callable
) -> None:
    """Compare each probe with later members of other components, merging matching roots in place."""
    for probe in range(n_probes):
        candidates = np.flatnonzero(roots[probe:] != roots[probe]) + probe
        if len(candidates) and len(matches := find_linked(probe, candidates)):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()


def _contract_links(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])
