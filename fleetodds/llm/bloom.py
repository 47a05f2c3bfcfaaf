"""Bloom filters for finding candidate duplicate digests without shuffling their rows.

One filter holds the bits that were set at least once, another those set at least twice. A
duplicated digest has all its bits in the second filter, even if its copies span partitions.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetodds.llm.batches import (
    GOLDEN_GAMMA,
    is_duplicated,
    to_bytes_list,
    mix64,
    utf8_bytes,
)
from fleetodds.sources.scratch import Stage, bucketed_table

# With four hash functions, this gives a false positive rate of about 1%.
_BITS_PER_DIGEST = 10
_NUM_HASHES = 4

# Number of tasks that build unsharded filters, and the slice size used to merge them.
_NUM_BUILD_TASKS = 8
_SLICE_BYTES = 2**16

# Sharded filters: digests per shard, and rows per co-located block.
_DIGESTS_PER_SHARD = 2**20
_ROWS_PER_BLOCK = 2**19
_MAX_BUCKETS = 100_000


def find_duplicate_candidates(
    df: DataFrame, max_filter_bytes: int, stage: Stage
) -> DataFrame:
    """Stage the rows of a materialized table whose 32-byte ``digest`` may be duplicated.

    There are no false negatives. The seen-twice filter is broadcast if it fits in
    ``max_filter_bytes``. Larger filters are sharded across tasks with the same false positive rate.
    """
    n_rows = df.count()
    if _filter_size_bytes(n_rows) > max_filter_bytes:
        return _probe_sharded_filters(df, n_rows, stage)
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(df, _filter_size_bytes(n_rows))
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                _might_contain(broadcast_filter.value, _digest_seeds(batch["digest"]))
            )

    return stage(df.mapInArrow(filter_candidates, df.schema))


def _build_duplicate_filter(df: DataFrame, size: int) -> np.ndarray:
    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = _build_filters(
            (_digest_seeds(batch["digest"]) for batch in batches), size
        )
        for start in range(0, size, _SLICE_BYTES):
            slices = (
                [bits[start : start + _SLICE_BYTES].tobytes()] for bits in filters
            )
            yield pa.record_batch([[start], *slices], names=["start", "once", "twice"])

    digests = df.select("digest").coalesce(_NUM_BUILD_TASKS)
    parts = digests.mapInArrow(
        build_partial_filters, "start long, once binary, twice binary"
    )
    merged = (
        parts.groupBy("start")
        .applyInArrow(_merge_filters, "start long, twice binary")
        .toArrow()
    )
    return np.frombuffer(
        b"".join(to_bytes_list(merged.sort_by("start")["twice"])), np.uint8
    )


def _merge_filters(parts: pa.Table) -> pa.Table:
    seen_once = seen_twice = np.uint8(0)
    for part in zip(
        to_bytes_list(parts["once"]), to_bytes_list(parts["twice"]), strict=True
    ):
        part_once, part_twice = (np.frombuffer(bits, np.uint8) for bits in part)
        seen_twice = seen_twice | part_twice | (seen_once & part_once)
        seen_once = seen_once | part_once
    return pa.table({"start": parts["start"][:1], "twice": [seen_twice.tobytes()]})


def _probe_sharded_filters(df: DataFrame, n_rows: int, stage: Stage) -> DataFrame:
    """Probe the filter shards with each block's digests, without shuffling the block's rows.

    A probe is an eight-byte digest prefix. Probes are deduplicated within each block.
    """
    n_shards = n_rows // _DIGESTS_PER_SHARD + 1

    def build_probes(block: pa.Table) -> pa.Table:
        seeds = np.unique(_digest_seeds(block["digest"].combine_chunks()))
        block_ids = np.full(len(seeds), block["block"][0].as_py())
        return pa.table({"shard": seeds % n_shards, "block": block_ids, "seed": seeds})

    def probe_shard(probes: pa.Table) -> pa.Table:
        seeds = probes["seed"].to_numpy()
        batches = (chunk.to_numpy() for chunk in probes["seed"].chunks)
        _, seen_twice = _build_filters(batches, _filter_size_bytes(len(seeds)))
        return probes.select(["block", "seed"]).filter(
            _might_contain(seen_twice, seeds)
        )

    def filter_candidates(block: pa.Table, hits: pa.Table) -> pa.Table:
        seeds = _digest_seeds(block["digest"].combine_chunks())
        is_candidate = is_duplicated(seeds) | np.isin(seeds, hits["seed"].to_numpy())
        return block.drop_columns("block").filter(is_candidate)

    blocked_df = df.selectExpr(
        "*", f"monotonically_increasing_id() div {_ROWS_PER_BLOCK} AS block"
    )
    with bucketed_table(
        blocked_df, "block", min(n_rows // _ROWS_PER_BLOCK + 1, _MAX_BUCKETS)
    ) as table:
        blocks = table.groupBy("block")
        probes = blocks.applyInArrow(build_probes, "shard long, block long, seed long")
        hits = stage(
            probes.groupBy("shard").applyInArrow(probe_shard, "block long, seed long")
        )
        cogrouped = blocks.cogroup(hits.groupBy("block"))
        return stage(cogrouped.applyInArrow(filter_candidates, df.schema))


def _filter_size_bytes(n_digests: int) -> int:
    return math.ceil(n_digests * _BITS_PER_DIGEST / 8)


def _build_filters(
    batches: Iterable[np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    seen_once, seen_twice = np.zeros((2, size), np.uint8)
    for seeds in batches:
        bits, counts = np.unique(_bit_positions(seeds, size), return_counts=True)
        _set_bits(seen_twice, bits[(counts > 1) | _test_bits(seen_once, bits)])
        _set_bits(seen_once, bits)
    return seen_once, seen_twice


def _digest_seeds(digests: pa.Array) -> np.ndarray:
    """Return the first eight bytes of each digest as the seed for its bit positions."""
    return utf8_bytes(digests)[0].view("<i8")[::4]


def _bit_positions(seeds: np.ndarray, size: int) -> np.ndarray:
    states = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(_NUM_HASHES, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (mix64(states) % (8 * size)).astype(np.int64)


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return _test_bits(bloom, _bit_positions(seeds, len(bloom))).all(axis=1)


def _test_bits(bloom: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bloom[bits >> 3] >> (bits & 7)) & 1 == 1


def _set_bits(bloom: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bloom, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
