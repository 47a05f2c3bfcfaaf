"""Cluster exact and near-duplicate documents.

1. Compute a ProbMinHash signature of each distinct text's word shingles, weighted by count.
2. Assign texts that match on an entire signature band to the same LSH bucket.
3. Within each bucket, link texts with sufficiently similar signatures into candidate clusters.
4. Within each cluster, verify the candidates by exact text similarity.

A text is shuffled to one cluster rather than once per candidate, and pairs are never materialized.
Sparse clusters, such as long revision chains, are verified in overlapping groups of buckets, so
their cost scales with the number of candidates rather than quadratically with cluster size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetodds.llm.batches import (
    to_binary_array,
    to_bytes_list,
    mix64,
    split_batches,
    utf8_bytes,
)
from fleetodds.llm.components import connected_components, group_layout, links_in_groups
from fleetodds.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    hint_shuffle_hash,
    join_with_skew_salting,
    select_keyed_texts,
    select_rows_by_key,
)
from fleetodds.llm.distinctive import find_dissimilar_texts
from fleetodds.llm.probminhash import (
    ExactSimilarityMatcher,
    ShingleBags,
    compute_signatures,
)
from fleetodds.operators.joins import lookup_join
from fleetodds.sources.scratch import Stage, stage_table, working_tables

# Two independent 64-bit hashes identify a text.
_TEXT_KEY = ("text_hash", "second_hash")

# Number of standard deviations by which the estimated similarity may fall below the threshold.
_SKETCH_TOLERANCE = 4.5

# Minimum size counted per text when sizing blocks, which also bounds the rows per block.
_MIN_BYTES = 2048

# Sketch or text blocks per side that one task handles in an all-pairs comparison of a group.
_SKETCH_BLOCKS, _TEXT_BLOCKS = 16, 2

# A cluster is sparse if its pairs outnumber its buckets' candidate pairs by more than this factor.
_SPARSITY_FACTOR = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and search settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 at the threshold and 1 in ten
    billion at similarity 0.9. Pairs below the threshold are never linked. The last three settings
    bound the work without losing any links between texts that share a bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 2**20
    links_per_task: int = 500_000
    crowded_bucket: int = 2048

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be positive"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers for a pair to qualify for exact comparison."""
        expected = self.registers * self.threshold
        return expected - _SKETCH_TOLERANCE * math.sqrt(expected * (1 - self.threshold))


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for every row.

    A class is a connected component of near-duplicate rows. Its id is its smallest ``doc_id``, with
    ties broken by text hash, and all other rows are flagged as duplicates. Matching uses only the
    text, so null and duplicate ids do not link rows. A text shorter than a shingle matches only
    texts with the same words, and all texts without words, including nulls, form one class. Long
    texts are compared in full, other columns are ignored, and empty input produces no classes.
    """
    return _compute_classes(docs, settings).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class, preserving all columns."""
    return select_rows_by_key(
        docs, _compute_classes(docs, settings).filter(~F.col("is_duplicate"))
    )


def _compute_classes(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    signature_schema = f"""
        {ROW_KEY_FIELDS}, doc_id long, second_hash long, n_bytes long,
        sketch binary, buckets array<long>
    """
    texts = select_keyed_texts(docs, F.col("doc_id").cast("long"))
    with working_tables(docs.sparkSession) as stage:
        signatures = stage(
            texts.mapInArrow(partial(_compute_signatures, settings), signature_schema)
        )
        nodes = stage(_distinct_texts(signatures))
        bucketed = stage(_with_shared_buckets(nodes, stage))
        candidates = _with_anchor_flag(bucketed, texts, settings, stage)
        clusters = _cluster_by_signature(candidates, settings, stage)
        members = stage(
            _with_roots(clusters).join(candidates.drop("sketch", "buckets"), "node")
        )
        components = _cluster_by_text(
            _assign_comparison_groups(members, stage), texts, settings, stage
        )
        return stage_table(_label_rows(signatures, nodes, components, stage))


def _compute_signatures(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute signatures, reduced to a hash per band and a ``sketch`` of one byte per register."""
    salts = mix64(np.arange(1, settings.registers + 1, dtype=np.uint64))
    for batch in split_batches(batches):
        texts = to_bytes_list(batch["text"])
        bags = ShingleBags.of(batch["text"], settings.shingle_words)
        registers = mix64(compute_signatures(bags, settings.registers) ^ salts)
        buckets = registers.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
        row_offsets = np.arange(len(texts) + 1)
        sketches = to_binary_array(
            registers.astype(np.uint8).ravel(), row_offsets * settings.registers
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
                "second_hash": np.fromiter(
                    map(xxh3_64_intdigest, texts), np.uint64
                ).view(np.int64),
                "n_bytes": np.fromiter(map(len, texts), np.int64),
                "sketch": sketches.cast(pa.binary()),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * settings.bands, buckets
                ),
            }
        )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the first row and adding a ``node`` id and a copy count."""
    first_row = F.min(
        F.struct("doc_key", "doc_id", "n_bytes", "sketch", "buckets")
    ).alias("first")
    texts = signatures.groupBy(*_TEXT_KEY).agg(
        first_row, F.count("*").alias("n_copies")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return texts.select(node_id, *_TEXT_KEY, "n_copies", "first.*")


def _with_shared_buckets(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return texts that share buckets, with those buckets and their total size as ``centrality``.

    Near duplicates collide in many bands, so buckets with identical members are deduplicated. A
    bucket's leader is the minimum hash of its texts; ``leaders`` lists a text's bucket leaders.
    """
    memberships = nodes.select(
        "node", "second_hash", F.explode("buckets").alias("group")
    )
    bucket_stats = memberships.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.min("second_hash").alias("leader"),
    )
    by_membership = bucket_stats.filter("n_rows > 1").groupBy(
        "n_rows", "membership", "leader"
    )
    shared_buckets = stage(
        by_membership.agg(F.min("group").alias("group")).drop("membership")
    )
    by_node = join_with_skew_salting(
        memberships, shared_buckets, ["group"], ["node"]
    ).groupBy("node")
    node_buckets = by_node.agg(
        F.collect_list("group").alias("buckets"),
        F.collect_set("leader").alias("leaders"),
        F.sum("n_rows").alias("centrality"),
        F.max("n_rows").alias("largest_bucket"),
    )
    return node_buckets.join(
        nodes.select("node", *ROW_KEY, "n_bytes", "sketch"), "node"
    )


def _with_anchor_flag(
    candidates: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    stage: Stage,
) -> DataFrame:
    """Add ``is_anchor``, false for texts in oversized buckets that need no mutual comparison."""
    is_oversized = F.col("largest_bucket") > settings.crowded_bucket
    oversized_bucket_nodes = candidates.filter(is_oversized).select("node", *ROW_KEY)
    if oversized_bucket_nodes.isEmpty():
        return candidates.withColumn("is_anchor", F.lit(True))
    oversized_bucket_texts = lookup_join(
        texts, oversized_bucket_nodes, ROW_KEY, "inner"
    )
    dissimilar = find_dissimilar_texts(
        oversized_bucket_texts, settings.shingle_words, settings.threshold
    )
    flagged = candidates.join(
        dissimilar.withColumn("is_anchor", F.lit(False)), "node", "left"
    )
    return stage(flagged.fillna(True, "is_anchor"))


def _cluster_by_signature(
    candidates: DataFrame, settings: NearDuplicateSettings, stage: Stage
) -> DataFrame:
    payload = F.col("sketch").alias("payload")
    group = F.explode("buckets").alias("group")
    members = candidates.select("node", "centrality", "is_anchor", payload, group)
    with_layout = _with_layout(members, F.lit(_MIN_BYTES), settings, stage)
    links = links_in_groups(
        with_layout, partial(_build_sketch_predicate, settings), _SKETCH_BLOCKS, stage
    )
    return connected_components(links, stage, settings.links_per_task)


def _assign_comparison_groups(members: DataFrame, stage: Stage) -> DataFrame:
    """Return one row per text and comparison ``group``.

    A dense cluster is a single group. In a sparse cluster, buckets are grouped by leader, so texts
    that share a bucket are still compared and each text is replicated to only a few groups.
    """
    is_sparse = F.avg("centrality") * _SPARSITY_FACTOR < F.count("*")
    sparsity_flags = members.groupBy("root").agg(is_sparse.alias("is_sparse"))
    flagged = lookup_join(members, stage(sparsity_flags.filter("is_sparse")), ["root"])
    leader_groups = F.transform("leaders", lambda leader: F.xxhash64("root", leader))
    group = F.explode(
        F.when(F.col("is_sparse"), leader_groups).otherwise(F.array("root"))
    )
    columns = "node", *ROW_KEY, "n_bytes", "centrality", "is_anchor"
    return flagged.select(*columns, group.alias("group"))


def _cluster_by_text(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings, stage: Stage
) -> DataFrame:
    weight = F.greatest("n_bytes", F.lit(_MIN_BYTES))
    with_layout = _with_layout(members, weight, settings, stage).filter("n_rows > 1")
    payloads = texts.select(*ROW_KEY, F.col("text").alias("payload"))
    matcher_factory = partial(
        ExactSimilarityMatcher, settings.shingle_words, settings.threshold
    )
    with_payloads = payloads.join(hint_shuffle_hash(with_layout), list(ROW_KEY))
    with_payloads = stage(with_payloads.dropDuplicates([*ROW_KEY, "group"]))
    links = links_in_groups(with_payloads, matcher_factory, _TEXT_BLOCKS, stage)
    return connected_components(links, stage, settings.links_per_task)


def _with_layout(
    members: DataFrame, weight: Column, settings: NearDuplicateSettings, stage: Stage
) -> DataFrame:
    layout = stage(
        members.groupBy("group").agg(*group_layout(weight, settings.block_bytes))
    )
    return join_with_skew_salting(members, layout, ["group"], ["node"])


def _build_sketch_predicate(
    settings: NearDuplicateSettings, sketches: pa.Array
) -> Callable:
    by_register = utf8_bytes(sketches)[0].reshape(-1, settings.registers).T.copy()
    count_dtype = np.min_scalar_type(settings.registers)

    def filter_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        is_equal = by_register[:, probe:] == by_register[:, probe, None]
        match_counts = is_equal.view(np.uint8).sum(axis=0, dtype=count_dtype)
        return candidates[match_counts[candidates - probe] >= settings.least_agreement]

    return filter_candidates


def _with_roots(components: DataFrame) -> DataFrame:
    """Add each root as a member of its own component."""
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def _label_rows(
    rows: DataFrame, nodes: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    node_roots = nodes.drop("sketch", "buckets").join(components, "node", "left")
    node_roots = stage(node_roots.withColumn("root", F.coalesce("root", "node")))
    classes = node_roots.groupBy("root").agg(
        F.min(F.struct(*ROW_KEY, "doc_id")).alias("kept"),
        F.sum("n_copies").alias("class_size"),
        F.count("*").alias("n_rows"),
    )
    text_classes = join_with_skew_salting(
        node_roots, stage(classes), ["root"], ["node"]
    )
    text_classes = text_classes.select(
        *_TEXT_KEY, "kept", "class_size", F.col("n_copies").alias("n_rows")
    )
    return join_with_skew_salting(
        rows, stage(text_classes), _TEXT_KEY, ["doc_key"]
    ).select(
        *ROW_KEY,
        "doc_id",
        F.col("kept.doc_id").alias("class_id"),
        "class_size",
        F.expr("doc_key != kept.doc_key OR text_hash != kept.text_hash").alias(
            "is_duplicate"
        ),
    )
