"""Find texts with too much unique content to be near-duplicates of each other.

Pages generated from one template collide in the same buckets even when no two are near-duplicates.
If two texts have fractions ``a`` and ``b`` of their weight in shingles that occur in no other text,
their similarity is at most ``1 / (1 / (1 - a) + 1 / (1 - b) - 1)``. A single aggregation over
shingles therefore prunes candidates that would otherwise need an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.batches import offsets_to_parent_indices, split_batches
from fleetodds.llm.probminhash import ShingleBags

# Tolerance that keeps rounding errors from pruning a pair exactly at the threshold.
_MARGIN = 1e-6


def find_dissimilar_texts(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Given (``node``, ``text``) rows, return nodes whose pairwise similarity is below ``threshold``."""
    schema = "node long, shingle long, share double"
    shares = texts.select("node", "text").mapInArrow(
        partial(_shares, shingle_words), schema
    )
    by_shingle = shares.groupBy("shingle").agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.max("share").alias("share"),
    )
    unique_shares = (
        by_shingle.filter("node = last")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return unique_shares.filter(
        F.col("share") > (1 - threshold) / (1 + threshold) + _MARGIN
    ).select("node")


def _shares(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = ShingleBags.of(batch["text"], shingle_words)
        row_indices = offsets_to_parent_indices(bags.bounds)
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "shingle": bags.shingles.view(np.int64),
                "share": bags.weights
                / np.bincount(row_indices, bags.weights)[row_indices],
            }
        )
