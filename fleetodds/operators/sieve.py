"""Bloom filter pre-filtering to avoid shuffling wide rows when only a few can match.

The target keys are aggregated into a bounded-size Bloom filter, which is applied with a broadcast
join. It has no false negatives, but its false positive rate grows as it fills, so it must be
followed by an exact join or aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.fingerprints import row_hash
from fleetodds.operators.staging import materialize

# Below this row count, shuffling is faster than building a Bloom filter.
MIN_SIFTED_ROWS = 250_000

# Maximum filter size in 64-bit words. Five million keys give about a 2% false positive rate.
BLOOM_FILTER_WORDS = 2**20

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (40, 46, 52)
)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Rows with equal keys stay together, and null is treated as a key. Key column types must match in
    both DataFrames. ``rows`` is scanned several times, so it should be materialized.
    """
    return _divide(rows, keys.select(row_hash(*on).alias("_hash")), on)


def split_duplicate_candidates(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by key into possible duplicates and unique rows; see ``split_by_bloom_filter``."""
    hash_counts = rows.groupBy(row_hash(*on).alias("_hash")).count()
    return _divide(rows, hash_counts.filter("count > 1"), on)


def _divide(
    rows: DataFrame, hashes: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if rows.isStreaming or rows.count() < MIN_SIFTED_ROWS:
        return rows, rows.filter("false")
    word_index = F.pmod("_hash", F.lit(BLOOM_FILTER_WORDS))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({_MASK}) AS _bits")
    )
    flagged = (
        rows.withColumn("_hash", row_hash(*on))
        .join(
            F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
        )
        .withColumn("_passes", F.expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0"))
        .drop("_hash", "_word", "_bits")
    )
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")
