"""Remove passages duplicated across documents using content-defined chunking.

A Gear rolling hash selects chunk boundaries. Each boundary depends only on the few dozen bytes
around it, so a passage splits into the same chunks regardless of its position or of insertions
before it. Chunks are then matched by digest.

A window is a substring of ``min_bytes`` bytes, and a chunk's digest covers all windows that start
in it. Chunk matching therefore finds most of a long passage, but misses its edges and passages too
short to contain a chunk. Each remaining window selects an anchor substring using the same hash.
Identical windows select identical anchors, so only those that share first a short anchor and then
a long one are matched individually.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetodds.llm.batches import (
    BATCH_BYTES,
    GOLDEN_GAMMA,
    is_whitespace,
    is_duplicated,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_bounds,
    mix64,
    split_batches,
    utf8_bytes,
    rolling_min,
)
from fleetodds.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    hint_shuffle_hash,
    join_with_skew_salting,
    select_keyed_texts,
)
from fleetodds.llm.spans import merge_spans, remove_spans
from fleetodds.sources.scratch import Stage, bucketed_table, stage_table, working_tables

# A random value for each byte. The hash shifts left once per byte, so it spans as many bytes as it
# has bits.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_HASH_BITS = 16

# Each row represents the windows that start in [``start``, ``end``). Their first ``lead`` and last
# ``tail`` bytes belong to words or characters that cross the boundary.
_ANCHOR_SCHEMA = f"{ROW_KEY_FIELDS}, start int, end int, salt int, digest long"
_CONTENT_SCHEMA = f"{_ANCHOR_SCHEMA}, digest_rest long, lead int, tail int"

# Number of rows per key left unsalted in each batch. Most duplicate keys occur only twice in the
# corpus; leaving three unsalted guarantees that a key with two unsalted rows has no others.
_UNSALTED_ROWS = 3

_BUCKET_LIMIT_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)


def drop_repeated_chunks(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100
) -> DataFrame:
    """Remove ``text`` spans of at least ``min_bytes`` that also occur in a document with a lower id.

    Characters are never split, and each end of a span is trimmed by up to a quarter of
    ``min_bytes`` if that keeps a word intact. Chunks are longer than ``radius`` bytes, and about
    twice that on average; chunk size only affects performance.

    Every row is returned, with ``removed_spans`` (byte offsets into the original text) and
    ``removed_bytes``. Duplicates within a document, or across rows with the same id, are kept, and
    null text becomes an empty string. Texts are searched in full regardless of length. Other columns
    pass through unless they collide with the two output columns. Empty input yields empty output.
    """
    if radius < 2:
        raise ValueError("the radius must be at least 2, to leave characters whole")
    if min_bytes < _HASH_BITS:
        raise ValueError(
            f"min_bytes must be at least the {_HASH_BITS} that the hash spans"
        )
    with working_tables(docs.sparkSession) as stage, _materialize_bucketed_texts(
        docs, min_bytes
    ) as texts:
        chunks = texts.mapInArrow(
            partial(_emit_chunks, radius, min_bytes), _CONTENT_SCHEMA
        )
        duplicate_chunks = _find_duplicates(chunks, stage)
        candidates = _find_candidate_texts(texts, duplicate_chunks, min_bytes, stage)
        windows = candidates.mapInArrow(
            partial(_emit_windows, min_bytes), _CONTENT_SCHEMA
        )
        duplicate_windows = _find_duplicates(windows.drop("end"), stage).withColumn(
            "end", F.col("start") + 1
        )
        duplicates = duplicate_chunks.unionByName(duplicate_windows)
        byte_offsets = {
            "start": F.expr("start + lead"),
            "end": F.expr("end - tail") + min_bytes - 1,
        }
        spans_to_remove = stage_table(merge_spans(duplicates.withColumns(byte_offsets)))
    return remove_spans(docs, spans_to_remove)


def _materialize_bucketed_texts(
    docs: DataFrame, width: int
) -> AbstractContextManager[DataFrame]:
    """Materialize texts of at least ``width`` bytes, bucketed so later joins don't shuffle them."""
    n_buckets = min(
        int(docs.sparkSession.conf.get(name)) for name in _BUCKET_LIMIT_CONFIG_KEYS
    )
    texts = select_keyed_texts(docs).filter(F.octet_length("text") >= width)
    return bucketed_table(texts.repartition(n_buckets, *ROW_KEY), ROW_KEY, n_buckets)


def _find_candidate_texts(
    texts: DataFrame, duplicate_chunks: DataFrame, width: int, stage: Stage
) -> DataFrame:
    """Return texts with unmatched windows that may occur in another document, listed in ``spans``.

    Short anchors produce few rows, since many windows select the same one; long anchors prune more
    windows.
    """

    def filter_by_anchor(
        texts_with_spans: DataFrame, choose: Callable, size: int
    ) -> DataFrame:
        emit_anchors = partial(_emit_anchors, width, max(size, _HASH_BITS), choose)
        anchors = texts_with_spans.mapInArrow(emit_anchors, _ANCHOR_SCHEMA)
        return _with_spans(
            texts,
            _find_shared_key_rows(anchors, ["digest"], "doc_key >= keeper", stage),
            "inner",
        )

    coarse_candidates = filter_by_anchor(
        _with_spans(texts, duplicate_chunks, "left"), _ByteWindows.unlisted, width // 2
    )
    return filter_by_anchor(coarse_candidates, _ByteWindows.listed, width * 9 // 10)


def _find_duplicates(content_rows: DataFrame, stage: Stage) -> DataFrame:
    """Return the rows whose content also occurs in a document with a lower id."""
    return _find_shared_key_rows(
        content_rows, ["digest", "digest_rest"], "doc_key > keeper", stage
    )


def _find_shared_key_rows(
    df: DataFrame, key: list[str], condition: str, stage: Stage
) -> DataFrame:
    """Return the rows that satisfy ``condition`` and whose key occurs in multiple documents.

    ``condition`` may reference ``keeper``, the key's lowest document id. One shuffle by key and salt
    resolves nearly all rows, since a key's first and last documents have unsalted rows. Only salted
    rows with no match in their window partition need to look those two up.
    """
    window_spec = Window.partitionBy(*key, "salt")
    is_salted = F.col("salt") > 0
    flags = {
        "is_found": (F.col("keeper") < F.max("doc_key").over(window_spec))
        & F.expr(condition),
        "is_common": is_salted | (F.count("*").over(window_spec) >= _UNSALTED_ROWS),
    }
    flagged = df.withColumn("keeper", F.min("doc_key").over(window_spec)).withColumns(
        flags
    )
    flagged = stage(flagged.filter(F.col("is_found") | is_salted).drop("salt"))
    lookup_matches = stage(
        _lookup_shared_keys(flagged.filter("is_common"), key, stage).filter(condition)
    )
    return (
        flagged.filter("is_found")
        .unionByName(lookup_matches)
        .drop(*key, "keeper", *flags)
    )


def _lookup_shared_keys(
    frequent_key_rows: DataFrame, key: list[str], stage: Stage
) -> DataFrame:
    """Return unmatched rows whose key is in multiple documents, with the lowest id as ``keeper``."""
    is_unmatched = ~F.col("is_found")
    key_stats = frequent_key_rows.groupBy(*key).agg(
        F.min("keeper").alias("keeper"),
        F.max("doc_key").alias("last_holder"),
        F.count_if(is_unmatched).alias("n_rows"),
    )
    shared_keys = stage(
        key_stats.filter("keeper < last_holder AND n_rows > 0").drop("last_holder")
    )
    unmatched_rows = frequent_key_rows.filter(is_unmatched).drop("keeper")
    # There are few keys with many rows each, so use a hash join to avoid sorting the rows.
    joined = join_with_skew_salting(
        unmatched_rows, shared_keys.hint("shuffle_hash"), key, ["doc_key", "start"]
    )
    return joined.drop("n_rows")


def _with_spans(texts: DataFrame, windows: DataFrame, how: str) -> DataFrame:
    """Join each text to ``spans``, the merged start-offset ranges of the given windows."""
    return texts.join(hint_shuffle_hash(merge_spans(windows)), list(ROW_KEY), how)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, in four vectorized steps."""
    hashes, span = GEAR_TABLE[data], 1
    while span < _HASH_BITS:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def chunk_offsets(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the chunk boundaries of concatenated texts, given their bytes and text offsets.

    A boundary is placed where the hash is the minimum within ``radius`` bytes. Unlike a low-bit mask
    test with a minimum chunk size, this doesn't depend on the previous boundary. Word starts take
    priority over other positions, and character starts over UTF-8 continuation bytes.
    """
    is_space = is_whitespace(data)
    penalties = 1 + ((data & 0xC0) == 0x80).astype(np.uint32)
    penalties[1:] -= is_space[:-1] & ~is_space[1:]
    ranks = penalties << _HASH_BITS | gear_hashes(data)
    min_ranks = rolling_min(ranks, radius)
    center_ranks = ranks[radius:-radius]
    is_local_min = (center_ranks <= min_ranks[: len(center_ranks)]) & (
        center_ranks <= min_ranks[radius + 1 :]
    )
    cuts = np.flatnonzero(is_local_min) + radius
    next_text_indices = np.searchsorted(offsets, cuts, side="right")
    has_left_context = cuts - radius - _HASH_BITS >= offsets[next_text_indices - 1]
    interior_cuts = cuts[
        has_left_context & (cuts + radius < offsets[next_text_indices])
    ]
    return np.union1d(_merge_close_cuts(interior_cuts, radius), offsets)


def _merge_close_cuts(cuts: np.ndarray, radius: int) -> np.ndarray:
    """Merge cut points within ``radius`` bytes, which arise from tied minima in repetitive text."""
    for i in np.flatnonzero(np.diff(cuts) <= radius).tolist():
        if cuts[i + 1] - cuts[i] <= radius:
            cuts[i + 1] = cuts[i]
    return cuts


class _ByteWindows:
    """Sliding byte windows over a batch of texts, identified by their start offsets in ``data``."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.batch, self.width = batch, width
        self.data, self.offsets = utf8_bytes(batch["text"])
        # Exclusive upper bound on the window start offsets of each text.
        self.limits = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def listed(self) -> np.ndarray:
        """Return the window start offsets inside the batch's ``spans``."""
        return _places(*self._spans())

    def unlisted(self) -> np.ndarray:
        """Return the window start offsets outside the batch's ``spans``."""
        starts, ends = self._spans()
        return _places(
            np.sort(np.r_[self.offsets[:-1], ends]), np.sort(np.r_[starts, self.limits])
        )

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 128-bit digest of each byte range as two 64-bit halves."""
        data = self.data.tobytes()
        slices = (
            data[start:end] for start, end in zip(starts.data, ends.data, strict=True)
        )
        digests = np.fromiter(map(xxh3_128_digest, slices), "S16", len(starts))
        return digests.view(np.int64).reshape(-1, 2).T

    def rows(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        key: dict[str, np.ndarray],
        **extra_columns: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one row per range of windows, with offsets relative to its text.

        Excess rows of a frequent key get a per-batch ``salt``; all others get 0. Salting is
        deterministic across task retries, since the materialized texts are read in the same batches.
        """
        row_indices = self.owners(starts)
        is_salted = _is_redundant(
            self.batch["doc_key"].to_numpy()[row_indices], *key.values()
        )
        salt = 1 + self.batch["text_hash"][0].as_py() % (2**31 - 1)
        return pa.record_batch(
            {
                **{name: self.batch[name].take(row_indices) for name in ROW_KEY},
                "start": (starts - self.offsets[row_indices]).astype(np.int32),
                "end": (ends - self.offsets[row_indices]).astype(np.int32),
                "salt": np.where(is_salted, salt, 0).astype(np.int32),
                **key,
                **extra_columns,
            }
        )

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Build rows with a digest of all bytes in their windows, plus lead and tail margins."""
        byte_ends = ends + self.width - 1
        digest, digest_rest = self.digests(starts, byte_ends)
        key = {"digest": digest, "digest_rest": digest_rest}
        is_space = is_whitespace(self.data)
        after_space = np.r_[True, is_space]
        before_space = np.r_[is_space, True]
        lead = self._margins(starts, 1, after_space & ~before_space)
        tail = self._margins(byte_ends, -1, after_space | before_space)
        return self.rows(starts, ends, key, lead=lead, tail=tail)

    def _margins(
        self, positions: np.ndarray, direction: int, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return each position's distance to a nearby word boundary, else to a character boundary."""
        is_boundary[self.offsets] = True
        word_distance = _distance_to_nearest(is_boundary, positions, direction)
        char_distance = _distance_to_nearest(
            np.r_[(self.data & 0xC0) != 0x80, True], positions, direction
        )
        # A character boundary is more than three bytes away only in malformed UTF-8.
        return np.where(
            word_distance <= self.width // 4, word_distance, char_distance.clip(0, 3)
        ).astype(np.int32)

    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        span_lists = self.batch["spans"]
        base_offsets = np.repeat(
            self.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = span_lists.flatten().flatten()
        return base_offsets + starts.to_numpy(), base_offsets + ends.to_numpy()


def _is_redundant(doc_keys: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Flag all but ``_UNSALTED_ROWS`` rows per key, never the first or last by document id."""
    duplicate_indices = np.flatnonzero(is_duplicated(key[0]))
    order = duplicate_indices[
        np.lexsort([column[duplicate_indices] for column in (doc_keys, *key)])
    ]
    bounds = run_bounds(*(column[order] for column in key))
    ranks = np.arange(len(order)) - bounds[offsets_to_parent_indices(bounds)]
    is_redundant = np.zeros(len(doc_keys), bool)
    is_redundant[order] = ranks >= _UNSALTED_ROWS - 1
    is_redundant[order[bounds[1:] - 1]] = False
    return is_redundant


def _places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a flat array of indices."""
    range_offsets = sizes_to_offsets(ends - starts)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], ends - starts
    )


def _distance_to_nearest(
    is_target: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    targets = np.flatnonzero(is_target)
    if direction > 0:
        return targets[np.searchsorted(targets, positions)] - positions
    return positions - targets[np.searchsorted(targets, positions, side="right") - 1]


def _emit_chunks(
    radius: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each chunk that contains the start of a window."""
    for batch in split_batches(batches):
        windows = _ByteWindows(batch, width)
        cuts = chunk_offsets(windows.data, windows.offsets, radius)
        starts = cuts[:-1]
        ends = np.minimum(cuts[1:], windows.limits[windows.owners(starts)])
        yield windows.contents(starts[starts < ends], ends[starts < ends])


def _emit_anchors(
    width: int, size: int, choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive selected windows with identical anchors.

    A window's anchor is its minimizer: the first ``size``-byte substring ending on the minimum hash.
    """
    for batch in split_batches(batches):
        windows = _ByteWindows(batch, width)
        if not len(starts := choose(windows)):
            continue
        hashes = gear_hashes(windows.data)[size - 1 :].astype(np.int64)
        minimizers = rolling_min(
            hashes << 32 | np.arange(len(hashes)), width - size + 1
        )[starts]
        range_ids = starts - np.arange(len(starts))
        anchor_bounds = run_bounds(minimizers, range_ids)
        anchors = minimizers[anchor_bounds[:-1]] & 0xFFFFFFFF
        digests, _ = windows.digests(anchors, anchors + size)
        runs = run_bounds(digests, range_ids[anchor_bounds[:-1]])
        first = anchor_bounds[runs[:-1]]
        last = anchor_bounds[runs[1:]] - 1
        yield windows.rows(
            starts[first], starts[last] + 1, {"digest": digests[runs[:-1]]}
        )


def _emit_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each window in ``spans``."""
    # Use smaller batches, since nearly every input byte may produce a row.
    for batch in split_batches(batches, BATCH_BYTES // 4):
        windows = _ByteWindows(batch, width)
        starts = windows.listed()
        yield windows.contents(starts, starts + 1)
