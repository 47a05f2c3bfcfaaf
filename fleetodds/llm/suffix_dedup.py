"""Exact cross-document passage deduplication using a sparse, word-level suffix array.

Each window of ``min_words`` words samples one suffix by content: its minimiser, the suffix whose
prefix has the smallest hash (Grabowski and Raniszewski, 2015). Identical windows have their
minimiser at the same offset, so only those suffixes, about one in twenty, need sorting.

Suffixes are bucketed by prefix. Each bucket shared by multiple documents is sorted, and adjacent
suffixes are compared in both directions. A window is a duplicate if the match extends to both of
its ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.batches import (
    WordBatch,
    sizes_to_offsets,
    run_bounds,
    split_batches,
    rebatch_by_block,
    rolling_hashes,
    rolling_min,
)
from fleetodds.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    hint_shuffle_hash,
    bind,
    join_with_skew_salting,
    select_keyed_texts,
)
from fleetodds.llm.spans import merge_spans, remove_spans
from fleetodds.sources.scratch import Stage, stage_table, working_tables

# Highly repetitive text is split into excerpts of at most this many windows.
_WINDOWS_PER_EXCERPT = 1024

# Cost of sorting one suffix, in equivalent bytes of text. Repetitive text samples one per word.
_BYTES_PER_SUFFIX = 32


@dataclass(frozen=True)
class _WindowConfig:
    """Lengths, in words, of a window and of the prefix used to rank and bucket suffixes."""

    window: int
    prefix: int

    @property
    def reach(self) -> int:
        """Maximum offset of a minimiser from the start of its window."""
        return self.window - self.prefix


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    prefix_words: int = 12,
    block_bytes: int = 2**18,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words found in a document with a smaller id.

    Matching ignores whitespace differences. ``prefix_words`` and ``block_bytes`` only affect
    performance: a shorter prefix samples fewer suffixes but causes more bucket collisions.

    All rows are returned, with ``removed_spans`` (byte offsets into the original text) and
    ``removed_bytes``. Repetition within a document, or across rows with the same id, is preserved.
    Null texts become empty strings, and texts are never truncated. Existing columns with those two
    names are replaced, other columns pass through, and empty input produces empty output.
    """
    if min(min_words, prefix_words) < 1:
        raise ValueError("a passage and its prefix need at least one word")
    shape = _WindowConfig(min_words, min(prefix_words, min_words))
    texts = select_keyed_texts(docs)
    sample_schema = f"{ROW_KEY_FIELDS}, start int, length int, weight int, bucket long"
    match_schema = (
        f"{ROW_KEY_FIELDS}, start int, end int, bucket long, open_window long"
    )
    with working_tables(docs.sparkSession) as stage:
        suffixes = stage(
            texts.mapInArrow(partial(_sample_suffixes, shape), sample_schema)
        )
        excerpts = _with_excerpts(
            _assign_shared_blocks(suffixes, block_bytes, stage), texts
        )
        blocks = excerpts.repartition("block").sortWithinPartitions("block")
        matches = stage(
            blocks.mapInArrow(partial(_find_in_block_duplicates, shape), match_schema)
        )
        duplicates = matches.filter(F.col("open_window").isNull()).unionByName(
            _find_cross_block_duplicates(matches.dropna(subset="open_window"), stage)
        )
        duplicate_spans = stage_table(merge_spans(duplicates))
    return remove_spans(docs, duplicate_spans)


def _assign_shared_blocks(
    suffixes: DataFrame, block_bytes: int, stage: Stage
) -> DataFrame:
    """Keep suffixes in buckets shared by multiple documents, splitting large buckets into blocks."""
    bucket_stats = suffixes.groupBy("bucket").agg(
        (F.min("doc_key") < F.max("doc_key")).alias("is_shared"),
        F.ceil(F.sum("weight") / block_bytes).alias("n_blocks"),
        F.count("*").alias("n_rows"),
    )
    shared_buckets = stage(bucket_stats.filter("is_shared").drop("is_shared"))
    salt_cols = ["doc_key", "start"]
    return join_with_skew_salting(
        suffixes, shared_buckets, ["bucket"], salt_cols
    ).withColumns(
        {
            "block": F.xxhash64(
                "bucket", F.pmod(F.xxhash64(*salt_cols), F.col("n_blocks"))
            ),
            "is_split": F.col("n_blocks") > 1,
        }
    )


def _with_excerpts(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``text`` column with the excerpt covering the windows that sampled each suffix."""
    spans = F.collect_set(F.struct("start", "length", "weight", "block", "is_split"))
    spans_by_row = suffixes.groupBy(*ROW_KEY).agg(spans.alias("wanted"))

    def extract_excerpt(text_bytes: Column, span: Column) -> Column:
        text = text_bytes.substr(span["start"] + 1, span["length"]).cast("string")
        return span.withField("text", text)

    def extract_excerpts(text_bytes: Column) -> Column:
        return F.transform("wanted", lambda span: extract_excerpt(text_bytes, span))

    joined = texts.join(hint_shuffle_hash(spans_by_row), list(ROW_KEY))
    return joined.select(
        *ROW_KEY, F.inline(bind(F.col("text").cast("binary"), extract_excerpts))
    )


def _find_cross_block_duplicates(candidates: DataFrame, stage: Stage) -> DataFrame:
    """Find duplicates across the blocks of a split bucket, given each block's first occurrences."""
    join_keys = ["bucket", "open_window"]
    window_stats = candidates.groupBy(*join_keys).agg(
        F.min("doc_key").alias("keeper"), F.count("*").alias("n_rows")
    )
    repeated_windows = stage(window_stats.filter("n_rows > 1"))
    occurrences = join_with_skew_salting(
        candidates, repeated_windows, join_keys, ["doc_key", "start"]
    )
    return occurrences.filter("doc_key > keeper").select(candidates.columns)


class _WordWindows:
    """Sliding word windows over a batch of texts, with each window's minimiser and bucket."""

    def __init__(self, texts: pa.Array, shape: _WindowConfig):
        self.words = WordBatch(texts)
        self.word_hashes = self.words.hashes()
        self.firsts = self.words.window_starts(shape.window)
        prefix_hashes = rolling_hashes(self.word_hashes, shape.prefix)
        packed_keys = prefix_hashes << 32 | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        min_keys = rolling_min(packed_keys, shape.reach + 1)[self.firsts]
        self.minimisers = (min_keys & 0xFFFFFFFF).astype(np.int64)
        self.buckets = prefix_hashes[self.minimisers].view(np.int64)
        self.owners = self.words.owners[self.firsts]
        self.starts = self.words.starts[self.firsts]
        self.ends = self.words.ends[self.firsts + shape.window - 1]


def _sample_suffixes(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows whose minimisers share a bucket."""
    for batch in split_batches(batches):
        windows = _WordWindows(batch["text"], shape)
        word_offsets = windows.firsts - windows.words.bounds[windows.owners]
        runs = run_bounds(
            windows.owners, windows.buckets, word_offsets // _WINDOWS_PER_EXCERPT
        )
        first, last = runs[:-1], runs[1:] - 1
        lengths = windows.ends[last] - windows.starts[first]
        max_suffixes = windows.minimisers[last] - windows.minimisers[first] + 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(windows.owners[first]) for name in ROW_KEY},
                "start": windows.starts[first].astype(np.int32),
                "length": lengths.astype(np.int32),
                "weight": (lengths + _BYTES_PER_SUFFIX * max_suffixes).astype(np.int32),
                "bucket": windows.buckets[first],
            }
        )


def _find_in_block_duplicates(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit duplicate spans within each block, plus cross-block candidates from split buckets."""
    for batch in rebatch_by_block(batches):
        windows = _WordWindows(batch["text"], shape)
        doc_keys = batch["doc_key"].to_numpy()[windows.owners]
        group_ids = _factorize_windows(windows, shape)
        min_doc_keys = np.full(len(group_ids), doc_keys.max())
        np.minimum.at(min_doc_keys, group_ids, doc_keys)
        is_duplicate = doc_keys > min_doc_keys[group_ids]

        runs = run_bounds(windows.owners, is_duplicate)
        is_duplicate_run = is_duplicate[runs[:-1]]
        null_keys = pa.nulls(np.count_nonzero(is_duplicate_run), pa.int64())
        yield _spans(
            batch,
            windows,
            runs[:-1][is_duplicate_run],
            runs[1:][is_duplicate_run] - 1,
            null_keys,
        )

        is_split = batch["is_split"].to_numpy(zero_copy_only=False)[windows.owners]
        if len(candidates := np.flatnonzero(is_split & ~is_duplicate)):
            hashes = rolling_hashes(windows.word_hashes, shape.window)[
                windows.firsts[candidates]
            ]
            yield _spans(
                batch, windows, candidates, candidates, pa.array(hashes.view(np.int64))
            )


def _factorize_windows(windows: _WordWindows, shape: _WindowConfig) -> np.ndarray:
    """Assign group ids so that two windows share an id if and only if their words are identical."""
    word_ids = windows.words.ids
    padding = shape.window
    suffixes, suffix_indices = np.unique(windows.minimisers, return_inverse=True)
    contexts = sliding_window_view(
        np.pad(word_ids, padding, constant_values=-1), padding
    )
    right_rank, right_lcp = _compute_ranks_and_lcp(contexts[suffixes + padding])
    left_rank, left_lcp = _compute_ranks_and_lcp(contexts[suffixes][:, ::-1])
    minimiser_offsets = windows.minimisers - windows.firsts
    group_ids = np.empty(len(minimiser_offsets), np.int64)
    next_id = 0
    for offset in range(shape.reach + 1):
        # Sorted suffixes share their first n words until an adjacent pair has an LCP below n.
        indices = np.flatnonzero(minimiser_offsets == offset)
        right = sizes_to_offsets(right_lcp < shape.window - offset)[
            right_rank[suffix_indices[indices]]
        ]
        left = sizes_to_offsets(left_lcp < offset)[left_rank[suffix_indices[indices]]]
        group_ids[indices] = (
            next_id + np.unique(right << 32 | left, return_inverse=True)[1]
        )
        next_id += len(indices)
    return group_ids


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of word ids; return their ranks and adjacent longest common prefix (LCP) lengths."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(
        rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel(), kind="stable"
    )
    sorted_rows = rows[order]
    prefix_matches = np.logical_and.accumulate(
        sorted_rows[1:] == sorted_rows[:-1], axis=1
    )
    return np.argsort(order), np.count_nonzero(prefix_matches, axis=1)


def _spans(
    excerpts: pa.RecordBatch,
    windows: _WordWindows,
    first: np.ndarray,
    last: np.ndarray,
    key: pa.Array,
) -> pa.RecordBatch:
    """Build one span row per run of windows, with offsets relative to the source document."""
    rows = excerpts.select([*ROW_KEY, "start"]).take(windows.owners[first])
    excerpt_offsets = rows["start"].to_numpy()
    return pa.record_batch(
        {
            **{name: rows[name] for name in ROW_KEY},
            "start": (excerpt_offsets + windows.starts[first]).astype(np.int32),
            "end": (excerpt_offsets + windows.ends[last]).astype(np.int32),
            "bucket": windows.buckets[first],
            "open_window": key,
        }
    )
