"""Document-level word, symbol and repetition counts used by the quality rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from fleetodds.llm.batches import (
    WordBatch,
    is_duplicated,
    run_bounds,
    mix64,
    split_batches,
    rolling_hashes,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capital_words",
    "n_letterless_words",
    "n_top_word",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``SIGNALS`` columns, without a shuffle.

    - ``word_chars``, ``n_symbols``: code points in words, and how many are in ``#*$%&|<>``.
    - ``n_capital_words``: all-uppercase words longer than one character.
    - ``n_top_word``: occurrences of the most frequent word.
    - ``n_echo_words``: words identical to the previous word.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many duplicate an earlier line.
    """
    passthrough_fields = texts.drop("text").schema.fields
    schema = StructType(
        [*passthrough_fields, *(StructField(name, LongType()) for name in SIGNALS)]
    )
    return texts.mapInArrow(_compute_batch_signals, schema)


def _compute_batch_signals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = _word_counts(batch["text"]) | _line_counts(batch["text"])
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            passthrough_cols | {name: counts[name].astype(np.int64) for name in SIGNALS}
        )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)
    vocabulary = words.vocabulary

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        weights = vocabulary_values.to_numpy(zero_copy_only=False)[words.ids]
        return np.bincount(words.owners, weights, len(texts))

    lengths = pc.utf8_length(vocabulary)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_occurrences(words.owners, words.ids))
    repeats_previous = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)
        ),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_top_word": top_word_counts,
        "n_echo_words": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        "n_repeat_words": _count_repeated_words(words, len(texts)),
    }


def _count_repeated_words(words: WordBatch, n_texts: int) -> np.ndarray:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    starts = words.window_starts(_REPEAT_WINDOW)
    text_word_keys = (words.owners << 32 | words.ids).astype(np.uint64)
    starts = starts[
        is_duplicated(rolling_hashes(mix64(text_word_keys), _REPEAT_WINDOW)[starts])
    ]
    windows = text_word_keys[starts[:, None] + np.arange(_REPEAT_WINDOW)]
    starts = starts[is_duplicated(windows.view(f"V{8 * _REPEAT_WINDOW}").ravel())]
    newly_covered = np.minimum(np.diff(starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW)
    return np.bincount(words.owners[starts], newly_covered, n_texts)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        _count_occurrences(text_indices, line_ids)[0], minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_occurrences(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, id) pair."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | ids)
    bounds = run_bounds(pairs)
    return pairs[bounds[:-1]] >> 32, np.diff(bounds)
