"""Text segmentation and caching to avoid tokenizing the same segment repeatedly.

Common pre-tokenizers never merge a word with trailing punctuation, or with the text before its
leading whitespace. Texts can therefore be split into segments at those boundaries, and nearly all
segments within a task are cache hits.
"""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetodds.llm.batches import (
    to_binary_array,
    is_whitespace,
    to_bytes_list,
    utf8_bytes,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Each distinct segment is looked up once per batch, so large batches avoid most lookups.
SEGMENT_BATCH_BYTES = 4 * 2**20

# Maximum number of cached segments (about 50 MB).
_REMEMBERED = 1_000_000
_MAX_CACHED_SEGMENT_LENGTH = 40


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_once_per_worker[T](
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file (a few MB) and lazily run ``build`` once per worker process."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Any:
        # Workers reuse a broadcast value across tasks and evict it when they run unrelated work.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["file"])
        return cache["built"]

    return get_or_build


def split_segments(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments and return it with each text's offsets into it.

    Splits fall between a letter and following punctuation, and before the last whitespace character
    preceding a word. A split is skipped if it might be adjacent to a special token or more
    whitespace, since those affect how the surrounding text is tokenized.
    """
    data, offsets = utf8_bytes(texts)
    encoded_tokens = [token.encode() for token in special_tokens]
    word_start_bytes = set(range(0x21, 0x100)) - {
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token[0] for token in encoded_tokens),
    }
    punctuation = set(string.punctuation.encode()).difference(*encoded_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace(data[:-1]) & _is_in_byte_set(
        data[1:], word_start_bytes
    )
    # Don't attach a text's trailing whitespace to the first word of the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= _is_in_byte_set(
        data[:-1], string.ascii_letters.encode()
    ) & _is_in_byte_set(data[1:], punctuation)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_in_byte_set(data: np.ndarray, byte_set: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


class SegmentCache:
    """An LRU cache of a function's results for short segments."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Any]], kind: pa.DataType
    ):
        self._compute, self._kind = compute, kind
        fields = {"segment": pa.large_binary(), "value": kind}
        self._known = pa.RecordBatch.from_pylist([], pa.schema(fields))

    def values(self, segments: pa.Array) -> pa.Array:
        """Return the value for each segment, computing only the cache misses."""
        if not len(segments):
            return pa.array([], self._kind)
        encoded = segments.cast(pa.large_binary()).dictionary_encode()
        dictionary_indices = pc.index_in(self._known["segment"], encoded.dictionary)
        hits = dictionary_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        uncached = encoded.dictionary.take(misses)
        computed = self._compute(
            [segment.decode() for segment in to_bytes_list(uncached)]
        )
        new_entries = pa.record_batch(
            [uncached, pa.array(computed, self._kind)], schema=self._known.schema
        )
        batch_entries = pa.concat_batches(
            [self._known.filter(dictionary_indices.is_valid()), new_entries]
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(batch_entries["segment"]), _MAX_CACHED_SEGMENT_LENGTH
        )
        entries_by_recency = [
            batch_entries.filter(is_cacheable),
            self._known.filter(dictionary_indices.is_null()),
        ]
        self._known = pa.concat_batches(entries_by_recency).slice(0, _REMEMBERED)
        dictionary_values = batch_entries["value"].take(
            np.argsort(np.append(hits, misses))
        )
        return dictionary_values.take(encoded.indices)
