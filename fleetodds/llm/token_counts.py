"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as one symbol per byte, and each merge combines two symbols into one. Its token count
is therefore its byte length minus the number of merges, so no token id lookups are needed.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fleetodds.llm.batches import sizes_to_offsets, split_batches
from fleetodds.llm.corpus import text_or_empty
from fleetodds.llm.segments import (
    SEGMENT_BATCH_BYTES,
    SegmentCache,
    split_segments,
    load_once_per_worker,
)

_WORD_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_LENGTH = 40

# Unsupported tokenizer options: with these set, merges alone don't reproduce the library's output.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with the byte-level BPE token count of each text, without truncation.

    No special tokens are added, and a special token already in the text counts as one. Null and
    empty texts have zero tokens. Rows are counted independently, regardless of id and without a
    shuffle. An existing ``output_col`` is replaced, and empty input produces empty output. Raises
    ``ValueError`` for unsupported tokenizers.
    """
    _require_byte_level(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    get_counter = load_once_per_worker(docs.sparkSession, tokenizer_file, TokenCounter)

    @F.arrow_udf("long")
    def count_tokens(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in split_batches(batches, SEGMENT_BATCH_BYTES):
            yield pa.array(get_counter().count(batch["text"]))

    return docs.withColumn(output_col, count_tokens(text_or_empty()))


def count_merges(ranks: Mapping[tuple[str, str], int], word: str) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked pair first (leftmost on ties).

    Symbols form a doubly linked list with empty sentinels, and candidate pairs are kept in a heap.
    Entries invalidated by an earlier merge are skipped when popped, giving ``O(n log n)`` time.
    """
    symbols = ["", *word, ""]
    prev_indices = list(range(-1, len(word) + 1))
    next_indices = list(range(1, len(word) + 3))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens using the merge rules from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._merges = partial(
            count_merges, {tuple(pair): rank for rank, pair in enumerate(pairs)}
        )
        self._remembered_merges = lru_cache(_WORD_CACHE_SIZE)(self._merges)
        self._special = sorted(
            (t["content"] for t in spec["added_tokens"]), key=len, reverse=True
        )
        self._split_special = re.compile(
            "|".join(map(re.escape, self._special)) or "(?!)"
        ).split
        # Use the library's pre-tokenizer, since letter classification varies by Unicode version.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache = SegmentCache(partial(map, self._count_segment), pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, bounds = split_segments(texts, self._special)
        return np.diff(
            sizes_to_offsets(self._cache.values(segments).to_numpy())[bounds]
        )

    def _count_segment(self, segment: str) -> int:
        parts = self._split_special(segment)
        n_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._split_words(part):
                is_cacheable = len(word) <= _MAX_CACHED_WORD_LENGTH
                n_tokens += len(word) - (
                    self._remembered_merges if is_cacheable else self._merges
                )(word)
        return n_tokens


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    special_tokens = spec["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or any(
            token[option]
            for token in special_tokens
            for option in _SPECIAL_TOKEN_OPTIONS
        )
        or any(re.search(r"\s", token["content"]) for token in special_tokens)
    ):
        raise ValueError(
            "only tokens of a plain byte-level BPE tokenizer can be counted"
        )
