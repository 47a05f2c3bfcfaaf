"""Encode texts as token ids with the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetodds.llm.batches import utf8_bytes
from fleetodds.llm.segments import SegmentCache, split_segments

ID_TYPE = np.dtype("<u4")

# Letters, digits and punctuation around each kind of whitespace.
_PROBE_TEXT = "One two.\nThree,\n\n4 5  six\t'll\r\n (it's) \n- é \x0bx\x0c" + "y".join(
    punctuation
)

_SEGMENTS_PER_CALL = 256


class Encoder:
    """Produces the same ids as tokenizing each text in full, without added tokens or truncation."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content for token in added_tokens]
        consumes_whitespace = any(
            t.lstrip or t.rstrip or t.content.split() != [t.content]
            for t in added_tokens
        )
        self._by_segment = not consumes_whitespace and self._keeps_segments_apart()
        self._cache = SegmentCache(self._encode_new, pa.large_binary())
        self._ends_word = None
        if self._by_segment and (
            suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ):
            vocab = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if self._by_segment:
            segments, bounds = split_segments(texts, self._special)
        else:
            segments = texts
            bounds = np.arange(len(texts) + 1)
        data, offsets = utf8_bytes(self._cache.values(segments))
        return np.split(data.view(np.uint32), offsets[bounds[1:-1]] // ID_TYPE.itemsize)

    def _encode_new(self, segments: list[str]) -> Iterator[bytes]:
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            encoded_words = self._encode_words(
                [segment for segment in batch if segment.lstrip(" \n").isalpha()]
            )
            for segment in batch:
                yield encoded_words.get(segment) or self._ids(segment).tobytes()

    def _encode_words(self, words: Sequence[str]) -> dict[str, bytes]:
        """Encode many words as one text if the tokens mark word endings, which halves the run time."""
        if self._ends_word is None:
            return {}
        ids = self._ids(" ".join(words))
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        if len(ends) != len(words):
            return {}
        data = ids.tobytes()
        return {
            word: data[start:end]
            for word, (start, end) in zip(words, pairwise([0, *ends.tolist()]))
        }

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _keeps_segments_apart(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        segments, _ = split_segments(pa.array([_PROBE_TEXT]), self._special)
        return pre_tokenize(_PROBE_TEXT) == [
            w
            for segment in segments.to_pylist()
            for w in pre_tokenize(segment.decode())
        ]
