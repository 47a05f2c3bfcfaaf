"""Executor-side helpers for resizing Arrow text batches and viewing them as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Keep batches small: intermediate arrays take tens of times as much memory as the text.
BATCH_BYTES = 2**20
_BYTES_PER_ROW = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        for start, stop in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, stop - start)
            # Arrow's pool would retain freed memory, and the worker process outlives this task.
            pa.default_memory_pool().release_unused()


def rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``block`` to keep total ``weight`` small without splitting a block."""
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        block_bounds = run_bounds(batch["block"].to_numpy())
        weight_offsets = sizes_to_offsets(batch["weight"].to_numpy())[block_bounds[:-1]]
        split_points = block_bounds[run_bounds(weight_offsets // BATCH_BYTES)]
        slices = [
            batch.slice(start, stop - start) for start, stop in pairwise(split_points)
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert string or binary values to a list via NumPy, much faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(values)), np.uint64, len(values)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each flattened position to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that similar inputs produce uncorrelated outputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


class WordBatch:
    """The dictionary-encoded words of a batch of texts, in order.

    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). Word ``w`` is
    ``vocabulary[ids[w]]`` and spans the bytes from ``starts[w]`` to ``ends[w]`` (exclusive) of text
    ``owners[w]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        is_word_byte = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        encoded = to_binary_array(
            data[is_word_byte], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.view(pa.large_string())
        self.bounds = np.searchsorted(starts, offsets)
        self.owners = offsets_to_parent_indices(self.bounds)
        text_starts = offsets[self.owners]
        self.starts = starts - text_starts
        self.ends = ends - text_starts

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike word ids, hashes are stable across batches."""
        return hash_values(self.vocabulary)[self.ids]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of ``window_size`` words within a single text."""
        end_text_indices = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)
