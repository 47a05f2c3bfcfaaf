"""Numerical routines that run on each partition during a fit.

Categories are stored as index arrays and derivatives as sparse sums, so the per-row cost is bounded
regardless of cardinality. This module is pickled by value and shipped to the executors, so it must
not import from the rest of the package.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "block binary"
SUMS_SCHEMA = "fit int, sums binary"

# Each sum is keyed by two slots, packed as ``row << 32 | column``. Two weight slots identify a term
# added to both the Hessian entry and its transpose. ``NULL_SLOT`` as the column marks a gradient
# entry, and ``NULL_SLOT`` as both row and column marks the loss.
SUM = np.dtype([("place", np.int64), ("value", np.float64)])
NULL_SLOT = 2**31 - 1

# Up to this many categories per block, a one-hot matmul sums by category faster than indexing.
MAX_ONE_HOT = 128

# Rows per chunk in that matmul, small enough to keep the one-hot matrix in the CPU cache.
_ONE_HOT_ROWS = 512


class DesignSpec(NamedTuple):
    """Specification of a cohort's design matrix.

    Attributes:
        scaled: ``(feature, fill, mean, scale)`` per input; missing indicators have no fill.
        vocabularies: ``(feature, categories, fill)`` per one-hot encoded feature.
    """

    scaled: tuple
    vocabularies: tuple


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to a compressed binary block that Spark can cache and return as is."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def loss_derivatives(
    designs: Mapping[int, DesignSpec],
    points: Mapping[int, Mapping[int, np.ndarray]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the log loss, gradient and Hessian over serialized blocks, yielding one row per fit.

    Each input row lists its cohort IDs in ``cohorts``. ``points`` maps cohort ID and fit ID to the
    weights at which the derivatives are evaluated.
    """
    return _totals(
        (fit_id, design_matrix.derivatives(weights))
        for batch in batches
        for block in batch["block"]
        for cohort_id, design_matrix in _inputs_by_cohort(block.as_py(), designs)
        for fit_id, weights in points[cohort_id].items()
    )


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums from ``loss_derivatives`` into one row per fit."""
    return _totals(
        (fit_id, np.frombuffer(sums, SUM))
        for batch in batches
        for fit_id, sums in zip(
            batch["fit"].to_pylist(), batch["sums"].to_pylist(), strict=True
        )
    )


def merge_partial_sums(partials: list[np.ndarray]) -> np.ndarray:
    """Merge partial sums into one entry per key."""
    keys, codes = _factorize(np.concatenate([part["place"] for part in partials]))
    return _pack_sums(
        keys, np.bincount(codes, np.concatenate([part["value"] for part in partials]))
    )


class _DesignMatrix:
    """A batch of cohort rows, stored as dense numeric and intercept inputs plus category slots."""

    def __init__(self, batch: pa.RecordBatch, design: DesignSpec):
        self._labels = batch["target"].to_numpy()
        self._dense = np.ones((len(design.scaled) + 1, batch.num_rows))
        for slot, (feature, fill, mean, scale) in enumerate(design.scaled):
            values = (
                batch[feature]
                .cast(pa.float64(), safe=False)
                .to_numpy(zero_copy_only=False)
            )
            is_missing = np.isnan(values)
            unscaled = (
                is_missing if fill is None else np.where(is_missing, fill, values)
            )
            self._dense[slot] = (unscaled - mean) / scale
        self._slots = np.empty((len(design.vocabularies), batch.num_rows), np.int64)
        offset = len(design.scaled)
        for slots, (feature, categories, fill) in zip(
            self._slots, design.vocabularies, strict=True
        ):
            slots[:] = (
                offset
                + pc.index_in(batch[feature].fill_null(fill), categories).to_numpy()
            )
            offset += len(categories)
        self._dense_slots = dense_slots = np.append(
            np.arange(len(design.scaled)), offset
        )
        left, right = np.triu_indices(len(self._slots), 1)
        category_slots, self._category_numbers = _factorize(self._slots)
        self._category_count = len(category_slots)
        pair_keys, self._pair_numbers = _factorize(
            self._slots[left] << 32 | self._slots[right]
        )
        keys = (
            [NULL_SLOT << 32 | NULL_SLOT],
            np.append(dense_slots, category_slots) << 32 | NULL_SLOT,
            (dense_slots[:, None] << 32 | dense_slots).ravel(),
            (dense_slots[:, None] << 32 | category_slots).ravel(),
            category_slots << 32 | category_slots,
            pair_keys,
        )
        self._places = np.concatenate(keys)

    def derivatives(self, weights: np.ndarray) -> np.ndarray:
        log_odds = weights[self._dense_slots] @ self._dense + weights[self._slots].sum(
            axis=0
        )
        softplus = np.logaddexp(0.0, log_odds)
        error = np.exp(log_odds - softplus) - self._labels
        # Equivalent to p * (1 - p), computed in log space to avoid overflow.
        curvature = np.exp(log_odds - 2 * softplus)
        weighted_inputs = self._dense * curvature
        values = (
            [(softplus - self._labels * log_odds).sum()],
            np.append(self._dense @ error, _sum_by(self._category_numbers, error)),
            (weighted_inputs @ self._dense.T).ravel() / 2,
            *self._sums_by_category(weighted_inputs),
            _sum_by(self._category_numbers, curvature) / 2,
            _sum_by(self._pair_numbers, curvature),
        )
        return _pack_sums(self._places, np.concatenate(values))

    def _sums_by_category(self, inputs: np.ndarray) -> Iterable[np.ndarray]:
        if self._category_count > MAX_ONE_HOT:
            return (_sum_by(self._category_numbers, values) for values in inputs)
        codes = self._category_numbers.reshape(self._slots.shape)
        sums = np.zeros((len(inputs), self._category_count))
        for start in range(0, inputs.shape[1], _ONE_HOT_ROWS):
            chunk = slice(start, start + _ONE_HOT_ROWS)
            one_hot = np.zeros((inputs[:, chunk].shape[1], self._category_count))
            one_hot.ravel()[
                codes[:, chunk] + np.arange(len(one_hot)) * self._category_count
            ] = 1
            sums += inputs[:, chunk] @ one_hot
        return sums


def _inputs_by_cohort(
    block: bytes, designs: Mapping[int, DesignSpec]
) -> Iterator[tuple[int, _DesignMatrix]]:
    batch = pa.ipc.open_stream(block).read_next_batch()
    cohort_ids = batch["cohorts"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(batch["cohorts"]).to_numpy()
    for cohort_id in np.unique(cohort_ids).tolist():
        if cohort_id in designs:
            yield cohort_id, _DesignMatrix(
                batch.take(row_indices[cohort_ids == cohort_id]), designs[cohort_id]
            )


def _totals(sums: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    partials_by_fit = defaultdict(list)
    for fit_id, part in sums:
        partials = partials_by_fit[fit_id]
        partials.append(part)
        # Merge only once the buffered partials outgrow the running total, to keep the cost linear.
        if sum(map(len, partials)) > 3 * len(partials[0]):
            partials_by_fit[fit_id] = [merge_partial_sums(partials)]
    for fit_id, partials in partials_by_fit.items():
        total = pa.array([merge_partial_sums(partials).tobytes()], pa.binary())
        yield pa.record_batch({"fit": pa.array([fit_id], pa.int32()), "sums": total})


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each element's integer code, using hashing, not sorting."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _sum_by(numbers: np.ndarray, per_row: np.ndarray) -> np.ndarray:
    """Sum ``per_row`` by the group codes in ``numbers``, a flattened ``(k, num_rows)`` array."""
    return np.bincount(numbers, np.tile(per_row, len(numbers) // len(per_row)))


def _pack_sums(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.empty(len(keys), SUM)
    sums["place"], sums["value"] = keys, values
    return sums
