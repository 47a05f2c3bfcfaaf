"""Batch training of logistic regression models with Newton's method.

In each pass, every task sums the loss, gradient and sparse Hessian of all unconverged fits over its
partition, and Spark aggregates the partial sums. These hold a few dozen values per input, plus one
per pair of co-occurring categories. About six passes converge to high precision regardless of the
number of inputs, whereas L-BFGS needs a hundred for each model.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.errors import FitError
from fleetodds.model import kernel
from fleetodds.model.linear_system import NOISE_FLOOR, solve
from fleetodds.model.preparation import Cohort, Preparation
from fleetodds.model.risk_model import FitSpec, RiskModel
from fleetodds.session import limit_arrow_batch_bytes

cloudpickle.register_pickle_by_value(kernel)

# Partial sums above this size are merged on the executors, then collected a few fits at a time.
MAX_COLLECTED_BYTES = 64 * 2**20
_MERGE_FAN_IN = 64
_BYTES_PER_INPUT = 1024

# Each row is a whole block, so Spark's row limit doesn't bound the Arrow batches sent to Python.
_MAX_BATCH_BYTES = 4 * 2**20

# A fit converges once a step's predicted decrease in total log loss falls below this threshold.
_TOLERANCE = 1e-7


def fit_by_newton(
    training_df: DataFrame,
    cohorts: Sequence[Cohort],
    fits: Sequence[FitSpec],
    max_passes: int,
) -> list[RiskModel]:
    """Train one model per fit spec. Each fit's cohort must contain both classes.

    The ``cohorts`` column lists the cohorts a row belongs to, as indices into ``cohorts``.
    """
    if not fits:
        return []
    cohort_ids = {cohort: cohort_id for cohort_id, cohort in enumerate(cohorts)}
    designs = [_build_design_spec(cohort.preparation) for cohort in cohorts]
    features = dict.fromkeys(
        name for cohort in cohorts for name in cohort.preparation.features
    )
    blocks = (
        training_df.selectExpr("target", "cohorts", *features)
        .mapInArrow(kernel.pack, kernel.BLOCK_SCHEMA)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    states = [_FitState(fit, cohort_ids[fit.cohort]) for fit in fits]
    try:
        with limit_arrow_batch_bytes(training_df.sparkSession, _MAX_BATCH_BYTES):
            tasks = blocks.rdd.getNumPartitions()
            for _ in range(max_passes):
                unconverged = {
                    i: state for i, state in enumerate(states) if not state.finished
                }
                for fit_id, sums in _sum_derivatives(
                    blocks, tasks, designs, unconverged
                ):
                    states[fit_id].advance(sums)
                if all(state.finished for state in states):
                    return [state.model() for state in states]
    finally:
        blocks.unpersist()
    raise FitError(f"the fit didn't converge within {max_passes} passes")


class _FitState:
    """Optimizer state for one fit, with a weight per cohort input followed by the intercept."""

    def __init__(self, fit: FitSpec, cohort_no: int):
        self.fit = fit
        self.cohort_no = cohort_no
        self.finished = False
        selected = set(fit.preparation.input_names)
        self._free = np.array(
            [n in selected for n in fit.cohort.preparation.input_names] + [True]
        )
        self._penalty = np.append(np.full(len(self._free) - 1, 1 / fit.c), 0.0)
        self.weights = np.zeros(len(self._free))
        self.weights[self._free] = _initial_weights(fit)
        self._objective = math.inf
        self._step = np.zeros(len(self._free))

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half the last step if the objective increased."""
        (rows, columns), values = np.divmod(sums["place"], 2**32), sums["value"]
        if not np.isfinite(values).all():
            raise FitError("the inputs hold values too large to be fitted")
        is_loss = rows == kernel.NULL_SLOT
        is_hessian = columns != kernel.NULL_SLOT
        objective = values[is_loss].sum() + self._penalty @ self.weights**2 / 2
        if objective > self._objective * (1 + 100 * NOISE_FLOOR):
            self._step /= 2
            self.weights += self._step
            return
        is_gradient = ~(is_loss | is_hessian)
        gradient = np.bincount(
            rows[is_gradient], values[is_gradient], len(self.weights)
        )
        gradient = gradient * self._free + self._penalty * self.weights
        rows = rows[is_hessian]
        columns = columns[is_hessian]
        hessian_values = values[is_hessian] * (self._free[rows] & self._free[columns])
        self._step = self._free * solve(
            rows, columns, hessian_values, self._penalty, gradient
        )
        self._objective = objective
        self.weights -= self._step
        self.finished = gradient @ self._step / 2 < max(
            _TOLERANCE, NOISE_FLOOR * objective
        )

    def model(self) -> RiskModel:
        *coefficients, intercept = self.weights[self._free].tolist()
        return self.fit.model(coefficients, intercept)


def _build_design_spec(preparation: Preparation) -> kernel.DesignSpec:
    categorical = (
        (v.feature, pa.array(v.categories), v.fill) for v in preparation.vocabularies
    )
    return kernel.DesignSpec(
        tuple(map(astuple, preparation.scaled)), tuple(categorical)
    )


def _initial_weights(fit: FitSpec) -> list[float]:
    """Warm-start from a similar model if given, else predict the claim rate for every row."""
    names = fit.preparation.input_names
    if fit.similar:
        return [
            *(fit.similar.weights.get(name, 0.0) for name in names),
            fit.similar.intercept,
        ]
    odds = fit.cohort.claims / (fit.cohort.rows - fit.cohort.claims)
    return [0.0] * len(names) + [math.log(odds)]


def _sum_derivatives(
    blocks: DataFrame,
    tasks: int,
    designs: Sequence[kernel.DesignSpec],
    searches: Mapping[int, _FitState],
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate the loss, gradient and Hessian at each fit's current weights in a single pass."""
    weights = defaultdict(dict)
    for fit_id, state in searches.items():
        weights[state.cohort_no][fit_id] = state.weights
    map_fn = partial(
        kernel.loss_derivatives, {i: designs[i] for i in weights}, dict(weights)
    )
    sums = blocks.mapInArrow(map_fn, kernel.SUMS_SCHEMA)
    bytes_per_task = _BYTES_PER_INPUT * sum(
        len(state.weights) for state in searches.values()
    )
    if tasks * bytes_per_task <= MAX_COLLECTED_BYTES:
        partials = defaultdict(list)
        for fit_id, data in sums.collect():
            partials[fit_id].append(np.frombuffer(data, kernel.SUM))
        return (
            (fit_id, kernel.merge_partial_sums(arrays))
            for fit_id, arrays in partials.items()
        )
    num_buckets = min(len(searches), 1 + bytes_per_task // (1 + MAX_COLLECTED_BYTES))
    while tasks > 1:
        tasks = math.ceil(tasks / _MERGE_FAN_IN)
        reducer = F.col("fit") % num_buckets * tasks + F.spark_partition_id() % tasks
        shuffled = sums.withColumn("merger", reducer).repartitionById(
            tasks * num_buckets, "merger"
        )
        sums = shuffled.mapInArrow(kernel.add_up, kernel.SUMS_SCHEMA)
    return (
        (fit_id, np.frombuffer(data, kernel.SUM))
        for fit_id, data in sums.toLocalIterator()
    )
