"""Numerical solver tests, run without Spark, on inputs where undamped Newton steps overshoot."""

import numpy as np
import pyarrow as pa
import pytest

from fleetodds.model import kernel, newton
from fleetodds.model.preparation import Cohort, Preparation
from fleetodds.model.risk_model import FitSpec
from tests.brute_force import sigmoid


def generate_ill_conditioned_rows(seed):
    """Generate data of varying size with class imbalance, outliers, collinearity and target leakage."""
    rng = np.random.default_rng(seed)
    num_rows = rng.choice([2, 7, 60, 3000])
    target = np.append(
        [0, 1], rng.random(num_rows - 2) < rng.choice([0.002, 0.1, 0.9])
    ).astype(int)
    heavy_tailed = rng.standard_cauchy(num_rows) * 10.0 ** rng.integers(-3, 5)
    columns = {
        "tailed": heavy_tailed,
        "copy": heavy_tailed,
        "constant": np.full(num_rows, 250.0),
        "zero": np.zeros(num_rows),
        "leak": target * rng.lognormal(5, 3, num_rows) * rng.integers(2),
    }
    return columns, target


@pytest.mark.parametrize("c", [0.001, 1.0, 100.0])
def test_solver_converges_to_minimum(c):
    for seed in range(60):
        columns, target = generate_ill_conditioned_rows(seed)
        preparation = Preparation.unscaled(list(columns))
        designs = {0: newton._build_design_spec(preparation)}
        table = pa.table({**columns, "target": target, "cohorts": [[0]] * len(target)})
        blocks = list(kernel.pack(table.to_batches(1000)))
        cohort = Cohort(None, len(target), target.sum(), preparation)
        fit_state = newton._FitState(FitSpec(cohort, c), 0)
        for _ in range(200):
            (sums,) = kernel.loss_derivatives(
                designs, {0: {0: fit_state.weights}}, blocks
            )
            fit_state.advance(np.frombuffer(sums["sums"][0].as_py(), kernel.SUM))
            if fit_state.finished:
                break
        assert fit_state.finished, seed
        inputs = np.array([*columns.values(), np.ones(len(target))])
        residuals = sigmoid(fit_state.weights @ inputs) - target
        gradient = inputs @ residuals + np.append(fit_state.weights[:-1], 0) / c
        assert np.all(np.abs(gradient) <= 1e-6 * (1 + np.abs(inputs).max(axis=1))), seed


def test_low_cardinality_one_hot_derivatives_match_indexed_sums(monkeypatch):
    rng, num_rows = np.random.default_rng(1), 1300
    numeric_cols = {f"x{i}": rng.normal(size=num_rows) for i in range(12)}
    vocabularies = {"kind": ["a", "b"], "state": ["CA", "NY", "TX", "unused"]}
    categorical_cols = {
        name: rng.choice(values[:3], num_rows) for name, values in vocabularies.items()
    }
    table = pa.table(
        {**numeric_cols, **categorical_cols, "target": rng.integers(2, size=num_rows)}
    )
    blocks = list(
        kernel.pack(table.append_column("cohorts", [[[0]] * num_rows]).to_batches())
    )
    design = kernel.DesignSpec(
        tuple((name, 0.0, 0.0, 1.0) for name in numeric_cols),
        tuple(
            (name, pa.array(values), values[0]) for name, values in vocabularies.items()
        ),
    )
    weights = rng.normal(size=12 + 6 + 1)
    sum_by_calls = []
    original_sum_by = kernel._sum_by
    monkeypatch.setattr(
        kernel,
        "_sum_by",
        lambda *args: sum_by_calls.append(1) or original_sum_by(*args),
    )

    def compute_derivatives():
        (sums,) = kernel.loss_derivatives({0: design}, {0: {0: weights}}, blocks)
        return dict(np.frombuffer(sums["sums"][0].as_py(), kernel.SUM).tolist())

    one_hot_derivatives = compute_derivatives()
    assert len(sum_by_calls) < len(numeric_cols)
    monkeypatch.setattr(kernel, "MAX_ONE_HOT", 0)
    assert one_hot_derivatives == pytest.approx(compute_derivatives(), abs=1e-10)
