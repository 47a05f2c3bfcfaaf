"""Solver for the sparse, positive definite linear system in a Newton step."""

import numpy as np

# The preconditioner solves a dense block of this many unknowns and uses the diagonal for the rest.
_CORE_SIZE = 160

# Expected relative floating-point error in long summations.
NOISE_FLOOR = 1e-14


def solve(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``(A + A.T + diag(ridge)) x = rhs``, with ``A`` in COO format without duplicates.

    Conjugate gradient needs only matrix-vector products, so the full matrix is never densified.
    """
    size = len(rhs)
    # Scaling to a unit diagonal keeps the system well conditioned when input scales vary widely.
    scale = 1 / np.sqrt(np.bincount(rows, 2 * values * (rows == columns), size) + ridge)
    values, ridge = (
        values * scale[rows] * scale[columns],
        ridge * scale**2 + NOISE_FLOOR,
    )
    core_indices, block = _core_block(rows, columns, values, ridge)

    def matvec(vector: np.ndarray) -> np.ndarray:
        transpose_term = np.bincount(columns, values * vector[rows], size)
        return (
            np.bincount(rows, values * vector[columns], size)
            + transpose_term
            + ridge * vector
        )

    solution = np.zeros(size)
    residual = scale * rhs
    direction = np.zeros(size)
    initial_error = previous_error = None
    for _ in range(10 * size):
        preconditioned = residual.copy()
        preconditioned[core_indices] = np.linalg.solve(block, residual[core_indices])
        error = residual @ preconditioned
        initial_error = initial_error or error
        if error <= NOISE_FLOOR * initial_error:
            break
        direction = preconditioned + direction * error / (previous_error or error)
        product = matvec(direction)
        step_size = error / max(
            direction @ product, NOISE_FLOOR * (direction @ direction)
        )
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
    return scale * solution


def _core_block(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the most connected unknowns and their dense submatrix."""
    degrees = np.bincount(np.append(rows, columns), minlength=len(ridge))
    core_indices = np.argsort(-degrees, kind="stable")[:_CORE_SIZE]
    block_index = np.full(len(ridge), -1)
    block_index[core_indices] = np.arange(len(core_indices))
    in_core = (block_index[rows] >= 0) & (block_index[columns] >= 0)
    submatrix = np.zeros((len(core_indices), len(core_indices)))
    submatrix[block_index[rows[in_core]], block_index[columns[in_core]]] = values[
        in_core
    ]
    return core_indices, submatrix + submatrix.T + np.diag(ridge[core_indices])
