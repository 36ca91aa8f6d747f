"""Compute the singular values and right singular vectors of a small square matrix from its bidiagonal form B.

The qd algorithms operate on the squares of B's diagonal (`q`) and superdiagonal (`e`) entries and never form BᵀB.
Small singular values of B therefore have the same relative accuracy as large ones (Fernando and Parlett, 1994; Dhillon
and Parlett, 2004).
"""

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Eigenvectors need explicit orthogonalization when their eigenvalues are within this relative gap.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 3


def compute_right_singular_pairs(
    matrix: np.ndarray, k: int, threshold: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest singular values above `threshold`, and their unit right singular vectors as columns."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, superdiagonal, right_transform = bidiagonalize(matrix / scale)
    eigenvalues = [
        value
        for value in dqds(diagonal**2, superdiagonal**2)[:k]
        if scale * value**0.5 > threshold
    ]
    return scale * np.sqrt(eigenvalues), right_transform @ _compute_eigenvectors(
        diagonal, superdiagonal, eigenvalues
    )


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of B, and V, such that `matrix` = U B Vᵀ with orthogonal U and V."""
    work = np.array(matrix, float)
    right_transform = np.eye(len(matrix))
    for i in range(len(work) - 1):
        reflector = _compute_householder_vector(work[i:, i])
        work[i:, i:] -= np.outer(2 * reflector, reflector @ work[i:, i:])
        reflector = _compute_householder_vector(work[i, i + 1 :])
        for block in (work[i:, i + 1 :], right_transform[:, i + 1 :]):
            block -= np.outer(block @ reflector, 2 * reflector)
    return work.diagonal(), work.diagonal(1), right_transform


def dqds(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Compute the eigenvalues of BᵀB in descending order.

    Each sweep shifts by a lower bound on the smallest eigenvalue. Blocks are split at negligible entries of `e`.
    """
    eigenvalues = []
    blocks = [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        pivots = [q[0]]
        for i, off_diagonal in enumerate(e):
            if off_diagonal <= EPSILON**2 * (pivots[-1] + total_shift):
                blocks.append((q[i + 1 :], e[i + 1 :], total_shift))
                q, e = q[: i + 1], e[:i]
                break
            pivots.append(q[i + 1] * (pivots[-1] / (pivots[-1] + off_diagonal)))
        if not e:
            eigenvalues.append(q[0] + total_shift)
            continue
        # The reciprocal pivots sum to the trace of the inverse, so this is a Newton step from zero.
        shift = min(pivots) and (1 - 8 * len(q) * EPSILON) / sum(
            1 / pivot for pivot in pivots
        )
        while not (step_result := _dqds_step(q, e, shift)):
            shift /= 2
        blocks.append((*step_result, total_shift + shift))
    return sorted(eigenvalues, reverse=True)


class TwistedFactorization:
    """Factorization of BᵀB - shift, eliminating from both ends towards `twist`, the row with the smallest final pivot."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        forward_pivots, forward_aux = _compute_qd_pivots(q[:-1], e, -shift, shift)
        backward_pivots, backward_aux = (
            values[::-1]
            for values in _compute_qd_pivots(e[::-1], q[-2::-1], q[-1] - shift, shift)
        )
        twist_pivots = forward_aux + backward_aux + shift
        self.twist = twist = int(np.abs(twist_pivots).argmin())
        self._pivots = np.concatenate(
            [
                forward_pivots[:twist],
                [twist_pivots[twist] or EPSILON * shift],
                backward_pivots[twist:],
            ]
        )
        self._multipliers = (
            diagonal[:-1] * superdiagonal / np.delete(self._pivots, twist)
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        elimination_order = [(row, row + 1) for row in range(self.twist)]
        elimination_order += [
            (row, row - 1) for row in range(len(rhs) - 1, self.twist, -1)
        ]
        x = rhs.copy()
        for outer, inner in elimination_order:
            x[inner] -= self._multipliers[min(outer, inner)] * x[outer]
        x /= self._pivots
        for outer, inner in reversed(elimination_order):
            x[outer] -= self._multipliers[min(outer, inner)] * x[inner]
        return x

    def null_vector(self) -> np.ndarray:
        """Return the unit eigenvector, assuming the shift is an eigenvalue."""
        return _normalize(
            self.solve(self._pivots * (np.arange(len(self._pivots)) == self.twist))
        )


def _compute_householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `vector` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    reflector = _normalize(vector)
    reflector[0] += np.copysign(1, reflector[0])
    return _normalize(reflector)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one differential qd step, reducing each eigenvalue by `shift`. Return None if any would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(total := pivot + off_diagonal)
        new_e.append(next_q * (off_diagonal / total))
        pivot = next_q * (pivot / total) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def _compute_qd_pivots(
    squares: list[float], next_squares: list[float], aux: float, shift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots and auxiliary values of the stationary qd transform (progressive, if inputs are reversed)."""
    pivots, aux_values = [], [aux]
    for square, next_square in zip(squares, next_squares):
        if not (pivot := square + aux):
            pivot = EPSILON * shift
            aux = pivot - square
        aux = next_square * (aux / pivot) - shift
        pivots.append(pivot)
        aux_values.append(aux)
    return np.array(pivots), np.array(aux_values)


def _compute_eigenvectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: list[float]
) -> np.ndarray:
    """Compute eigenvectors by twisted factorization.

    Repeated eigenvalues yield the same vector, so all but the first use inverse iteration with a perturbed shift.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(eigenvalues):
        cluster = vectors[
            :, [j for j in range(i) if eigenvalues[j] < value * (1 + _CLUSTER_GAP)]
        ]
        vector = _orthogonalize(
            TwistedFactorization(diagonal, superdiagonal, value).null_vector(), cluster
        )
        if np.linalg.norm(vector) < 0.9:
            perturbed = TwistedFactorization(
                diagonal, superdiagonal, value * (1 + 16 * len(diagonal) * EPSILON)
            )
            vector = _orthogonalize(rng.normal(size=len(diagonal)), cluster)
            for _ in range(_INVERSE_ITERATIONS):
                vector = _orthogonalize(_normalize(perturbed.solve(vector)), cluster)
        vectors[:, i] = _normalize(_orthogonalize(vector, cluster))
    return vectors


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vector - basis @ (vector @ basis)


def _normalize(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
