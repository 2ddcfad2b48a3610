"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` is +1 on the eigenvectors above the shift and -1 on those below, so
it gives the projector onto the upper invariant subspace. ``A`` is split recursively along these subspaces.
"""

import math

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_STEPS = 12
_MAX_SHIFTS = 20


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Subspaces that contain none of them are not split further. Each vector's largest-magnitude entry is positive.
    """
    k, tolerance = min(k, len(matrix)), 10 * _EPSILON * np.linalg.norm(matrix)
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values = []
    vectors = []
    bases = [np.eye(len(matrix))]
    while len(values) < k:
        basis = bases.pop()
        block = _symmetrize(basis.T @ matrix @ basis)
        diagonal = block.diagonal()
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            order = np.argsort(-diagonal, kind="stable")
            values.extend(diagonal[order])
            vectors.extend(basis.T[order])
        else:
            upper, lower = _split_spectrum(block)
            bases += [basis @ lower, basis @ upper]
    sign_normalized = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:k]
    ]
    return np.array(values[:k]), np.column_stack(sign_normalized)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular matrix.

    Uses the QR-based dynamically weighted Halley iteration (QDWH).
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = _EPSILON
    for _ in range(_MAX_STEPS):
        # Choose the weights that make singular values in [sigma_min, 1] converge to 1 fastest.
        gamma = (4 * (1 - sigma_min**2) / sigma_min**4) ** (1 / 3)
        a = math.sqrt(1 + gamma) + math.sqrt(
            2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * math.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
        if 1 - sigma_min <= 10 * _EPSILON and np.linalg.norm(
            factor - previous
        ) <= _EPSILON ** (1 / 3):
            break
    return factor


def _split_spectrum(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    The median of the diagonal usually bisects the spectrum. If it leaves one side empty or coincides with
    an eigenvalue, retry with random shifts around the mean.
    """
    size = len(block)
    identity = np.eye(len(block))
    rng = np.random.default_rng(0)
    centred = block - block.diagonal().mean() * identity
    norm = np.linalg.norm(centred)
    for shift in [
        np.median(centred.diagonal()),
        *rng.normal(0, norm / size, _MAX_SHIFTS),
    ]:
        projector = (
            _symmetrize(polar_factor(centred - shift * identity)) + identity
        ) / 2
        rank = round(projector.trace())
        if not 0 < rank < size:
            continue
        initial_basis, _ = np.linalg.qr(projector @ rng.standard_normal((size, rank)))
        upper, lower = np.hsplit(
            np.linalg.qr(projector @ initial_basis, mode="complete")[0], [rank]
        )
        if np.linalg.norm(lower.T @ centred @ upper) <= 20 * size * _EPSILON * norm:
            return upper, lower
    raise ArithmeticError("no shift splits the spectrum")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
