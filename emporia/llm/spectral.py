"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalues of 1 and -1 only, so half its sum with the identity projects on the
eigenvectors above the shift. Each projection splits the space in two invariant parts, which are split again until every
part holds one eigenvalue. Polar factors come from dynamically weighted Halley steps through QR decompositions.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without eigenvalues of about 0."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), 1e-17
    for _ in range(30):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if low >= 1 - 4 * _EPS and np.linalg.norm(x - before) <= np.cbrt(_EPS):
            break
    return x


def _split(matrix: np.ndarray, spread: float) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the eigenvectors above a shift near the mean, and their number."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    for step in range(50):
        # a shift that meets an eigenvalue gives no projector: move it a little to either side
        shift = mean + spread * 0.037 * ((step + 1) // 2) * (-1) ** step
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-12 * size:
            # seeded, so that equal matrices give equal bases
            columns = projector @ np.random.default_rng(size).standard_normal((size, above))
            first, _ = np.linalg.qr(columns)
            basis, _ = np.linalg.qr(projector @ first, mode="complete")
            return basis, above
    raise ArithmeticError("no shift splits the spectrum")


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix by falling value, and its unit eigenvectors as columns in the same order."""
    floor = 8 * _EPS * np.linalg.norm(matrix)

    def solve(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(part)
        mean = np.trace(part) / size if size else 0.0
        spread = np.linalg.norm(part - mean * np.eye(size))
        if size <= 1 or spread <= floor:
            return np.full(size, mean), np.eye(size)
        basis, above = _split(part, spread / np.sqrt(size))
        turned = basis.T @ part @ basis
        turned = (turned + turned.T) / 2
        high, left = solve(turned[:above, :above])
        low, right = solve(turned[above:, above:])
        return np.concatenate([high, low]), np.hstack([basis[:, :above] @ left, basis[:, above:] @ right])

    _, vectors = solve((matrix + matrix.T) / 2)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
