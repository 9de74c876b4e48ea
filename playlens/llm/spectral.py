"""Eigenvectors of a symmetric matrix by splitting it along polar decompositions.

The orthogonal polar factor of ``a - shift`` is +1 on the eigenvectors above the
shift and -1 on those below, so it gives the projector onto either side. Each side
is a smaller matrix of its own and is split again, down to single vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` bounds the smallest singular value from below. The weights follow from it,
    which takes even nearly singular matrices to the factor in about six steps.
    """
    one = np.eye(len(a))
    x, low = a / np.abs(a).sum(axis=0).max(), EPS
    while True:
        root = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:  # far from orthogonal: by QR, which is stable then
            top, bottom = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0], 2)
            step = top @ bottom.T / np.sqrt(r)
        else:
            step = np.linalg.solve(one + r * x @ x, x)
        after = q / r * x + (p - q / r) * step
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if np.linalg.norm(after - x) <= np.cbrt(4 * EPS) and 1 - low < 10 * EPS:
            return after
        x = after


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors of ``a`` above and below a shift between its eigenvalues."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    rng = np.random.default_rng(size)
    shift = np.median(np.diag(a))
    while True:
        factor = polar_factor(a - shift * np.eye(size)) if np.any(a - shift * np.eye(size)) else np.zeros_like(a)
        above = round((np.trace(factor) + size) / 2)
        # An eigenvalue at the shift itself belongs to neither side: move the shift.
        if 0 < above < size and np.linalg.norm(factor @ factor - np.eye(size)) < 1e-8:
            break
        shift = middle + spread * rng.uniform(-0.9, 0.9)
    projector = (factor + np.eye(size)) / 2
    start, _ = np.linalg.qr(projector @ rng.standard_normal((size, above)))
    basis, _ = np.linalg.qr(projector @ start, mode="complete")
    return basis[:, :above], basis[:, above:]


def eigenvectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of ``a``, falling, and their unit eigenvectors as columns."""
    noise = len(a) * EPS * np.linalg.norm(a)
    found: list[np.ndarray] = []
    open_parts = [np.eye(len(a))] if len(a) else []  # bases of subspaces not yet split, the top one last
    while open_parts and sum(f.shape[1] for f in found) < most:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        if np.linalg.norm(part - np.eye(len(part)) * np.trace(part) / len(part)) <= noise:
            found.append(basis)  # one vector, or several of the same eigenvalue
        else:
            above, below = split(part)
            open_parts += [basis @ below, basis @ above]
    if not found:
        return np.zeros(0), np.zeros((len(a), 0))
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], vectors[:, order]
