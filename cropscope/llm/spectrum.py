"""Eigendecompositions of scatter matrices that grow by one outer product at a time.

Adding a vector to a set changes its centred scatter matrix by one outer product.
In the old eigenbasis that is a diagonal matrix plus ``z z'``, whose eigenvalues are
the roots of the secular equation ``1 + sum(z_j^2 / (d_j - x)) = 0``, one between every
two neighbouring old eigenvalues.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(np.float64).eps
# A step this small against the offset is followed by one whose error is at rounding level.
LAST_STEP = 1e-7
MAX_STEPS = 60


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The matrix of ``poles[j] - root[i]`` for ascending poles and positive weights.

    Each root is kept as an offset from its nearest pole, so that even tiny distances
    keep all their digits. Steps fit one pole on either side of the root to the sums over
    the poles on that side, and fall back to halving the bracket.
    """
    k = len(poles)
    right = np.append(poles[1:], poles[-1] + 3 * weights.sum())  # the last root lies below a third of the way
    half = (right - poles) / 2
    at_half = 1 + (1 / (poles - (poles + half)[:, None])) @ weights
    origin = np.where((at_half >= 0) | (np.arange(k) == k - 1), poles, right)
    gaps = poles - origin[:, None]
    to_left, to_right = poles - origin, right - origin
    low = np.where(at_half >= 0, to_left, to_left + half)
    high = np.where(at_half >= 0, to_left + half, to_right)
    offset = (low + high) / 2
    below = np.tri(k)
    for _ in range(MAX_STEPS):
        inverse = 1 / (gaps - offset[:, None])
        value = 1 + inverse @ weights
        inverse *= inverse
        slope = inverse @ weights
        inverse *= below
        slope_left = inverse @ weights
        low, high = np.where(value < 0, offset, low), np.where(value < 0, high, offset)
        p, q = to_left - offset, to_right - offset
        c = value - p * slope_left - q * (slope - slope_left)
        a = (p + q) * value - p * q * slope
        b = p * q * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        last = np.abs(step) <= LAST_STEP * np.abs(offset)
        moved = offset + step
        moved = np.where((moved > low) & (moved < high), moved, np.where(last, offset, (low + high) / 2))
        done = last | (high - low <= 2 * EPS * np.abs(moved))
        offset = moved
        if done.all():
            break
    return gaps - offset[:, None]


def _merge_equal_poles(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Within each run of equal eigenvalues, reflect the eigenvectors so that only the last one meets the update."""
    edges = np.flatnonzero(np.diff(values, prepend=-np.inf, append=np.inf) > tolerance)
    for start, stop in zip(edges[:-1], edges[1:]):
        run = z[start:stop]
        if np.count_nonzero(run) < 2:
            continue
        mirror = run.copy()
        mirror[-1] += np.copysign(np.sqrt(run @ run), run[-1])
        part = vectors[:, start:stop]
        part -= np.outer(part @ mirror, mirror) * (2 / (mirror @ mirror))
        length = -np.copysign(np.sqrt(run @ run), run[-1])
        z[start:stop] = 0
        z[stop - 1] = length


def add_outer_product(values: np.ndarray, vectors: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + u u'``.

    Directions that the update doesn't meet are deflated: they stay as they are. The
    weights are fitted to the roots found, which keeps the eigenvectors orthogonal.
    """
    z = u @ vectors
    size = np.sqrt(z @ z)
    tolerance = 8 * EPS * max(values[-1], size * size)
    if size * size <= tolerance:
        return values, vectors
    if (np.diff(values) <= tolerance).any():
        vectors = vectors.copy()
        _merge_equal_poles(values, vectors, z, tolerance)
    met = np.abs(z) * size > tolerance
    everything = met.all()
    poles, weights = (values, z * z) if everything else (values[met], z[met] ** 2)
    distance = _secular_roots(poles, weights)
    between = poles[:, None] - poles
    np.fill_diagonal(between, -1)
    fitted = np.copysign(np.sqrt(np.abs(np.multiply.reduce(distance / between, axis=0))), z if everything else z[met])
    turn = fitted / distance
    turn /= np.sqrt(np.einsum("ij,ij->i", turn, turn))[:, None]
    roots = poles - distance.diagonal()
    if everything:
        return roots, vectors @ turn.T
    values, vectors = values.copy(), vectors.copy()
    values[met], vectors[:, met] = roots, vectors[:, met] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sums and the eigendecomposition of the centred scatter of a set of integer vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, dtype=np.int64), np.zeros(width), np.eye(width))

    def add(self, vectors: np.ndarray) -> None:
        """Take in the rows of an integer matrix.

        More rows than dimensions are first reduced to a triangular matrix with the same
        scatter, so a block of any length costs one update for each dimension.
        """
        if len(vectors):
            sums = vectors.sum(axis=0)
            rows = vectors - sums / len(vectors)
            self._join(len(vectors), sums, np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows)

    def merge(self, other: Spectrum) -> None:
        """Take in another set by one update for each of its directions."""
        if other.count:
            self._join(other.count, other.sums, other.vectors.T * np.sqrt(np.maximum(other.values, 0))[:, None])

    def _join(self, count: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``count`` vectors with these sums, around whose mean the rows have the vectors' scatter."""
        if self.count and self.vectors.size:
            apart = sums / count - self.sums / self.count
            rows = np.vstack([rows, apart * np.sqrt(count / (self.count + count) * self.count)])
        for row in rows if self.vectors.size else ():
            self.values, self.vectors = add_outer_product(self.values, self.vectors, row)
        self.count += count
        self.sums = self.sums + sums
