"""Eigendecompositions that grow one row at a time.

A ``Spectrum`` summarises rows by their number, their mean, and the
eigenvalues and eigenvectors of their scatter about the mean.  A new row adds
a matrix of rank one, ``rho v v'``, to the scatter.  In the basis of the present
eigenvectors this is ``D + rho z z'``; its eigenvalues are the roots of the secular
equation ``1 + rho sum(z_j^2 / (d_j - x)) = 0``, one between each two neighbours
in ``D``.  Entries of ``z`` that are zero, and all but one of each group of
equal entries of ``D``, leave their eigenpair as it is and drop out first
(deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, squares: np.ndarray, rho: float) -> np.ndarray:
    """``poles[:, None] - roots[None, :]`` of the secular equation, exact also where a root is close to a pole.

    ``poles`` must rise strictly and ``squares`` (of ``z``) be positive.  Each
    root is sought as its distance from the nearer pole, by steps that fit a
    simple fraction to the sums on both sides and are kept inside a bracket.
    """
    n = len(poles)
    after = np.append(poles[1:], poles[-1] + rho * squares.sum())
    gap = after - poles
    apart = poles[:, None] - poles[None, :]
    middle = 1 + rho * (squares[:, None] / (apart - gap / 2)).sum(axis=0)
    left = middle >= 0
    left[-1] = True
    shifted = np.where(left, apart, poles[:, None] - after[None, :])
    low, high = np.where(left, 0, -gap), np.where(left, gap, 0)
    at = np.where(left, np.where(middle >= 0, gap / 4, gap * 3 / 4), -gap / 4)
    below = np.tri(n, dtype=bool).T
    own, following = np.where(left, 0, -gap), np.where(left, gap, 0)
    for _ in range(60):
        delta = shifted - at
        share = rho * squares[:, None] / delta
        value = 1 + share.sum(axis=0)
        slopes = share / delta
        slope = slopes.sum(axis=0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        settled = np.abs(value) <= 4 * n * EPSILON * (1 + np.abs(share).sum(axis=0))
        if settled.all():
            break
        slope_below = np.where(below, slopes, 0).sum(axis=0)
        one, two = own - at, following - at
        a = (one + two) * value - one * two * slope
        b = one * two * value
        c = value - one * slope_below - two * (slope - slope_below)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        inside = (new > low) & (new < high)
        new = np.where(inside, new, (low + high) / 2)
        at = np.where(settled, at, new)
        if (np.abs(high - low) <= 2 * EPSILON * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return shifted - at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray, rho: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of ``vectors diag(values) vectors' + rho row row'``; ``rho`` is positive."""
    z = vectors.T @ row
    length = np.sqrt(z @ z)
    if length == 0:
        return values, vectors
    z, rho = z / length, rho * length**2
    tolerance = 8 * EPSILON * max(np.abs(values).max(), rho)
    values, vectors = values.copy(), vectors.copy()
    # Turn each two eigenvectors of equal value so that only the second has a part in the row.
    live, last = np.abs(z) * rho > tolerance, -1
    for i in np.flatnonzero(live):
        if last >= 0:
            r = np.hypot(z[last], z[i])
            cos, sin = z[i] / r, z[last] / r
            if abs((values[i] - values[last]) * cos * sin) <= tolerance:
                vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[cos, sin], [-sin, cos]])
                total = values[last] + values[i]
                values[last] = values[last] * cos**2 + values[i] * sin**2
                values[i] = total - values[last]
                z[last], z[i], live[last] = 0, r, False
        last = i
    if live.any():
        poles, weights = values[live], z[live]
        delta = secular_roots(poles, weights**2, rho)
        # Weights for which the roots found are exact: eigenvectors made of them are orthogonal.
        n = len(poles)
        apart = poles[None, :] - poles[:, None]
        under = np.where(np.tri(n, k=-1, dtype=bool), apart, np.column_stack([apart[:, 1:], np.ones(n)]))
        exact = np.sqrt(np.abs(np.prod(-delta / under, axis=1))) * np.where(weights < 0, -1, 1)
        turned = exact[:, None] / delta
        turned /= np.sqrt((turned**2).sum(axis=0))
        values[live] = (poles[:, None] - delta).diagonal()
        vectors[:, live] = vectors[:, live] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and mean of rows, and eigenvalues and eigenvectors of their scatter about the mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length), np.zeros(length), np.eye(length))

    def _add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` rows of the given mean whose scatter about it is ``rows' rows``."""
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        if self.n:
            weight = self.n * n / (self.n + n)
            self.values, self.vectors = rank_one_update(self.values, self.vectors, mean - self.mean, weight)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_rows(self, rows: np.ndarray) -> None:
        """Add a block of rows.

        An orthogonal turn of the centred block, which leaves its scatter as it
        is, first brings it down to as many rows as there are dimensions; each
        of them is then one update of rank one.
        """
        if len(rows):
            mean = rows.mean(axis=0)
            centred = rows - mean
            self._add(len(rows), mean, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def add_spectrum(self, other: Spectrum) -> None:
        """Add the rows that another spectrum summarises, one update of rank one for each of its eigenpairs."""
        if other.n:
            self._add(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
