"""Vector list scanning in blocks of dimensions, with early pruning of candidates.

The method is adaptive dimension sampling (Gao and Long, SIGMOD 2023). After a random rotation, the first ``d`` of ``D``
dimensions account for a Beta(d / 2, (D - d) / 2) fraction of any squared distance. A candidate can beat a query's k-th
best inner product ``t`` only if its squared distance is at most ``|q|^2 + |x|^2 - 2t``, so it is pruned as soon as its
partial distance is an improbably large fraction of that bound.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9
_DENSE_THRESHOLD_ONE_IN = 32


class Vectors(NamedTuple):
    """Original vectors, plus their rotated form as contiguous column ``blocks`` with cumulative squared ``norms``."""

    ids: np.ndarray
    original: np.ndarray
    blocks: list[np.ndarray]
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.original[rows],
            [block[rows] for block in self.blocks],
            self.norms[:, rows],
        )


class TopK:
    """Running top ``k`` candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[query_idx[order].searchsorted(affected)[:, None] + np.arange(k)]
        self.ids[affected], self.scores[affected] = ids[top_idx], scores[top_idx]


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in dimension order so equal vectors tie exactly wherever they are scanned."""
    products = np.empty(len(rows))
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[rows[batch]] * right[columns[batch]]).cumsum(axis=1)[
            :, -1
        ]
    return products


@dataclass(frozen=True)
class DimensionScanner:
    """Scanner that runs a pruning test after every ``block_dimensions`` dimensions.

    The cutoff is ``deviations`` standard deviations above the expected fraction of the squared distance.
    """

    rotation: np.ndarray
    block_dimensions: int = 16
    deviations: float = 3.0

    def prepare(
        self, ids: np.ndarray, original: np.ndarray, scale: np.ndarray | float = 1.0
    ) -> Vectors:
        rotated = original * scale @ self.rotation
        split_points = self._seen_dimensions()[:-1]
        blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, split_points)
        ]
        return Vectors(
            ids,
            original,
            blocks,
            np.cumsum([np.square(block).sum(axis=1) for block in blocks], axis=0),
        )

    def survivors(
        self, queries: Vectors, min_scores: np.ndarray, candidates: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of unpruned pairs. The last test uses all dimensions and is exact."""
        # Each test compares the partial inner product with a lower bound: a query term plus a candidate term.
        ratios = self._shares()[:, None]
        query_bounds = (
            queries.norms
            - ratios * (queries.norms[-1] * (1 + _ROUNDING_TOLERANCE) - 2 * min_scores)
        ) / 2
        candidate_bounds = (
            candidates.norms - ratios * candidates.norms[-1] * (1 + _ROUNDING_TOLERANCE)
        ) / 2
        steps = zip(
            queries.blocks,
            query_bounds,
            candidates.blocks,
            candidate_bounds,
            strict=True,
        )

        # While many pairs remain active, one dense matrix product per block is cheaper than gathering them.
        active = np.not_equal.outer(queries.ids, candidates.ids)
        products = np.zeros(active.shape)
        buffer = np.empty(active.shape)
        for left, left_bounds, right, right_bounds in steps:
            products += np.matmul(left, right.T, out=buffer)
            active &= (
                np.subtract(products, right_bounds, out=buffer) >= left_bounds[:, None]
            )
            if np.count_nonzero(active) * _DENSE_THRESHOLD_ONE_IN < active.size:
                break

        rows, columns = np.divmod(np.flatnonzero(active), len(candidates.ids))
        products = products[rows, columns]
        for left, left_bounds, right, right_bounds in steps:
            products += np.einsum("ij,ij->i", left[rows], right[columns])
            passed = products - right_bounds[columns] >= left_bounds[rows]
            rows = rows[passed]
            columns = columns[passed]
            products = products[passed]
        return rows, columns

    def scan(
        self,
        queries: Vectors,
        scales: np.ndarray,
        indices: np.ndarray,
        candidates: Vectors,
        top_k: TopK,
    ) -> None:
        """Score ``candidates`` against the queries at ``indices`` and update ``top_k``.

        ``scales`` holds the factors that were applied to the rotated queries.
        """
        query_batch = queries.take(indices)
        rows, columns = self.survivors(
            query_batch, top_k.scores[indices, -1] * scales[indices], candidates
        )
        scores = _inner_products(
            query_batch.original, candidates.original, rows, columns
        )
        top_k.offer(indices[rows], candidates.ids[columns], scores)

    def _seen_dimensions(self) -> np.ndarray:
        return np.append(
            np.arange(0, len(self.rotation), self.block_dimensions)[1:],
            len(self.rotation),
        )

    def _shares(self) -> np.ndarray:
        """Return the upper confidence bound on the fraction of a squared distance accumulated after each block."""
        mean = self._seen_dimensions() / len(self.rotation)
        return np.minimum(
            mean
            + self.deviations
            * np.sqrt(2 * mean * (1 - mean) / (len(self.rotation) + 2)),
            1,
        )
