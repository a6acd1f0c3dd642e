"""Per-shard vector index using query-aware collision counting LSH (Gan et al., 2012; Huang et al., 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a
query when its projection falls in a window centered on the query's. Widening the windows replaces
rehashing at a larger radius (virtual rehashing), and a vector is verified once it reaches the collision threshold.

Vectors are scaled into the unit ball and mapped onto the unit sphere by appending one coordinate. For a
unit query with 0 in that coordinate, a larger inner product then means a smaller distance.
"""

from math import sqrt
from statistics import NormalDist

import numpy as np

from tickloom.llm.vectors import normalize_rows

# Half-width of the collision window, as a multiple of the search radius.
_WINDOW_HALF_WIDTH = 1.7
_RADIUS_GROWTH = 2.0
_MIN_RADIUS = 0.05
_ROUNDING_TOLERANCE = 1e-12
# The initial radius is this quantile of the k-th nearest neighbor distance over a sample of the vectors.
_RADIUS_SAMPLE, _RADIUS_QUANTILE = 32, 0.75


class CollisionIndex:
    """Approximate top-``k`` maximum inner product search over ``vectors``, which must all be non-zero.

    A vector within the search radius reaches the collision threshold with probability ``recall``, and a
    search stops only when the radius covers every result. Closer vectors are found with higher probability.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        k: int,
        num_projections: int,
        recall: float,
        seed: int,
    ):
        self._vectors = vectors
        self._k = min(k, len(vectors))
        scaled = vectors / np.abs(vectors).max()
        self._scaled = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.square(self._scaled).sum(axis=1), 0)
        )
        directions = _random_directions(num_projections, vectors.shape[1] + 1, seed)
        self._directions = directions[:, :-1]

        projected = directions @ np.column_stack([self._scaled, extra_coordinate]).T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        # Rank of each vector in each sorted projection.
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)

        collision_prob = 2 * NormalDist().cdf(_WINDOW_HALF_WIDTH) - 1
        std_dev = sqrt(num_projections * collision_prob * (1 - collision_prob))
        self._threshold = min(
            int(
                num_projections * collision_prob
                - NormalDist().inv_cdf(recall) * std_dev
            ),
            num_projections,
        )
        sample = normalize_rows(vectors[:: -(-len(vectors) // _RADIUS_SAMPLE)])
        distances = list(map(self._kth_distance, sample @ self._scaled.T))
        self._first_radius = max(
            float(np.quantile(distances, _RADIUS_QUANTILE)), _MIN_RADIUS
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact inner products of each query's top matches, breaking ties by lowest index."""
        indices = np.empty((len(queries), self._k), np.int64)
        scores = np.empty((len(queries), self._k))
        for query_idx, (candidates, products) in enumerate(self.verified(queries)):
            # Matrix multiplication may round duplicate vectors differently, so rescore the top k and near-ties row by row.
            shortlist = np.sort(
                candidates[
                    products
                    >= np.partition(products, -self._k)[-self._k] - _ROUNDING_TOLERANCE
                ]
            )
            exact_scores = (self._vectors[shortlist] * queries[query_idx]).sum(axis=1)
            top_k = np.argsort(-exact_scores, stable=True)[: self._k]
            indices[query_idx], scores[query_idx] = (
                shortlist[top_k],
                exact_scores[top_k],
            )
        return indices, scores

    def verified(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per query, the indices that reach the threshold (each verified once) and their scaled inner products."""
        unit_queries = normalize_rows(queries)
        radii = np.full(len(queries), self._first_radius)
        centers = self._directions @ unit_queries.T
        is_verified = np.zeros((len(queries), len(self._vectors)), bool)
        candidates = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        pending = list(range(len(queries)))
        while active := pending:
            is_new = (
                self._collisions(centers[:, active], radii[active]) >= self._threshold
            ) & ~is_verified[active]
            is_verified[active] |= is_new
            pending = []
            for query_idx, new_indices in zip(active, map(np.flatnonzero, is_new)):
                products = np.append(
                    candidates[query_idx][1],
                    self._scaled.take(new_indices, axis=0) @ unit_queries[query_idx],
                )
                candidates[query_idx] = (
                    np.append(candidates[query_idx][0], new_indices),
                    products,
                )
                if (required_radius := self._kth_distance(products)) > radii[query_idx]:
                    radii[query_idx] = min(
                        _RADIUS_GROWTH * radii[query_idx],
                        required_radius + _ROUNDING_TOLERANCE,
                    )
                    pending.append(query_idx)
        return candidates

    def _collisions(self, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, the projections in which they collide."""
        shape = (len(radii), len(self._vectors))
        rank_dtype = self._places.dtype
        counts = np.zeros(shape, np.min_scalar_type(len(centers)))
        offsets = np.empty(shape, rank_dtype)
        window_offsets = _WINDOW_HALF_WIDTH * radii * [[-1], [1]]
        for values, ranks, center in zip(self._sorted, self._places, centers):
            low, high = np.searchsorted(values, center + window_offsets).astype(
                rank_dtype
            )[:, :, None]
            # Ranks below the window wrap around to large unsigned values, so one comparison checks both bounds.
            counts += (np.subtract(ranks, low, out=offsets) < high - low).view(np.uint8)
        return counts

    def _kth_distance(self, products: np.ndarray) -> float:
        if len(products) < self._k:
            return np.inf
        return sqrt(max(2 - 2 * np.partition(products, -self._k)[-self._k], 0))


def _random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample standard normal vectors in orthogonal blocks, for lower collision count variance than independent ones."""
    rng = np.random.default_rng(seed)
    blocks = [
        rng.standard_normal((dimensions, min(dimensions, count - start)))
        for start in range(0, count, dimensions)
    ]
    return np.vstack([np.linalg.qr(block).Q.T for block in blocks]) * np.sqrt(
        rng.chisquare(dimensions, (count, 1))
    )
