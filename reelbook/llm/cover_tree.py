"""Cover trees and dual-tree maximum inner product search (MIPS)."""

from dataclasses import dataclass, field

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max

# Widen bounds by this fraction of the maximum possible score so rounding never prunes a result.
_BOUND_TOLERANCE = 1e-6
_LARGEST_EXACT_FLOAT = 2.0**52


@dataclass
class Node:
    """A tree node covering rows ``start`` to ``stop``, all within ``radius`` of ``centre``."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    max_norm: float
    children: list["Node"] = field(default_factory=list)

    @property
    def rows(self) -> slice:
        """The slice of rows covered by this node."""
        return slice(self.start, self.stop)


class CoverTree:
    """A cover tree whose leaves hold up to ``leaf_size`` points, or any number of identical points.

    A node's centre is one of its points and also the centre of its first child. The children's
    centres are more than half the node's radius apart, each point is assigned to the nearest one,
    and a non-leaf child has at most half its parent's radius. ``points`` are stored in tree order;
    ``order`` maps them to their input indices.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.points = points.astype(np.float64)
        self.order = np.arange(len(points))
        self._leaf_size = leaf_size
        root_index = _distances(self.points, self.points.mean(axis=0)).argmin()
        self.root = self._build(0, len(points), self.points[root_index].copy())

    def _build(self, start: int, stop: int, centre: np.ndarray) -> Node:
        points = self.points[start:stop]
        distances = _distances(points, centre)
        node = Node(
            start, stop, centre, distances.max(), np.linalg.norm(points, axis=1).max()
        )
        if len(points) <= self._leaf_size or node.radius == 0:
            return node

        centres = [centre]
        child_ids = np.zeros(len(points), np.int64)
        centred, sq_dists = points - centre, distances**2
        min_sq_dists = sq_dists.copy()
        while True:
            in_large_child = np.bincount(child_ids)[child_ids] > self._leaf_size
            farthest = (min_sq_dists * in_large_child).argmax()
            if (
                not in_large_child[farthest]
                or min_sq_dists[farthest] <= (node.radius / 2) ** 2
            ):
                break
            new_sq_dists = (
                sq_dists - 2 * (centred @ centred[farthest]) + sq_dists[farthest]
            )
            child_ids[new_sq_dists < min_sq_dists] = len(centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            centres.append(points[farthest].copy())

        by_child = np.argsort(child_ids, kind="stable")
        points[:], self.order[start:stop] = (
            points[by_child],
            self.order[start:stop][by_child],
        )
        ends = (start + np.cumsum(np.bincount(child_ids))).tolist()
        node.children = [
            self._build(*args) for args in zip([start, *ends], ends, centres)
        ]
        return node


def score_bound(a_centres, a_radii, a_norms, b_centres, b_radii, b_norms) -> np.ndarray:
    """Return an upper bound on the inner product of points in each pair of balls from a and b.

    ``a_norms`` and ``b_norms`` hold the maximum norm in each ball. The result is the smaller of two
    bounds: one from Cauchy-Schwarz around the centres, and one from the gap between the balls,
    which is tighter for vectors of equal norm.
    """
    a_radii = np.reshape(a_radii, (-1, 1))
    a_norms = np.reshape(a_norms, (-1, 1))
    a_centre_norms = np.linalg.norm(a_centres, axis=1, keepdims=True)
    b_centre_norms = np.linalg.norm(b_centres, axis=1)
    products = a_centres @ b_centres.T
    centre_bound = (
        products
        + a_centre_norms * b_radii
        + b_centre_norms * a_radii
        + a_radii * b_radii
    )
    centre_distances = np.sqrt(
        np.maximum(a_centre_norms**2 + b_centre_norms**2 - 2 * products, 0)
    )
    max_score = (a_norms**2 + np.square(b_norms)) / 2
    gap_bound = max_score - np.maximum(centre_distances - a_radii - b_radii, 0) ** 2 / 2
    return np.maximum(
        np.minimum(centre_bound, gap_bound) + _BOUND_TOLERANCE * max_score, NO_SCORE
    )


class DualTreeSearch:
    """Finds each query's top ``k`` inner products with integer vectors, excluding its own id.

    Scores below a query's entry in ``min_scores`` are ignored. Ties go to the smaller id.
    ``scores`` and ``ids`` have one row per query, in input order, padded with ``NO_SCORE``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        data: np.ndarray,
        data_ids: np.ndarray,
        k: int,
        leaf_size: int,
    ) -> None:
        self._query_tree = CoverTree(queries, leaf_size)
        self._data_tree = CoverTree(data, leaf_size)
        query_order = self._query_tree.order
        data_order = self._data_tree.order
        self._queries, self._data = queries, data
        self._query_ids = query_ids[query_order]
        self._data_ids = data_ids[data_order]
        self._kth = min_scores[query_order]
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        self._descend(self._query_tree.root, self._data_tree.root)

    def _descend(self, queries: Node, data: Node) -> None:
        if not queries.children and not data.children:
            self._score(queries, data)
            return
        query_nodes = queries.children or [queries]
        data_nodes = data.children or [data]
        bounds = score_bound(
            *_bounding_balls(query_nodes), *_bounding_balls(data_nodes)
        )
        for query_node, node_bounds in zip(query_nodes, bounds):
            # Visit the most similar nodes first, as they raise the pruning threshold fastest.
            similarities = np.array(
                [query_node.centre @ node.centre for node in data_nodes]
            )
            for index in np.argsort(-similarities).tolist():
                if node_bounds[index] >= self._kth[query_node.rows].min():
                    self._descend(query_node, data_nodes[index])

    def _score(self, queries: Node, data: Node) -> None:
        scores = self._products(queries, data)
        ids = self._data_ids[data.rows]
        self.scored_pairs += scores.size
        is_self_match = self._query_ids[queries.rows, None] == ids
        rows, columns = np.nonzero(
            (scores >= self._kth[queries.rows, None]) & ~is_self_match
        )
        if len(rows):
            self._keep_best(queries.start + rows, scores[rows, columns], ids[columns])

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        updated_rows = np.unique(rows)
        input_rows = self._query_tree.order[updated_rows]
        rows = np.concatenate([rows, updated_rows.repeat(k)])
        scores = np.concatenate([scores, self.scores[input_rows].ravel()])
        ids = np.concatenate([ids, self.ids[input_rows].ravel()])
        ranking = np.lexsort((ids, ~scores, rows))
        top_k = ranking[
            rows[ranking].searchsorted(updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[input_rows], self.ids[input_rows] = scores[top_k], ids[top_k]
        self._kth[updated_rows] = np.maximum(
            self._kth[updated_rows], scores[top_k[:, -1]]
        )

    def _products(self, queries: Node, data: Node) -> np.ndarray:
        query_tree = self._query_tree
        data_tree = self._data_tree
        if queries.max_norm * data.max_norm < _LARGEST_EXACT_FLOAT:
            products = query_tree.points[queries.rows] @ data_tree.points[data.rows].T
            return products.astype(np.int64)
        left = self._queries[query_tree.order[queries.rows]].astype(object)
        right = self._data[data_tree.order[data.rows]].astype(object)
        return np.clip(left @ right.T, NO_SCORE + 1, _MAX_SCORE).astype(np.int64)


def _bounding_balls(nodes: list[Node]) -> tuple[np.ndarray, ...]:
    return tuple(
        map(
            np.array,
            zip(*((node.centre, node.radius, node.max_norm) for node in nodes)),
        )
    )


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)
