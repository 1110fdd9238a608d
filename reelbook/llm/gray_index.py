"""A hierarchical index over Gray-ordered 64-bit fingerprints, for Hamming distance joins.

Neighbours in Gray order share many bits. Each node stores the bits common to all fingerprints in
its subtree that no ancestor already stores. A search accumulates the Hamming distance as it
descends, and prunes a subtree once the distance exceeds the threshold.
"""

from dataclasses import dataclass

import numpy as np

_FAN_OUT = 4
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class _Level:
    """One tree level. Node ``n`` covers the ``span`` fingerprints starting at ``n * span``."""

    span: int
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """An index over ``fingerprints``, which must be sorted by Gray rank for effective pruning."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints
        self._levels: list[_Level] = []
        self.visited_nodes = 0
        and_bits = fingerprints
        or_bits = fingerprints
        span = 1
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), _FAN_OUT)
            parent_and_bits = np.bitwise_and.reduceat(and_bits, starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, starts)
            varies_in_parent = (parent_and_bits ^ parent_or_bits).repeat(_FAN_OUT)[
                : len(and_bits)
            ]
            masks = ~(and_bits ^ or_bits) & varies_in_parent
            self._levels.append(_Level(span, masks, and_bits & masks))
            and_bits = parent_and_bits
            or_bits = parent_or_bits
            span = span * _FAN_OUT

    def groups(self, max_distance: int, equal_bits: int = 0) -> np.ndarray:
        """Label each fingerprint with the smallest position in its connected component.

        Two fingerprints are linked if they differ in at most ``max_distance`` bits and agree on
        the ``equal_bits`` mask. Nodes entirely within the query's component are skipped, which
        avoids comparing all pairs in a dense cluster.
        """
        positions = np.arange(len(self._fingerprints))
        groups, node_groups = positions.copy(), None
        stack = _batch_pairs(len(self._levels), positions, 0 * positions, 0 * positions)
        while stack and self._levels:
            height, *pairs = stack.pop()
            queries, nodes, distances = self._children(
                height - 1, *pairs, max_distance, equal_bits
            )
            if node_groups:
                groups_differ = node_groups[height - 1][nodes] != groups[queries]
                queries = queries[groups_differ]
                nodes = nodes[groups_differ]
                distances = distances[groups_differ]
            if height > 1:
                stack += _batch_pairs(height - 1, queries, nodes, distances)
            elif len(queries):
                groups = _union_groups(groups, queries, nodes)
                node_groups = self._node_groups(groups)
        return groups

    def _children(
        self,
        height: int,
        queries: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
        equal_bits: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the child nodes that can still match and cover a position after the query's."""
        level = self._levels[height]
        nodes = parents[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
        diff_bits = self._fingerprints[queries, None] ^ level.patterns.take(
            nodes, mode="clip"
        )
        diff_bits &= level.masks.take(nodes, mode="clip")
        distances = distances[:, None] + np.bitwise_count(diff_bits)
        self.visited_nodes += nodes.size
        candidate_indices = np.nonzero(
            (distances <= max_distance)
            & (diff_bits & np.uint64(equal_bits) == 0)
            & (nodes < len(level.masks))
            & ((nodes + 1) * level.span > queries[:, None] + 1)
        )
        return (
            queries[candidate_indices[0]],
            nodes[candidate_indices],
            distances[candidate_indices],
        )

    def _node_groups(self, groups: np.ndarray) -> list[np.ndarray]:
        """Return each node's group id by level, or -1 if its fingerprints span several groups."""
        per_level = [groups]
        for _ in self._levels[1:]:
            starts = np.arange(0, len(per_level[-1]), _FAN_OUT)
            min_group = np.minimum.reduceat(per_level[-1], starts)
            max_group = np.maximum.reduceat(per_level[-1], starts)
            per_level.append(np.where(min_group == max_group, min_group, -1))
        return per_level


def _batch_pairs(height: int, *columns: np.ndarray) -> list[tuple]:
    starts = reversed(range(0, len(columns[0]), _PAIRS_PER_BATCH))
    return [
        (height, *(column[i : i + _PAIRS_PER_BATCH] for column in columns))
        for i in starts
    ]


def _union_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of ``left`` and ``right`` pairwise. A group's id is its first position."""
    while (groups_differ := groups[left] != groups[right]).any():
        left = groups[left[groups_differ]]
        right = groups[right[groups_differ]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := groups[groups]) != groups).any():
            groups = grandparents
    return groups
