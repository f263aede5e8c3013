"""Exact maximum inner product search between two blocks of vectors using dual cover trees.

The tree follows Beygelzimer et al. (2006), and the bounds follow Curtin and Ram (2014).
"""

from collections.abc import Iterator

import numpy as np

from carecorpus.llm.arrays import ranges

LEAF_POINTS = 16
# Widen bounds by this fraction of the maximum possible score to absorb floating-point error.
PRUNING_TOLERANCE = 1e-6

# The covering radius shrinks by this factor at each level.
_EXPANSION_BASE = 1.3


class CoverTree:
    """A cover tree stored as arrays with one entry per node. Node 0 is the root.

    All points in a node's subtree lie within `radius` of its `centre`. Its first child has the same
    centre, and the children's centres are further apart than any child's radius.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self._points = points.astype(np.float64)
        self._squares = np.einsum("ij,ij->i", self._points, self._points)
        # Each node maps to a contiguous range of this permutation, starting with its centre.
        self._order = np.arange(len(points))
        spans, node_metadata = [(0, len(points))], []
        while len(node_metadata) < len(spans):
            start, size = spans[len(node_metadata)]
            members = self._order[start : start + size]
            radius = self._distances_from_first(members).max()
            clusters = (
                self._cover(members, radius / _EXPANSION_BASE)
                if size > leaf_points and radius
                else []
            )
            node_metadata.append((radius, len(spans), len(clusters)))
            for cluster in clusters:
                self._order[start : start + len(cluster)] = cluster
                spans.append((start, len(cluster)))
                start += len(cluster)
        self._start, self._size = map(np.array, zip(*spans))
        self.radius, self._first_child, self.child_count = map(
            np.array, zip(*node_metadata)
        )
        self.centre = self._points[self._order[self._start]]
        self.norm = np.sqrt(self._squares[self._order[self._start]])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return ranges(self._first_child[nodes], self.child_count[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the subtrees of the given nodes."""
        return self._order[ranges(self._start[nodes], self._size[nodes])]

    def top(self, max_centres: int) -> np.ndarray:
        """Return up to `max_centres` centres.

        Expands nodes in order of decreasing radius, then keeps those with the most points.
        """
        nodes = np.zeros(1, np.int64)
        while len(nodes) < max_centres and self.child_count[nodes].any():
            widest = (self.radius[nodes] * (self.child_count[nodes] > 0)).argmax()
            nodes = np.append(np.delete(nodes, widest), self.children(nodes[[widest]]))
        return self.centre[
            nodes[np.argsort(-self._size[nodes], kind="stable")[:max_centres]]
        ]

    def _cover(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        clusters = []
        while len(members):
            is_covered = self._distances_from_first(members) <= radius
            clusters.append(members[is_covered])
            members = members[~is_covered]
        return clusters

    def _distances_from_first(self, members: np.ndarray) -> np.ndarray:
        points = self._points.take(members, axis=0)
        squared_norms = self._squares.take(members)
        squared_distances = squared_norms + squared_norms[0] - 2 * (points @ points[0])
        squared_distances[0] = 0
        return np.sqrt(np.maximum(squared_distances, 0))


def find_candidate_pairs(
    queries: CoverTree, data: CoverTree, k: int, thresholds: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point indices of each query leaf with those of its top-k candidate data points.

    A data node is pruned for an entire query node once no pair of their points can reach the
    threshold, a lower bound on the kth best score of every query in that node. Ties are never
    pruned. `thresholds` supplies a precomputed bound per query. Leaves without candidates are skipped.
    """
    tolerance = (
        PRUNING_TOLERANCE
        * (queries.norm[0] + queries.radius[0])
        * (data.norm[0] + data.radius[0])
    )
    stack = [(0, np.zeros(1, np.int64), -np.inf)]
    while stack:
        query_node, data_nodes, threshold = stack.pop()
        query_radius = queries.radius[query_node]
        is_leaf = queries.child_count[query_node] == 0
        if thresholds is not None:
            threshold = max(
                threshold, thresholds[queries.members(np.array([query_node]))].min()
            )
        while True:
            scores = data.centre.take(data_nodes, axis=0) @ queries.centre[query_node]
            margin = query_radius * data.norm[data_nodes] + tolerance
            if len(data_nodes) >= k:
                threshold = max(threshold, np.partition(scores - margin, -k)[-k])
            upper_bounds = (
                scores
                + margin
                + data.radius[data_nodes] * (queries.norm[query_node] + query_radius)
            )
            data_nodes = data_nodes[upper_bounds >= threshold]
            # Expand whichever of the query node and data node has the larger radius first.
            should_expand = (data.child_count[data_nodes] > 0) & (
                is_leaf | (data.radius[data_nodes] >= query_radius)
            )
            if not should_expand.any():
                break
            data_nodes = np.concatenate(
                [data_nodes[~should_expand], data.children(data_nodes[should_expand])]
            )
        if not len(data_nodes):
            continue
        if is_leaf:
            yield queries.members(np.array([query_node])), data.members(data_nodes)
        else:
            stack += [
                (child, data_nodes, threshold)
                for child in queries.children(np.array([query_node]))
            ]
