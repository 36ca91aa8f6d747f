"""Cover trees and dual-tree maximum inner product search within a single tile (Curtin and Ram, 2014)."""

from dataclasses import dataclass

import numpy as np

from deedhouse.llm.arrays import concat_ranges

# The radius shrinks by this factor from a node to its children.
BASE = 1.3
# In high dimensions nearly all points are far apart, so without a cap each would become a child of the same node.
MAX_CHILDREN = 16
# Relative tolerance added to bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-9
# Leaves are scored against a query leaf in batches of about this many points, with pruning after each batch.
_BATCH_POINTS = 2048


@dataclass
class Node:
    """A node whose `members` lie within `radius` of `centre`, which is its first member and first child's centre."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"]


def build_tree(points: np.ndarray, members: np.ndarray, leaf_size: int) -> Node:
    """Build a cover tree with child centres more than `radius / BASE` apart, assigning each member to the nearest."""

    def make_node(indices: np.ndarray) -> Node:
        return Node(
            indices,
            points[indices[0]],
            float(np.linalg.norm(points[indices] - points[indices[0]], axis=1).max()),
            [],
        )

    root = make_node(members)
    stack = [root]
    while stack:
        parent = stack.pop()
        if len(parent.members) > leaf_size and parent.radius > 0:
            centres, assignments = select_separated_centres(
                points[parent.members], parent.radius / BASE, MAX_CHILDREN
            )
            for child_idx, centre in enumerate(centres):
                cluster = np.flatnonzero(assignments == child_idx)
                parent.children.append(
                    make_node(
                        parent.members[np.append(centre, cluster[cluster != centre])]
                    )
                )
            stack += parent.children
    return root


def select_separated_centres(
    points: np.ndarray, separation: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Run farthest-first traversal from the first point. Return the centres and each point's nearest centre index."""
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < max_centres and distances.max() > separation:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments


def compute_score_bounds(
    queries: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points within the given radii of each query and centre."""
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    centre_norms = np.linalg.norm(centres, axis=1)
    margin = query_radius * centre_norms + (query_norms + query_radius) * radii
    return (
        queries @ centres.T
        + margin
        + _TOLERANCE * (margin + query_norms * centre_norms)
    )


class DualTreeSearch:
    """Find the top `k` points per query by score, breaking ties by smallest id and excluding the query's own id.

    Scores below a query's threshold are discarded. `scores` and `found` hold the results; empty slots score -inf.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        leaf_size: int,
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._floors = thresholds.copy()
        self._k, self._leaf_size = k, leaf_size
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(self, points: np.ndarray, ids: np.ndarray) -> None:
        query_root = build_tree(
            self._queries, np.arange(len(self._queries)), self._leaf_size
        )
        stack = [
            (query_root, [build_tree(points, np.arange(len(points)), self._leaf_size)])
        ]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            expand_flags = [
                bool(node.children)
                and (node.radius >= query_node.radius or not query_node.children)
                for node in nodes
            ]
            if any(expand_flags):
                node_lists = [
                    node.children if expand else [node]
                    for node, expand in zip(nodes, expand_flags)
                ]
                stack.append(
                    (
                        query_node,
                        [node for node_list in node_lists for node in node_list],
                    )
                )
            elif query_node.children:
                stack += [(child, nodes) for child in query_node.children]
            else:
                self._scan(query_node, nodes, points, ids)

    def _promising(self, query_node: Node, nodes: list[Node]) -> list[Node]:
        """Prune nodes whose bound is below every threshold in `query_node`. Return the rest, most similar first."""
        if not nodes:
            return nodes
        centres = np.array([node.centre for node in nodes])
        radii = np.array([node.radius for node in nodes])
        (bounds,) = compute_score_bounds(
            query_node.centre[None], query_node.radius, centres, radii
        )
        min_threshold = self._floors[query_node.members].min()
        return [
            nodes[i]
            for i in np.argsort(-(centres @ query_node.centre))
            if bounds[i] >= min_threshold
        ]

    def _scan(
        self, query_node: Node, leaves: list[Node], points: np.ndarray, ids: np.ndarray
    ) -> None:
        batch_size = self._k + 1
        while leaves:
            n_leaves = (
                np.searchsorted(
                    np.cumsum([len(leaf.members) for leaf in leaves]), batch_size
                )
                + 1
            )
            members = np.concatenate(
                [self._contenders(leaf, ids) for leaf in leaves[:n_leaves]]
            )
            self._offer(query_node.members, points[members], ids[members])
            leaves, batch_size = self._promising(query_node, leaves[n_leaves:]), min(
                4 * batch_size, max(_BATCH_POINTS, batch_size)
            )

    def _contenders(self, leaf: Node, ids: np.ndarray) -> np.ndarray:
        """Return a leaf's candidates. If all are identical, keep the `k + 1` smallest ids to allow for a self-match."""
        if leaf.radius > 0:
            return leaf.members
        return leaf.members[
            ids[leaf.members] <= np.unique(ids[leaf.members])[: self._k + 1][-1]
        ]

    def _offer(
        self, query_rows: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = self._queries[query_rows] @ points.T
        self.products += scores.size
        scores[self._query_ids[query_rows, None] == ids] = -np.inf
        row_idx, point_idx = np.nonzero(scores >= self._floors[query_rows, None])
        query_idx = np.append(np.repeat(np.arange(len(query_rows)), self._k), row_idx)
        scores = np.append(self.scores[query_rows], scores[row_idx, point_idx])
        candidate_ids = np.append(self.found[query_rows], ids[point_idx])
        top_k = np.lexsort((candidate_ids, -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < self._k
        ].reshape(-1, self._k)
        self.scores[query_rows], self.found[query_rows] = (
            scores[top_k],
            candidate_ids[top_k],
        )
        self._floors[query_rows] = np.maximum(
            self._floors[query_rows], self.scores[query_rows, -1]
        )
