"""Robust-pruned proximity graph for one shard of unit vectors.

Implements Subramanya et al., "DiskANN" (2019). Points are inserted in batches of doubling size so
that numpy can vectorize search and pruning. The metric is cosine distance (1 - cosine similarity).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotkeeper.llm.arrays import members

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16
# Each beam entry packs the distance, node id and an expanded flag into one sortable integer.
_EMPTY_BEAM_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree of a node.
        beam: Beam width of the greedy search that finds a node's candidate neighbours.
        alpha: Pruning relaxation factor. While a node is below ``degree``, a candidate is dropped
            only if it is at least ``alpha`` times closer to a selected neighbour than to the node.
    """

    degree: int = 40
    beam: int = 48
    alpha: float = 1.2


@dataclass
class ProximityGraph:
    """Points, their adjacency lists (padded with -1), and the search entry points."""

    points: np.ndarray
    edges: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> ProximityGraph:
        """Build a graph in which every point is reachable from the entry points."""
        order = np.random.default_rng(0).permutation(len(points))
        # Extra capacity lets reverse edges accumulate, so a node is not re-pruned for each one.
        edges = np.full((len(points), settings.degree * 3 // 2), -1, np.int32)
        graph = cls(points, edges, order[:1])
        num_inserted = 1
        while len(
            nodes := order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        ):
            _, visited = graph._walk(points[nodes], settings.beam)
            graph._prune(nodes, visited, settings)
            graph._link_back(nodes, settings)
            num_inserted += len(nodes)
            graph.starts = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        overfull_nodes = np.flatnonzero((edges >= 0).sum(axis=1) > settings.degree)
        graph._prune(overfull_nodes, edges[overfull_nodes], settings)
        return cls(points, edges[:, : settings.degree], graph._starts_that_reach_all())

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found by beam search per query, padded with -1."""
        batches = (
            queries[start : start + _BATCH_SIZE]
            for start in range(0, len(queries), _BATCH_SIZE)
        )
        return np.concatenate([self._walk(batch, width)[0] for batch in batches])

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return each query's final beam and all the nodes it expanded."""
        beams = np.full((len(queries), width), _EMPTY_BEAM_SLOT)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        active = np.arange(len(queries))
        candidates = np.tile(self.starts, (len(queries), 1))
        visited = []
        while len(active):
            row, column = np.nonzero(~seen[active[:, None], candidates])
            query, node = active[row], candidates[row, column]
            seen[query, node] = True
            cosine = np.einsum(
                "ij,ij->i", self.points.take(node, 0), queries.take(query, 0)
            )
            entries = np.full(candidates.shape, _EMPTY_BEAM_SLOT)
            distance_bits = np.abs(1 - cosine).view(np.int32).astype(np.int64)
            entries[row, column] = distance_bits << 32 | node << 1
            beams[active] = best = np.sort(np.hstack([beams[active], entries]))[
                :, :width
            ]
            is_unexpanded = best & 1 == 0
            active = active[is_unexpanded.any(1)]
            nearest = is_unexpanded.argmax(1)[is_unexpanded.any(1)]
            visited.append(np.full(len(queries), -1))
            visited[-1][active] = expanded = _decode_node_ids(beams[active, nearest])
            beams[active, nearest] |= 1
            candidates = self.edges[expanded]
        return _decode_node_ids(beams), np.stack(visited, axis=1)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Link nodes to nearby candidates in diverse directions, in a strict then a relaxed pass."""
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = nodes[start : start + _BATCH_SIZE]
            neighbours = candidates[start : start + _BATCH_SIZE]
            cosine = np.einsum(
                "ijk,ik->ij", self.points[neighbours], self.points[batch]
            )
            distance = np.where(neighbours >= 0, 1 - cosine, np.inf)
            neighbours = np.take_along_axis(neighbours, np.argsort(distance), axis=1)
            distance = np.sort(distance)
            vectors = self.points[neighbours]
            pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
            selected = np.zeros(neighbours.shape, bool)
            capacity = np.full(len(batch), settings.degree)
            for alpha in (1, settings.alpha):
                dist_to_selected = np.full(neighbours.shape, np.inf, np.float32)
                for i in range(neighbours.shape[1]):
                    is_new = (
                        (alpha * dist_to_selected[:, i] > distance[:, i])
                        & ~selected[:, i]
                        & (capacity > 0)
                    )
                    selected[:, i] |= is_new
                    capacity -= is_new
                    rows = np.flatnonzero(selected[:, i])
                    dist_to_selected[rows, i:] = np.minimum(
                        dist_to_selected[rows, i:], pairwise_dist[rows, i, i:]
                    )
            self._set_edges(batch, np.where(selected, neighbours, -1))

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency lists that overflow."""
        row, column = np.nonzero(self.edges[nodes] >= 0)
        sources = nodes[row]
        targets = self.edges[nodes[row], column]
        order = np.lexsort([column, targets])
        targets, counts = np.unique_counts(targets)
        reverse_edges = np.full((len(targets), counts.max()), -1, np.int32)
        reverse_edges[members(counts)] = sources[order]
        merged = np.hstack([self.edges[targets], reverse_edges[:, : settings.degree]])
        degrees = (merged >= 0).sum(axis=1)
        fits = degrees <= self.edges.shape[1]
        self._set_edges(targets[fits], merged[fits])
        self._prune(
            targets[~fits], -np.sort(-merged[~fits])[:, : degrees.max()], settings
        )

    def _set_edges(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        packed = -np.sort(-neighbours)[:, : self.edges.shape[1]]
        self.edges[nodes] = -1
        self.edges[nodes, : packed.shape[1]] = packed

    def _starts_that_reach_all(self) -> np.ndarray:
        """Return the entry points plus the few nodes that pruning left unreachable."""
        unreached = np.ones(len(self.points), bool)
        frontier = self.starts
        while len(frontier):
            unreached[frontier] = False
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[(neighbours >= 0) & unreached[neighbours]]
        return np.append(self.starts, np.flatnonzero(unreached))


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries.astype(np.int32) >> 1
