"""A hierarchical navigable small-world (HNSW) graph of unit vectors (Malkov and Yashunin, 2018).

Vectors arrive in random order, so each layer can simply be a prefix of the layer below.
Nodes are inserted in batches, and the searches within a batch are vectorized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Target number of vector components (queries times dimensions) per search batch.
_COMPONENTS_PER_BATCH = 1 << 15

# A selected neighbour can prune candidates up to this multiple of its own cosine distance.
_SHADOW_LENGTH = 3
_ROUNDING_TOLERANCE = 1e-5

# Above this beam width, a brute-force scan of all nodes is cheaper.
_MAX_BEAM_WIDTH = 256
_SCAN_BATCH_SIZE = 64


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. ``layers[0]`` holds every node's adjacency list, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph, linking each node to ``degree`` of the ``beam_width`` nearest found."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph = cls(vectors.astype(np.float32), layers)
        inserted = 1
        while inserted < len(vectors):
            size = min(
                max(inserted // 2, beam_width), graph._at_once, len(vectors) - inserted
            )
            graph._insert(np.arange(inserted, inserted + size), degree, beam_width)
            inserted += size
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) beam search matches with similarity >= ``min_cosine``."""
        batch_size = (
            self._at_once if beam_width <= _MAX_BEAM_WIDTH else _SCAN_BATCH_SIZE
        )
        for start in range(0, len(queries), batch_size):
            nodes, cosines = self._beams(
                queries[start : start + batch_size].astype(np.float32), beam_width
            )
            rows, cols = np.nonzero(cosines >= min_cosine)
            yield start + rows, nodes[rows, cols]

    def close_edges(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of bottom-layer edges with similarity >= ``min_cosine``."""
        edges = []
        for start in range(0, len(self.vectors), self._at_once):
            batch = slice(start, start + self._at_once)
            neighbours = self.layers[0][batch]
            is_similar = self._cosines(self.vectors[batch], neighbours) >= min_cosine
            edges.append((start + np.nonzero(is_similar)[0], neighbours[is_similar]))
        return tuple(map(np.concatenate, zip(*edges)))

    @property
    def _at_once(self) -> int:
        return int(np.clip(_COMPONENTS_PER_BATCH // self.vectors.shape[1], 16, 512))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and its row of ``nodes``."""
        cosines = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _beams(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if beam_width > _MAX_BEAM_WIDTH:
            cosines = queries @ self.vectors.T
            return np.broadcast_to(np.arange(len(self.vectors)), cosines.shape), cosines
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search until every beam is fully expanded; return nodes nearest first."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, nodes[:, :1])
        frontier = nodes != NO_NODE
        active = np.arange(len(queries))
        # The extra last column is a sentinel for NO_NODE.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            best = frontier[active].argmax(axis=1)
            frontier[active, best] = False
            neighbours = layer[nodes[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbours = np.where(unvisited, neighbours, NO_NODE)

            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            order = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            order += np.arange(len(active))[:, None] * scores.shape[1]
            cosines[active] = scores.take(order)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(order)
            frontier[active] = next_frontier = np.hstack(
                [frontier[active], unvisited]
            ).take(order)
            active = active[next_frontier.any(axis=1)]
        return nodes, cosines

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            width = beam_width if len(new_nodes) else 1
            neighbours, cosines = self._search_layer(
                layer, queries, entry_points, width
            )
            entry_points = neighbours[:, 0]
            if not len(new_nodes):
                continue
            # Nodes in this batch are not yet reachable in the graph, so compare them directly.
            pairwise = self.vectors[new_nodes] @ self.vectors[new_nodes].T
            np.fill_diagonal(pairwise, -np.inf)
            candidates = np.hstack(
                [
                    neighbours[: len(new_nodes)],
                    np.where(pairwise > -np.inf, new_nodes, NO_NODE),
                ]
            )
            nearest = np.argsort(
                -np.hstack([cosines[: len(new_nodes)], pairwise]), axis=1
            )[:, :beam_width]
            selected = self._diverse(
                new_nodes, np.take_along_axis(candidates, nearest, axis=1), degree
            )
            layer[new_nodes, : selected.shape[1]] = selected
            self._link_back(layer, new_nodes, selected)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges and reselect neighbours for nodes that exceed the maximum degree."""
        rows, cols = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, cols], kind="stable")
        sources = nodes[rows[order]]
        targets = selected[rows, cols][order]
        is_new = (layer[targets] != sources[:, None]).all(axis=1)
        affected, group_starts, group_ids = np.unique(
            targets[is_new], return_index=True, return_inverse=True
        )
        slots = np.arange(len(group_ids)) - group_starts[group_ids]
        new_neighbours = np.full(
            (len(affected), slots.max(initial=0) + 1), NO_NODE, np.int32
        )
        new_neighbours[group_ids, slots] = sources[is_new]

        max_degree = layer.shape[1]
        neighbours = np.sort(np.hstack([layer[affected], new_neighbours]), axis=1)[
            :, ::-1
        ]
        layer[affected] = neighbours[:, :max_degree]
        degrees = (neighbours != NO_NODE).sum(axis=1)
        to_prune = np.argsort(degrees, kind="stable")[np.sum(degrees <= max_degree) :]
        for start in range(0, len(to_prune), self._at_once // 4):
            batch = to_prune[start : start + self._at_once // 4]
            candidates = neighbours[batch, : degrees[batch[-1]]]
            layer[affected[batch]] = self._diverse(
                affected[batch], candidates, max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected.

        A near-duplicate of the node is as close to every candidate as the node itself, so it may
        prune only other near-duplicates. This preserves edges leading out of dense clusters. The
        nearest pruned candidates fill any remaining slots.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, axis=1) for a in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        distances = (1 - cosines).clip(min=_ROUNDING_TOLERANCE)
        can_prune = (
            vectors @ vectors.transpose(0, 2, 1).copy()
            > cosines[:, None, :] - _ROUNDING_TOLERANCE
        )
        can_prune &= distances[:, :, None] > distances[:, None, :] / _SHADOW_LENGTH
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                can_prune[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        preferred = np.argsort(pruned, axis=1, kind="stable")[:, :degree]
        return np.take_along_axis(candidates, preferred, axis=1)
