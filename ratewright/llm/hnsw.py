"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

The structure follows Malkov and Yashunin (2018). Insertions and searches are batched, so that each
hop is one vectorized NumPy operation. Nodes are expected in random order, and each layer holds the
first ``1 / degree`` of the nodes of the layer below; node 0 is the entry point.
"""

from dataclasses import dataclass

import numpy as np

from ratewright.llm.arrays import run_start_mask

# Sentinel for padding node lists. Used as an index, it selects an extra trailing row or column.
_NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
_MAX_FLOATS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW index. ``layers[k][node]`` lists a node's neighbours in layer k; 0 is the base layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorldGraph":
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(vectors, [np.full(shape, _NO_NODE, np.int32) for shape in shapes])
        start = 1
        while start < len(vectors):
            layer_end = min(size for size, _ in shapes if size > start)
            stop = min(start + min(start // 2 + 1, _INSERT_BATCH_SIZE), layer_end)
            graph._insert(np.arange(start, stop, dtype=np.int32), degree, beam)
            start = stop
        return graph

    @classmethod
    def from_bytes(
        cls, vectors: np.ndarray, degree: int, links: bytes
    ) -> "SmallWorldGraph":
        shapes = _layer_shapes(len(vectors), degree)
        layers = np.split(
            np.frombuffer(links, np.int32), np.prod(shapes, axis=1).cumsum()[:-1]
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(layers, shapes)]
        )

    def to_bytes(self) -> bytes:
        return b"".join(layer.tobytes() for layer in self.layers)

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a query-by-node boolean mask of the matches found at ``min_cosine`` or above.

        A beam search finds each query's initial matches. A flood fill then follows edges in both
        directions to all connected matches, so a cluster larger than the beam is still found in full.
        If the queries are themselves in the graph, their ``query_nodes`` are extra entry points.
        """
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            entry_points, _ = self._search(
                links, queries, entry_points, _EXPANSION_BATCH_SIZE
            )
        if query_nodes is not None:
            entry_points = np.column_stack([entry_points, query_nodes])
        nodes, cosines = self._search(self.layers[0], queries, entry_points, beam)
        matches = np.zeros((len(self.vectors) + 1, len(queries)), bool)
        matches[nodes, np.arange(len(queries))[:, None]] = cosines >= min_cosine
        return self._flood(matches, queries, min_cosine)[:-1].T

    def _flood(
        self, matches: np.ndarray, queries: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        frontier, visited = matches.copy(), matches.copy()
        visited[_NO_NODE] = True
        while frontier.any():
            nodes, query_indices = np.nonzero(frontier)
            reached = np.zeros_like(matches)
            for neighbour in self.layers[0].T:
                reached[neighbour[nodes], query_indices] = True
                reached[:-1] |= frontier[neighbour]
            reached &= ~visited
            visited |= reached
            nodes, query_indices = np.nonzero(reached)
            cosines = self._cosines(nodes[:, None], queries, query_indices)[:, 0]
            frontier = np.zeros_like(matches)
            frontier[nodes, query_indices] = cosines >= min_cosine
            matches |= frontier
        return matches

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first, returning each query's ``beam`` nearest nodes and their cosines."""
        nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, _NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates)
            rows = active[:, None]
            is_new = ~visited[rows, candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            visited[rows, candidates] = True
            scores = np.where(
                is_new, self._cosines(candidates, queries, active), -np.inf
            )

            scores = np.hstack([cosines[active], scores])
            top_k = np.arange(len(active))[:, None], np.argsort(-scores)[:, :beam]
            cosines[active] = scores[top_k]
            nodes[active] = np.hstack(
                [nodes[active], np.where(is_new, candidates, _NO_NODE)]
            )[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], is_new])[top_k]

            active = active[unexpanded[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~unexpanded[active], stable=True)[:, :_EXPANSION_BATCH_SIZE],
            )
            candidates = np.where(
                unexpanded[to_expand][..., None], links[nodes[to_expand]], _NO_NODE
            )
            candidates = candidates.reshape(len(active), np.prod(candidates.shape[1:]))
            unexpanded[to_expand] = False
        return nodes, cosines

    def _cosines(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities between each row of ``nodes`` and its query in ``query_indices``."""
        cosines = np.empty(nodes.shape, np.float32)
        for batch in self._few_rows(nodes):
            products = (
                self.vectors.take(nodes[batch], axis=0)
                @ queries[query_indices[batch], :, None]
            )
            cosines[batch] = products[..., 0]
        return cosines

    def _few_rows(self, nodes: np.ndarray) -> list[slice]:
        """Split a node matrix into row slices whose vectors fit in the CPU cache."""
        batch_size = (
            _MAX_FLOATS_PER_BATCH // (nodes.shape[1] * self.vectors.shape[1]) + 1
        )
        return [
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ]

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        peers = new_nodes[np.argsort(-queries @ queries.T)[:, :degree]]
        peers[peers == new_nodes[:, None]] = _NO_NODE
        for links in self.layers[::-1]:
            in_layer = new_nodes[0] < len(links)
            entry_points, _ = self._search(
                links,
                queries,
                entry_points,
                beam if in_layer else _EXPANSION_BATCH_SIZE,
            )
            if in_layer:
                links[new_nodes, :degree] = self._diverse(
                    new_nodes, np.hstack([entry_points, peers]), degree
                )
                self._link_back(links, new_nodes, degree)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that overflows."""
        sources = np.repeat(new_nodes, degree)
        targets = links[new_nodes, :degree].ravel()
        order = np.argsort(targets, stable=True)[(targets == _NO_NODE).sum() :]
        sources = sources[order]
        is_run_start = run_start_mask(targets[order])
        targets = targets[order][is_run_start]
        row = np.cumsum(is_run_start) - 1
        column = np.arange(len(row)) - np.flatnonzero(is_run_start)[row]
        max_degree = links.shape[1]

        candidates = np.full((len(targets), column.max() + 1), _NO_NODE, np.int32)
        candidates[row, column] = sources
        candidates = np.sort(np.hstack([links[targets], candidates]))
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_NODE
        candidates = np.sort(candidates)[:, ::-1]
        overflows = candidates[:, max_degree] != _NO_NODE
        links[targets] = candidates[:, :max_degree]
        links[targets[overflows]] = self._diverse(
            targets[overflows], candidates[overflows], max_degree
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node, nearest first, with the HNSW diversity heuristic.

        A candidate that is closer to an already selected neighbour than to the node is pruned, and
        used only to fill leftover slots. This preserves edges that lead out of dense clusters.
        """
        rows = np.arange(len(nodes))[:, None]
        cosines = np.where(
            candidates == _NO_NODE,
            -np.inf,
            self._cosines(candidates, self.vectors, nodes),
        )
        order = np.argsort(-cosines)
        candidates = candidates[rows, order]
        cosines = cosines[rows, order]

        dominates = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for batch in self._few_rows(candidates):
            vectors = self.vectors.take(candidates[batch], axis=0)
            dominates[batch] = (
                vectors @ vectors.transpose(0, 2, 1) >= cosines[batch, None, :]
            )
        pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1]):
            remaining = slice(rank + 1, None)
            pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~pruned[:, rank, None]
            )
        return candidates[rows, np.argsort(pruned, stable=True)[:, :count]]


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes
