"""Graph algorithm steps that each task runs locally on its partition of the edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from junctura.kernels.batches import columns_to_numpy, expand_ranges, mark_run_starts

STAR_EDGES_PER_BATCH = 50_000


def label_connected_components(
    a: np.ndarray, b: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Label each zero-based vertex with the smallest vertex in its component, given edges from ``a`` to ``b``."""
    parent = np.arange(n_vertices)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def _encode_vertices(chunk: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct vertices and the indices into them of all ``a`` endpoints, then all ``b`` endpoints.

    Encoding is sort-based because a hash table of the vertices would be several times the size of the edges.
    """
    endpoints = pa.concat_arrays([batch[column] for column in "ab" for batch in chunk])
    vertex_idx = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    endpoint_idx = np.empty(vertex_idx.max() + 1, dtype=np.int32)
    endpoint_idx[vertex_idx] = np.arange(len(vertex_idx), dtype=np.int32)
    return endpoints.take(endpoint_idx), vertex_idx


def _build_star_edges(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vertices, vertex_idx = _encode_vertices(chunk)
    components = label_connected_components(*vertex_idx.reshape(2, -1), len(vertices))
    priority = np.empty(len(vertices), dtype=np.int64)
    priority[vertex_idx] = np.concatenate(
        [batch[column] for column in ("draw_a", "draw_b") for batch in chunk]
    )
    by_priority = np.lexsort((priority, components))
    sorted_components = components[by_priority]
    for start in range(0, len(vertices), STAR_EDGES_PER_BATCH):
        batch_components = components[start : start + STAR_EDGES_PER_BATCH]
        leader = by_priority[np.searchsorted(sorted_components, batch_components)]
        yield pa.record_batch(
            {
                "vertex": vertices.slice(start, len(batch_components)),
                "smallest": vertices.take(batch_components),
                "leader": vertices.take(leader),
                "draw": priority[leader],
                "opens_share": np.arange(start, start + len(batch_components)) == 0,
            }
        )


def contract(
    max_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract the graph in chunks of about ``max_links`` edges.

    Within a chunk, each vertex is mapped to its component's smallest vertex and its leader (the lowest ``draw``).
    """
    chunk: list[pa.RecordBatch] = []
    n_edges = 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= max_links:
            yield from _build_star_edges(chunk)
            chunk, n_edges = [], 0
    if n_edges:
        yield from _build_star_edges(chunk)


def mark_border_edges(edges: pa.Table, marks: pa.Table) -> pa.Table:
    """Flag the edges in a block that can reach a non-source node in ``marks`` without passing through a source."""
    marked_nodes, is_source = columns_to_numpy(marks, "node", "is_source")
    nodes, endpoints = np.unique(
        np.concatenate(columns_to_numpy(edges, "a", "b")), return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    is_source_node = np.isin(nodes, marked_nodes[is_source])
    is_traversable = ~(is_source_node[a] | is_source_node[b])
    components = label_connected_components(
        a[is_traversable], b[is_traversable], len(nodes)
    )
    reaches_border = np.isin(
        components, components[np.isin(nodes, marked_nodes[~is_source])]
    )
    return edges.append_column(
        "at_border", pa.array(reaches_border[a] | reaches_border[b])
    )


class _ShortestPathState:
    """Track each node's shortest distance, the smallest source achieving it, and near ties from smaller source ids."""

    def __init__(self, n_nodes: int, tie: float) -> None:
        self.tie = tie
        self.distance = np.full(n_nodes, np.inf)
        self._source = np.zeros(n_nodes, dtype=np.int64)
        self._near_ties: dict[tuple[int, int], float] = {}

    def admit(self, routes: np.ndarray) -> np.ndarray:
        """Merge the routes into the state and return those that updated it."""
        routes = routes[
            np.lexsort((routes["source"], routes["distance"], routes["node"]))
        ]
        distance = routes["distance"]
        source = routes["source"]
        node = routes["node"]
        wins_tie = (distance == self.distance[node]) & (source < self._source[node])
        is_update = mark_run_starts(node) & (
            (distance < self.distance[node]) | wins_tie
        )
        self.distance[node[is_update]], self._source[node[is_update]] = (
            distance[is_update],
            source[is_update],
        )
        for i in np.flatnonzero(
            (distance <= self.distance[node] + self.tie) & (source < self._source[node])
        ):
            if distance[i] < self._near_ties.get((node[i], source[i]), np.inf):
                self._near_ties[node[i], source[i]], is_update[i] = distance[i], True
        return routes[is_update]


def relax(tie: float, edges: pa.Table, routes: pa.Table) -> pa.Table:
    """Relax one block's edges from the ``offered`` routes, one frontier at a time, and return the route updates.

    A route is an update unless its node has one that is shorter by more than ``tie``, or one at least as short with an
    equal or smaller source id. Near ties are propagated so that the smallest source id can win the final tie-break.
    """
    a, b, lengths = columns_to_numpy(edges, "a", "b", "length")
    nodes, tails = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(tails, kind="stable")
    heads = np.roll(tails, len(a))[order]
    weights = np.tile(lengths, 2)[order]
    edge_offsets = np.searchsorted(tails[order], np.arange(len(nodes) + 1))

    columns = ("distance", "source", "node", "offered")
    input_routes = np.rec.fromarrays(
        columns_to_numpy(routes, *columns), names=columns
    ).view(np.ndarray)
    input_routes["node"] = np.searchsorted(nodes, input_routes["node"])
    state = _ShortestPathState(len(nodes), tie)
    state.admit(input_routes[~input_routes["offered"]])
    frontiers = [state.admit(input_routes[input_routes["offered"]])]
    while len(frontier := frontiers[-1]):
        route, edge = expand_ranges(
            edge_offsets[frontier["node"]], edge_offsets[frontier["node"] + 1]
        )
        extended = frontier[route]
        extended["distance"], extended["node"], extended["offered"] = (
            extended["distance"] + weights[edge],
            heads[edge],
            False,
        )
        frontiers.append(state.admit(extended))

    updates = np.concatenate(frontiers)
    updates = updates[updates["distance"] <= state.distance[updates["node"]] + tie]
    updates["node"] = nodes[updates["node"]]
    block = routes["block"].take(np.zeros(len(updates), dtype=np.int64))
    return pa.table(
        {**{name: updates[name].copy() for name in columns}, "block": block}
    )
