"""A flat proximity graph over one shard of unit vectors (Subramanya et al., "DiskANN", 2019).

A graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``. Points are searched and pruned
in batches so that each step is a single vectorized operation.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import ranges
from starloom.llm.vectors.geometry import k_means, paired_dot_products

NO_NODE = -1

Edges = tuple[np.ndarray, np.ndarray]

_POINT_BATCH_SIZE = 256
_N_MEDOIDS = 8


def find_medoids(points: np.ndarray, seed: int) -> np.ndarray:
    """Return the search entry points. Using several prevents one dense cluster from trapping every search."""
    return np.unique((k_means(points, _N_MEDOIDS, seed) @ points.T).argmax(axis=1))


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> np.ndarray:
    """Refine a random graph in two passes: search for each point, prune the visited nodes, and add reverse edges."""
    graph = np.random.default_rng(seed).integers(
        len(points), size=(len(points), degree)
    )
    entry_nodes = find_medoids(points, seed)
    for pass_alpha in (1.0, alpha):
        for batch in _batch_indices(len(points)):
            visited = greedy_search(points, graph, batch, entry_nodes, beam_width)
            graph[batch] = robust_prune(
                points, batch, np.hstack([graph[batch], visited]), degree, pass_alpha
            )
        sources, slots = np.nonzero(graph != NO_NODE)
        incoming = _edges_to_graph(
            (graph[sources, slots], sources), slots, len(points), 2 * degree
        )
        for batch in _batch_indices(len(points)):
            graph[batch] = robust_prune(
                points,
                batch,
                np.hstack([graph[batch], incoming[batch]]),
                degree,
                pass_alpha,
            )
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    query_nodes: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a beam search for each query node and return the nodes it expanded.

    A search stops once the ``beam_width`` nearest nodes it has seen have all been expanded.
    """
    seen = np.zeros((len(query_nodes), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    frontier = np.full((len(query_nodes), beam_width), NO_NODE)
    distances = np.full((len(query_nodes), beam_width), np.inf, np.float32)
    active = np.arange(len(query_nodes))
    candidates = np.tile(entry_nodes, (len(query_nodes), 1))
    visited = []
    while len(active):
        candidates = np.where(seen[active[:, None], candidates], NO_NODE, candidates)
        seen[active[:, None], candidates] = True
        frontier = np.hstack([frontier, candidates])
        distances = np.hstack(
            [distances, _distances(points, query_nodes[active], candidates)]
        )
        rows = np.arange(len(active))
        nearest = np.argsort(distances, axis=1)[:, :beam_width]
        frontier = frontier[rows[:, None], nearest]
        distances = distances[rows[:, None], nearest]

        best = (frontier != NO_NODE).argmax(axis=1)
        expanded, frontier[rows, best] = frontier[rows, best], NO_NODE
        visited.append(np.full(len(query_nodes), NO_NODE))
        visited[-1][active] = expanded
        still_active = expanded != NO_NODE
        active = active[still_active]
        frontier = frontier[still_active]
        distances = distances[still_active]
        candidates = graph[expanded[still_active]]
    return np.stack(visited, axis=1)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each source node, nearest first.

    A candidate is skipped if it is at least ``alpha`` times closer to a selected neighbour than to the source.
    Candidates that pass with a factor of 1 take priority, as they provide the long-range edges out of a dense cluster.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    candidates[candidates == sources[:, None]] = NO_NODE
    distances = _distances(points, sources, candidates)
    order = np.argsort(distances, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(sources), degree)
    for factor in sorted({1.0, alpha}):
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        for col in range(candidates.shape[1]):
            accepted = (
                ~selected[:, col]
                & (free_slots > 0)
                & (factor**2 * dist_to_selected[:, col] > distances[:, col])
            )
            selected[:, col] |= accepted
            free_slots -= accepted
            np.minimum(
                dist_to_selected,
                pairwise_distances[:, col],
                out=dist_to_selected,
                where=selected[:, col, None],
            )
    selected_first = np.argsort(~selected, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(
        np.where(selected, candidates, NO_NODE), selected_first, 1
    )


def range_search(
    points: np.ndarray,
    edges: Edges,
    min_cosine: float,
    degree: int,
    beam_width: int,
    seed: int,
) -> np.ndarray:
    """Traverse ``edges`` and return a symmetric boolean matrix of the pairs found that meet ``min_cosine``.

    A greedy search runs from the medoids to each point. It then continues without a beam limit, expanding every
    in-range node along both its incoming and outgoing edges.
    """
    adjacency = np.zeros((len(points), len(points)), np.float32)
    adjacency[edges] = adjacency[edges[::-1]] = 1
    graph = _edges_to_graph(
        edges,
        -paired_dot_products(points, edges[0], points, edges[1]),
        len(points),
        2 * degree,
    )
    entry_nodes = find_medoids(points, seed)
    matches = np.zeros(adjacency.shape, bool)
    for batch in _batch_indices(len(points)):
        visited = greedy_search(points, graph, batch, entry_nodes, beam_width)
        frontier = np.zeros((len(batch), len(points)), bool)
        frontier[
            np.arange(len(batch))[:, None],
            np.where(visited == NO_NODE, batch[:, None], visited),
        ] = True
        seen = frontier.copy()
        while frontier.any():
            rows, nodes = np.nonzero(frontier)
            frontier[rows, nodes] = (
                paired_dot_products(points, batch[rows], points, nodes) >= min_cosine
            )
            matches[batch] |= frontier
            in_range = np.flatnonzero(frontier.any(axis=0))
            frontier = (
                frontier[:, in_range].astype(np.float32) @ adjacency[in_range] > 0
            ) & ~seen
            seen |= frontier
    return matches | matches.T


def _edges_to_graph(
    edges: Edges, rank: np.ndarray, n_points: int, degree: int
) -> np.ndarray:
    """Convert an edge list to a graph, keeping each point's ``degree`` outgoing edges with the lowest ``rank``."""
    (sources, targets), order = edges, np.lexsort((rank, edges[0]))
    slots = ranges(
        np.zeros(n_points, np.int64), np.bincount(sources, minlength=n_points)
    )
    graph = np.full((n_points, degree), NO_NODE)
    within_degree = slots < degree
    graph[sources[order[within_degree]], slots[within_degree]] = targets[
        order[within_degree]
    ]
    return graph


def _distances(
    points: np.ndarray, sources: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine (half squared L2) distance from each source to its row of nodes, or infinity for padding."""
    cosines = (points[nodes] @ points[sources, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, np.float32(np.inf), 1 - cosines)


def _batch_indices(n_points: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_points), -(-n_points // _POINT_BATCH_SIZE))
