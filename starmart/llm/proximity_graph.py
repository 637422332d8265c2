"""Construction and range search of a flat, robust-pruned proximity graph over one shard's unit vectors.

Pruning and greedy search follow Vamana (Subramanya et al., 2019); range expansion follows Manohar et al., 2025.
A graph is stored as a matrix with one row of neighbours per vector, padded with -1.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.texts import sequence_positions, run_starts

_NEAR_CANDIDATES = 48
_FAR_CANDIDATES = 16
_QUERY_BATCH_SIZE = 256
_COMPONENTS_PER_BATCH = 1 << 17


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be non-zero, finite and of equal dimension."""
    vectors = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graph(vectors: np.ndarray, max_degree: int, alpha: float = 1.2) -> np.ndarray:
    """Build a graph by pruning each vector's nearest and random candidates, adding reverse edges and pruning again."""
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0)).astype(np.float32)
    np.fill_diagonal(distances, np.inf)
    rows = np.arange(len(vectors))[:, None]
    n_nearest = min(_NEAR_CANDIDATES, len(vectors) - 1)
    candidate_mask = np.zeros(distances.shape, bool)
    candidate_mask[
        rows, np.argpartition(distances, n_nearest, axis=1)[:, :n_nearest]
    ] = True
    candidate_mask[
        rows,
        np.random.default_rng(0).integers(
            len(vectors), size=(len(vectors), _FAR_CANDIDATES)
        ),
    ] = True
    edges = to_adjacency_matrix(
        robust_prune(distances, candidate_mask, max_degree, alpha)
    )
    return robust_prune(distances, edges | edges.T, max_degree, alpha)


def robust_prune(
    distances: np.ndarray, candidate_mask: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Select neighbours nearest first, pruning candidates that are ``alpha`` times closer to a selected neighbour."""
    candidates = to_neighbour_lists(candidate_mask)
    rows = np.arange(len(candidate_mask))
    remaining = np.where(candidates >= 0, distances[rows[:, None], candidates], np.inf)
    graph = np.full((len(candidate_mask), max_degree), -1)
    for slot in range(max_degree):
        nearest = remaining.argmin(axis=1)
        selected = graph[:, slot] = np.where(
            np.isfinite(remaining[rows, nearest]), candidates[rows, nearest], -1
        )
        remaining[rows, nearest] = np.inf
        remaining[alpha * distances[selected[:, None], candidates] < remaining] = np.inf
    return graph


def to_adjacency_matrix(graph: np.ndarray) -> np.ndarray:
    edges = np.zeros((len(graph), len(graph) + 1), bool)
    edges[np.arange(len(graph))[:, None], graph] = True
    return edges[:, :-1]


def to_neighbour_lists(edges: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(edges)
    degrees = np.bincount(rows, minlength=len(edges))
    graph = np.full((len(edges), max(1, degrees.max())), -1)
    graph[rows, sequence_positions(degrees)] = columns
    return graph


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    start: int,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a boolean matrix marking, in each query's row, the vectors found with cosine similarity >= ``threshold``.

    A greedy search from ``start`` finds the query's approximate nearest neighbours. The search then expands from
    those and from the query's own node until it finds no more vectors in range. Each match is verified in double
    precision.
    """
    graph = to_neighbour_lists(edges)
    vectors_f32 = vectors.astype(np.float32)
    sources, neighbours = np.nonzero(edges | edges.T | np.eye(len(edges), dtype=bool))
    offsets = np.flatnonzero(run_starts(sources))
    matches = np.zeros(edges.shape, bool)
    for batch in (
        queries[i : i + _QUERY_BATCH_SIZE]
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    ):
        rows = np.arange(len(batch))
        frontier = np.zeros((len(batch), len(vectors)), bool)
        frontier[
            rows[:, None], _greedy_search(vectors_f32, graph, batch, start, beam_width)
        ] = True
        frontier[rows, batch] = True
        visited = frontier.copy()
        while frontier.any():
            in_range = _verify_candidates(vectors, batch, frontier, threshold)
            matches[batch] |= in_range
            # Pack one bit per query to expand every frontier in the batch at once.
            expanded = np.bitwise_or.reduceat(
                np.packbits(in_range, axis=0).take(neighbours, axis=1), offsets, axis=1
            )
            frontier = (
                np.unpackbits(expanded, axis=0, count=len(batch)).view(bool) & ~visited
            )
            visited |= frontier
    return matches


def _verify_candidates(
    vectors: np.ndarray, queries: np.ndarray, frontier: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the frontier vectors in range. In dense clusters, a matrix product is faster than indexing."""
    if np.count_nonzero(frontier) > frontier.size // 8:
        return frontier & (vectors[queries] @ vectors.T >= threshold)
    in_range, (row, node) = np.zeros_like(frontier), np.nonzero(frontier)
    in_range[row, node] = _cosine_similarities(vectors, queries[row], node) >= threshold
    return in_range


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start: int,
    beam_width: int,
) -> np.ndarray:
    """Return the top ``beam_width`` nodes for each query, searching until every node in the beam is expanded."""
    beam = np.full((len(queries), beam_width), start)
    cosines = np.full((len(queries), beam_width), -np.inf, np.float32)
    cosines[:, 0] = vectors[queries] @ vectors[start]
    unexpanded = np.isfinite(cosines)
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, [start, -1]] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, slot] = False
        neighbours = graph[beam[active, slot]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.full(neighbours.shape, -np.inf, np.float32)
        scores[is_new] = _cosine_similarities(
            vectors, np.repeat(queries[active], is_new.sum(axis=1)), neighbours[is_new]
        )
        order = np.argsort(
            -np.hstack([cosines[active], scores]), axis=1, kind="stable"
        )[:, :beam_width]
        for current, new in (
            (beam, neighbours),
            (cosines, scores),
            (unexpanded, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), order, axis=1
            )
    return beam


def _cosine_similarities(
    vectors: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left_ids), vectors.dtype)
    batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_ids), batch_size)
    ):
        cosines[batch] = np.einsum(
            "ij,ij->i",
            vectors.take(left_ids[batch], axis=0),
            vectors.take(right_ids[batch], axis=0),
        )
    return cosines
