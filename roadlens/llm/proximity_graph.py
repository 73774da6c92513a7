"""A directed proximity graph over the vectors of one shard, built and searched with numpy.

The graph serves searches by largest inner product. For any query the best answers are mostly long vectors, so long ones
are inserted first: points go in by classes of length, at random within a class, in batches of growing size. A greedy
search by inner product proposes neighbours for each point among those already there. Pruning by direction keeps the
nearest candidate and drops the candidates that lie ``relax`` times closer to it than to the point. What stays are edges
in different directions, so a search can leave a cluster again.

Half of a point's edges are the ones that it got on insertion. They lead to vectors as long or longer and are never
replaced. The other half also takes edges back from later points and is pruned again when full. All steps work on whole
batches of points at once.
"""

from __future__ import annotations

import numpy as np

NONE = -1


# Lengths within a class differ by at most this factor.
CLASS_WIDTH = 1.25
# Searches start from this many points of the longest classes.
ENTRIES = 64


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``vectors`` divided by the length of the longest, and their lengths then; this keeps the order of products."""
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max()
    lengths = np.sqrt(np.einsum("ij,ij->i", exact, exact))
    return (exact / lengths.max()).astype(np.float32), lengths / lengths.max()


def directions(vectors: np.ndarray) -> np.ndarray:
    """``vectors``, none of them zero, each divided by its own length."""
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)
    return (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)


def search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int,
           step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points found for each query, best first, and their inner products.

    The search starts from up to ``beam`` of the ``entries``. It expands the ``step`` best unexpanded points of each
    query at a time and ends when all points of its beam are expanded. Unused places hold ``NONE`` and minus infinity.
    """
    n_queries = len(queries)
    ids = np.full((n_queries, beam), NONE, np.int64)
    scores = np.full((n_queries, beam), -np.inf, np.float32)
    expanded = np.ones((n_queries, beam), bool)
    entries = entries[:beam]
    ids[:, :len(entries)], expanded[:, :len(entries)] = entries, False
    scores[:, :len(entries)] = queries @ points[entries].T
    best = np.argsort(-scores, axis=1)
    ids, scores = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
    seen = np.zeros((n_queries, len(points)), bool)
    seen[:, entries] = True
    active = np.arange(n_queries)
    while len(active):
        fresh = ~expanded[active]
        picked = fresh & (np.cumsum(fresh, axis=1) <= step)
        expanded[active] |= picked
        rows, places = np.nonzero(picked)
        found = edges[ids[active[rows], places]]
        rows = np.repeat(rows, edges.shape[1])
        found = found.ravel()
        new = (found != NONE) & ~seen[active[rows], found]
        keys = np.unique(rows[new] * len(points) + found[new])
        rows, found = np.divmod(keys, len(points))
        seen[active[rows], found] = True
        got = np.einsum("ij,ij->i", points[found], queries[active[rows]])
        # Lay the new points out as one row for each query, then keep the best of the beam and them.
        starts = np.searchsorted(rows, np.arange(len(active)))
        place = np.arange(len(rows)) - starts[rows]
        width = int(place.max()) + 1 if len(place) else 0
        more_ids = np.full((len(active), width), NONE, np.int64)
        more_scores = np.full((len(active), width), -np.inf, np.float32)
        more_ids[rows, place], more_scores[rows, place] = found, got
        all_ids = np.hstack([ids[active], more_ids])
        all_scores = np.hstack([scores[active], more_scores])
        all_expanded = np.hstack([expanded[active], more_ids == NONE])
        best = np.argsort(-all_scores, axis=1)[:, :beam]
        ids[active] = np.take_along_axis(all_ids, best, 1)
        scores[active] = np.take_along_axis(all_scores, best, 1)
        expanded[active] = np.take_along_axis(all_expanded, best, 1)
        active = active[~expanded[active].all(axis=1)]
    return ids, scores


def pruned(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For each centre, up to ``degree`` of its candidates that lie in different directions, nearest first.

    All points have length 1.
    """
    candidates = np.where(candidates == centres[:, None], NONE, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NONE
    near = points[candidates]
    to_centre = 2 * (1 - np.matmul(near, points[centres][:, :, None])[:, :, 0])
    to_centre[candidates == NONE] = np.inf
    order = np.argsort(to_centre, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    to_centre = np.take_along_axis(to_centre, order, 1)
    near = np.take_along_axis(near, order[:, :, None], 1)
    between = 2 * (1 - np.matmul(near, near.transpose(0, 2, 1)))
    left = np.isfinite(to_centre)
    kept = np.full((len(centres), degree), NONE, np.int64)
    every = np.arange(len(centres))
    for place in range(degree):
        first = left.argmax(axis=1)
        some = left[every, first]
        if not some.any():
            break
        kept[some, place] = candidates[every, first][some]
        # Distances are squared, and so is the factor.
        left &= relax * relax * between[every, first] > to_centre
        left[every, first] = False
    return kept


def build(vectors: np.ndarray, degree: int, beam: int, relax: float, most: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Edges (one row of ``degree`` places for each vector) and the points from which searches start."""
    n, half = len(vectors), degree // 2
    points, lengths = scaled(vectors)
    aims = directions(vectors)
    edges = np.full((n, degree), NONE, np.int64)
    # The columns behind the first half; writing to them changes the edges.
    returned = edges[:, half:]
    length_class = np.floor(-np.log(np.maximum(lengths, np.finfo(float).tiny)) / np.log(CLASS_WIDTH))
    order = np.lexsort([np.random.default_rng(0).random(n), length_class])
    done = 1
    while done < n:
        batch = order[done:done + min(done, most)]
        found, _ = search(points, edges, aims[batch], order[:min(done, ENTRIES)], beam)
        done += len(batch)
        chosen = pruned(aims, batch, found, degree - half, relax)
        edges[batch, :half], returned[batch] = chosen[:, :half], chosen
        _link_back(aims, returned, batch, degree - half, relax)
    return edges, order[:ENTRIES]


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray, degree: int, relax: float) -> None:
    """Add the reverse of the batch's edges; points with too many edges are pruned again."""
    sources = np.repeat(batch, degree)
    targets = edges[batch].ravel()
    sources, targets = sources[targets != NONE], targets[targets != NONE]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    touched, starts, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(starts, counts)
    # A point that many others chose is served in several rounds, so that no row grows with the batch.
    for low in range(0, int(counts.max(initial=0)), degree):
        now = (place >= low) & (place < low + degree)
        rows = np.searchsorted(touched, targets[now])
        more = np.full((len(touched), degree), NONE, np.int64)
        more[rows, place[now] - low] = sources[now]
        changed = np.unique(rows)
        both = np.hstack([edges[touched[changed]], more[changed]])
        for at in range(0, len(changed), 2048):
            some = changed[at:at + 2048]
            edges[touched[some]] = pruned(points, touched[some], both[at:at + 2048], degree, relax)
