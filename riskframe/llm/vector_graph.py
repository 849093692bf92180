"""A flat graph over vectors, and searches in it for all vectors within reach of each other.

Every vector has a short list of neighbours: near ones, thinned out so that they lie in
different directions, and a few far ones as long steps. Lists are made within clusters that
overlap, and the lists that a vector gets in several clusters are united. A search starts at
the most central vector of the nearest cluster, always goes on to better neighbours, and once
in reach visits the neighbours of everything in reach.
"""

from __future__ import annotations

import numpy as np

# Vectors in a cluster, about, and clusters that each vector belongs to.
CLUSTER_ROWS = 1000
CLUSTERS_EACH = 2

# Neighbours that are considered, by nearness and by chance, and how many are kept.
NEAR, FAR = 24, 8
DEGREE = 16

# A neighbour is left out if another one that is kept lies this much nearer to it.
DETOUR = 1.2

# Searches that run at the same time, and steps that are taken at once.
SEARCHES = 256
STEPS = 20_000


def thinned(unit: np.ndarray, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each of ``rows``, which of its ``candidates`` (a matrix) become neighbours.

    The nearest comes first; it rules out those that are much nearer to it than to the row.
    """
    vectors = unit[candidates]
    # Half the squared distances, which order like distances.
    to_row = 1 - np.einsum("rcd,rd->rc", vectors, unit[rows])
    between = 1 - vectors @ vectors.transpose(0, 2, 1)
    open_ = candidates != rows[:, None]
    kept = np.zeros(candidates.shape, bool)
    row = np.arange(len(rows))
    for _ in range(DEGREE):
        nearest = np.where(open_, to_row, np.inf).argmin(axis=1)
        found = open_[row, nearest]
        kept[row[found], nearest[found]] = True
        open_ &= DETOUR**2 * between[row, nearest] > to_row
        open_[row, nearest] = False
        if not open_.any():
            break
    return kept


class Graph:
    """Neighbour lists of the rows of ``unit``, which all have length 1."""

    def __init__(self, unit: np.ndarray, seed: int = 0):
        self.unit = np.ascontiguousarray(unit, np.float32)
        n, random = len(unit), np.random.default_rng(seed)
        heads = random.choice(n, max(1, -(-n // CLUSTER_ROWS)), replace=False)
        each = min(CLUSTERS_EACH, len(heads))
        member = np.argpartition(-(self.unit @ self.unit[heads].T), each - 1, axis=1)[:, :each]
        clusters = [np.flatnonzero((member == i).any(axis=1)) for i in range(len(heads))]
        clusters = [own for own in clusters if len(own)]
        self.medoids = np.array([own[(self.unit[own] @ self.unit[own].mean(axis=0)).argmax()] for own in clusters])
        edges = [part for own in clusters for part in self.lists(own, random)]
        # United, and passable both ways.
        a, b = (np.concatenate(side) for side in zip(*edges, strict=True))
        both = np.unique(np.concatenate([a * n + b, b * n + a]))
        self.targets = both % n
        self.offsets = np.searchsorted(both // n, np.arange(n + 1))

    def lists(self, own: np.ndarray, random: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        """Neighbours within one cluster, as pairs of rows."""
        out = []
        near = min(NEAR + 1, len(own))
        for start in range(0, len(own), SEARCHES):
            rows = own[start : start + SEARCHES]
            likeness = self.unit[rows] @ self.unit[own].T
            closest = own[np.argpartition(-likeness, near - 1, axis=1)[:, :near]]
            candidates = np.concatenate([closest, random.choice(own, (len(rows), FAR))], axis=1)
            row, place = np.nonzero(thinned(self.unit, rows, candidates))
            out.append((rows[row], candidates[row, place]))
        return out

    def steps(self, search: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of each search's node."""
        sizes = self.offsets[node + 1] - self.offsets[node]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.offsets[node] - begins, sizes)
        return np.repeat(search, sizes), self.targets[at]

    def within(self, asked: np.ndarray, reach: float) -> np.ndarray:
        """For each row of ``asked``, a line that tells which rows have a cosine of ``reach`` or
        more, as far as the search finds them."""
        n, vectors = len(self.unit), self.unit[asked]
        seen, near = np.zeros((len(asked), n), bool), np.zeros((len(asked), n), bool)
        likeness = vectors @ self.unit[self.medoids].T
        search, best = np.arange(len(asked)), likeness.max(axis=1)
        node = self.medoids[likeness.argmax(axis=1)]
        seen[search, node] = True
        near[search, node] = best >= reach
        self.walk(vectors, reach, search, node, best, seen, near)
        # A vector that is itself in the graph knows one place in reach.
        lost = ~seen[search, asked]
        seen[search, asked] = near[search, asked] = True
        self.walk(vectors, reach, search[lost], asked[lost], best, seen, near)
        return near

    def walk(self, vectors, reach, search, node, best, seen, near) -> None:
        """Go on from ``node`` of each ``search``, noting in ``seen`` and ``near`` what is met."""
        waiting = [(search, node)]
        while waiting:
            search, node = waiting.pop()
            if len(search) > STEPS:
                waiting.append((search[STEPS:], node[STEPS:]))
                search, node = search[:STEPS], node[:STEPS]
            search, node = self.steps(search, node)
            fresh = ~seen[search, node]
            search, node = np.divmod(np.unique(search[fresh] * len(self.unit) + node[fresh]), len(self.unit))
            if not len(search):
                continue
            seen[search, node] = True
            likeness = np.einsum("ij,ij->i", vectors[search], self.unit[node])
            inside = likeness >= reach
            near[search[inside], node[inside]] = True
            before = best[search]
            np.maximum.at(best, search, likeness)
            further = inside | ((likeness > before) & (likeness == best[search]))
            waiting.append((search[further], node[further]))


def similar_rows(vectors: np.ndarray, similarity: float, seed: int = 0) -> np.ndarray:
    """A matrix that tells which rows of ``vectors`` have a cosine of ``similarity`` or more.

    What the searches find in single precision is verified in double precision. A link found
    from either end counts for both.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph(unit, seed)
    linked = np.zeros((len(unit), len(unit)), bool)
    for start in range(0, len(unit), SEARCHES):
        asked = np.arange(start, min(start + SEARCHES, len(unit)))
        linked[asked] = graph.within(asked, similarity - 1e-5)
    linked |= linked.T
    for start in range(0, len(unit), SEARCHES):
        row, other = np.nonzero(np.triu(linked[start : start + SEARCHES], start + 1))
        row += start
        for part in (slice(i, i + STEPS) for i in range(0, len(row), STEPS)):
            close = np.einsum("ij,ij->i", unit[row[part]], unit[other[part]]) >= similarity
            linked[row[part], other[part]] = linked[other[part], row[part]] = close
    np.fill_diagonal(linked, False)
    return linked
