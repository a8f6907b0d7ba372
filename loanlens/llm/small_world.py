"""A hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time.

Vectors are numbered so that each layer is a prefix of the one below: layer 0 holds all, every higher one a
sixteenth. A search starts at vector 0, walks greedily down the layers and spreads out in layer 0 with a
beam of candidates.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 24
BUILD_BEAM = 40
BATCH = 256
SHRINK = 16
_ABSENT = np.float32(-3)


def _best(similarity: np.ndarray, number: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar entries of each row, most similar first."""
    order = np.argsort(-similarity, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(similarity, order, 1), np.take_along_axis(number, order, 1)


def _diverse(vectors: np.ndarray, similarity: np.ndarray, number: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Up to ``NEIGHBOURS`` of each row's candidates, sorted by similarity, that point in different directions.

    A candidate closer to a chosen one than to the row's own vector waits until the others have been taken.
    Free places hold the own number.
    """
    near = vectors[number] @ vectors[number].transpose(0, 2, 1)
    chosen = np.zeros(similarity.shape, bool)
    covered = np.full(similarity.shape, _ABSENT)
    for c in range(similarity.shape[1]):
        take = (similarity[:, c] > covered[:, c]) & (similarity[:, c] > _ABSENT) & (chosen.sum(1) < NEIGHBOURS)
        chosen[take, c] = True
        covered[take] = np.maximum(covered[take], near[take, c])
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :NEIGHBOURS]
    found = np.where(np.take_along_axis(similarity, rank, 1) > _ABSENT, np.take_along_axis(number, rank, 1), own[:, None])
    out = np.repeat(own[:, None], NEIGHBOURS, 1)
    out[:, :found.shape[1]] = found
    return out


class SmallWorld:
    """The graph: unit ``vectors`` and for each layer the neighbours of its vectors."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        sizes = [len(vectors)]
        while sizes[-1] > SHRINK * 2:
            sizes.append(sizes[-1] // SHRINK)
        graph = cls(vectors, [np.repeat(np.arange(n)[:, None], NEIGHBOURS, 1) for n in sizes])
        for layer in range(len(sizes) - 1, -1, -1):
            done = 0
            while done < sizes[layer]:
                size = min(BATCH, max(done, SHRINK * 2), sizes[layer] - done)
                graph._insert(layer, np.arange(done, done + size))
                done += size
        return graph

    def _insert(self, layer: int, new: np.ndarray) -> None:
        mine = self.vectors[new]
        among = mine @ mine.T
        np.fill_diagonal(among, _ABSENT)
        similarity, number = among, np.repeat(new[None], len(new), 0)
        if new[0]:  # a shard is small enough to compare them with all earlier vectors at once
            before = mine @ self.vectors[:new[0]].T
            near = np.argpartition(-before, min(BUILD_BEAM, new[0]) - 1, axis=1)[:, :BUILD_BEAM]
            similarity, number = np.hstack([np.take_along_axis(before, near, 1), among]), np.hstack([near, number])
        similarity, number = _best(similarity, number, BUILD_BEAM)
        links = self.layers[layer]
        links[new] = _diverse(self.vectors, similarity, number, new)
        # Every new link also leads back; a vector with too many links chooses again.
        source, target = np.repeat(new, NEIGHBOURS), links[new].ravel()
        touched = np.unique(target)
        source = np.concatenate([source, links[touched].ravel()])
        target = np.concatenate([target, np.repeat(touched, NEIGHBOURS)])
        pair = np.unique(target[source != target] * np.int64(len(self.vectors)) + source[source != target])
        target, source = pair // len(self.vectors), pair % len(self.vectors)
        similarity = np.einsum("pd,pd->p", self.vectors[target], self.vectors[source])
        order = np.lexsort((-similarity, target))
        target, source, similarity = target[order], source[order], similarity[order]
        touched, begin = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(begin, np.diff(np.append(begin, len(target))))
        kept = rank < 2 * NEIGHBOURS
        row = np.searchsorted(touched, target[kept])
        near = np.full((len(touched), 2 * NEIGHBOURS), _ABSENT)
        who = np.repeat(touched[:, None], 2 * NEIGHBOURS, 1)
        near[row, rank[kept]], who[row, rank[kept]] = similarity[kept], source[kept]
        for a in range(0, len(touched), BATCH):
            part = slice(a, a + BATCH)
            links[touched[part]] = _diverse(self.vectors, near[part], who[part], touched[part])

    def _descend(self, layer: int, queries: np.ndarray) -> np.ndarray:
        """A vector near each query, reached through the layers above ``layer``."""
        at = np.zeros((len(queries), 1), np.int64)
        for above in range(len(self.layers) - 1, layer, -1):
            at = self._beam(above, queries, at, 4)[1][:, :1]
        return at

    def _beam(self, layer: int, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best vectors found from ``start``, with their similarity; free places have a very low one."""
        links, n = self.layers[layer], len(queries)
        seen = np.zeros((n, len(links)), bool)
        near = np.full((n, width), _ABSENT)
        who = np.zeros((n, width), np.int64)
        near[:, 0], who[:, 0] = np.einsum("qd,qd->q", self.vectors[start[:, 0]], queries), start[:, 0]
        waiting = np.zeros((n, width), bool)
        waiting[:, 0] = True
        seen[np.arange(n), start[:, 0]] = True
        while True:
            place = np.where(waiting, near, _ABSENT).argmax(1)
            rows = np.flatnonzero(waiting[np.arange(n), place])
            if not len(rows):
                return near, who
            waiting[rows, place[rows]] = False
            reached = links[who[rows, place[rows]]]
            fresh = ~seen[rows[:, None], reached]
            seen[rows[:, None], reached] = True
            similarity = np.where(fresh, np.einsum("rmd,rd->rm", self.vectors[reached], queries[rows]), _ABSENT)
            similarity = np.hstack([near[rows], similarity])
            order = np.argsort(-similarity, axis=1, kind="stable")[:, :width]
            near[rows] = np.take_along_axis(similarity, order, 1)
            who[rows] = np.take_along_axis(np.hstack([who[rows], reached]), order, 1)
            waiting[rows] = np.take_along_axis(np.hstack([waiting[rows], fresh]), order, 1)

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """For each query the similarities of the best vectors that a beam of ``width`` finds, highest first."""
        return self._beam(0, queries, self._descend(0, queries), width)[0]

    def within(self, queries: np.ndarray, floor: float, width: int, slack: float) -> list[np.ndarray]:
        """For each query the vectors of at least ``floor`` similarity that a beam of ``width`` leads to.

        From every hit the search goes on through all vectors above ``floor - slack``, so a large group of
        near copies does not have to fit into the beam.
        """
        out = []
        for a in range(0, len(queries), BATCH):
            part = queries[a:a + BATCH]
            near, who = self._beam(0, part, self._descend(0, part), width)
            for query, similarity, number in zip(part, near, who):
                edge = number[similarity >= floor - slack]
                hits, seen = [edge[:0]], set()
                if len(edge):
                    seen = np.zeros(len(self.vectors), bool)
                    seen[edge] = True
                while len(edge):
                    hits.append(edge)
                    edge = np.unique(self.layers[0][edge])
                    edge = edge[~seen[edge]]
                    seen[edge] = True
                    edge = edge[self.vectors[edge] @ query >= floor - slack]
                hits = np.concatenate(hits)
                out.append(hits[self.vectors[hits] @ query >= floor])
        return out
