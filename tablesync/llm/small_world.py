"""A hierarchical navigable small-world graph over the vectors of one shard, searched for many queries at once."""

from __future__ import annotations

import io

import numpy as np

#: Links per node and layer; candidates for a new node's links; the narrowest beam; queries searched at once.
LINKS, CANDIDATES, BEAM, TOGETHER = 16, 24, 32, 256


class SmallWorld:
    """Layers of links over unit vectors, the sparsest first; a layer holds the first so many of them.

    A search starts in the sparsest layer and follows links to nearer nodes, layer by layer. ``beam`` is how many of
    the best nodes it keeps in view.
    """

    def __init__(self, units: np.ndarray, layers: list[np.ndarray]):
        self.units, self.layers = units, layers

    @classmethod
    def build(cls, units: np.ndarray) -> SmallWorld:
        """Link vectors in their given order, which should be random."""
        sizes = [len(units)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        world = cls(units.astype(np.float32), [])
        for size in reversed(sizes):
            world.layers.append(np.full((size, LINKS), -1, np.int32))
            done = 0
            while done < size:
                new = np.arange(done, min(size, done + min(max(done, 4 * LINKS), 1024)))
                world._insert(new, done)
                done = new[-1] + 1
        return world

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), *self.layers, units=self.units)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        held = np.load(io.BytesIO(data))
        return cls(held["units"], [held[f"arr_{i}"] for i in range(len(held.files) - 1)])

    def _insert(self, new: np.ndarray, done: int) -> None:
        """Link new nodes of the last layer to near ones, found in the graph so far and among themselves."""
        links = self.layers[-1]
        among = self.units[new] @ self.units[new].T
        np.fill_diagonal(among, -np.inf)
        width = min(CANDIDATES, len(new))
        best = np.argpartition(-among, width - 1)[:, :width]
        near = np.where(np.isfinite(np.take_along_axis(among, best, 1)), new[best], -1)
        if done:
            found = [self.search(self.units[part], BEAM)[0][:, :CANDIDATES]
                     for part in np.array_split(new, -(-len(new) // TOGETHER))]
            near = np.hstack([near, np.vstack(found)])
        links[new] = chosen = self._choose(new, near)
        # Link back: each chosen node weighs its new neighbours against its links.
        ends, starts = chosen.ravel(), np.repeat(new, LINKS)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.lexsort((-(self.units[starts] * self.units[ends]).sum(1), ends))
        starts, ends = starts[order], ends[order]
        nodes, first, place = np.unique(ends, return_index=True, return_inverse=True)
        rank = np.arange(len(ends)) - first[place]
        offers = np.full((len(nodes), LINKS), -1)
        offers[place[rank < LINKS], rank[rank < LINKS]] = starts[rank < LINKS]
        for part in np.array_split(np.arange(len(nodes)), -(-len(nodes) // 1024)):
            links[nodes[part]] = self._choose(nodes[part], np.hstack([links[nodes[part]], offers[part]]))

    def _choose(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Links for each node: near ones that no nearer link already stands for, then the nearest others."""
        scores = np.einsum("qcd,qd->qc", self.units[near], self.units[nodes])
        scores[(near < 0) | (near == nodes[:, None])] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        valid = np.isfinite(scores)
        repeated = np.tril(near[:, :, None] == near[:, None, :], -1).any(2)
        valid &= ~repeated
        vectors = self.units[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros_like(valid)
        for c in range(near.shape[1]):
            covered = (kept[:, :c] & (between[:, c, :c] > scores[:, c, None])).any(1)
            kept[:, c] = valid[:, c] & ~covered & (kept.sum(1) < LINKS)
        first = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :LINKS]
        chosen = np.where(np.take_along_axis(valid, first, 1), np.take_along_axis(near, first, 1), -1)
        return np.pad(chosen, [(0, 0), (0, LINKS - chosen.shape[1])], constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes found for each query and their cosines, best first; -1 where there are fewer than ``beam``."""
        ids = np.tile(np.arange(min(len(self.layers[0]), 4 * LINKS)), (len(queries), 1))
        scores = queries @ self.units[ids[0]].T
        for links in self.layers:
            ids, scores = self._walk(links, queries, ids, scores, beam if links is self.layers[-1] else 4)
        return ids, scores

    def _walk(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        def best(*columns: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(-columns[1], axis=1, kind="stable")[:, :beam]
            columns = [np.take_along_axis(c, order, 1) for c in columns]
            return [np.pad(c, [(0, 0), (0, beam - c.shape[1])], constant_values=v) for c, v in zip(columns, (-1, -np.inf, 0))]

        seen = np.zeros((len(queries), len(links) + 1), bool)
        np.put_along_axis(seen, ids, True, 1)
        seen[:, -1] = True  # where -1 points
        ids, scores, fresh = best(ids, scores, ids >= 0)
        step = max(4, beam // 8)
        while len(rows := np.flatnonzero(fresh.any(1))):
            held = ids[rows], scores[rows], fresh[rows]
            first = np.argsort(~held[2], axis=1, kind="stable")[:, :step]  # the best that were not followed yet
            nodes = np.where(np.take_along_axis(held[2], first, 1), np.take_along_axis(held[0], first, 1), -1)
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            new = np.einsum("qcd,qd->qc", self.units[near], queries[rows])
            new[near < 0] = -np.inf
            np.put_along_axis(held[2], first, False, 1)
            ids[rows], scores[rows], fresh[rows] = best(np.hstack([held[0], near]), np.hstack([held[1], new]),
                                                        np.hstack([held[2], near >= 0]))
        return ids, scores

    def within(self, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Which nodes reach a cosine of ``least`` with each query, as a table of truth values.

        The beam of a query is widened as long as all that it holds reaches the limit; a beam over most of the shard
        is a comparison with all of it.
        """
        found = np.zeros((len(queries), len(self.units) + 1), bool)
        waiting = np.arange(len(queries))
        while len(waiting):
            full, together = [], max(8, TOGETHER * BEAM // beam)
            for part in np.array_split(waiting, -(-len(waiting) // together)):
                if 4 * beam >= len(self.units):
                    found[part, :-1] = queries[part] @ self.units.T >= least
                    continue
                ids, scores = self.search(queries[part], beam)
                found[part[:, None], np.where(scores >= least, ids, -1)] = True
                full.append(part[scores[:, -1] >= least])
            waiting, beam = np.concatenate(full or [waiting[:0]]), 4 * beam
        return found[:, :-1]
