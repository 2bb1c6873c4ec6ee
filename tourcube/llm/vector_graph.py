"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

LINKS = 16
FIRST = 256
BATCH = 1024
LEVEL_STEP = 16


def _spread(vectors: np.ndarray, near: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
    """Choose ``links`` of the candidates (nearest first), those in new directions before the others."""
    found = vectors[near]
    among = found @ found.transpose(0, 2, 1)
    covered = np.full(sims.shape, -np.inf, np.float32)
    chosen = np.zeros(sims.shape, bool)
    for i in range(near.shape[1]):
        chosen[:, i] = (covered[:, i] < sims[:, i]) & np.isfinite(sims[:, i])
        covered = np.maximum(covered, np.where(chosen[:, i, None], among[:, i], -np.inf))
    rank = np.argsort(~chosen + 2 * ~np.isfinite(sims), axis=1, kind="stable")[:, :links]
    out = np.take_along_axis(near, rank, 1)
    return np.where(np.isfinite(np.take_along_axis(sims, rank, 1)), out, len(vectors) - 1)


def _nearest_first(near: np.ndarray, sims: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    rank = np.argsort(-sims, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, rank, 1), np.take_along_axis(sims, rank, 1)


def _similar(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Similarity of each query to its candidates; minus infinity where there is none."""
    sims = np.matmul(vectors[near], queries[:, :, None])[:, :, 0]
    sims[near == len(vectors) - 1] = -np.inf
    repeated = np.zeros(near.shape, bool)
    order = np.argsort(near, axis=1, kind="stable")
    ordered = np.take_along_axis(near, order, 1)
    np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    sims[repeated] = -np.inf
    return sims


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, step: int = 4):
    """The ``beam`` nearest nodes that each query reaches from its entries, nearest first, with similarities.

    The last row of ``vectors`` stands for no node. All queries move together: each expands the nearest
    nodes of its beam that it has not expanded, until none is left.
    """
    none = len(vectors) - 1
    seen = np.zeros((len(queries), none + 1), bool)
    sims = _similar(vectors, entries, queries)
    np.put_along_axis(seen, entries, True, 1)
    ids, sims = _nearest_first(entries, sims, beam)
    if ids.shape[1] < beam:
        pad = ((0, 0), (0, beam - ids.shape[1]))
        ids, sims = np.pad(ids, pad, constant_values=none), np.pad(sims, pad, constant_values=-np.inf)
    done = ~np.isfinite(sims)
    busy = np.arange(len(queries))
    while len(busy := busy[~done[busy].all(1)]):
        pick = np.argsort(done[busy], axis=1, kind="stable")[:, :step]
        nodes = np.where(np.take_along_axis(done[busy], pick, 1), none, np.take_along_axis(ids[busy], pick, 1))
        done[busy[:, None], pick] = True
        near = links[nodes].reshape(len(busy), -1)
        near = np.where(seen[busy[:, None], near], none, near)
        seen[busy[:, None], near] = True
        new = _similar(vectors, near, queries[busy])
        rank = np.argsort(-np.concatenate([sims[busy], new], 1), axis=1, kind="stable")[:, :beam]
        ids[busy] = np.take_along_axis(np.concatenate([ids[busy], near], 1), rank, 1)
        sims[busy] = np.take_along_axis(np.concatenate([sims[busy], new], 1), rank, 1)
        done[busy] = np.take_along_axis(np.concatenate([done[busy], ~np.isfinite(new)], 1), rank, 1)
    return ids, sims


class VectorGraph:
    """A graph over the rows of ``vectors`` (unit length, in random order).

    Level 0 links all rows, every further level the first sixteenth of the level below. A search enters at
    the top and goes down, each level starting from where the level above ended.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None) -> None:
        self.vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)]).astype(np.float32)
        self.levels = levels or []
        if levels is None:
            sizes = [len(vectors)]
            while sizes[-1] > FIRST:
                sizes.append(max(1, sizes[-1] // LEVEL_STEP))
            for size in reversed(sizes):
                self.levels.insert(0, self._link(size))

    def _enter(self, queries: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        entries = np.zeros((len(queries), 1), np.int64)
        for links in reversed(levels):
            level = np.concatenate([self.vectors[: len(links) - 1], self.vectors[-1:]])
            entries = beam_search(level, links, queries, entries, 8)[0]
            entries = np.where(entries == len(level) - 1, entries[:, :1], entries)
        return entries

    def _link(self, size: int) -> np.ndarray:
        """The links of a level, adding rows in batches; the levels above must exist."""
        vectors = np.concatenate([self.vectors[:size], self.vectors[-1:]])
        links = np.full((size + 1, 2 * LINKS), size, np.int64)
        start = 0
        while start < size:
            end = min(size, start + (FIRST if not start else min(start, BATCH)))
            new = np.arange(start, end)
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -np.inf)
            near, sims = _nearest_first(np.broadcast_to(new, own.shape), own, 2 * LINKS)
            if start:
                entries = np.minimum(self._enter(vectors[new], self.levels), start - 1) if self.levels else np.zeros((len(new), 1), np.int64)
                old, old_sims = beam_search(vectors, links, vectors[new], entries, 3 * LINKS)
                near, sims = _nearest_first(np.concatenate([old, near], 1), np.concatenate([old_sims, sims], 1), 4 * LINKS)
            chosen = _spread(vectors, near, sims, LINKS)
            links[new, : chosen.shape[1]] = chosen
            self._link_back(vectors, links, np.repeat(new, chosen.shape[1]), chosen.ravel())
            start = end
        return links

    @staticmethod
    def _link_back(vectors: np.ndarray, links: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
        """Offer every new link to its target too; a full target keeps its best spread links."""
        real = targets < len(vectors) - 1
        sources, targets = sources[real], targets[real]
        order = np.lexsort((-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets))
        sources, targets = sources[order], targets[order]
        nodes, first, count = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, count)
        offers = np.full((len(nodes), 2 * LINKS), len(vectors) - 1, np.int64)
        fits = place < 2 * LINKS
        offers[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = sources[fits]
        for at in range(0, len(nodes), BATCH):
            some = nodes[at : at + BATCH]
            near = np.concatenate([links[some], offers[at : at + BATCH]], 1)
            near, sims = _nearest_first(near, _similar(vectors, near, vectors[some]), near.shape[1])
            links[some] = _spread(vectors, near, sims, 2 * LINKS)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` nearest rows of each query and their similarities; missing ones at minus infinity."""
        return beam_search(self.vectors, self.levels[0], queries, self._enter(queries, self.levels[1:]), beam)
