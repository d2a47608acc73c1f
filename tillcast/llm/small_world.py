"""Hierarchical navigable small-world (HNSW) index for a single shard (Malkov and Yashunin, TPAMI 2020).

Searches and insertions are batched, so each traversal step is a few vectorised operations over the whole batch.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import run_start_mask, sizes_to_offsets

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
# Small enough for a batch's vectors to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1024
# A candidate is packed into one integer that sorts by distance: the bits of its squared distance, its node id, and
# a flag bit set once it has been expanded. This sentinel marks an empty slot.
_NO_CANDIDATE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """HNSW graph over unit `vectors`. Layer i holds the first `layer_sizes[i]` nodes; node 0 is the entry point.

    `neighbours` is a flat adjacency array ordered by layer and then by node, with -1 in unused slots. A node has
    `degree` slots in the upper layers and twice as many in the base layer.
    """

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Index `vectors`, which must be in random order: each layer takes the first 1/`degree` of the one below."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors,
            degree,
            np.array(sizes),
            np.full(degree * (sizes[0] + sum(sizes)), -1, np.int32),
        )
        inserted = 1
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                nodes = np.arange(
                    inserted, min(inserted + min(inserted, _BATCH_SIZE), sizes[level])
                )
                graph._insert(nodes, level, beam_width)
                inserted += len(nodes)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        offsets = sizes_to_offsets(
            self.degree * np.append(2 * self.layer_sizes[0], self.layer_sizes[1:])
        )
        return self.neighbours[offsets[level] : offsets[level + 1]].reshape(
            self.layer_sizes[level], -1
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return `beam_width` approximate nearest neighbours per query, sorted by distance and padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            nearest = _decode_node_ids(
                self._walk(
                    queries, nearest, level, _EXPANDED_PER_STEP if level else beam_width
                )
            )
        return nearest

    def _candidates(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute squared distances from each point to its row of nodes and pack them as candidates."""
        valid_indices = np.flatnonzero(nodes >= 0)
        node_ids = nodes.take(valid_indices).astype(np.int64)
        rows = valid_indices // max(nodes.shape[1], 1)
        distances = np.empty(len(valid_indices), np.float32)
        for start in range(0, len(valid_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            diffs = self.vectors.take(node_ids[batch], axis=0)
            diffs -= points.take(rows[batch], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[batch])
        candidates = np.full(nodes.size, _NO_CANDIDATE)
        candidates[valid_indices] = (
            distances.view(np.int32).astype(np.int64) << 32 | node_ids << 1
        )
        return candidates.reshape(nodes.shape)

    def _walk(
        self, points: np.ndarray, entry_ids: np.ndarray, level: int, width: int
    ) -> np.ndarray:
        """Run beam search in one layer, expanding the nearest candidates until none is left unexpanded."""
        links = self.layer(level)
        active = np.arange(len(points))
        # Each search has a visited flag per node, preceded by a dummy flag for the -1 in unused slots.
        visited = np.zeros(len(points) * (len(links) + 1), bool)
        offsets = active[:, None] * (len(links) + 1) + 1
        visited[offsets + entry_ids] = True
        beams = _select_nearest(
            width,
            self._candidates(points, entry_ids),
            np.full((len(points), width), _NO_CANDIDATE),
        )
        while len(active):
            beam = beams[active]
            rows = np.arange(len(active))
            frontier = []
            unexpanded = (beam & 1) == 0
            for _ in range(_EXPANDED_PER_STEP):
                best = unexpanded.argmax(axis=1)
                neighbours = links.take(_decode_node_ids(beam[rows, best]), axis=0)
                flag_indices = offsets[active] + neighbours
                frontier.append(np.where(visited.take(flag_indices), -1, neighbours))
                visited[flag_indices], unexpanded[rows, best] = True, False
                beam[rows, best] |= 1
            beams[active] = beam = _select_nearest(
                width, beam, self._candidates(points[active], np.hstack(frontier))
            )
            active = active[~(beam & 1).all(axis=1)]
        return beams

    def _insert(self, nodes: np.ndarray, top_level: int, beam_width: int) -> None:
        points = self.vectors[nodes]
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        similarity = points @ points.T
        np.fill_diagonal(similarity, -np.inf)
        peers = self._candidates(
            points,
            nodes[
                np.argsort(-similarity, axis=1)[:, : min(len(nodes) - 1, self.degree)]
            ],
        )
        entry_ids = np.zeros((len(nodes), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            candidates = self._walk(
                points,
                entry_ids,
                level,
                beam_width if level <= top_level else _EXPANDED_PER_STEP,
            )
            entry_ids = _decode_node_ids(candidates)
            if level <= top_level:
                selected = self._diverse(
                    _select_nearest(beam_width, candidates, peers), self.degree
                )
                self.layer(level)[nodes, : selected.shape[1]] = selected
                self._link_back(nodes, selected, level)

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, level: int) -> None:
        """Add missing reverse links from the selected neighbours to the new nodes, pruning lists that overflow."""
        links = self.layer(level)
        rows, cols = np.nonzero(
            (selected >= 0) & (links[selected] != nodes[:, None, None]).all(axis=2)
        )
        order = np.argsort(selected[rows, cols], kind="stable")
        targets = selected[rows, cols][order]
        sources = nodes[rows][order]
        group_starts = np.flatnonzero(run_start_mask(targets))
        group_ids = np.cumsum(run_start_mask(targets)) - 1
        slots = np.arange(len(targets)) - group_starts[group_ids]
        reverse_links = np.full((len(group_starts), slots.max(initial=0) + 1), -1)
        reverse_links[group_ids, slots] = sources
        targets = targets[group_starts]
        capacity = links.shape[1]
        merged = -np.sort(-np.hstack([links[targets], reverse_links]), axis=1)
        links[targets] = merged[:, :capacity]
        overflow = merged[:, capacity] >= 0
        candidates = _select_nearest(
            2 * capacity,
            self._candidates(self.vectors[targets[overflow]], merged[overflow]),
        )
        links[targets[overflow]] = self._diverse(candidates, capacity)

    def _diverse(self, candidates: np.ndarray, count: int) -> np.ndarray:
        """Select `count` neighbours from each row's sorted candidates using the HNSW diversity heuristic.

        Candidates closer to the base node than to any already selected neighbour come first, which preserves links
        out of dense clusters. Remaining slots are filled with the nearest pruned candidates.
        """
        nodes = _decode_node_ids(candidates)
        distances = (candidates >> 32).astype(np.int32).view(np.float32)
        vectors = self.vectors[nodes]
        rows = np.arange(len(nodes))
        similarity = vectors @ vectors.transpose(0, 2, 1)
        eligible = nodes >= 0
        selected = np.zeros(nodes.shape, bool)
        for _ in range(count):
            best = eligible.argmax(axis=1)
            selected[rows, best] |= eligible[rows, best]
            eligible[rows, best] = False
            eligible &= distances <= 2 - 2 * similarity[rows, best]
        return np.take_along_axis(
            nodes, np.argsort(~selected, axis=1, kind="stable")[:, :count], axis=1
        )


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates.astype(np.int32) >> 1


def _select_nearest(count: int, *candidates: np.ndarray) -> np.ndarray:
    return np.sort(np.hstack(candidates), axis=1)[:, :count]
