"""A Burkhard-Keller tree over 64-bit fingerprints, stored as arrays so that it fits in one row."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from shelfline.llm.arrays import HASH_BITS, hamming_distance, iter_slices

# Maximum (probe, node) visits per batch, even if every probe visits every node.
_MAX_VISITS = 2**19


@dataclass(frozen=True)
class BkTree:
    """An array-backed BK-tree rooted at ``members[0]``.

    For each non-root member, ``parents`` holds its parent's index and ``edges`` the Hamming
    distance to that parent. All of the member's descendants are the same distance from the parent.
    """

    members: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, members: np.ndarray) -> Self:
        """Build a tree level by level from a non-empty array of distinct fingerprints."""
        parents = np.zeros(len(members), np.int32)
        edges = np.zeros(len(members), np.int8)
        pending = np.arange(1, len(members))
        while len(pending):
            edges[pending] = hamming_distance(
                members[pending], members[parents[pending]]
            )
            edge_keys = parents[pending] * (HASH_BITS + 1) + edges[pending]
            _, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            subtree_roots = pending[first_idx][inverse]
            has_collision = subtree_roots != pending
            pending = pending[has_collision]
            parents[pending] = subtree_roots[has_collision]
        return cls(members, parents, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (probe, member) pairs within Hamming distance ``radius``, batched by probe.

        By the triangle inequality, only edges within ``radius`` of the probe's distance to a node
        can lead to a match.
        """
        children = np.zeros((len(self.members), HASH_BITS + 1 + 2 * radius), np.int32)
        edge_keys = self.edges[1:].astype(np.int32) + radius
        children[self.parents[1:], edge_keys] = np.arange(1, len(self.members))
        edge_offsets = np.arange(2 * radius + 1)

        for batch in iter_slices(len(probes), _MAX_VISITS // len(self.members)):
            active_probes, matches = probes[batch], []
            nodes = np.zeros(len(active_probes), np.int32)
            while len(nodes):
                distances = hamming_distance(active_probes, self.members[nodes])
                is_match = distances <= radius
                matches.append((active_probes[is_match], self.members[nodes[is_match]]))
                candidates = children[nodes[:, None], distances[:, None] + edge_offsets]
                probe_idx, edge_idx = np.nonzero(candidates)
                active_probes = active_probes[probe_idx]
                nodes = candidates[probe_idx, edge_idx]
            yield tuple(np.concatenate(matches, axis=1))
