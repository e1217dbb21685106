"""A BK-tree of 64-bit fingerprints, stored in two arrays and processed level by level."""

from dataclasses import dataclass

import numpy as np

# Each node has one child slot per Hamming distance from 0 to 64.
SLOTS = 65


@dataclass(frozen=True)
class BKTree:
    """Nodes in level order. ``slots[i]`` encodes the parent and edge distance of node ``i + 1``."""

    values: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct fingerprints, as if inserted sequentially."""
        values = fingerprints[:1]
        slots = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            target_slots = parents * SLOTS + hamming_distance(pending, values[parents])
            new_slots, first_idx, inverse_idx = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + inverse_idx, first_idx)
            values = np.append(values, pending[first_idx])
            slots = np.append(slots, new_slots)
            pending = np.delete(pending, first_idx)
        return cls(values, slots)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of the queries and values within Hamming distance ``radius``.

        At a node with distance ``d``, the triangle inequality prunes all children except those
        with an edge distance from ``d - radius`` to ``d + radius``.
        """
        slot_counts = np.bincount(
            self.slots + 1, minlength=len(self.values) * SLOTS + 1
        )
        first_child = 1 + np.cumsum(slot_counts)
        nodes = np.zeros(len(queries), np.int64)
        matches = [(queries[:0], queries[:0])]
        while len(queries):
            values = self.values[nodes]
            distance = hamming_distance(queries, values)
            is_match = distance <= radius
            matches.append((queries[is_match], values[is_match]))
            start = first_child[nodes * SLOTS + np.maximum(distance - radius, 0)]
            end = first_child[nodes * SLOTS + np.minimum(distance + radius + 1, SLOTS)]
            child_counts = end - start
            queries = np.repeat(queries, child_counts)
            nodes = np.repeat(end - np.cumsum(child_counts), child_counts) + np.arange(
                len(queries)
            )
        matched_queries, matched_values = zip(*matches, strict=True)
        return np.concatenate(matched_queries), np.concatenate(matched_values)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
