"""Trie of sorted sets with batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from holdfast.llm.words import lengths_to_offsets


@dataclass
class Node:
    """A path-compressed trie node. Its pruning bounds apply to every set in its subtree."""

    run: np.ndarray
    smallest_size: int
    longest_rest: int
    children: dict[int, "Node"] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)

    def split(self, length: int) -> None:
        """Keep the first `length` elements and move the rest into a new child."""
        child = Node(
            self.run[length:],
            self.smallest_size,
            self.longest_rest,
            self.children,
            self.ends,
        )
        self.run, self.children, self.ends = (
            self.run[:length],
            {int(child.run[0]): child},
            [],
        )
        self.longest_rest += len(child.run)


class PrefixTree:
    """A trie that stores each set of small non-negative integers as a path of its elements in ascending order.

    Elements known to be unique to a set may be omitted from its path, so the set's size can exceed the path length.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.root = Node(np.empty(0, int), 0, 0)
        self.sizes: dict[int, int] = {}

    def insert(self, set_id: int, path: np.ndarray, size: int) -> None:
        self.sizes[set_id] = size
        node, suffix = self.root, path
        while len(suffix):
            child = node.children.get(int(suffix[0]))
            if child is None:
                # Prefix filter: end the node where a probe with no overlap so far can no longer meet the threshold.
                prefix_len = len(suffix) - (self.percent * size + 99) // 100 + 1
                child = node.children[int(suffix[0])] = Node(
                    suffix[:prefix_len] if prefix_len > 0 else suffix, size, 0
                )
            elif (common_len := _common_prefix_length(child.run, suffix)) < len(
                child.run
            ):
                child.split(common_len)
            node, suffix = child, suffix[len(child.run) :]
            node.smallest_size, node.longest_rest = min(node.smallest_size, size), max(
                node.longest_rest, len(suffix)
            )
        node.ends.append(set_id)

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, allowed_first: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set IDs, each with the indices of probes whose Jaccard similarity is at least `percent`.

        A pair qualifies only if `allowed_first` is true for its smallest common element. Overlap counts accumulate
        during traversal, so shared prefixes are compared once. A probe is pruned from a subtree once its maximum
        possible overlap cannot meet the threshold, even against the smallest set in that subtree.
        """
        n_elements = len(allowed_first)
        lengths = np.array([len(probe) for probe in probes])
        probe_ids = np.repeat(np.arange(len(probes)), lengths)
        elements = np.concatenate(probes)
        membership = np.zeros((n_elements, len(probes)), bool)
        membership[elements, probe_ids] = True
        sorted_keys = probe_ids * n_elements + elements
        probe_ends = lengths_to_offsets(lengths)[1:]

        all_probe_ids = np.arange(len(probes))
        stack = [
            (child, all_probe_ids, np.zeros(len(probes), int))
            for child in self.root.children.values()
        ]
        while stack:
            node, active, prev_overlap = stack.pop()
            matches = membership[node.run].take(active, axis=1)
            overlap = prev_overlap + matches.sum(axis=0, dtype=np.int32)
            invalid_first_match = (
                (prev_overlap == 0)
                & (overlap > 0)
                & ~allowed_first[node.run[matches.argmax(axis=0)]]
            )
            remaining = probe_ends[active] - sorted_keys.searchsorted(
                active * n_elements + node.run[-1], "right"
            )
            can_match = self._enough(
                overlap + np.minimum(remaining, node.longest_rest),
                sizes[active],
                node.smallest_size,
            )
            keep_mask = can_match & ~invalid_first_match
            active, overlap = active[keep_mask], overlap[keep_mask]
            if len(active):
                for set_id in node.ends:
                    yield set_id, active[
                        self._enough(overlap, sizes[active], self.sizes[set_id])
                    ]
                stack.extend(
                    (child, active, overlap) for child in node.children.values()
                )

    def _enough(
        self, overlap: np.ndarray, probe_sizes: np.ndarray, set_size: int
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (probe_sizes + set_size - overlap)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
