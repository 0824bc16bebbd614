"""Prefix tree for the similarity self-join of shingle sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from pagetide.llm.commonness import PhraseFrequencySketch
from pagetide.llm.words import sizes_to_offsets

_ALL_BITS = (1 << 64) - 1


@dataclass
class _Node:
    """A node covering the sets in ``[start, stop)``, whose paths share a prefix of ``depth`` shingles."""

    start: int
    stop: int
    depth: int = 0
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of shingle sets, with shingles ordered by descending corpus frequency, then by hash.

    Non-branching chains are collapsed into a single edge. A shingle unique to one set cannot contribute to an
    overlap, so it counts towards that set's size but is omitted from its path.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], frequency_sketch: PhraseFrequencySketch
    ):
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, inverse, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(counts > 1)
        rank = np.full(len(shingles), -1)
        rank[shared[np.argsort(~frequency_sketch(shingles[shared]), kind="stable")]] = (
            np.arange(len(shared))
        )
        paths = [
            np.sort(ranks[ranks >= 0])
            for ranks in np.split(rank[inverse], sizes_to_offsets(sizes)[1:-1])
        ]

        self._members = np.array(
            sorted(
                range(len(sets)), key=lambda index: paths[index].astype(">u4").tobytes()
            )
        )
        self._paths = [paths[index] for index in self._members]
        self._sizes = sizes[self._members]
        self._lengths = np.array([len(path) for path in self._paths])
        self._bits = np.array([_to_bitset(path, len(shared)) for path in self._paths])
        self._root = self._grow()

    def join(self, threshold_percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices with their matches at a Jaccard similarity of at least ``threshold_percent``.

        Each pair is emitted once. All sets traverse the tree together as probes, and a probe's overlap with an edge
        is computed once for the whole subtree. A probe is pruned from a subtree when it could not reach the threshold
        even if the rest of its own path, or of the subtree's longest path, matched in full.
        """
        all_probes = np.arange(len(self._paths))
        stack = [(self._root, 0, all_probes, np.zeros_like(all_probes), self._lengths)]
        while stack:
            node, start_rank, probes, overlap, remaining = stack.pop()
            if node.depth:
                stop_rank = int(self._paths[node.start][node.depth - 1]) + 1
                matched, consumed = self._follow_edge(
                    node.start, start_rank, stop_rank, probes
                )
                start_rank, overlap, remaining = (
                    stop_rank,
                    overlap + matched,
                    remaining - consumed,
                )

            subtree = slice(node.start, node.stop)
            max_overlap = overlap + np.minimum(
                remaining, self._lengths[subtree].max() - node.depth
            )
            is_candidate = _meets_jaccard_threshold(
                max_overlap,
                self._sizes[probes],
                self._sizes[subtree].min(),
                threshold_percent,
            ) & (probes < node.stop - 1)
            probes, overlap, remaining = (
                probes[is_candidate],
                overlap[is_candidate],
                remaining[is_candidate],
            )
            if not len(probes):
                continue
            for path_index in range(
                node.start, node.children[0].start if node.children else node.stop
            ):
                is_match = _meets_jaccard_threshold(
                    overlap,
                    self._sizes[probes],
                    self._sizes[path_index],
                    threshold_percent,
                ) & (probes < path_index)
                if is_match.any():
                    yield int(self._members[path_index]), self._members[
                        probes[is_match]
                    ]
            stack.extend(
                (child, start_rank, probes, overlap, remaining)
                for child in node.children
            )

    def _grow(self) -> _Node:
        """Build the tree from the sorted paths. Paths that end at a node come first in its range."""
        prefix_lengths = np.array(
            [
                _common_prefix_length(left, right)
                for left, right in pairwise(self._paths)
            ],
            np.int64,
        )
        root = _Node(0, len(self._paths))
        stack = [root]
        while stack:
            node = stack.pop()
            node_prefix_lengths = prefix_lengths[node.start : node.stop - 1]
            node.depth = int(node_prefix_lengths.min(initial=self._lengths[node.start]))
            bounds = [
                node.start,
                *(
                    node.start + 1 + np.flatnonzero(node_prefix_lengths == node.depth)
                ).tolist(),
                node.stop,
            ]
            node.children = [
                _Node(start, stop)
                for start, stop in pairwise(bounds)
                if self._lengths[start] > node.depth
            ]
            stack += node.children
        return root

    def _follow_edge(
        self, path_index: int, start_rank: int, stop_rank: int, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each probe's shingles in ``[start_rank, stop_rank)``, returning those on the path and the total."""
        columns = slice(start_rank // 64, -(-stop_rank // 64))
        mask = np.full(columns.stop - columns.start, _ALL_BITS, np.uint64)
        mask[0] &= _ALL_BITS << start_rank % 64 & _ALL_BITS
        mask[-1] &= _ALL_BITS >> -stop_rank % 64
        probe_bits = self._bits[probes, columns] & mask
        return _count_bits(probe_bits & self._bits[path_index, columns]), _count_bits(
            probe_bits
        )


def _meets_jaccard_threshold(
    overlap: np.ndarray, sizes: np.ndarray, other_size: int, threshold_percent: int
) -> np.ndarray:
    return 100 * overlap >= threshold_percent * (sizes + other_size - overlap)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.flatnonzero(left[:length] != right[:length]).min(initial=length))


def _to_bitset(ranks: np.ndarray, size: int) -> np.ndarray:
    flags = np.zeros(-(-size // 64) * 64, bool)
    flags[ranks] = True
    return np.packbits(flags, bitorder="little").view("<u8")


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
