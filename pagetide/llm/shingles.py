"""Shingle sets and their similarity join signatures. Any two similar sets are guaranteed to share a signature."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.commonness import PhraseFrequencySketch
from pagetide.llm.words import (
    PhraseHasher,
    TextBuffer,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

_RARE_WEIGHT = 16
_MAX_WEIGHT = 255


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles. Set i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build sets of ``shingle_words``-word shingles from ASCII-lowercased texts.

        A text with fewer words yields a single shingle, and a text with no words yields an empty set.
        """
        words = TextBuffer.of(pc.ascii_lower(texts)).words()
        widths = np.minimum(words.counts(), shingle_words)
        sizes = np.where(widths > 0, words.counts() - widths + 1, 0)
        hashes = PhraseHasher(words)(
            concat_ranges(words.first[:-1], sizes), np.repeat(widths, sizes)
        )
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return cls(hashes[distinct_mask], sizes_to_offsets(distinct_mask)[offsets])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def split(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def lists(self) -> pa.Array:
        """Return the sets as lists of signed 64-bit integers, since Spark has no unsigned types."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def signatures(
        self, threshold_percent: int, frequency_sketch: PhraseFrequencySketch
    ) -> pa.Array:
        """Return each set's join keys. Sets with a Jaccard similarity of at least ``threshold_percent`` share a key.

        The hash range is partitioned into segments, and each key hashes all of a set's shingles in one segment. Two
        sets that differ in at most d shingles differ in at most d segments, so they match on one of their first d + 1
        under any common ordering. Segments with many rare shingles come first. Unlike a single shingle, a segment key
        almost never collides by chance, regardless of corpus size.

        The number of segments depends on the size class, the bit length of a set's size. A pair is joined in the class
        of its smaller set, so each set also gets keys for every lower class that could contain a match.
        """
        sizes = self.sizes()
        size_class = np.frexp(sizes)[1]
        min_size_class = np.frexp(-(-sizes * threshold_percent // 100))[1]
        weights = np.where(frequency_sketch(self.values) == 0, _RARE_WEIGHT, 1)
        hash_cumsum = np.cumulative_sum(self.values, include_initial=True)
        weight_cumsum = sizes_to_offsets(weights)

        key_set_ids = [np.empty(0, np.int64)]
        keys = [np.empty(0, np.uint64)]
        while len(
            set_ids := np.flatnonzero((sizes > 0) & (size_class >= min_size_class))
        ):
            n_segments = (
                2
                * _max_symmetric_difference(
                    np.int64(1) << size_class[set_ids], threshold_percent
                )
                + 1
            )
            starts, stops = self._segment_bounds(set_ids, n_segments)
            segment_set_ids = np.repeat(set_ids, n_segments)
            segment_ids = concat_ranges(n_segments << 32, n_segments)
            segment_weights = np.minimum(
                weight_cumsum[stops] - weight_cumsum[starts], _MAX_WEIGHT
            )
            order = np.argsort(
                segment_set_ids * (_MAX_WEIGHT + 1) - segment_weights, kind="stable"
            )
            n_keys = np.minimum(
                _max_symmetric_difference(sizes[set_ids], threshold_percent) + 1,
                n_segments,
            )
            selected = order[concat_ranges(sizes_to_offsets(n_segments)[:-1], n_keys)]
            key_set_ids.append(segment_set_ids[selected])
            keys.append(
                hash_cumsum[stops[selected]]
                - hash_cumsum[starts[selected]]
                + mix64(segment_ids[selected].view(np.uint64))
            )
            size_class = size_class - 1

        key_set_ids = np.concatenate(key_set_ids)
        keys = np.concatenate(keys).view(np.int64)
        offsets = sizes_to_offsets(np.bincount(key_set_ids, minlength=len(sizes)))
        return pa.ListArray.from_arrays(
            offsets, keys[np.argsort(key_set_ids, kind="stable")]
        )

    def _segment_bounds(
        self, set_ids: np.ndarray, n_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets in ``values`` of each segment of the given sets."""
        sizes = self.sizes()[set_ids]
        segment_offsets = sizes_to_offsets(n_segments)
        high_bits = (
            self.values[concat_ranges(self.offsets[set_ids], sizes)] >> 36
        ).view(np.int64)
        segment_indices = np.repeat(segment_offsets[:-1], sizes) + (
            high_bits * np.repeat(n_segments, sizes) >> 28
        )
        bounds = sizes_to_offsets(
            np.bincount(segment_indices, minlength=segment_offsets[-1])
        )
        shift = np.repeat(
            self.offsets[set_ids] - bounds[segment_offsets[:-1]], n_segments
        )
        return bounds[:-1] + shift, bounds[1:] + shift


def _max_symmetric_difference(sizes: np.ndarray, threshold_percent: int) -> np.ndarray:
    """Return the maximum size of the symmetric difference of two similar sets, given the size of either."""
    return sizes * (100 - threshold_percent) // threshold_percent
