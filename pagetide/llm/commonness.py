"""A fixed-size sketch of phrase frequencies in a corpus.

Operators rank phrases by estimated frequency to keep boilerplate out of their shuffle keys. Their results do not
depend on the ranking, so the underlying sample affects only data skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import sanitized_text
from pagetide.llm.words import PhraseHasher, TextBuffer, mix64, run_start_mask

SAMPLE_ROWS = 2048
SAMPLE_CHARS = 8192
_SLOT_BITS = 20
_MIN_DOC_FREQUENCY = 3


def sample_excerpts(docs: DataFrame) -> pa.Array:
    """Sample about ``SAMPLE_ROWS`` texts, trimming long ones to ``SAMPLE_CHARS`` characters of head and tail in total."""
    sampled = docs.select("text").sample(
        min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=0
    )
    text = sanitized_text()
    half_length = F.lit(SAMPLE_CHARS // 2)
    head_and_tail = F.concat_ws(
        " ", F.left(text, half_length), F.right(text, half_length)
    )
    excerpts = sampled.select(
        F.when(F.length(text) > SAMPLE_CHARS, head_and_tail).otherwise(text)
    )
    return pa.array([excerpt for (excerpt,) in excerpts.collect()], pa.string())


@dataclass(frozen=True)
class PhraseFrequencySketch:
    """Maps a phrase hash to a level: 0 if rare, otherwise about log2 of its document frequency in the sample."""

    levels: np.ndarray

    @classmethod
    def estimate(cls, excerpts: pa.Array, ngram_size: int) -> PhraseFrequencySketch:
        """Build a sketch from the phrases of ``ngram_size`` words in a sample."""
        words = TextBuffer.of(excerpts).words()
        starts, doc_indices = words.windows(ngram_size)
        hashes = PhraseHasher(words)(starts, ngram_size)
        unique_per_doc = np.sort(
            hashes[
                np.unique(
                    hashes ^ mix64(doc_indices.view(np.uint64)), return_index=True
                )[1]
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(unique_per_doc))
        doc_freqs = np.diff(run_starts, append=len(unique_per_doc))
        is_common = doc_freqs >= _MIN_DOC_FREQUENCY
        levels = np.zeros(1 << _SLOT_BITS, np.uint8)
        np.maximum.at(
            levels,
            _slot_indices(unique_per_doc[run_starts[is_common]]),
            np.log2(doc_freqs[is_common]).astype(np.uint8),
        )
        return cls(levels)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[_slot_indices(hashes)]


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << _SLOT_BITS) - 1)
