"""Vectorized tokenization and word hashing for a batch of texts, using NumPy arrays over one UTF-8 buffer."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Character classes. Values >= MARK are word characters, and values >= LETTER are letters.
SPACE, OTHER, MARK, DIGIT, LETTER, CAPITAL = range(6)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian load.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, ordered by value."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and its ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of newline-terminated texts. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary array, which must not contain nulls."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.offsets[:-1], dtype=np.uint32
        ).astype(np.int64)

    def non_blank(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x04)

    def kinds(self) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        table = bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
        char_classes = np.frombuffer(bytearray(self.data).translate(table), np.uint8)
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = (self.data[starts] & (0x7F >> width)).astype(np.int64)
            for offset in range(1, width):
                code_points = code_points << 6 | self.data[starts + offset] & 0x3F
            class_lookup = np.bincount(code_points)
            unique_points = np.flatnonzero(class_lookup)
            class_lookup[unique_points] = [
                _classify_code_point(point) for point in unique_points.tolist()
            ]
            for offset in range(width):
                char_classes[starts + offset] = class_lookup[code_points]
        return char_classes

    def words(self, mask: np.ndarray | None = None) -> WordSpans:
        """Tokenize into maximal runs of the bytes selected by ``mask``, which defaults to non-whitespace bytes."""
        boundaries = np.flatnonzero(
            np.diff(self.non_blank() if mask is None else mask, prepend=False)
        )
        starts = boundaries[0::2].copy()
        return WordSpans(
            self.data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordSpans:
    """Words stored as byte ranges of ``data``. Text i contains the words at indices ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.first])

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return concat_ranges(self.first[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._loads()[self.starts] & BYTE_MASKS[np.minimum(self.lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        loads = self._loads()
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * _BASE)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ loads[self.starts[pending] + offset]
                & BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def phrase_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries.

        Produces the same hashes as ``PhraseHasher``, but is faster for short n-grams.
        """
        word_hashes = self.hashes()
        ngram_hashes = word_hashes[width - 1 :].copy()
        for offset in reversed(range(width - 1)):
            ngram_hashes *= _BASE
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return mix64(ngram_hashes)

    def single_spaced(self) -> WordSpans:
        """Copy the words into a new buffer, each followed by exactly one space."""
        offsets = sizes_to_offsets(self.lengths + 1)
        # Words that are already one byte apart are copied as a single contiguous segment.
        run_starts = np.flatnonzero(run_start_mask(self.starts - offsets[:-1]))
        starts = self.starts[run_starts]
        sizes = np.diff(offsets[run_starts], append=offsets[-1])
        segment_sizes = np.diff(
            np.column_stack([starts, starts + sizes]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        data = self.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 1, segment_sizes)
        ]
        data[offsets[1:] - 1] = 0x20
        return WordSpans(data, offsets[:-1], self.lengths, self.first)

    def where(self, mask: np.ndarray) -> WordSpans:
        """Return the words selected by ``mask``."""
        return WordSpans(
            self.data,
            self.starts[mask],
            self.lengths[mask],
            sizes_to_offsets(mask)[self.first],
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return string_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            sizes_to_offsets(self.lengths),
        )

    def _loads(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


class PhraseHasher:
    """Rolling hash of any word n-gram in constant time. Equal n-grams have equal hashes regardless of position."""

    def __init__(self, words: WordSpans):
        powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self._sums = np.cumulative_sum(words.hashes() * powers, include_initial=True)
        self._inverse_powers = np.cumprod(np.full(len(words), _INVERSE_BASE, np.uint64))

    def __call__(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + widths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens for matching that ignores case and punctuation."""
    lowercased = TextBuffer.of(pc.utf8_lower(texts))
    return lowercased.words(lowercased.kinds() >= MARK)


def _classify_code_point(point: int) -> int:
    category = unicodedata.category(chr(point))
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "N": DIGIT, "M": MARK}.get(
        category[0], SPACE if chr(point).isspace() else OTHER
    )
