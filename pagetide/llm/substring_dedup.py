"""Substring deduplication: remove passages that occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is its lowest-ranked n-gram, so identical windows have the same minimiser, and adjacent
windows usually share one. Each run of such windows, a super-k-mer, is shuffled to the minimiser's bucket as one
compressed string. This shuffles each word about three times, compared with fifty times for individual windows.
Within a bucket, the strings are decompressed, their windows sorted by hash, and matches verified byte by byte.

Most text is never shuffled. A first pass shuffles only the minimisers, and a super-k-mer is pruned if no other
text has its minimiser, since no other text can then contain any of its windows.

Three measures limit bucket skew when a passage or document is heavily duplicated. Frequent n-grams rank last, so
they are rarely minimisers. A task deduplicates a string map-side if it recently emitted the same one for an earlier
document. A bucket that still exceeds the memory limit is processed in chunks, whose first occurrences are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.commonness import PhraseFrequencySketch, sample_excerpts
from pagetide.llm.frames import (
    SLICE_SIZE,
    join_findings,
    map_batches,
    row_key,
    store,
    iter_text_slices,
    sanitized_text,
    with_arrow_columns,
)
from pagetide.llm.words import (
    PhraseHasher,
    TextBuffer,
    WordSpans,
    mix64,
    sizes_to_offsets,
    duplicate_indices,
    run_start_mask,
    string_array,
)
from pagetide.operators.joins import skew_join

MINIMISER_WORDS = 5
BUCKET_BYTES = 8 << 20

# A run of ``count`` consecutive windows in a document, starting at word ``first``. ``packed`` holds the text of
# unresolved runs and is null for confirmed duplicates.
_RUN_SCHEMA = (
    "bucket INT, doc_id LONG, text_hash LONG, first INT, count INT, packed BINARY"
)
_CACHE_BYTES = 16 << 20
_COMPRESSION_DICT_BYTES = 1 << 16
_COMPRESSION_SAMPLE_BYTES = 512
# Full scans hold several 64-bit arrays per word. At this slice size their memory is reused rather than remapped.
_SCAN_SLICE_SIZE = SLICE_SIZE // 2
_MAX_FILTER_SLOTS = 1 << 22
_MINIMISERS_PER_SLOT = 4
# Three 6-bit fields of a minimiser select its bits within a Bloom filter slot. The higher bits select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, before
    any removal. Adds ``n_words``, ``n_removed``, ``removed`` (zero-based word ranges ``[start, stop)``) and
    ``kept_text`` (the remaining words, joined by single spaces). ``bucket_bytes`` limits how much text a task holds
    in memory and does not affect the result.

    A null text has no words. Repeats within a document, or between rows with the same id, are kept; duplicate rows
    get the same result. Rows with a null id cannot be ordered, so they are excluded from matching. Texts may be of
    any length, and other columns are preserved unless their names collide with an output column.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    excerpts = sample_excerpts(docs)
    ngram_size = min(MINIMISER_WORDS, window)
    scheme = _ShuffleScheme(
        window,
        ngram_size,
        bucket_bytes,
        PhraseFrequencySketch.estimate(excerpts, ngram_size),
        _train_compression_dict(excerpts),
    )

    texts = docs.where(F.col("doc_id").isNotNull()).select(
        row_key().alias("row"), sanitized_text().alias("text")
    )
    bloom_filter = _SharedMinimiserFilter.find(
        map_batches(texts.select("text"), scheme.list_minimisers, "minimiser LONG")
    )
    # A string's bucket depends on the preceding rows, so row order must be deterministic across task retries.
    sorted_texts = texts.select("row.*", "text").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    super_kmers = map_batches(
        sorted_texts, partial(scheme.pack, bloom_filter), _RUN_SCHEMA
    )
    partitioned = super_kmers.repartition("bucket").sortWithinPartitions("bucket")
    runs = store(map_batches(partitioned, scheme.count, _RUN_SCHEMA), "counted-windows")

    duplicates = runs.where(F.col("packed").isNull())
    unresolved = runs.where(F.col("packed").isNotNull())
    if not unresolved.isEmpty():
        duplicates = duplicates.unionByName(_find_split_bucket_duplicates(unresolved))
    # Encode each range as a long, because collect_set is much faster on numbers than on structs.
    word_range = F.shiftleft(F.col("first").cast("long"), 32) + (
        F.col("first") + F.col("count") + (window - 1)
    )
    ranges_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set(word_range).alias("removed")
    )
    ranges_by_row = ranges_by_doc.select(
        F.struct("doc_id", "text_hash").alias("row"), "removed"
    )
    return with_arrow_columns(
        join_findings(docs, store(ranges_by_row, "repeated-passages")),
        _remove_word_ranges,
        "n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: INT, stop: INT>>, kept_text STRING",
        sanitized_text(),
        F.col("removed"),
        slice_size=_SCAN_SLICE_SIZE,
    )


def _find_split_bucket_duplicates(windows: DataFrame) -> DataFrame:
    """Return the windows from oversized buckets that occur under a smaller ``doc_id`` in another chunk."""
    min_doc_ids = store(
        windows.groupBy("packed").agg(F.min("doc_id").alias("earliest")),
        "earliest-windows",
    )
    joined = skew_join(windows, min_doc_ids, ["packed"], spread_by="doc_id")
    return joined.where(F.col("doc_id") > F.col("earliest")).drop("earliest")


def _train_compression_dict(excerpts: pa.Array) -> bytes:
    """Train a zstd dictionary so short strings compress as well as long ones. Empty if the sample is too small."""
    sample_size = _COMPRESSION_SAMPLE_BYTES
    samples = [
        text[start : start + sample_size]
        for text in excerpts.cast(pa.binary()).to_pylist()
        for start in range(0, min(len(text), 4 * sample_size), sample_size)
    ]
    if sum(map(len, samples)) < 4 * _COMPRESSION_DICT_BYTES:
        return b""
    return zstandard.train_dictionary(
        _COMPRESSION_DICT_BYTES, samples, k=64, d=6, level=1
    ).as_bytes()


@dataclass(frozen=True)
class _SharedMinimiserFilter:
    """A Bloom filter of the minimisers that occur in more than one text.

    It has no false negatives. Its size is capped, so false positives increase as it fills, which only affects speed.
    """

    slots: np.ndarray

    @classmethod
    def find(cls, minimisers: DataFrame) -> _SharedMinimiserFilter:
        """Build the filter from one row per text and ``minimiser``."""
        counts = minimisers.groupBy("minimiser").count()
        shared = store(
            counts.where(F.col("count") > 1).select("minimiser"), "shared-minimisers"
        )
        slots = np.zeros(
            min(shared.count() // _MINIMISERS_PER_SLOT + 1, _MAX_FILTER_SLOTS), np.int64
        )
        slot = (F.shiftrightunsigned("minimiser", _SLOT_SHIFT) % len(slots)).cast("int")
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(minimiser, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        occupied_slots = (
            shared.groupBy(slot.alias("slot"))
            .agg(F.bit_or(bitmask).alias("bits"))
            .toArrow()
        )
        slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def __call__(self, minimisers: np.ndarray) -> np.ndarray:
        bitmask = np.bitwise_or.reduce(
            [1 << (minimisers >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return (
            self.slots[(minimisers >> _SLOT_SHIFT) % len(self.slots)] & bitmask
            == bitmask
        )


@dataclass(frozen=True)
class _ShuffleScheme:
    """Partitioning and compression settings shared by the map and reduce sides of the shuffle."""

    window: int
    phrase: int
    bucket_bytes: int
    commonness: PhraseFrequencySketch
    codebook: bytes

    def list_minimisers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the distinct minimisers of each text."""
        for batch in iter_text_slices(batches, _SCAN_SLICE_SIZE):
            minimisers, text_idx, _, _ = self._split(
                TextBuffer.of(batch["text"]).words()
            )
            order = np.argsort(minimisers, kind="stable")
            distinct_idx = order[
                run_start_mask(minimisers[order]) | run_start_mask(text_idx[order])
            ]
            yield [minimisers[distinct_idx].view(np.int64)]

    def pack(
        self, bloom_filter: _SharedMinimiserFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Extract and compress super-k-mers whose minimiser passes ``bloom_filter``. Input must be sorted by id."""
        compression_dict = zstandard.ZstdCompressionDict(self.codebook)
        compress = zstandard.ZstdCompressor(
            level=1, dict_data=compression_dict, write_dict_id=False
        ).compress
        cache: dict[bytes, int] = {}
        cache_bytes = 0
        for batch in iter_text_slices(batches, _SCAN_SLICE_SIZE):
            words = TextBuffer.of(batch["text"]).words()
            minimisers, text_idx, starts, counts = self._split(words)
            mask = bloom_filter(minimisers)
            if not mask.any():
                continue
            minimisers = minimisers[mask]
            text_idx = text_idx[mask]
            starts = starts[mask]
            counts = counts[mask]
            words = words.single_spaced()
            doc_ids = batch["doc_id"].to_numpy()[text_idx]

            if cache_bytes > _CACHE_BYTES:
                cache, cache_bytes = {}, 0
            packed = []
            for doc_id, super_kmer in zip(
                doc_ids.tolist(), _spell(words, starts, counts + self.window - 1)
            ):
                is_first = cache.setdefault(super_kmer, doc_id) == doc_id
                cache_bytes += len(super_kmer) * is_first
                packed.append(compress(super_kmer) if is_first else None)
            packed = pa.array(packed, pa.binary())

            is_duplicate = packed.is_null().to_numpy(zero_copy_only=False)
            buckets = np.where(
                is_duplicate, mix64(doc_ids.view(np.uint64)), minimisers
            ).astype(np.int32)
            yield buckets, doc_ids, batch["text_hash"].take(
                text_idx
            ), starts - words.first[text_idx], counts, packed

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Find the duplicate windows in super-k-mers. Input must be sorted by bucket."""
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.codebook)
        ).decompress
        buffer, oversized = None, []
        for batch in batches:
            yield batch.filter(batch["packed"].is_null()).columns
            batch = batch.drop_null()
            strings = pa.array(
                map(decompress, batch["packed"].to_numpy(zero_copy_only=False)),
                pa.large_binary(),
            )
            for chunk in iter_text_slices(
                [batch.drop_columns("packed").append_column("text", strings)]
            ):
                buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
                buckets = buffer["bucket"].to_numpy()
                flush_end = int(np.searchsorted(buckets, buckets[-1]))
                if buffer[flush_end:].nbytes > self.bucket_bytes:
                    oversized.append(buckets[-1])
                    flush_end = len(buffer)
                yield from self._count_buckets(buffer[:flush_end], oversized)
                buffer = buffer[flush_end:]
        if buffer is not None:
            yield from self._count_buckets(buffer, oversized)

    def _split(self, words: WordSpans) -> tuple[np.ndarray, ...]:
        """Return the minimiser, text index, first word index and window count of each super-k-mer."""
        minimisers = self._minimisers(words)
        is_start = run_start_mask(minimisers)
        boundaries = np.concatenate([words.first, words.first - self.window + 1])
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        text_idx = np.searchsorted(words.first, starts, "right") - 1
        counts = np.diff(starts, append=len(is_start))
        in_bounds = starts + self.window <= words.first[text_idx + 1]
        return (
            minimisers[starts[in_bounds]],
            text_idx[in_bounds],
            starts[in_bounds],
            counts[in_bounds],
        )

    def _minimisers(self, words: WordSpans) -> np.ndarray:
        """Compute the minimum n-gram rank in the window starting at each word, doubling the span at each step."""
        hashes = words.phrase_hashes(self.phrase)
        min_ranks = self.commonness(hashes).astype(np.uint64) << 60 | hashes >> 4
        span = 1
        target_span = self.window - self.phrase + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            span = span + step
        return min_ranks

    def _count_buckets(
        self, batch: pa.RecordBatch, oversized: list[int]
    ) -> Iterator[list]:
        """Yield runs of duplicate windows. For ``oversized`` buckets, also yield the other windows as unresolved."""
        is_duplicate_string = _flag_duplicate_strings(
            batch["text"], batch["doc_id"].to_numpy()
        )
        duplicates = batch.drop_columns("text").filter(is_duplicate_string)
        yield [*duplicates.columns, pa.nulls(len(duplicates), pa.binary())]

        remaining_idx = np.flatnonzero(~is_duplicate_string)
        buckets = batch["bucket"].to_numpy()[remaining_idx]
        is_singleton = run_start_mask(buckets) & np.roll(run_start_mask(buckets), -1)
        batch = batch.take(remaining_idx[~is_singleton | np.isin(buckets, oversized)])
        words = TextBuffer.of(batch["text"]).words()
        starts, text_idx = words.windows(self.window)
        is_duplicate = _flag_duplicate_windows(
            words, starts, batch["doc_id"].to_numpy()[text_idx], self.window
        )

        def build_runs(
            window_idx: np.ndarray, counts: np.ndarray, packed: Iterable
        ) -> list:
            source = batch.drop_columns("text").take(text_idx[window_idx])
            word_offsets = (
                source["first"].to_numpy()
                + starts[window_idx]
                - words.first[text_idx[window_idx]]
            )
            return [
                source["bucket"],
                source["doc_id"],
                source["text_hash"],
                word_offsets,
                counts,
                packed,
            ]

        dup_idx = np.flatnonzero(is_duplicate)
        run_starts = np.flatnonzero(
            run_start_mask(dup_idx - np.arange(len(dup_idx)))
            | run_start_mask(text_idx[dup_idx])
        )
        yield build_runs(
            dup_idx[run_starts],
            np.diff(run_starts, append=len(dup_idx)),
            pa.nulls(len(run_starts), pa.binary()),
        )

        if oversized:
            unresolved = np.flatnonzero(
                np.isin(batch["bucket"].to_numpy(), oversized)[text_idx] & ~is_duplicate
            )
            for chunk in np.array_split(
                unresolved, 1 + len(unresolved) * self.window // SLICE_SIZE
            ):
                yield build_runs(
                    chunk,
                    np.ones(len(chunk), np.int32),
                    list(_spell(words, starts[chunk], self.window)),
                )


def _flag_duplicate_strings(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur in full under a smaller document id."""
    codes = strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _flag_duplicate_windows(
    words: WordSpans, starts: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that also occur under a smaller id. Hash matches are verified byte by byte."""
    hashes = PhraseHasher(words)(starts, width)
    pending = duplicate_indices(hashes)
    is_duplicate = np.zeros(len(starts), bool)
    while len(pending):
        is_start = run_start_mask(hashes[pending])
        group_starts = np.flatnonzero(is_start)
        groups = np.cumsum(is_start) - 1
        ids = doc_ids[pending]
        earliest = np.where(
            ids == np.minimum.reduceat(ids, group_starts)[groups], pending, len(starts)
        )
        canonical = np.minimum.reduceat(earliest, group_starts)[groups]
        canonical, pending = (
            canonical[pending != canonical],
            pending[pending != canonical],
        )
        is_equal = _compare_windows(words, starts[pending], starts[canonical], width)
        is_duplicate[pending[is_equal & (doc_ids[pending] > doc_ids[canonical])]] = True
        pending = pending[~is_equal]
    return is_duplicate


def _compare_windows(
    words: WordSpans, starts: np.ndarray, other_starts: np.ndarray, width: int
) -> np.ndarray:
    """Check each pair of windows for byte equality. Runs of consecutive pairs are first compared as a single span."""

    def compare_spans(pairs: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        results = map(
            bytes.__eq__,
            _spell(words, starts[pairs], sizes),
            _spell(words, other_starts[pairs], sizes),
        )
        return np.fromiter(results, bool, len(pairs))

    order = np.argsort(starts)
    ranks = np.arange(len(order))
    run_starts = np.flatnonzero(
        run_start_mask(starts[order] - ranks)
        | run_start_mask(other_starts[order] - ranks)
    )
    run_lengths = np.diff(run_starts, append=len(order))
    is_equal = np.empty(len(order), bool)
    is_equal[order] = np.repeat(
        compare_spans(order[run_starts], run_lengths + width - 1), run_lengths
    )
    recheck_idx = np.flatnonzero(~is_equal)
    is_equal[recheck_idx] = compare_spans(recheck_idx, width)
    return is_equal


def _spell(
    words: WordSpans, firsts: np.ndarray, counts: np.ndarray | int
) -> Iterator[bytes]:
    """Yield the bytes of each span of ``counts`` consecutive words, starting at the word indices in ``firsts``."""
    data = words.data.tobytes()
    last_idx = firsts + counts - 1
    byte_ranges = zip(
        words.starts[firsts].tolist(),
        (words.starts[last_idx] + words.lengths[last_idx]).tolist(),
    )
    return (data[start:stop] for start, stop in byte_ranges)


def _remove_word_ranges(texts: pa.Array, removed: pa.Array) -> tuple:
    """Merge overlapping word ranges, each encoded as ``start << 32 | stop``, and remove them from their texts."""
    words = TextBuffer.of(texts).words()
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(removed).fill_null(0).to_numpy()
    )
    ranges = removed.flatten().to_numpy()
    offsets = words.first[text_idx]
    # Sorting starts and stops independently changes their pairing, but the ranges still cover the same words.
    starts = np.sort((ranges >> 32) + offsets)
    stops = np.sort((ranges & 0xFFFFFFFF) + offsets)
    is_start = run_start_mask(text_idx) | (starts > np.roll(stops, 1))
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    offsets = offsets[is_start]
    merged = pa.StructArray.from_arrays(
        [starts - offsets, stops - offsets], ["start", "stop"]
    )

    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(words)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    range_offsets = np.searchsorted(starts, words.first)
    kept_offsets = words.first - sizes_to_offsets(stops - starts)[range_offsets]
    kept = WordSpans(
        words.data, words.starts[keep_mask], words.lengths[keep_mask], kept_offsets
    ).single_spaced()
    kept_texts = pc.ascii_rtrim(
        string_array(kept.data, np.append(kept.starts, len(kept.data))[kept_offsets]),
        " ",
    )
    return (
        words.counts(),
        words.counts() - kept.counts(),
        pa.ListArray.from_arrays(range_offsets, merged),
        kept_texts,
    )
