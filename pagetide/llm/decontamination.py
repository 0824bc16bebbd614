"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words under a mask that skips fixed positions, so substitutions at those positions do not
change it. Corpus seeds are joined with benchmark seeds, and each candidate match is verified against its context.
A size-bounded Bloom filter drops nearly all unmatched seeds before the join, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import (
    join_findings,
    map_batches,
    row_key,
    store,
    iter_text_slices,
    sanitized_text,
    with_arrow_columns,
)
from pagetide.llm.words import mix64, tokenize_normalized
from pagetide.operators.joins import skew_join

_SEED_SCHEMA = "seed LONG, position INT, n_words INT, context BINARY"
_FILTER_PROBES = 3
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as an aligned window of ``span`` words with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. A benchmark item too short to meet this threshold must
    match exactly and in full, and one shorter than every mask never matches. In a mask, 1 marks a hashed position
    and 0 an ignored one. Raises ``ValueError`` if the masks could miss an overlap.
    """

    span: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        if any(
            mask.strip("0") != mask or mask.strip("01") or not mask
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 1 and 0, and begins and ends with 1.")
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.span - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.span), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per pair of document and ``benchmark`` item ``(item_id, text)`` that overlap under ``rule``.

    The output columns are ``doc_id``, ``item_id``, ``n_matched_words``, and the word offsets ``start`` and ``stop``
    (exclusive) that bound the matches in the document. Duplicate rows on either side are reported once.
    """
    matched_positions = F.col("matched")
    by_pair = _find_verified_matches(docs, benchmark, rule).groupBy("row", "item_id")
    return by_pair.agg(F.collect_set("word").alias("matched")).select(
        "row.doc_id",
        "item_id",
        F.size(matched_positions).cast("long").alias("n_matched_words"),
        F.array_min(matched_positions).alias("start"),
        (F.array_max(matched_positions) + 1).alias("stop"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted overlapping ``item_ids`` and ``n_matched_words`` for each row.

    Words are runs of letters and digits, so matching ignores punctuation and whitespace. It is also case-insensitive.
    Null and empty texts never match. An item with a null id still flags a document, but is omitted from ``item_ids``.
    Rows with a duplicate or null ``doc_id`` are each evaluated on their own full text, regardless of length. Other
    columns are ignored, and an empty benchmark flags nothing.
    """
    matches = (
        _find_verified_matches(docs, benchmark, rule)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.size(F.collect_set("word")).alias("matched"),
        )
    )
    return join_findings(
        docs.select("doc_id", "text"), store(matches, "contaminated")
    ).select(
        "doc_id",
        F.col("matched").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("n_matched_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = (
        _find_verified_matches(docs, benchmark, rule).select("row").distinct()
    )
    return join_findings(docs, store(contaminated_keys, "contaminated"), "left_anti")


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``(row, item_id, word)`` for each matching word of every overlap. The result may contain duplicates."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    benchmark_seeds = store(
        map_batches(
            items, partial(_generate_seeds, rule, None), f"item_id LONG, {_SEED_SCHEMA}"
        ),
        "benchmark-seeds",
    )
    texts = docs.select(row_key().alias("row"), sanitized_text().alias("text")).select(
        "row.*", "text"
    )
    corpus_seeds = map_batches(
        texts,
        partial(_generate_seeds, rule, _build_bloom_filter(benchmark_seeds)),
        f"doc_id LONG, text_hash LONG, {_SEED_SCHEMA}",
    )

    candidates = skew_join(
        store(corpus_seeds.drop("n_words"), "corpus-seeds"),
        benchmark_seeds.select(
            "seed", "item_id", "n_words", F.col("context").alias("item_context")
        ),
        ["seed"],
        spread_by="doc_id",
    )
    input_cols = map(F.col, ["context", "item_context", "position", "n_words"])
    verified = with_arrow_columns(
        candidates, partial(_verify_matches, rule), "words ARRAY<INT>", *input_cols
    )
    return verified.select(
        F.struct("doc_id", "text_hash").alias("row"),
        "item_id",
        F.explode("words").alias("word"),
    )


def _generate_seeds(
    rule: OverlapRule, admitted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the seeds that pass the optional Bloom filter ``admitted``, with hashes of words less than a span away."""
    context_offsets = np.arange(1 - rule.span, rule.span)
    for batch in iter_text_slices(batches):
        words = tokenize_normalized(batch["text"])
        hashes = words.hashes()
        for mask in rule.masks:
            starts, doc_indices = words.windows(len(mask))
            if not len(starts):
                continue
            seeds = np.full(len(words) - len(mask) + 1, int(mask, 2), np.uint64)
            for offset in _hashed_offsets(mask):
                seeds = seeds * 0x100000001B3 + hashes[offset : offset + len(seeds)]
            seeds = mix64(seeds[starts])
            seed_indices = np.arange(len(seeds))
            for probe in range(0 if admitted is None else _FILTER_PROBES):
                slots, bits = _bloom_bit_positions(
                    seeds[seed_indices], probe, len(admitted)
                )
                seed_indices = seed_indices[admitted[slots] & bits != 0]
            starts = starts[seed_indices]
            doc_indices = doc_indices[seed_indices]

            context_indices = starts[:, None] + context_offsets
            in_bounds = (context_indices >= words.first[doc_indices, None]) & (
                context_indices < words.first[doc_indices + 1, None]
            )
            contexts = np.where(
                in_bounds, hashes.take(context_indices, mode="clip") >> 32 | 1, 0
            ).astype("<u4")
            yield [
                *batch.drop_columns("text").take(doc_indices).columns,
                seeds[seed_indices].view(np.int64),
                starts - words.first[doc_indices],
                words.counts()[doc_indices],
                [context.tobytes() for context in contexts],
            ]


def _verify_matches(
    rule: OverlapRule,
    contexts: pa.Array,
    others: pa.Array,
    positions: pa.Array,
    lengths: pa.Array,
) -> list:
    """For each candidate, return the document's matching word positions in all context windows that satisfy ``rule``."""
    doc_hashes, item_hashes = np.frombuffer(
        b"".join(contexts.to_pylist() + others.to_pylist()), "<u4"
    ).reshape(2, len(contexts), -1)
    is_match = (doc_hashes == item_hashes) & (doc_hashes != 0)
    min_matches = np.minimum(lengths.to_numpy(), rule.span - rule.substitutions)
    is_overlap = (
        sliding_window_view(is_match, rule.span, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    padded = np.pad(is_overlap, [(0, 0), (rule.span - 1, rule.span - 1)])
    candidate_indices, offsets = np.nonzero(
        is_match & sliding_window_view(padded, rule.span, axis=1).any(axis=2)
    )
    matched_positions = (
        positions.to_numpy()[candidate_indices] + offsets - (rule.span - 1)
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(candidate_indices, np.arange(len(doc_hashes) + 1)),
            matched_positions,
        )
    ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the materialized ``seeds``, using at most ``_MAX_FILTER_BITS`` bits in 64-bit slots."""
    num_slots = (
        min(
            1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        // 64
    )

    def iter_bit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for probe in range(_FILTER_PROBES):
                yield _bloom_bit_positions(
                    batch["seed"].to_numpy().view(np.uint64), probe, num_slots
                )

    bit_positions = map_batches(
        seeds.select("seed"), iter_bit_positions, "slot INT, bits LONG"
    )
    slots, bits = bit_positions.groupBy("slot").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(num_slots, np.int64)
    bloom_filter[slots.to_numpy()] = bits.to_numpy()
    return bloom_filter


def _bloom_bit_positions(
    seeds: np.ndarray, probe: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_hashes = (seeds + probe * (seeds >> 32)).view(np.int64)
    return probe_hashes >> 6 & num_slots - 1, 1 << (probe_hashes & 63)
