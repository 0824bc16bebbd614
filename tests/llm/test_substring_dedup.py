"""Test substring deduplication against a brute-force search of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm import substring_dedup
from pagetide.llm.substring_dedup import remove_repeated_passages
from pagetide.llm.words import TextBuffer
from tests.builders import settings
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WITHOUT_BROADCASTS,
    create_documents_df,
    generate_text,
    split_words,
)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_id = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_id[window] = min(min_doc_id.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        dup_starts = [
            i
            for i, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_id[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in dup_starts for offset in range(width)
        }
        kept_text = " ".join(
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        )
        results.append(
            (doc_id, len(split_words(text)), len(removed_indices), kept_text)
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], width: int = 50, **options
) -> None:
    result = remove_repeated_passages(
        create_documents_df(spark, rows), width, **options
    )
    actual = collect_rows(result, "doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, width), key=repr
    )


def generate_overlapping_documents(count: int) -> list[tuple]:
    """Generate documents that mix shared passages with unique text, with IDs in random order."""
    rng = random.Random(4)
    passages = [generate_text(rng, size) for size in (20, 49, 50, 51, 120, 300)]
    texts = [
        "\n".join(
            rng.choice([*passages, *[generate_text(rng, rng.randrange(200))] * 6])
            for _ in range(4)
        )
        for _ in range(count)
    ]
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize("width", [1, 7, 50])
def test_shared_passage_removal_matches_reference(spark, width):
    assert_matches_reference(
        spark, generate_overlapping_documents(300 if width == 50 else 40), width
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    first = generate_text(random.Random(1), 80)
    second = generate_text(random.Random(2), 80)
    rows = list(enumerate(EDGE_CASE_TEXTS * 2)) + [
        (50, first),
        (50, first),
        (51, first),
        (51, second),
        (None, first),
    ]
    with settings(spark, WITHOUT_BROADCASTS):
        assert_matches_reference(
            spark, [*rows, (2**63 - 1, f"{second} {second}"), (-(2**63), "again " * 49)]
        )


def test_removes_duplicate_at_end_of_long_document(spark):
    rng = random.Random(3)
    suffix = generate_text(rng, 60)
    assert_matches_reference(
        spark, [(1, suffix), (2, f"{generate_text(rng, 120_000)} {suffix}")]
    )


def test_buckets_exceeding_memory_limit_do_not_change_result(spark):
    with settings(
        spark,
        WITHOUT_BROADCASTS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        assert_matches_reference(
            spark, generate_overlapping_documents(60), bucket_bytes=1
        )


def test_merges_removed_ranges_and_ignores_whitespace_differences(spark):
    rows = [(1, "a b c d x e f g"), (2, "new a\tb\n\nc  d own e f g"), (3, "A b c")]
    result = remove_repeated_passages(create_documents_df(spark, rows), window=3)
    _, *later_rows = sorted_rows(result, "doc_id", "removed", "kept_text")
    assert later_rows == [(2, ((1, 5), (6, 9)), "new own"), (3, (), "A b c")]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "PhraseHasher",
        lambda words: lambda starts, width: np.zeros(len(starts)),
    )
    words = TextBuffer.of(pa.array(["a b", "c d", "c d", "a b", "e f"])).words()
    is_duplicate = substring_dedup._flag_duplicate_windows(
        words, words.windows(2)[0], np.array([5, 3, 2, 1, 9]), 2
    )
    assert is_duplicate.tolist() == [True, True, False, False, False]


def test_text_unique_to_one_document_is_not_shuffled_to_buckets(spark, monkeypatch):
    captured_dfs = []
    original_map_batches = substring_dedup.map_batches

    def map_batches_spy(*args):
        captured_dfs.append(original_map_batches(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(substring_dedup, "map_batches", map_batches_spy)
    rng = random.Random(5)
    texts = [f"{generate_text(rng, 200)} " * 2 for _ in range(200)]
    assert_matches_reference(spark, list(enumerate([*texts, texts[0]])))
    packed_df = next(df for df in captured_dfs if "packed" in df.columns)
    assert (
        sum(len(packed or b"") for (packed,) in collect_rows(packed_df, "packed"))
        < sum(map(len, texts)) / 10
    )


def test_saturated_minimiser_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MAX_FILTER_SLOTS", 1)
    assert_matches_reference(spark, generate_overlapping_documents(100), 7)


def test_long_shared_passage_is_compared_as_single_span(monkeypatch):
    compared_starts = []
    original_spell = substring_dedup._spell

    def spell_spy(words, span_starts, counts):
        compared_starts.extend(span_starts)
        return original_spell(words, span_starts, counts)

    monkeypatch.setattr(substring_dedup, "_spell", spell_spy)
    passage = " ".join(split_words(generate_text(random.Random(6), 1000)))
    words = TextBuffer.of(pa.array([f"one {passage}", f"two {passage}"])).words()
    starts, doc_indices = words.windows(50)
    assert (
        substring_dedup._flag_duplicate_windows(words, starts, doc_indices, 50).tolist()
        == [False] * 953 + [True] * 951
    )
    assert len(compared_starts) == 2


@pytest.mark.parametrize("width", [2, 5, 9])
def test_respects_document_boundaries_for_short_texts_with_small_vocabulary(
    spark, width
):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["a ", "b\n", "é \t", " "], k=rng.randrange(4 * width)))
        for _ in range(400)
    ]
    assert_matches_reference(
        spark, [(rng.randrange(300), text) for text in texts], width
    )
