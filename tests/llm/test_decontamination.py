"""Test spaced-seed matching against a brute-force sliding-window search of every benchmark item and document."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pagetide.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from pagetide.llm.queries import SCHEMAS
from tests.builders import settings, to_dataframe
from tests.compare import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    WITHOUT_BROADCASTS,
    create_documents_df,
    generate_text,
)

BENCHMARK_ITEM = VOCABULARY[100:130]


def create_benchmark_df(spark, rows):
    return to_dataframe(spark, rows, SCHEMAS["benchmark"])


def find_matched_word_positions(document: list[str], item: list[str]) -> set[int]:
    matched, words = set(), dict(enumerate(document))
    for offset in range(-len(item), len(document)) if len(item) >= 7 else ():
        matches = [
            pos for pos, word in enumerate(item, offset) if words.get(pos) == word
        ]
        for start in matches:
            if len(
                window_matches := [pos for pos in matches if start <= pos < start + 13]
            ) >= min(11, len(item)):
                matched.update(window_matches)
    return matched


def test_overlaps_match_brute_force_search(spark):
    rng, vocab = random.Random(9), VOCABULARY[:12]
    items = [rng.choices(vocab, k=size) for size in (3, 6, 7, 10, 12, 13, 14, 25, 60)]
    texts = []
    for _ in range(250):
        excerpt = rng.choice(items)[rng.choice([0, 0, 2, 9]) :]
        edited = [word if rng.random() < 0.87 else "other" for word in excerpt]
        texts.append(
            rng.choices(vocab, k=rng.randrange(20))
            + edited
            + rng.choices(vocab, k=rng.randrange(3))
        )
    expected = [
        (doc_id, item_id, len(positions), min(positions), max(positions) + 1)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := find_matched_word_positions(text, item))
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    with settings(spark, WITHOUT_BROADCASTS):
        assert (
            50 < len(expected) < 200
            and sorted_rows(find_overlaps(docs, benchmark)) == expected
        )


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_ITEM[5:18])
        )
        for positions in substitutions
    ]
    flags = flag_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM))]),
    )
    assert [flag for _, flag in sorted_rows(flags, "doc_id", "contaminated")] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_flags_rows_independently_regardless_of_case_punctuation_and_length(spark):
    leaked = " ".join(BENCHMARK_ITEM)
    clean = generate_text(random.Random(1), 100_000)
    rows = [
        (1, ",\n“".join(BENCHMARK_ITEM).upper()),
        (2, f"{clean} {leaked}"),
        (2, clean),
        (3, leaked),
        (3, leaked),
        (None, leaked),
    ]
    docs = create_documents_df(
        spark, [*rows, (None, "fine"), *enumerate(EDGE_CASE_TEXTS, 10)]
    )
    benchmark = create_benchmark_df(
        spark,
        [
            (8, leaked),
            (8, leaked),
            (7, " ".join(BENCHMARK_ITEM[10:])),
            (None, leaked),
            (9, None),
            (10, ""),
        ],
    )
    flags = sorted_rows(flag_contaminated(docs, benchmark))
    assert [row for row in flags if row[1]] == [
        (doc_id, True, (7, 8), 30) for doc_id in (None, 1, 2, 3, 3)
    ]
    assert [row[1:] for row in flags if not row[1]] == [(False, (), 0)] * (
        2 + len(EDGE_CASE_TEXTS)
    )
    clean_rows = sorted_rows(drop_contaminated(docs, benchmark), "doc_id", "text")
    assert clean_rows == [(None, "fine"), (2, clean), *enumerate(EDGE_CASE_TEXTS, 10)]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, " ".join(BENCHMARK_ITEM))]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


@pytest.mark.parametrize("masks", [("111111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        OverlapRule(masks=masks)
