"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from pagetide.llm import jaccard_join
from pagetide.llm.commonness import PhraseFrequencySketch
from pagetide.llm.components import label_components
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.prefix_tree import PrefixTree
from pagetide.llm.shingles import ShingleSets
from tests.builders import settings, to_dataframe
from tests.compare import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    WITHOUT_BROADCASTS,
    create_documents_df,
    generate_text,
    split_words,
)

RANDOM_FREQUENCIES = PhraseFrequencySketch(
    np.random.default_rng(0).integers(3, size=1 << 20, dtype=np.uint8)
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets: list, threshold_percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def label_connected_components(
    num_nodes: int, pairs: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for pair in pairs:
        low, high = sorted(labels[node] for node in pair)
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def generate_near_duplicates(num_clusters: int, num_variants: int) -> list[str | None]:
    """Generate text clusters where each variant slightly edits an earlier text, so similarities span the threshold."""
    rng, texts = random.Random(6), []
    for _ in range(num_clusters):
        cluster = [
            split_words(generate_text(rng, rng.choice([2, 12, 35, 66, 130, 260])))
        ]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                VOCABULARY, k=rng.randrange(3)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


@examples(deadline=None, database=None)
@given(
    changes=st.lists(
        st.sets(st.integers(0, 150), max_size=12), min_size=1, max_size=14
    ),
    core=st.integers(0, 140),
    percent=st.integers(1, 100),
)
def test_prefix_tree_yields_each_similar_pair_once(changes, core, percent):
    sets = [set(range(core)) ^ change or {999} for change in changes]
    tree = PrefixTree(
        [np.array(sorted(elements), np.uint64) for elements in sets], RANDOM_FREQUENCIES
    )
    pairs = [
        tuple(sorted((index, int(match))))
        for index, matches in tree.join(percent)
        for match in matches
    ]
    assert sorted(pairs) == find_similar_pairs(sets, percent)


@pytest.mark.parametrize(
    ("width", "percent"), [(1, 20), (2, 50), (5, 80), (3, 90), (3, 100)]
)
def test_similar_sets_always_share_a_signature(width, percent):
    texts = [text or "" for text in generate_near_duplicates(25, 12)]
    sets = ShingleSets.of(pa.array(texts), width)
    signatures = sets.signatures(percent, RANDOM_FREQUENCIES).to_pylist()
    expected = [get_shingles(text, width) for text in texts]
    assert sets.sizes().tolist() == list(map(len, expected))
    assert all(
        set(signatures[i]) & set(signatures[j])
        for i, j in find_similar_pairs(expected, percent)
    )


@pytest.mark.parametrize(("width", "percent", "tile_sets"), [(3, 90, 1024), (5, 80, 4)])
def test_components_membership_and_links_match_brute_force(
    spark, width, percent, tile_sets
):
    texts = generate_near_duplicates(10, 30)
    sets = [get_shingles(text, width) for text in texts]
    pairs = find_similar_pairs(sets, percent)
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    with settings(spark, WITHOUT_BROADCASTS):
        join = JaccardJoin(
            create_documents_df(spark, enumerate(texts)), width, percent, tile_sets
        )
        ids_and_sizes = range(len(sets)), list(map(len, sets))
        assert sorted_rows(join.components()) == list(
            zip(*ids_and_sizes, label_connected_components(len(sets), pairs))
        )
        assert sorted_rows(join.membership()) == list(
            zip(*ids_and_sizes, canonical_ids)
        )
        assert sorted_rows(join.links()) == [
            (i, j) for i, j in pairs if (canonical_ids[i], canonical_ids[j]) == (i, j)
        ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 90_000)
    suffix = generate_text(rng, 30_000)
    texts = [" ".join(VOCABULARY[:size]) for size in (12, 11)] + [
        " ".join(VOCABULARY[-size:]) for size in (11, 10)
    ]
    texts += [f"{prefix} {suffix}", prefix, f"{prefix} {suffix} more"]
    components = JaccardJoin(
        create_documents_df(spark, enumerate(texts)), 3, 90
    ).components()
    assert [row[1] for row in sorted_rows(components, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


def test_texts_sharing_only_boilerplate_are_not_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    pairing_inputs = []
    original_pair_tiles = jaccard_join._pair_tiles
    boilerplate = generate_text(rng, 200)
    texts = [f"{boilerplate} {generate_text(rng, 60)}" for _ in range(150)] + [
        boilerplate,
        f"{boilerplate} end",
    ]
    # With an empty sample, the boilerplate is not detected as frequent, so all texts go to the same blocks.
    monkeypatch.setattr(
        jaccard_join, "sample_excerpts", lambda docs: pa.array([], pa.string())
    )
    monkeypatch.setattr(
        jaccard_join,
        "_pair_tiles",
        lambda sets: pairing_inputs.append(sets) or original_pair_tiles(sets),
    )
    components = JaccardJoin(
        create_documents_df(spark, enumerate(texts)), 3, 90, tile_sets=8
    ).components()
    assert sorted_rows(
        components.where("doc_id != component_id"), "doc_id", "component_id"
    ) == [(151, 150)]
    assert pairing_inputs[0].where("node.doc_id < 150").isEmpty()


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (
        generate_text(random.Random(seed), 200) for seed in range(3)
    )
    rows = [
        (1, first),
        (1, first),
        (2, f"{first} end"),
        (2, second),
        (3, third),
        (4, third),
        (None, first),
    ]
    join = JaccardJoin(
        create_documents_df(spark, [*rows, (5, None), (5, None), (6, "")])
    )
    expected = [
        (None, first),
        (1, first),
        (2, second),
        (3, third),
        (5, None),
        (5, None),
        (6, ""),
    ]
    assert sorted_rows(join.distinct_documents(), "doc_id", "text") == expected


def test_single_task_and_distributed_components_match(spark):
    rng = random.Random(5)
    pairs = [tuple(rng.sample(range(60), 2)) for _ in range(45)]
    edges = to_dataframe(spark, [*pairs, (70, 70)], "a BIGINT, b BIGINT").selectExpr(
        *(
            f"struct({column} AS doc_id, -{column} AS text_hash) AS {column}"
            for column in "ab"
        )
    )
    expected = [
        (node, label_connected_components(60, pairs)[node])
        for node in sorted({endpoint for pair in pairs for endpoint in pair})
    ]
    for limit in (0, 1000):
        assert (
            sorted_rows(
                label_components(edges, limit).selectExpr(
                    "node.doc_id a", "component.doc_id b"
                )
            )
            == expected
        )
