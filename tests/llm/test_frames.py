"""Test the shared DataFrame helpers."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetide.llm import frames
from pagetide.llm.frames import (
    join_findings,
    row_key,
    slice_bounds,
    split_by_bloom_filter,
    store,
    with_arrow_columns,
)
from tests.builders import settings
from tests.compare import sorted_rows
from tests.llm.corpus import (
    WITHOUT_BROADCASTS,
    assert_preserves_conflicting_columns,
    create_documents_df,
    with_conflicting_columns,
)


def test_slices_cover_all_rows_without_splitting_any():
    assert list(slice_bounds(pa.array(["", "abc", "d" * 50, "", "e"]), 10)) == [
        (0, 2),
        (2, 5),
    ]
    assert list(slice_bounds(pa.array([], pa.string()))) == []


def test_arrow_columns_stay_aligned_across_slices_and_are_computed_once(spark):
    docs = create_documents_df(spark, [(doc_id, "x" * doc_id) for doc_id in range(200)])
    sized_df = with_arrow_columns(
        docs,
        lambda texts: [list(map(len, texts.to_pylist()))],
        "size LONG",
        slice_size=300,
    )
    even_df = sized_df.where(F.col("size") % 2 == 0)
    assert (
        even_df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert sorted_rows(even_df, "doc_id", "size") == [
        (doc_id, doc_id) for doc_id in range(0, 200, 2)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(20_000), store(spark.range(0, 20_000, 10), "tenths"), "id"
    )
    assert (
        unmatched.where("id % 10 = 0").isEmpty()
        and candidates.count() == 20_000 - unmatched.count() < 2600
    )


@pytest.mark.parametrize("filter_slots", [1, 1000])
def test_join_findings_matches_rows_with_or_without_bloom_filter(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(frames, "_MAX_FILTER_SLOTS", filter_slots)
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, f"text {doc_id}") for doc_id in range(100)]
        ),
        "Half",
    )
    findings = store(
        docs.where("doc_id % 2 = 0").select(
            row_key().alias("row"), F.expr("doc_id / 2 AS half")
        ),
        "even",
    )
    with settings(spark, WITHOUT_BROADCASTS):
        left, semi, anti = (
            join_findings(docs, findings, how)
            for how in ("left", "left_semi", "left_anti")
        )
        assert sorted_rows(left, "doc_id", "half") == [
            (n, None if n % 2 else n / 2) for n in range(100)
        ]
        assert sorted_rows(semi, "doc_id") == [(doc_id,) for doc_id in range(0, 100, 2)]
        assert sorted_rows(anti, "doc_id") == [(doc_id,) for doc_id in range(1, 100, 2)]
        assert anti.columns == docs.columns
        assert_preserves_conflicting_columns(left)
