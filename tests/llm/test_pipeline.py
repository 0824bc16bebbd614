"""Test the pipeline on a synthetic corpus with one case per stage. The email address is fictitious."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from pagetide.llm.queries import load_tokenizer, read_table
from tests.compare import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

RNG = random.Random(8)
CLEAN_TEXTS = [generate_text(RNG, 150) for _ in range(80)]
ITEM = generate_text(RNG, 20)
PRIVATE = f"{generate_text(RNG, 150)} someone@example.org"


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    low_quality = ["too short", generate_text(RNG, 150).replace(" ", "%%% ")]
    duplicates = [CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} and more"]
    texts = [
        *CLEAN_TEXTS,
        PRIVATE,
        *low_quality,
        *duplicates,
        f"{generate_text(RNG, 150)} {ITEM}",
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=docs, benchmark=[(1, ITEM)]
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, planted_corpus):
    texts = [*CLEAN_TEXTS, PRIVATE.replace("someone@example.org", "[EMAIL]")]
    encoded = load_tokenizer().encode(pa.array(texts)).to_pylist()
    expected = [
        (i, text, len(text), tuple(ids), len(ids))
        for i, (text, ids) in enumerate(zip(texts, encoded))
    ]
    result = corpus_pipeline.run(spark, planted_corpus)
    assert (
        sorted_rows(result, "doc_id", "text", "n_chars", "token_ids", "n_tokens")
        == expected
    )


def test_tokenization_uses_one_python_worker_per_task(spark, planted_corpus):
    result = corpus_pipeline.tokenize(
        spark, create_documents_df(spark, enumerate(CLEAN_TEXTS)), planted_corpus
    )
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert result.columns[-3:] == ["token_ids", "n_tokens", "decoded_sha256"]
    assert len(set(sorted_rows(result, "decoded_sha256"))) == len(CLEAN_TEXTS)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result.collect() == []
        and result.columns[:5] == read_table(spark, str(tmp_path), "documents").columns
    )


@pytest.mark.parametrize(
    ("name", "kept"), list(zip(dict(corpus_pipeline.STAGES), [3, 11, 12, 12, 12]))
)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, planted_corpus, name, kept
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, CLEAN_TEXTS[0]),
        (20, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "n_words", "spans", "n_tokens"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, planted_corpus)
    assert_preserves_conflicting_columns(result)
    assert result.count() == kept
    assert name == "tokenization" or result.dtypes == docs.dtypes
