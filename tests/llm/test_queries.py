"""Test invariants shared by all operators and queries."""

from __future__ import annotations

import random
import zlib

import pytest

from pagetide.llm import queries
from pagetide.llm.__main__ import main
from pagetide.llm.bpe import decode_tokens, encode_texts
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.language_id import identify_language, train_language_model
from pagetide.llm.pii import find_personal_data, redact_personal_data
from pagetide.llm.quality_classifier import score_quality, train_quality_model
from pagetide.llm.quality_rules import QualityRules
from pagetide.llm.substring_dedup import remove_repeated_passages
from pagetide.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import assert_matches_sql, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    create_documents_df,
    open_corpus,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

SCORE_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: f"{SCORE_SCHEMA},clause_weight:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,distance:double",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,item_ids:array<bigint>,n_matched_words:bigint",
    queries.quality_scores: SCORE_SCHEMA,
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.repeated_passage_removal: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.similar_document_components: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
}
MODEL_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_predictions,
]

# Each operator takes a single DataFrame, which is reused as the corpus, labels and benchmark.
OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs, "n_chars")
    ),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs, "n_chars")
    ),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "tokens": lambda docs: decode_tokens(
        encode_texts(docs, tokenizer := queries.load_tokenizer()), tokenizer
    ),
    "rules": QualityRules().apply,
    "benchmark": lambda docs: drop_contaminated(
        docs, docs.withColumnRenamed("doc_id", "item_id").where("item_id = 0")
    ),
    "spans": find_personal_data,
    "redaction": redact_personal_data,
    "passages": remove_repeated_passages,
    "copies": lambda docs: JaccardJoin(docs).distinct_documents(),
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 70),
        "http://A.NET/en/",
    ] * 2
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (i, text, [None, "en", ""][i % 3], [None, "web"][i % 2])
            for i, text in enumerate(texts)
        ],
        labels=[(i, [0, 1, None][i % 3], [None, 0, 1][i % 3]) for i in range(30)],
        benchmark=list(enumerate(texts[:8])),
        pages=list(enumerate(texts)),
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", queries.QUERIES)
def test_returns_one_row_per_input_for_edge_case_and_empty_corpora(
    spark, odd_corpus, empty_corpus, query
):
    edge_case_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    assert (
        edge_case_df.schema.simpleString()
        == empty_df.schema.simpleString()
        == f"struct<{EXPECTED_SCHEMAS[query]}>"
    )
    rows = sorted(edge_case_df.drop("rule", "distance").collect())
    assert [row[0] for row in rows] == list(
        range(2 * len(EDGE_CASE_TEXTS) + 4)
    ) and empty_df.collect() == []
    assert all(
        None not in tuple(row) and 0 <= row.asDict().get("score", 0) <= 1
        for row in rows
    )


@pytest.mark.parametrize("export", ["sample_export", "odd_corpus"])
@pytest.mark.parametrize(
    "query", [query for query in EXPECTED_SCHEMAS if queries.get_duckdb_sql(query)]
)
def test_query_matches_duckdb_sql(spark, request, export, query):
    export_dir = request.getfixturevalue(export)
    assert_matches_sql(
        query(spark, export_dir), open_corpus(export_dir), queries.get_duckdb_sql(query)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_input_columns_are_preserved_or_replaced(spark, name):
    rows = [
        (doc_id, generate_text(random.Random(doc_id), 70), "en", "web", doc_id % 2)
        for doc_id in (0, 1, 1, 2)
    ]
    output_cols = [
        "Score",
        "spans",
        "removed",
        "kept",
        "n_words",
        "token_ids",
        "decoded",
        "lang_pred",
        "document",
        "rank",
    ]
    assert_preserves_conflicting_columns(
        OPERATORS[name](
            with_conflicting_columns(create_documents_df(spark, rows), *output_cols)
        )
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_held_out_labels_do_not_leak_and_scores_depend_only_on_text(
    spark, tmp_path, query
):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 40) + " grolp zzyx ###" * (doc_id % 2)
        for doc_id in range(40)
    ] * 2

    def run_query(flip_labels: bool) -> list[tuple]:
        classes = [
            (doc_id + (flip_labels and is_held_out(doc_id))) % 2
            for doc_id in range(len(texts))
        ]
        docs = [
            (doc_id, text, "ab"[classes[doc_id]], f"source {doc_id * flip_labels}")
            for doc_id, text in enumerate(texts)
        ]
        labels = [(doc_id, label, label) for doc_id, label in enumerate(classes)]
        return sorted_rows(
            query(
                spark,
                write_corpus(
                    tmp_path / str(flip_labels), documents=docs, labels=labels
                ),
            )
        )

    baseline = run_query(False)
    assert baseline == run_query(True)
    assert [row[1] for row in baseline] == list(map(is_held_out, range(len(texts))))
    assert all(
        row[2:] == pytest.approx(duplicate[2:], abs=1e-6)
        for row, duplicate in zip(baseline, baseline[40:])
    )


def test_cli_writes_parquet(spark, odd_corpus, tmp_path):
    main(
        [
            "personal-data-spans",
            "--data-dir",
            odd_corpus,
            "--output",
            str(tmp_path / "spans"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "spans")).count()
        == 2 * len(EDGE_CASE_TEXTS) + 4
    )
