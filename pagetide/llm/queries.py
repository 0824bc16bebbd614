"""Queries that run each operator with production settings over the full corpus of an export.

An export is a directory containing the Parquet tables in ``SCHEMAS``. The results are compact reports: texts and token
ids are reported as SHA-256 digests, so two runs can be compared without keeping a second copy of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.bpe import Tokenizer, decode_tokens, encode_texts
from pagetide.llm.decontamination import flag_contaminated
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.language_id import identify_language, train_language_model
from pagetide.llm.pii import RECOGNIZERS, find_personal_data
from pagetide.llm.quality_classifier import score_quality, train_quality_model
from pagetide.llm.quality_rules import QualityRules
from pagetide.llm.substring_dedup import remove_repeated_passages
from pagetide.llm.toxicity import score_toxicity, train_toxicity_model
from pagetide.llm.training import held_out
from pagetide.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from pagetide.sources.exports import export_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING",
}

# (host, path, verdict)
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
TOKENIZER_FILE = "word_bpe_49k.json"
MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of an export with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        export_path(data_dir, table_name)
    )


def get_duckdb_sql(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent of ``query`` over the export tables, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_toxicity(docs, model).select(
        *_id_and_split_columns(), *_prediction_columns(MIN_TOXIC_SCORE), "clause_weight"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow and block rules to every page URL. URLs that match no rule are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return decode_tokens(encoded_df.drop("text"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base rules and the outlier test to every document."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    report_df = QualityRules().report(read_table(spark, data_dir, "documents"))
    return report_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps any benchmark items, and which ones."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_quality(docs, model).select(
        *_id_and_split_columns(), *_prediction_columns(MIN_QUALITY_SCORE)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select(
        *_id_and_split_columns(), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest for the kinds that are always reported."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and report word counts and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a 90% Jaccard similarity threshold on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    ).components()


QUERIES = (
    toxicity_scores,
    url_verdicts,
    token_digests,
    quality_verdicts,
    benchmark_contamination,
    quality_scores,
    language_predictions,
    personal_data_spans,
    repeated_passage_removal,
    similar_document_components,
)


def _id_and_split_columns() -> list[Column]:
    return [F.col("doc_id"), F.coalesce(held_out(), F.lit(False)).alias("held_out")]


def _prediction_columns(min_score: float) -> list[Column]:
    return [
        F.col("score"),
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    ]
