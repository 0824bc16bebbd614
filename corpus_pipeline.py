"""From a raw corpus to token ids: filter by quality, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
export directory of the corpus. Every stage except the last returns exactly its input columns, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.bpe import decode_tokens, encode_texts
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.frames import store
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.pii import redact_personal_data
from pagetide.llm.quality_rules import QualityRules
from pagetide.llm.queries import load_tokenizer, read_table
from pagetide.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows are either all
    kept or all dropped.
    """
    return QualityRules().apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest id in each cluster.

    Duplicate rows are reduced to one. Rows with no id or no words never match and are all kept.
    """
    return JaccardJoin(docs, shingle_words=5, percent=80).distinct_documents()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a benchmark item in 11 of 13 consecutive words.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders, and update ``n_chars`` where the text changed.

    No rows are dropped. Null texts and texts with nothing to redact are unchanged.
    """
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the hash of the text decoded from the ids.

    A null or empty text has no tokens. Input columns with these names are overwritten, and ``decoded`` is dropped.
    """
    tokenizer = load_tokenizer()
    # Encoding and decoding in one task runs two Python workers at once. Materialize the ids so only one is needed.
    encoded = store(encode_texts(docs, tokenizer), "token_ids")
    decoded = decode_tokens(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the export's documents. Each stage's output is written to Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="the folder of an export")
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokenized corpus"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
