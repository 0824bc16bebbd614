"""Test text metrics against a pure Python reference and outlier detection on synthetic low-quality text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm.quality_rules import QualityRules
from pagetide.llm.queries import quality_verdicts, read_table
from pagetide.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from pagetide.session import materialize
from tests.builders import settings
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    WITHOUT_BROADCASTS,
    create_documents_df,
    generate_text,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_base_metrics_for_edge_cases_and_threshold_boundaries(spark):
    repeated = VOCABULARY[:15] * 2
    boundary_cases = [
        VOCABULARY[:49],
        VOCABULARY[:50],
        repeated + VOCABULARY[20:50],
        repeated + VOCABULARY[20:49],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na \na\r\n<#>",
        *map(" ".join, boundary_cases),
    ]
    rows = [*enumerate(texts), *enumerate(texts)]
    report = sorted_rows(
        QualityRules().report(create_documents_df(spark, [(None, "no id"), *rows])),
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "kept",
    )
    assert [list(row[1:-1]) for row in report[1:]] == [
        reference_base_metrics(text) for text in texts for _ in range(2)
    ]
    assert all(kept is not failed for *_, failed, kept in report)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, sample_export
):
    docs, labels = (
        read_table(spark, sample_export, name) for name in ("documents", "labels")
    )
    joined = (
        quality_verdicts(spark, sample_export)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
    )
    rows = collect_rows(joined, "text", "quality", "kept", *BASE_METRIC_COLUMNS)
    assert len(rows) == docs.count() and all(
        metrics == reference_base_metrics(text) for text, _, _, *metrics in rows
    )
    confusion = Counter(
        (quality, kept) for _, quality, kept, *_, failed in rows if not failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(1)

    def make_rows(
        count: int,
        lang: str | None,
        source: str | None,
        uppercase: bool,
        expect_kept: bool,
    ) -> list[tuple]:
        texts = [generate_text(rng, rng.randrange(80, 400)) for _ in range(count)]
        return [
            (text.upper() if uppercase else text, lang, source, expect_kept)
            for text in texts
        ]

    rows = make_rows(300, "en", "books", False, True) + make_rows(
        40, "en", "books", True, False
    )
    rows += make_rows(60, "en", "telegrams", True, True) + make_rows(
        8, "en", "telegrams", False, False
    )
    rows += make_rows(2, "en", "tiny", False, True) + make_rows(
        2, "en", "tiny", True, False
    )
    rows += make_rows(60, None, None, False, True) + make_rows(
        3, None, None, True, False
    )
    rows += make_rows(2, "xx", "books", True, False) + make_rows(
        2, "xx", "books", False, True
    )
    rows.append((generate_text(rng, 5000), "en", "books", True))
    docs = create_documents_df(
        spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(rows)]
    )
    with settings(spark, WITHOUT_BROADCASTS):
        retained_ids = sorted_rows(QualityRules().apply(docs), "doc_id")
    assert retained_ids == [(doc_id,) for doc_id, row in enumerate(rows) if row[3]]


@pytest.mark.parametrize("replaced_words", [0, 1, 4])
def test_duplicate_spam_in_one_third_of_rows_does_not_skew_source_baseline(
    spark, replaced_words
):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, rng.randrange(80, 400)), "en", source)
        for source in ["books"] * 500 + ["web"] * 100
    ]
    # Synthetic spam: copies of one uppercase text outnumber the other documents in the source 3:1.
    spam_words = generate_text(rng, 150).split(" ")
    for _ in range(300):
        edits = {
            i: rng.choice(VOCABULARY)
            for i in rng.sample(range(len(spam_words)), replaced_words)
        }
        rows.append(
            (
                " ".join(
                    edits.get(i, word) for i, word in enumerate(spam_words)
                ).upper(),
                "en",
                "web",
            )
        )
    report = QualityRules().report(
        create_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert sorted_rows(report, "doc_id", "kept") == [
        (doc_id, doc_id < 600) for doc_id in range(900)
    ]


def test_rejects_distinct_outliers_in_one_third_of_rows(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(80, 400)) for _ in range(300)]
    # The uppercase texts are synthetic outliers.
    report = QualityRules().report(
        create_documents_df(
            spark, enumerate([*texts[:200], *map(str.upper, texts[200:])])
        )
    )
    assert sorted_rows(report, "doc_id", "kept") == [
        (doc_id, doc_id < 200) for doc_id in range(300)
    ]


def test_rare_languages_fall_back_to_corpus_baseline(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(80, 400)) for _ in range(84)]
    # The uppercase texts are synthetic outliers.
    texts[80:] = map(str.upper, texts[80:])
    rows = [
        (doc_id, text, ["de", "en", "es", "fr"][doc_id % 4], "web")
        for doc_id, text in enumerate(texts)
    ]
    report = (
        QualityRules()
        .report(create_documents_df(spark, rows))
        .where("distance IS NOT NULL")
    )
    assert sorted_rows(report, "doc_id", "kept") == [
        (doc_id, doc_id < 80) for doc_id in range(84)
    ]


def test_covariance_estimate_is_robust_to_20_percent_outliers_and_identical_rows(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 3.0], [3.0, 9.0]])
    inliers = rng.multivariate_normal([1, 2], covariance, 16_000)
    outliers = rng.normal(25, 1, (4000, 2))
    vectors = [*inliers, *outliers, *np.ones((70, 2))]
    cohorts = ["mixed"] * 20_000 + ["copies"] * 60 + ["few"] * 10
    table = pa.table(
        {"cohort": cohorts, "vector": vectors, "draw": rng.permutation(len(cohorts))}
    )
    estimates = MinimumCovarianceDeterminant(2).fit(
        materialize(spark.createDataFrame(table), "points")
    )
    (_, constant_centre, constant_whitening), (_, centre, (a, b, c)) = sorted_rows(
        estimates
    )
    assert centre == pytest.approx([1, 2], abs=0.1)
    assert np.linalg.inv(
        np.array([[a, b], [0, c]]) @ [[a, 0], [b, c]]
    ) == pytest.approx(covariance, rel=0.15)
    assert (constant_centre, constant_whitening) == (
        pytest.approx([1, 1]),
        pytest.approx([20, 0, 20]),
    )


def test_distances_match_estimate_regardless_of_partial_sum_flush_frequency(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).normal(size=(600, 3)) @ [
        [2, 1, 0],
        [0, 1, 3],
        [1, 0, 1],
    ]
    table = pa.table(
        {"cohort": ["only"] * 600, "vector": list(vectors), "draw": range(600)}
    )
    points = materialize(spark.createDataFrame(table), "points")
    estimator = MinimumCovarianceDeterminant(3)
    [(_, centre, lower_triangle)] = sorted_rows(estimator.fit(points))
    whitening = np.zeros((3, 3))
    whitening[np.tril_indices(3)] = lower_triangle

    monkeypatch.setattr("pagetide.llm.robust_covariance._SHELLS_IN_MEMORY", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}):
        joined = points.join(estimator.fit(points), "cohort")
    squared_distance = estimator.squared_distance("vector", "centre", "whitening")
    actual = sorted_rows(joined.select("draw", squared_distance.alias("distance")))
    assert [distance for _, distance in actual] == pytest.approx(
        np.square((vectors - centre) @ whitening.T).sum(1)
    )


@pytest.mark.parametrize(
    ("level", "degrees", "value"),
    [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(level, degrees, value):
    assert chi_square_quantile(level, degrees) == pytest.approx(value, abs=1e-3)
