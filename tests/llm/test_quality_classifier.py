"""Test the additive model on known functions and the quality classifier on held-out labels."""

from __future__ import annotations

import random

import numpy as np

from pagetide.llm.additive_model import AdditiveModel
from pagetide.llm.quality_classifier import score_quality, train_quality_model
from pagetide.llm.queries import SCHEMAS, quality_scores, read_table
from pagetide.llm.training import sample_labelled_docs
from tests.builders import to_dataframe
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


def test_feature_interaction_requires_pairwise_table():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.4) ^ (features[:, 3] > 0.6)).astype(float)

    def accuracy(model: AdditiveModel) -> float:
        return ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean()

    pairwise, main_effects = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=n_pairs)
        for n_pairs in (1, 0)
    )
    assert (
        (1, 3) in pairwise.tables
        and accuracy(pairwise) > 0.92
        and accuracy(main_effects) < 0.8
    )


def test_scores_are_defined_for_empty_input_single_class_and_constant_features():
    def fit_and_score(labels: list[int]) -> float:
        return AdditiveModel.fit(
            np.ones((len(labels), 2)), np.array(labels, float)
        ).predict(np.zeros((1, 2)))[0]

    assert (
        fit_and_score([]) == fit_and_score([0, 1]) == 0.5
        and fit_and_score([0] * 20) < 0.05
        and fit_and_score([1] * 20) > 0.95
    )


def test_predicts_held_out_labels(spark, data_root):
    export_dir = str(data_root / "sf0.1")
    scored = (
        quality_scores(spark, export_dir)
        .where("held_out")
        .join(read_table(spark, export_dir, "labels"), "doc_id")
    )
    pairs = collect_rows(scored, "quality", "predicted")
    assert all(
        np.mean([predicted == label for actual, predicted in pairs if actual == label])
        > 0.97
        for label in (0, 1)
    )


def test_trailing_noise_lowers_score_of_long_text(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 200).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(100)
    ]
    labels = to_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], SCHEMAS["labels"]
    )
    model = train_quality_model(create_documents_df(spark, enumerate(texts)), labels)
    prefix = generate_text(rng, 3000)
    docs = create_documents_df(
        spark,
        [(1, prefix), (2, prefix + generate_text(rng, 60_000).replace(" ", "### "))],
    )
    (_, clean_score), (_, noisy_score) = sorted_rows(
        score_quality(docs, model), "doc_id", "score"
    )
    assert noisy_score < 0.3 < clean_score


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = create_documents_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "b"), (None, "e")],
    )
    labels = to_dataframe(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1), (9, 1)],
        SCHEMAS["labels"],
    )
    assert sorted_rows(sample_labelled_docs(docs, labels, "quality", 10)) == [
        ("", 0),
        ("b", 1),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 1).count() <= 1
