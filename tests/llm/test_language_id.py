"""Test network gradients against finite differences and language predictions on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pagetide.llm.byte_network import ByteNetwork, softmax
from pagetide.llm.language_id import identify_language, train_language_model
from pagetide.llm.queries import language_predictions, read_table
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import create_documents_df, generate_text

TO_CYRILLIC = str.maketrans("kalumiténorsv", "калумитенорсв")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial = ByteNetwork.untrained(3, (1, 3), 4)
    network = ByteNetwork(
        [bank.astype(float) for bank in initial.filters],
        initial.dense.astype(float),
        np.zeros(3),
    )
    windows = rng.integers(6, size=(5, 9), dtype=np.uint8)
    classes = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(softmax(network.logits(windows))[np.arange(5), classes]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, classes)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        param -= step


def test_predicts_language_of_held_out_documents(spark, sample_export):
    predictions = language_predictions(spark, sample_export).where("held_out")
    pairs = collect_rows(
        predictions.join(read_table(spark, sample_export, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(pairs) > 150
        and np.mean([lang == predicted for lang, predicted in pairs]) > 0.97
    )


def test_learns_rare_language_and_predicts_from_full_text(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, 60), "latin") for doc_id in range(300)]
    rows += [
        (None, generate_text(rng, 60).translate(TO_CYRILLIC), "cyrillic")
        for _ in range(3)
    ]
    rows += [(1, "text", None), (2, None, "silent"), (3, "123", "numeric")]
    model = train_language_model(
        create_documents_df(spark, rows), rows_per_language=50, steps=100
    )
    assert model.languages == ("cyrillic", "latin")

    texts = [
        "KALU",
        "КАЛУ",
        generate_text(rng, 3000) + generate_text(rng, 90_000).translate(TO_CYRILLIC),
        None,
        "",
        "12 ½ \u0301 ?",
    ]
    predictions_df = identify_language(
        create_documents_df(spark, enumerate(texts)), model
    )
    predictions = sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "latin",
        "cyrillic",
        "cyrillic",
        "und",
        "und",
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs = create_documents_df(spark, [(1, "some text", lang)])
    assert collect_rows(
        identify_language(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [expected]
