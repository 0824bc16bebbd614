"""Document quality scoring with an additive model over full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.additive_model import AdditiveModel
from pagetide.llm.frames import with_arrow_columns
from pagetide.llm.text_statistics import compute_statistics
from pagetide.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 20_000

# (numerator, denominator) statistics, in the model's feature order. A denominator of None keeps the raw count.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_sentences", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_symbols", "word_chars"),
    ("n_signs", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents labelled 0 or 1, sampled with ``sample_labelled_docs``.

    Features are extracted on the executors, so the texts are never collected to the driver.
    """
    sample_df = sample_labelled_docs(docs, labels, label_col, max_rows)
    features_df = with_arrow_columns(
        sample_df,
        lambda texts: [list(_extract_features(texts))],
        "features ARRAY<DOUBLE>",
    )
    rows = sorted(
        (*features, label)
        for features, label in features_df.select("features", "label").collect()
    )
    training_data = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    return AdditiveModel.fit(training_data[:, :-1], training_data[:, -1])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full text only.

    Null text is scored as empty text, whose features are all 0. Every row is scored, including duplicates. An
    existing ``score`` column is replaced, and all other columns are preserved.
    """
    return with_arrow_columns(
        docs, lambda texts: [model.predict(_extract_features(texts))], "score DOUBLE"
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_statistics(texts)
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator in FEATURES
        ]
    )
