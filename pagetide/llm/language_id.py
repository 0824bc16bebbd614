"""Document language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.byte_network import ByteNetwork, softmax
from pagetide.llm.frames import store, sanitized_text, with_arrow_columns
from pagetide.llm.words import LETTER, MARK, TextBuffer, sizes_to_offsets, concat_ranges
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import top_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)

# Consecutive windows overlap so that the widest filter covers every position in a text.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_EXCERPT_CHARS = 512
_OVERSAMPLING_FACTOR = 2
_BATCH_WINDOWS = 64
_MIN_TRAINING_WINDOW_BYTES = 12
_LEARNING_RATE = 0.03
_SPACE_BYTE = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a network and its sorted class labels, ``languages``."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and probability from its window logits, weighted by non-space byte count."""
        if not self.languages:
            return np.full(len(strings), UNDETERMINED), np.zeros(len(strings))
        texts, has_letter = _normalize_texts(strings)
        window_counts = -(-np.diff(texts.offsets) // _STRIDE)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = texts.offsets[text_indices] + _STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        windows = _extract_windows(
            texts, starts, texts.offsets[text_indices + 1] - starts
        )

        weights = (windows != _SPACE_BYTE).sum(axis=1, keepdims=True)
        offsets = sizes_to_offsets(window_counts)[:-1]
        logit_sums = np.add.reduceat(self.network.logits(windows) * weights, offsets)
        probabilities = softmax(
            logit_sums / np.maximum(np.add.reduceat(weights, offsets), 1)
        )
        predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, probabilities.max(axis=1), 0.0
        )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    channels: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null ``lang`` label.

    Documents are sampled by hash, up to ``rows_per_language`` per language and ``max_rows`` in total. Each contributes
    one excerpt at a random offset. Excerpts are deduplicated, and those without letters are dropped. For more than a
    dozen languages, increase ``channels`` (the number of filters per width) and ``steps``.
    """
    sample_df = (
        _sample_excerpts(docs, rows_per_language)
        .orderBy("rank", "lang")
        .limit(max_rows)
    )
    rows = sorted(set(sample_df.select("lang", "text").collect()))
    languages, counts = np.unique([lang for lang, _ in rows], return_counts=True)
    network = ByteNetwork.untrained(len(languages), FILTER_WIDTHS, channels)
    if len(languages) > 1:
        texts, _ = _normalize_texts(pa.array([text for _, text in rows]))
        network.train(
            _generate_training_batches(texts, sizes_to_offsets(counts)),
            np.linspace(_LEARNING_RATE, 0, steps).tolist(),
        )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``. Both depend only on the text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    resolve to the language that sorts first. Long texts are scored in full. Every row gets a result, including
    duplicates. Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    return with_arrow_columns(docs, model.predict, "lang_pred STRING, score DOUBLE")


def _sample_excerpts(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample excerpts with their ``lang`` and ``rank``. Frequent languages are downsampled before sorting."""
    hashed = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    language_counts = store(
        hashed.dropna(subset="lang").groupBy("lang").count(), "language-sizes"
    )
    with_counts = skew_join(hashed, language_counts, ["lang"], spread_by="draw")
    downsampled = with_counts.where(
        F.pmod("draw", F.col("count")) < _OVERSAMPLING_FACTOR * rows_per_language
    )
    start = (
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1,
        ).cast("int")
        + 1
    )
    excerpts = downsampled.select(
        "lang",
        "draw",
        F.substr(sanitized_text(), start, F.lit(_EXCERPT_CHARS)).alias("text"),
    )
    return top_per_group(excerpts, ["lang"], ["draw"], rows_per_language, "rank").where(
        F.col("text").rlike(r"\p{L}")
    )


def _normalize_texts(strings: pa.Array) -> tuple[TextBuffer, np.ndarray]:
    """Lowercase texts and collapse non-word runs to one space. Also return a mask of the texts containing letters."""
    texts = TextBuffer.of(pc.utf8_lower(strings))
    kinds = texts.kinds()
    in_word = (kinds >= LETTER) | (kinds == MARK)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[texts.offsets[1:] - 1] = True
    normalized = TextBuffer(
        np.where(in_word, texts.data, _SPACE_BYTE)[keep_mask],
        sizes_to_offsets(texts.count(keep_mask)),
    )
    return normalized, texts.count(kinds >= LETTER) > 0


def _extract_windows(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract one row of ``WINDOW_BYTES`` bytes per start offset, right-padded with spaces beyond its length."""
    positions = np.arange(WINDOW_BYTES)
    return np.where(
        positions < lengths[:, None],
        texts.data.take(starts[:, None] + positions, mode="clip"),
        _SPACE_BYTE,
    )


def _generate_training_batches(
    texts: TextBuffer, class_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling classes uniformly.

    Some windows are truncated to simulate short texts.
    """
    rng = np.random.default_rng(0)
    while True:
        labels = rng.integers(len(class_offsets) - 1, size=_BATCH_WINDOWS)
        text_indices = rng.integers(class_offsets[labels], class_offsets[labels + 1])
        max_lengths = rng.integers(
            _MIN_TRAINING_WINDOW_BYTES, 3 * WINDOW_BYTES // 2, len(text_indices)
        ).clip(max=WINDOW_BYTES)
        lengths = np.minimum(max_lengths, np.diff(texts.offsets)[text_indices])
        starts = rng.integers(
            texts.offsets[text_indices], texts.offsets[text_indices + 1] - lengths + 1
        )
        yield _extract_windows(texts, starts, lengths), labels
