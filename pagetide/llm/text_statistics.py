"""Document-level text statistics used as quality signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.frames import with_arrow_columns
from pagetide.llm.words import (
    CAPITAL,
    DIGIT,
    LETTER,
    OTHER,
    PhraseHasher,
    TextBuffer,
    WordSpans,
    mix64,
    duplicate_indices,
    run_start_mask,
)

# Characters that are frequent in markup, code and spam, but rare in prose.
SYMBOLS = b"#*$%&|<>"

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_lines": "lines, split at line feeds, that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a three-word window that the text has twice or more, the first occurrence included",
    "n_doubled_words": "words that equal the one before",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits and other numerals",
    "n_signs": "punctuation marks, symbols and control characters",
    "n_short_words": "words of at most three bytes, which in prose are mostly function words",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
}

_REPEAT_WINDOW = 3
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each count in ``STATISTICS``. All counts are 0 for a null or empty text."""
    schema = ", ".join(f"{name} LONG" for name in STATISTICS)
    return with_arrow_columns(
        docs, lambda texts: [*map(compute_statistics(texts).get, STATISTICS)], schema
    )


def compute_statistics(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text."""
    texts = TextBuffer.of(strings)
    non_blank = texts.non_blank()
    is_char_start = texts.data & 0xC0 != 0x80
    words = texts.words(non_blank)
    char_classes = texts.kinds() * is_char_start
    hasher = PhraseHasher(words)
    lines_per_text = [
        [*filter(bytes.strip, text.split(b"\n"))]
        for text in strings.cast(pa.binary()).to_pylist()
    ]
    return {
        "n_words": words.counts(),
        "word_chars": texts.count(non_blank & is_char_start),
        "n_symbols": texts.count(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": words.count(_in_repeated_window(words, hasher)),
        "n_doubled_words": words.count(
            ~run_start_mask(hasher(np.arange(len(words)), 1))
            & ~run_start_mask(words.owners())
        ),
        "n_letters": texts.count(char_classes >= LETTER),
        "n_capitals": texts.count(char_classes == CAPITAL),
        "n_digits": texts.count(char_classes == DIGIT),
        "n_signs": texts.count(char_classes == OTHER),
        "n_short_words": words.count(words.lengths <= 3),
        "n_sentences": words.count(
            np.isin(
                texts.data[words.starts + words.lengths - 1], list(b".?!"), kind="sort"
            )
        ),
    }


def _in_repeated_window(words: WordSpans, hasher: PhraseHasher) -> np.ndarray:
    starts, text_idx = words.windows(_REPEAT_WINDOW)
    duplicate_starts = starts[
        duplicate_indices(
            hasher(starts, _REPEAT_WINDOW) ^ mix64(text_idx.view(np.uint64))
        )
    ]
    mask = np.zeros(len(words), bool)
    mask[duplicate_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
