"""Test vectorized text operations against Python's built-in string operations."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm.words import LETTER, PhraseHasher, TextBuffer, tokenize_normalized
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("ab \n\t\0é") | st.characters(codec="utf-8"), max_size=80),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_letter_counts_match_python_reference(strings):
    buffer = TextBuffer.of(pa.array(["skipped", *strings])[1:])
    words = buffer.words()
    assert words.strings().to_pylist() == [
        word for text in strings for word in split_words(text)
    ]
    assert words.counts().tolist() == [len(split_words(text)) for text in strings]
    assert words.single_spaced().data.tobytes().decode() == "".join(
        f"{word} " for word in words.strings().to_pylist()
    )
    letter_bytes = [
        len("".join(filter(str.isalpha, text)).encode()) for text in strings
    ]
    assert buffer.count(buffer.kinds() >= LETTER).tolist() == letter_bytes


def test_word_hash_depends_on_every_byte():
    distinct = {
        "a" * before + middle + "a" * after
        for before in range(45)
        for after in range(9)
        for middle in "ab\0"
    }
    hashes = TextBuffer.of(pa.array([" ".join(distinct)] * 2)).words().hashes().tolist()
    assert (
        len(set(hashes)) == len(distinct)
        and hashes[: len(distinct)] == hashes[len(distinct) :]
    )


def test_phrase_hash_is_position_independent():
    def hash_bigrams(*strings: str) -> list[int]:
        words = TextBuffer.of(pa.array(strings)).words()
        return PhraseHasher(words)(words.windows(2)[0], 2).tolist()

    first_hash, _, repeated_hash, swapped_hash = hash_bigrams("a b", "c", "c  a\nb a")
    assert (
        first_hash == repeated_hash == hash_bigrams("x y z", "a b")[-1] != swapped_hash
    )


def test_tokenize_normalized_ignores_case_and_punctuation():
    assert tokenize_normalized(pa.array(["“ÉTÉ”—isn't 42!"])).strings().to_pylist() == [
        "été",
        "isn",
        "t",
        "42",
    ]
