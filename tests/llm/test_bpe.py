"""Test the token automaton against sequential BPE merges, and full tokenizers against the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import random
import struct
import tracemalloc
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from pagetide.llm.bpe import Tokenizer, decode_tokens, encode_texts
from pagetide.llm.queries import TOKENIZER_FILE, read_table, token_digests
from pagetide.llm.token_automaton import TokenAutomaton
from pagetide.llm.words import sizes_to_offsets
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
TRICKY_TEXTS = [
    "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|><|endoftext|>. <|end",
    "It's THEY'RE we'll 'S ''s o'clock'd 1,234.5 ½ ²",
    "  leading and trailing \n",
    "ab" * 9000 + "c",
    " ".join("a" * size for size in range(1, 70)),
]


@cache
def both(name: str) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def encode_with_reference(
    reference: tokenizers.Tokenizer, text: str | None
) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def apply_merges_sequentially(
    word: tuple[int, ...], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        tokens = []
        for token in word:
            tokens = (
                [*tokens[:-1], merged]
                if tokens[-1:] == [left] and token == right
                else [*tokens, token]
            )
        word = tokens
    return list(word)


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    merges = []
    vocab = [(0,), (1,)]
    while len(merges) < 10:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton({0: 0, 1: 1}, merges)

    words = [word for size in range(1, 9) for word in product((0, 1), repeat=size)]
    ids, offsets = automaton.encode(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        apply_merges_sequentially(word, merges) for word in words
    ]
    for pair in product(range(len(vocab)), repeat=2):
        assert automaton.accepts(pair) == (
            apply_merges_sequentially(vocab[pair[0]] + vocab[pair[1]], merges)
            == list(pair)
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_LEVEL_FILE])
def test_encoding_matches_reference_for_unicode_and_concatenated_tokens(name):
    (tokenizer, reference), rng = both(name), random.Random(1)
    code_points = [
        *range(0x600),
        *range(0x2000, 0x2070),
        *rng.sample(range(0xE000, 0x32000), 1500),
    ]
    texts = [
        f"{chr(cp)}a{chr(cp)}1{chr(cp)}'s.{chr(cp)} {chr(cp)}" for cp in code_points
    ]
    tokens = sorted(
        token.removesuffix("</w>").lstrip("Ġ") for token in reference.get_vocab()
    )
    texts += ["".join(rng.choices(tokens, k=3)) for _ in range(5000)] + TRICKY_TEXTS
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]


def test_encoding_distinct_words_stays_within_memory_limit():
    (tokenizer, reference), rng = both(TOKENIZER_FILE), random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=12)) for _ in range(50_000)]
    texts = [
        " ".join([*words[start : start + 100], "<|endoftext|>"])
        for start in range(0, len(words), 100)
    ]
    batch = pa.array(texts)
    tracemalloc.start()
    try:
        encoded, (_, peak_bytes) = (
            tokenizer.encode(batch),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert encoded.to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]
    assert peak_bytes < 16 << 20


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_LEVEL_FILE])
@pytest.mark.parametrize("texts", [[], [""], [" \n", ""], ["<|endoftext|>"]])
def test_encoding_matches_reference_for_batches_without_regular_words(name, texts):
    tokenizer, reference = both(name)
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "packed"),
    [(TOKENIZER_FILE, True), (TOKENIZER_FILE, False), (BYTE_LEVEL_FILE, False)],
)
def test_encoding_and_decoding_match_reference_for_edge_case_rows(spark, name, packed):
    tokenizer, reference = both(name)
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, generate_text(random.Random(2), 30_000)]
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    rows = collect_rows(
        decode_tokens(encode_texts(docs, tokenizer, packed), tokenizer),
        "text",
        "token_ids",
        "n_tokens",
        "decoded",
    )
    assert len(rows) == len(texts) + 2
    for text, ids, count, decoded in rows:
        expected = encode_with_reference(reference, text)
        assert count == len(expected) and ids == (
            struct.pack(f"<{count}I", *expected) if packed else tuple(expected)
        )
        assert decoded == reference.decode(expected, skip_special_tokens=False)
        assert name != BYTE_LEVEL_FILE or decoded == (text or "")


def test_decoding_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer, reference = both(BYTE_LEVEL_FILE)
    partial_emoji_id = encode_with_reference(reference, "\U0001f600")[0]
    df = spark.sql(
        f"SELECT explode(array(NULL, array(64, NULL, -1, 99999, 65), array({partial_emoji_id}))) token_ids"
    )
    assert collect_rows(decode_tokens(df, tokenizer), "decoded") == [
        ("",),
        ("ab",),
        ("�",),
    ]


def test_sample_token_digests_match_reference(spark, sample_export):
    reference, expected = both(TOKENIZER_FILE)[1], []
    for doc_id, text in sorted_rows(
        read_table(spark, sample_export, "documents"), "doc_id", "text"
    ):
        ids = encode_with_reference(reference, text)
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(content).hexdigest() for content in contents))
        )
    assert sorted_rows(token_digests(spark, sample_export)) == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Dropout"):
        Tokenizer(tmp_path / "dropout.json")
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton({0: 0}, [(1, 0, 2), (0, 0, 1)])
