"""Pre-tokenization for byte-pair encoding (BPE), as configured by a tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from pagetide.llm.words import sizes_to_offsets

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8, so it cannot collide with text.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

# Visible Latin and Cyrillic characters, which are already normalized and stable across Unicode versions.
_STABLE_CHARS_PATTERN = r"^[\x21-\x7E\xA1-\x{24F}\x{400}-\x{45F}]*$"
_SIMPLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class WordPreTokenizer:
    """Splits text into words using the special tokens, normalizer and pre-tokenizer of a parsed tokenizer file.

    Normalization and pre-tokenization are delegated to the ``tokenizers`` library, because Unicode versions differ on
    rare characters. If they only lowercase and match a pattern, chunks of common characters take a regex fast path,
    which is ten times faster.
    """

    def __init__(self, config: dict):
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = (
            f"({'|'.join(map(regex.escape, special_tokens))})"
            if special_tokens
            else r"([^\s\S])"
        )
        config_without_vocab = config | {
            "model": config["model"] | {"vocab": {}, "merges": []}
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config_without_vocab))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_white_space = self.split_one("a b\t\n\v\f\r. .") == [
            b"a",
            b"b",
            b".",
            b".",
        ]
        self._pattern = (
            _get_simple_split_pattern(config) if self._drops_white_space else None
        )

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Return each text's independently splittable chunks. Short chunks repeat and only need to be split once."""
        if self._drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def split(self, chunks: pa.Array) -> pa.Array:
        """Return the list of words in each chunk."""
        use_fast_path = np.zeros(len(chunks), bool)
        if self._pattern:
            matches = [
                pc.match_substring_regex(chunks, pattern)
                for pattern in (_STABLE_CHARS_PATTERN, self._special)
            ]
            use_fast_path = pc.and_not(*matches).to_numpy(zero_copy_only=False)
        word_lists = [
            pa.array(
                map(self.split_one, chunks.filter(~use_fast_path).to_pylist()),
                pa.list_(pa.binary()),
            )
        ]
        if use_fast_path.any():
            word_lists.append(self._match_words(chunks.filter(use_fast_path)))
        indices = np.where(
            use_fast_path,
            len(word_lists[0]) + sizes_to_offsets(use_fast_path)[:-1],
            sizes_to_offsets(~use_fast_path)[:-1],
        )
        return pa.concat_arrays(word_lists).take(indices)

    def split_one(self, text: str) -> list[bytes]:
        """Split a single text into words, handling special tokens and arbitrary Unicode."""
        words = []
        for index, part in enumerate(regex.split(self._special, text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    token_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _match_words(self, chunks: pa.Array) -> pa.Array:
        """Split all chunks in a single regex pass, terminating each with a newline."""
        joined_text = "\n".join(chunks.to_numpy(zero_copy_only=False)).lower() + "\n"
        matches = pa.array(
            regex.findall(f"\n|{self._pattern}", joined_text), pa.binary()
        )
        is_word = pc.not_equal(matches, b"\n").to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(~is_word) - np.arange(len(chunks))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), matches.filter(is_word)
        )


def token_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    return (
        token.encode()
        if token.isascii()
        else token.translate(CHAR_TO_BYTE).encode("latin-1")
    )


def _get_simple_split_pattern(config: dict) -> str | None:
    """Return the split pattern if the tokenizer's words are just its matches in the lowercased text, else None."""
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"add_prefix_space": False, "use_regex": False},
        ] if (config["normalizer"] or {}).get("normalizers") == _SIMPLE_NORMALIZERS:
            return None if regex.compile(pattern).groups else pattern
    return None
