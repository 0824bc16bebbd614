"""Byte-pair encoding and decoding of a corpus with a tokenization automaton."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pagetide.llm.frames import BATCH_SIZE, slice_bounds, with_arrow_columns
from pagetide.llm.pre_splitting import (
    CHAR_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    WordPreTokenizer,
    token_bytes,
)
from pagetide.llm.token_automaton import WORD_END, TokenAutomaton
from pagetide.llm.words import sizes_to_offsets

_ID_BYTES = 4
# Each distinct word is encoded once per slice, so slices are sized to fit a whole batch.
_SLICE_BYTES = BATCH_SIZE * 5 // 4
# Encoding steps use up to 50x their input size in memory, so each processes this many bytes at a time.
_CHUNK_BYTES = 1 << 17


class Tokenizer:
    """A byte-level BPE tokenizer, compiled from a file in the JSON format of the ``tokenizers`` library.

    The configured normalizer and pre-tokenizer split texts into words, which the automaton then encodes. Special
    tokens are recognized in the input but never added, and there is no truncation or padding. The file is read once,
    on the driver. Raises ``ValueError`` if it requires unsupported features.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        byte_ids = {
            byte: vocab[chr(code_point)] for code_point, byte in CHAR_TO_BYTE.items()
        }
        if suffix:
            byte_ids |= {
                byte | WORD_END: vocab[chr(code_point) + suffix]
                for code_point, byte in CHAR_TO_BYTE.items()
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = TokenAutomaton(
            byte_ids,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        self.splitter = WordPreTokenizer(config)
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        # If no decoder is configured, decoding joins the raw token strings with spaces.
        to_bytes, self.separator = (
            (token_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        labels = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        labels |= {token_id: token for token, token_id in self.special_ids.items()}
        self.labels = pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Each distinct chunk is split once, and each distinct word encoded once."""
        chunk_lists, chunks = _dictionary_encode_lists(
            _map_in_chunks(self.splitter.chunks, texts)
        )
        word_lists, words = _dictionary_encode_lists(
            _map_in_chunks(self.splitter.split, chunks)
        )
        word_token_ids = _map_in_chunks(self._encode_words, words).combine_chunks()
        return _gather_and_concat(
            chunk_lists, _gather_and_concat(word_lists, word_token_ids)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word with the automaton, mapping words marked as special tokens to their single id."""
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
            0
        ].as_buffer()
        ids, offsets = self.automaton.encode(
            np.frombuffer(data, np.uint8), sizes_to_offsets(pc.binary_length(words))
        )
        special_indices = pc.index_in(
            words,
            pa.array(
                [SPECIAL_TOKEN_MARKER + token for token in self.special_ids],
                pa.binary(),
            ),
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        return pc.coalesce(
            special_ids.take(special_indices), pa.ListArray.from_arrays(offsets, ids)
        )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null text is treated as empty and yields no tokens.

    The ids are an array of integers or, if ``packed``, one binary value of little-endian unsigned 32-bit integers.
    Texts and words may be of any length. Every row is encoded, including duplicates. Existing columns with these
    names are overwritten, and all others are preserved.
    """
    schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens LONG"
    return with_arrow_columns(
        docs, partial(_encode, tokenizer, packed), schema, slice_size=_SLICE_BYTES
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, in either format produced by ``encode_texts``, into a ``decoded`` text column.

    Null lists decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    packed = isinstance(df.select("token_ids").schema[0].dataType, BinaryType)
    ids = F.coalesce("token_ids", F.lit(b"") if packed else F.array())
    decoded = with_arrow_columns(
        df,
        partial(_decode, tokenizer.labels, tokenizer.separator),
        "decoded BINARY",
        ids,
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _encode(tokenizer: Tokenizer, packed: bool, texts: pa.Array) -> tuple:
    id_lists = tokenizer.encode(texts)
    pa.default_memory_pool().release_unused()
    ids = (
        [
            id_list.astype("<u4").tobytes()
            for id_list in id_lists.to_numpy(zero_copy_only=False)
        ]
        if packed
        else id_lists
    )
    return ids, pc.list_value_length(id_lists)


def _map_in_chunks(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.ChunkedArray:
    """Apply ``func`` to ``values`` in chunks, so working memory does not grow with the number of values."""
    bounds = list(slice_bounds(values, _CHUNK_BYTES)) or [(0, 0)]
    return pa.chunked_array([func(values[start:stop]) for start, stop in bounds])


def _dictionary_encode_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode the list elements, returning the lists of indices and the dictionary."""
    encoded = pc.list_flatten(lists).dictionary_encode().combine_chunks()
    pa.default_memory_pool().release_unused()
    return (
        pa.ListArray.from_arrays(
            sizes_to_offsets(pc.list_value_length(lists)), encoded.indices
        ),
        encoded.dictionary,
    )


def _gather_and_concat(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
    """For each list of indices, concatenate the entries of ``value_lists`` at those indices."""

    def concat_chunk(chunk: pa.Array) -> pa.Array:
        gathered = value_lists.take(chunk.flatten())
        offsets = sizes_to_offsets(pc.list_value_length(gathered))[
            sizes_to_offsets(pc.list_value_length(chunk))
        ]
        return pa.ListArray.from_arrays(offsets, gathered.flatten())

    return _map_in_chunks(concat_chunk, index_lists).combine_chunks()


def _decode(labels: pa.Array, separator: bytes, ids: pa.Array) -> list[pa.Array]:
    id_lists = (
        ids if pa.types.is_nested(ids.type) else _unpack_token_ids(ids.to_pylist())
    )
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = labels.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(labels)))
    )
    valid_offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
    offsets = valid_offsets[sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())]
    return [
        pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator)
    ]


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    sizes = np.array([len(ids) for ids in packed])
    if (sizes % _ID_BYTES).any():
        raise ValueError(f"Packed token ids take {_ID_BYTES} bytes each.")
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes // _ID_BYTES), np.frombuffer(b"".join(packed), "<i4")
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "Dropout, subword prefixes and ignored merges are not supported."
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("The decoder must be byte-level or absent.")
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("Added tokens must be matched exactly as they are written.")
