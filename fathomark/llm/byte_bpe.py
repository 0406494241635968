"""Encode text to token ids with a byte-level BPE tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fathomark.llm.batches import map_texts, sizes_to_offsets, pack_bytes, unpack_bytes
from fathomark.llm.word_cache import TEXT_BYTES_PER_CALL, WordCache

# Token id columns are binary and hold packed integers of this dtype; read with `np.frombuffer`.
ID_TYPE = np.dtype("<u4")

_BUNDLE_SIZE = 128
# No token contains a letter followed by one of these, so splitting there doesn't change the ids.
_PUNCTUATION = b'!"#$%&()*+,-./'
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]


def read_tokenizer_json(path: str) -> str:
    """Read and validate the tokenizer JSON on the driver, so executors don't need the file.

    Raises ValueError unless tokens preserve every input byte and never span a word and its
    trailing whitespace.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            model.get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(char.isspace() for token in added_tokens for char in token["content"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def token_ids(spark: SparkSession, tokenizer_path: str, end_id: int) -> Column:
    """Tokenize `text`, append `end_id`, and return the ids as a binary column of `ID_TYPE`."""
    encoder_factory = partial(Encoder, read_tokenizer_json(tokenizer_path), end_id)
    return map_texts(spark, encoder_factory, "binary", slice_bytes=TEXT_BYTES_PER_CALL)


class Encoder:
    """BPE encoder that caches ids per distinct word and matches the library's full-text output."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_stop = np.isin(np.arange(256), list(_PUNCTUATION))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._is_stop[list(token.content.encode())] = False
            self._token_bytes[token_id] = len(token.content.encode())
        self._cache = WordCache(self._encode_words)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(texts)
        id_lists = self._cache.encode(
            data, offsets, _find_word_boundaries(data, self._is_stop)
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype(ID_TYPE), offsets[1:], self._end_id
        )
        return pack_bytes(ids, offsets + np.arange(len(offsets)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids back into words by token byte length."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = (
            strings[i : i + _BUNDLE_SIZE] for i in range(0, len(strings), _BUNDLE_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(encode([b])[0].ids for b in batches), np.int32
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), unpack_bytes(words)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _find_word_boundaries(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Find spaces and newlines after non-whitespace, and delimiters after ASCII letters."""
    ends = 1 + np.flatnonzero(data[1:] < ord("0"))
    curr, prev = data[ends], data[ends - 1]
    suffix = data[ends - 2].astype(np.uint16) << 8 | prev
    after_word = (prev > 0x20) & ~np.isin(suffix, _UNICODE_SPACE_SUFFIXES)
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    return ends[
        after_word & ((curr == 0x20) | (curr == 0x0A))
        | after_letter & is_delimiter[curr]
    ]
