from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm.batches import unpack_bytes
from fathomark.llm.word_cache import ID_LIST_TYPE, WordCache


class RecordingEncoder:
    """Encodes texts as UTF-8 bytes through a WordCache and records cache misses."""

    def __init__(self, max_bytes: int = 1 << 20):
        self.spelt: list[str] = []
        self._cache = WordCache(self._spell, max_bytes)

    def _spell(self, words: pa.Array) -> pa.ListArray:
        self.spelt += words.to_pylist()
        return pa.array(encode_as_bytes(words.to_pylist()), ID_LIST_TYPE)

    def encode(self, texts: list[str]) -> list[list[int]]:
        data, offsets = unpack_bytes(pa.array(texts, pa.string()))
        return self._cache.encode(
            data, offsets, np.flatnonzero(data == ord(" "))
        ).to_pylist()


def encode_as_bytes(texts: list[str]) -> list[list[int]]:
    return [list(text.encode()) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abé ", max_size=12), min_size=1)),
    st.sampled_from([0, 90, 9000]),
)
def test_ids_are_independent_of_cache_state_and_capacity(batches, max_bytes):
    encoder = RecordingEncoder(max_bytes)
    assert [encoder.encode(texts) for texts in batches] == [
        encode_as_bytes(texts) for texts in batches
    ]


def test_each_word_is_encoded_once():
    encoder = RecordingEncoder()
    for texts in (
        ["to be or not to be"],
        ["to be", ""],
        ["or not to go"],
        ["or not to go"],
    ):
        encoder.encode(texts)
    assert encoder.spelt == ["to", " be", " or", " not", " to", "or", " go"]


def test_full_cache_does_not_evict_existing_words():
    encoder = RecordingEncoder(max_bytes=100)
    long_word = "x" * 50
    for text in ("a", long_word, "a", long_word):
        encoder.encode([text])
    assert encoder.spelt == ["a", long_word, long_word]


def test_returns_correct_ids_on_checksum_collision():
    assert crc32(b"plumless") == crc32(b"buckeroo")
    encoder = RecordingEncoder()
    for texts in (["plumless"], ["buckeroo"], ["plumless", "buckeroo"], ["buckeroo"]):
        assert encoder.encode(texts) == encode_as_bytes(texts)
