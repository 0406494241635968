"""Word-level tokenization cache that avoids re-encoding previously seen words."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fathomark.llm.batches import pack_bytes

ID_LIST_TYPE = pa.list_(pa.int32())
# Each call looks up its distinct words once and uses about ten times the text size in memory.
TEXT_BYTES_PER_CALL = 4 << 20


class WordCache:
    """Cache of `encode_words` results, limited to `max_bytes`.

    Words are looked up by hash and then compared, so a hash collision only causes a cache miss.
    Frequent words tend to appear early, so there is no eviction. The limit only affects speed.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 32 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        # `_hashes` is sorted, and `_rows` maps each hash to its word's index. The empty word is a
        # sentinel that keeps every search in bounds.
        self._hashes = np.array([np.iinfo(np.uint32).max], np.uint32)
        self._rows = np.zeros(1, np.int32)
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], ID_LIST_TYPE)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for the UTF-8 texts at `offsets` in `data`, split at `word_starts`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        # Arrow would otherwise retain the memory from its hash tables and old copies of the cache.
        pa.default_memory_pool().release_unused()
        text_offsets = ids.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hashes = np.fromiter(
            map(crc32, words.to_numpy(zero_copy_only=False)), np.uint32
        )
        # Sort the hashes so that each binary search starts where the previous one ended.
        order = np.argsort(hashes)
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[np.searchsorted(self._hashes, hashes[order])]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        new_ids = self._encode_words(new_words.cast(pa.string()))
        self._remember(new_words, new_ids, hashes[is_miss])
        indices = np.arange(len(words))
        indices[is_miss] = len(words) + np.arange(len(new_words))
        return pa.concat_arrays([self._ids.take(rows), new_ids]).take(indices)

    def _remember(self, words: pa.Array, ids: pa.ListArray, hashes: np.ndarray) -> None:
        total_bytes = sum(
            array.nbytes for array in (self._words, self._ids, words, ids)
        )
        if not len(words) or total_bytes > self._max_bytes:
            return
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
