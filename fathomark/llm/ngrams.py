"""Vectorised feature hashing of character and word n-grams, with linear model scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fathomark.llm.batches import (
    MAX_SLICE_BYTES,
    sizes_to_offsets,
    reduce_segments,
    slice_by_size,
)
from fathomark.llm.logistic import SparseRows

SPACE = 0x20
# Padding between texts, so that no n-gram of up to five characters spans two texts.
_TEXT_SEPARATOR = "    "
# Odd hash multipliers derived from the golden ratio.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_64_INVERSE = np.uint64(pow(int(_MIX_64), -1, 1 << 64))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points or UTF-8 bytes that are ASCII whitespace."""
    return (codes == SPACE) | ((codes >= 0x09) & (codes <= 0x0D))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that the upper output bits depend on every input bit."""
    return (hashes ^ hashes >> 29) * _MIX_64


class Characters(NamedTuple):
    """Concatenated code points of a text batch. `offsets` point to each text's leading separator."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        codes = np.frombuffer(
            _TEXT_SEPARATOR.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        return cls(
            codes,
            sizes_to_offsets([len(_TEXT_SEPARATOR) + len(text) for text in texts]),
        )

    def letters(self) -> Characters:
        """Lowercase the texts and replace non-letters with spaces."""
        lookup = np.zeros(self.codes.max() + 1, np.uint32)
        lookup[self.codes] = SPACE
        for code in np.flatnonzero(lookup).tolist():
            if chr(code).isalpha():
                lookup[code] = ord(chr(code).lower()[0])
        return self._replace(codes=lookup.take(self.codes))


class Words:
    """Whitespace-delimited words of a text batch. `offsets` delimit each text's words."""

    def __init__(self, characters: Characters):
        codes = characters.codes
        boundaries = 1 + np.flatnonzero(np.diff(is_space(codes)))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        # Prefix sums of a polynomial hash, from which any substring's hash can be derived.
        self._sums = np.cumprod(np.broadcast_to(_MIX_64, len(codes)))
        np.cumsum(np.multiply(self._sums, codes, out=self._sums), out=self._sums)
        self._unshift = np.cumprod(np.broadcast_to(_MIX_64_INVERSE, len(codes)))[
            self.starts
        ]

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_length` characters."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        return mix_hashes(
            (self._sums[ends - 1] - self._sums[self.starts - 1]) * self._unshift
        )


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that counts a text's n-grams in `2 ** bits` buckets.

    Counts for each n-gram type and order are normalised by their total raised to `length_power`.
    """

    longest_characters: int = 3
    longest_words: int = 2
    letters_only: bool = False
    length_power: float = 1.0
    bits: int = 17

    def __post_init__(self):
        if not 1 <= self.longest_characters <= len(_TEXT_SEPARATOR) + 1:
            raise ValueError(
                f"longest_characters must be from 1 to {len(_TEXT_SEPARATOR) + 1}"
            )

    def matrix(self, texts: Sequence[str]) -> SparseRows:
        """Build the sparse feature matrix for training, with one row per text."""
        chunks = [
            (np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(0, np.int64))
        ]
        for row_slice in slice_by_size(
            np.array([len(text) for text in texts]), MAX_SLICE_BYTES
        ):
            flat_indices, values = [], []
            row_indices = np.arange(row_slice.stop - row_slice.start)
            for buckets, offsets in self._kinds(texts[row_slice]):
                flat_indices.append(
                    np.repeat(row_indices, np.diff(offsets)) << self.bits | buckets
                )
                values.append(np.repeat(self._scale(offsets), np.diff(offsets)))
            unique_indices, inverse = np.unique(
                np.concatenate(flat_indices), return_inverse=True
            )
            rows, columns = np.divmod(unique_indices, 1 << self.bits)
            sums = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
            chunks.append((columns.astype(np.int32), sums, np.bincount(rows)))
        columns, values, sizes = map(np.concatenate, zip(*chunks))
        return SparseRows(columns, values, sizes_to_offsets(sizes), 1 << self.bits)

    def dot(self, texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `features @ weights.T` without materialising the feature matrix."""
        products = np.zeros((len(texts), len(weights)))
        for buckets, offsets in self._kinds(texts):
            scale = self._scale(offsets)
            for column, weight_row in zip(products.T, weights):
                column += (
                    reduce_segments(np.add, weight_row.take(buckets), offsets) * scale
                )
        return products

    def _scale(self, offsets: np.ndarray) -> np.ndarray:
        return np.maximum(np.diff(offsets), 1.0) ** -self.length_power

    def _kinds(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (bucket indices, per-text offsets) for each character and word n-gram order."""
        characters = Characters.of(texts)
        if self.letters_only:
            characters = characters.letters()
        codes, offsets = characters
        hashes = np.uint32(0)
        for shift in range(self.longest_characters):
            hashes = (hashes ^ codes[shift : shift + offsets[-1]]) * _MIX_32
            yield (hashes >> (32 - self.bits)).astype(np.intp), offsets
        if not self.longest_words:
            return
        words = Words(characters)
        hashes = unigram_hashes = words.hashes()
        text_starts = words.offsets[words.offsets < len(unigram_hashes)]
        for _ in range(self.longest_words):
            yield (hashes >> (64 - self.bits)).astype(np.intp), words.offsets
            prev_hashes = np.roll(hashes, 1)
            prev_hashes[text_starts] = 1
            hashes = mix_hashes(mix_hashes(prev_hashes) + unigram_hashes)
