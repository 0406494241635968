"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a word and its 23 neighbours yields one or six codewords. Two words within
Hamming distance 2 have a common neighbour, and therefore share one of these codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_INDICES = 6
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, whose multiples are the codewords.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def bit_masks(n_bits: int, max_weight: int) -> list[int]:
    """Return all masks of width `n_bits` with at most `max_weight` bits set."""
    bit_sets = (
        bits for n in range(max_weight + 1) for bits in combinations(range(n_bits), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _index_corrections() -> np.ndarray:
    """Build per-syndrome XOR masks that map a word's upper 12 bits to nearby codeword indices."""
    errors = np.array(bit_masks(WORD_BITS, 3))
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    flips = np.array(bit_masks(WORD_BITS, 1))
    corrections = (
        flips ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _syndromes(flips)]
    )
    table = np.full((len(errors), _MAX_INDICES), -1, np.int16)
    for syndrome, row in enumerate((corrections >> _CHECK_BITS).tolist()):
        distinct = sorted(set(row))
        table[syndrome, : len(distinct)] = distinct
    return table


_CORRECTIONS = _index_corrections()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of each word's nearby codewords, padded to six entries with -1.

    A codeword's index is its upper 12 bits.
    """
    corrections = _CORRECTIONS[_syndromes(words)]
    return np.where(corrections < 0, -1, (words >> _CHECK_BITS)[:, None] ^ corrections)
