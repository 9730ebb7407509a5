"""The perfect binary Golay code [23, 12, 7] as a fuzzy hash.

Every 23-bit word lies within three bits of exactly one codeword. Two words at most two
bits apart share at least one codeword within four bits of both: the codeword nearest to
a word midway between them. A word has one or six codewords that near, so six columns
of codeword indices are enough to find every neighbour by equality.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator: 0 for codewords."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GENERATOR << (bit - 11)), np.uint32(0))
    return rest


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper and lower half of a word; error patterns by remainder.

    Patterns have weight four at most. Unused places of a row repeat its first pattern.
    """
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(5)
                         for bits in combinations(range(23), n)], dtype=np.uint32)
    rest = _remainders(patterns)
    order = np.argsort(rest, kind="stable")
    starts = np.searchsorted(rest[order], np.arange(2049))
    places = starts[:-1, None] + np.arange(6)
    places = np.where(places < starts[1:, None], places, starts[:-1, None])
    return _remainders(np.arange(2048) << 12), _remainders(np.arange(4096)), patterns[order][places]


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords within four bits, six columns; and which are no repeats."""
    upper, lower, patterns = _tables()
    words = words.astype(np.uint32)
    found = patterns[upper[words >> 12] ^ lower[words & 4095]]
    new = np.ones(found.shape, dtype=bool)
    new[:, 1:] = found[:, 1:] != found[:, :1]
    return (words[:, None] ^ found) >> 11, new
