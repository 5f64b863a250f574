"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

GAPS = np.zeros(256, bool)
GAPS[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint64) + 1
LOWER[65:91] += 32
POWERS = np.random.default_rng(11).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * MIX[1]
    x = (x ^ x >> np.uint64(27)) * MIX[2]
    return x ^ x >> np.uint64(31)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z in lower case, and the end of each text's words.

    A word is a run of characters other than ASCII white space.
    """
    pieces = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(pieces) + b" ", np.uint8)
    inside = ~GAPS[data]
    places = np.flatnonzero(inside)
    starts = np.flatnonzero(~inside[places - 1])
    begins = np.cumsum([1, *(len(p) + 1 for p in pieces)])
    ends = np.searchsorted(places[starts], begins)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    nth = np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))
    weights = POWERS[nth & 4095] + (nth >> 12).astype(np.uint64) * MIX[0]
    return mixed(np.add.reduceat(LOWER[data[places]] * weights, starts, dtype=np.uint64)), ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for n in range(size):
        total = mixed(total + MIX[0]) + words[n:len(words) - size + 1 + n]
    return mixed(total)
