"""Hashes of all words of many texts at once, in whole-array NumPy steps.

Words are in lower case. By default they are the stretches between characters up to U+0020; with
``letters=ALPHANUMERIC`` ASCII punctuation separates them too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that are hashed at once; a longer word is hashed in pieces that are then put together.
WINDOW = 1 << 19
#: Which bytes of UTF-8 are part of words.
PRINTED = np.arange(256) > 32
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte; the powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    power = lambda b: np.concatenate(([np.uint64(1)], np.cumprod(np.full(WINDOW - 1, b, np.uint64))))
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), power(base), power(pow(base, -1, 1 << 64))


def hash_words(texts: list[str], letters: np.ndarray = PRINTED) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts in turn, and the number of words of each text."""
    values, powers, inverse = _tables()
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    letter = letters[data]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    edges = np.concatenate(([0], edges)) if letter[0] else edges
    starts, stops = edges[::2], edges[1::2]
    words = starts
    cuts = [np.arange(starts[i] + WINDOW, stops[i], WINDOW) for i in np.flatnonzero(stops - starts > WINDOW)]
    starts, stops = np.sort(np.concatenate([starts, *cuts])), np.sort(np.concatenate([stops, *cuts]))
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = int(np.searchsorted(stops, low + WINDOW, side="right"))
        high = stops[upto - 1]
        terms = values[data[low:high]] * powers[: high - low]
        terms[~letter[low:high]] = 0
        own = starts[at:upto] - low
        hashes[at:upto] = np.add.reduceat(terms, own) * inverse[own]
        at = upto
    if cuts:
        first = np.searchsorted(starts, words)
        piece = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
        window = int(powers[-1]) * int(powers[1])
        scale = np.array([pow(window, k, 1 << 64) for k in range(piece.max() + 1)], np.uint64)
        hashes = np.add.reduceat(hashes * scale[piece], first)
    return mix(hashes), np.diff(np.searchsorted(words, text_starts))


def hash_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, text by text, and their number per text.

    A text with fewer words than that, but at least one, has a single shingle of them all.
    """
    starts = np.cumsum(counts) - counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), number)
    first = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + starts[owner]
    stop = (starts + counts)[owner]
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        term = padded[first + k]
        if (counts < size).any():
            term = np.where(first + k < stop, term, np.uint64(k + 1))
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + term
    return mix(hashes), number
