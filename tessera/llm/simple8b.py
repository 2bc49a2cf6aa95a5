"""Simple-8b coding of unsigned integers into 64-bit words, in whole-array NumPy steps.

The top four bits of a word select how many values it holds and how wide they are; the other sixty
bits hold the values, the first one lowest. Values are coded in blocks of ``BLOCK``; every block starts
a new word, so blocks can be found and decoded on their own. The last word of a block may have unused
room. A value of more than sixty bits is escaped: a word with the selector ``ESCAPE`` carries its high
bits and the next word its low sixty.
"""

from __future__ import annotations

import numpy as np

#: Values per word, and their width in bits, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 256
LOW = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the concatenation of several lists, of the given lengths.

    Returns the words and, for every block of every list in turn, the index of its first word.
    """
    values = values.astype(np.uint64)
    blocks = -(-lengths // BLOCK)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + nth * BLOCK
    stops = np.minimum(starts + BLOCK, np.repeat(np.cumsum(lengths), blocks))
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)

    # Per selector: how many values before each position are too wide for it; the escape never fails.
    stride = len(values) + 1
    wide = np.zeros((len(COUNTS) + 1, stride), np.int32)
    for s, width in enumerate(WIDTHS):
        np.cumsum(values >> np.uint64(width) != 0, out=wide[s, 1:])
    wide, counts = wide.ravel(), np.append(COUNTS, 1)
    at, stop = starts, stops
    found_at, found_selector = [], []
    while len(at):
        # The fewer values a word holds, the wider they may be: search for the first selector that fits.
        selector = np.zeros(len(at), np.int64)
        for step in (8, 4, 2, 1):
            tried = selector + step - 1
            row, inside = np.minimum(tried, len(COUNTS)), tried < len(COUNTS)
            end = np.minimum(at + counts[row], stop)
            selector += step * (inside & (wide[row * stride + end] != wide[row * stride + at]))
        found_at.append(at)
        found_selector.append(selector)
        at = at + counts[selector]
        going = at < stop
        at, stop = at[going], stop[going]

    at, selector = np.concatenate(found_at), np.concatenate(found_selector)
    order = np.argsort(at, kind="stable")
    at, selector = at[order], selector[order]
    selector[selector == len(COUNTS)] = ESCAPE
    limit = stops[np.searchsorted(starts, at, side="right") - 1]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        if len(rows):
            index = at[rows, None] + np.arange(COUNTS[s])
            packed = np.where(index < limit[rows, None], values[np.minimum(index, len(values) - 1)], np.uint64(0))
            shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
            words[rows] |= np.bitwise_or.reduce(packed << shifts, axis=1)
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] |= values[at[escaped]] >> np.uint64(60)
    low = (np.uint64(len(COUNTS) - 1) << np.uint64(60)) | (values[at[escaped]] & LOW)
    words, at = np.insert(words, escaped + 1, low), np.insert(at, escaped + 1, at[escaped])
    return words, np.searchsorted(at, starts)


def decode(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of consecutive blocks; ``offsets`` and ``lengths`` give each one's first word and size."""
    out = np.zeros(int(lengths.sum()), np.uint64)
    if not len(out):
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = np.where(selector == ESCAPE, 0, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    first = np.cumsum(lengths) - lengths
    at = first[block] + before - before[offsets[block]]
    limit = first[block] + lengths[block]
    for s in range(len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        if len(rows):
            index = at[rows, None] + np.arange(COUNTS[s])
            shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            unpacked = (words[rows, None] >> shifts) & mask
            real = index < limit[rows, None]
            out[index[real]] = unpacked[real]
    escaped = np.flatnonzero(selector == ESCAPE)
    out[at[escaped]] |= (words[escaped] & LOW) << np.uint64(60)
    return out
