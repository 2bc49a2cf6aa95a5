"""Words within one edit of each other, found with an FM-index over a delimited vocabulary.

The index text holds every word backwards, each followed by a delimiter, so a backward search reads a
word from its first letter on. The search scheme has two parts: one half of the word must match exactly,
and the search then goes on across the other half with one error. Run on the words and on the words
reversed, this covers an error in either half. Whole words are searched, so both searches start at a
delimiter and each needs the index of its own direction only.

All words are searched at once: every step maps arrays of suffix-rank intervals to the next ones.
"""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Suffix ranks of distinct words over the letters 1.. of ``alphabet``; 0 is the delimiter."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, alphabet: int):
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(letters) + len(lengths), np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        place = np.arange(len(text))
        starts = ends - lengths
        inside = place != ends[owner]
        # Letter k of a word lies k + 1 places before the word's delimiter.
        text[(ends[owner] - 1 - (place - starts[owner]))[inside]] = letters
        order = self._suffixes(text, ends[owner], alphabet)
        before = text[order - 1]
        counts = np.zeros((len(text) + 1, alphabet), np.int32)
        counts[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(counts, axis=0, out=counts)
        smaller = np.concatenate(([0], np.cumsum(counts[-1][:-1])))
        #: step[i, c]: where suffix rank i goes when letter c is put in front.
        self.step = counts + smaller.astype(np.int32)
        self.size = len(text)
        #: The word that ends at the n-th suffix with a delimiter before it.
        self.complete = owner[order[before == 0]]

    @staticmethod
    def _suffixes(text: np.ndarray, end: np.ndarray, alphabet: int) -> np.ndarray:
        """Places in the order of their suffixes up to the next delimiter, ties by place.

        Starts from as many letters as fit in one integer and doubles the compared length until it covers all.
        """
        first = int(62 / np.log2(alphabet + 1))
        place = np.arange(len(text))
        key = np.zeros(len(text), np.int64)
        for k in range(first):
            key = key * alphabet + np.where(place + k <= end, text[np.minimum(place + k, len(text) - 1)], 0)
        known, longest = first, int((end - place).max(initial=0)) + 1
        while True:
            order = np.argsort(key, kind="stable")
            if known >= longest:
                return order
            ranked = key[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
            later = np.where(place + known <= end, rank[np.minimum(place + known, len(text) - 1)], 0)
            key = rank * (len(text) + 2) + later
            known *= 2


def _one_error_later(index: FMIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, indexed word) where the first ``exact`` letters agree and the rest differs by one edit."""
    query = np.arange(len(lengths))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.size, np.int64)
    # All searches begin behind a delimiter.
    low, high = index.step[low, 0].astype(np.int64), index.step[high, 0].astype(np.int64)
    erring = []
    at = 0
    while len(query):
        branch = np.flatnonzero(exact[query] <= at)
        if len(branch):
            q, lo, hi = query[branch], low[branch], high[branch]
            ended = lengths[q] == at
            own = np.where(ended, 0, letters[np.minimum(starts[q] + at, len(letters) - 1)])
            # Another letter comes next: in place of the query's own, or in front of it.
            next_low, next_high = index.step[lo], index.step[hi]
            row, letter = np.nonzero(next_high > next_low)
            other = (letter != 0) & (letter != own[row])
            row, letter = row[other], letter[other]
            found = (q[row], next_low[row, letter].astype(np.int64), next_high[row, letter].astype(np.int64))
            replaced = ~ended[row]
            erring.append((found[0], found[1], found[2], np.full(len(row), at)))
            erring.append((found[0][replaced], found[1][replaced], found[2][replaced], np.full(replaced.sum(), at + 1)))
            # The query's own letter is left out.
            erring.append((q[~ended], lo[~ended], hi[~ended], np.full((~ended).sum(), at + 1)))
        going = lengths[query] > at
        query, low, high = query[going], low[going], high[going]
        letter = letters[starts[query] + at]
        low, high = index.step[low, letter].astype(np.int64), index.step[high, letter].astype(np.int64)
        alive = high > low
        query, low, high = query[alive], low[alive], high[alive]
        at += 1

    query, low, high, place = (np.concatenate(part) for part in zip(*erring)) if erring else (np.zeros(0, np.int64),) * 4
    queries, words = [], []
    while len(query):
        done = lengths[query] == place
        first, last = index.step[low[done], 0], index.step[high[done], 0]
        whole = last > first
        queries.append(query[done][whole])
        words.append(index.complete[first[whole]])
        query, low, high, place = query[~done], low[~done], high[~done], place[~done]
        letter = letters[starts[query] + place]
        low, high = index.step[low, letter].astype(np.int64), index.step[high, letter].astype(np.int64)
        alive = high > low
        query, low, high, place = query[alive], low[alive], high[alive], place[alive] + 1
    if not queries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(queries), np.concatenate(words)


def near_words(indexed: list[str], queries: list[str], from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """(query number, indexed number) of the pairs that differ by one inserted, deleted or replaced letter.

    The error lies in the second half of the query, or with ``from_end`` in its first half. ``indexed``
    must be distinct. A pair comes once.
    """
    if not indexed or not queries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = [np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) for words in (indexed, queries)]
    sizes = [np.array([len(w) for w in words], np.int64) for words in (indexed, queries)]
    used, letters = np.unique(np.concatenate(points), return_inverse=True)
    letters = [letters[: len(points[0])] + 1, letters[len(points[0]) :] + 1]
    if from_end:
        letters = [_reversed_words(part, size) for part, size in zip(letters, sizes)]
    index = FMIndex(letters[0], sizes[0], len(used) + 1)
    exact = sizes[1] - sizes[1] // 2 if from_end else sizes[1] // 2
    starts = np.cumsum(sizes[1]) - sizes[1]
    query, word = _one_error_later(index, letters[1], starts, sizes[1], exact)
    pairs = np.unique(query * len(indexed) + word)
    return pairs // len(indexed), pairs % len(indexed)


def _reversed_words(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return letters[ends - 1 - (np.arange(len(letters)) - starts)]
