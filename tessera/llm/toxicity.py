"""Toxic passages by maximum-scoring segments of word log-odds.

Words get log-odds of occurring in toxic against clean documents, with a Dirichlet prior that follows
each word's overall frequency, less two standard errors: only words with solid evidence score above
zero. A linear scan finds all maximal segments of a text, the passages where toxic words outweigh the
others. How high the best segment of a clean text gets by chance follows an extreme-value distribution
that grows with the text's length; each passage is judged by it, and a logistic curve turns a document's
evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import slices, strings, text_of, written
from tessera.llm.word_hashes import ALPHANUMERIC, hash_words

#: Labelled documents that the model is fitted on, picked by a hash of their id.
SAMPLE = 20_000
#: Words are kept in the model if at least so many documents of the sample have them.
MIN_DOCUMENTS = 3
PRIOR = 20.0
#: A word counts as found in at least so many clean documents: the sample can't show that it never is.
LEAST_CLEAN = 1.0
#: Bounds of a word's score; unknown words get the lower one.
LOWEST, HIGHEST = -1.0, 8.0
#: Passages at least this unlikely in a clean text of the same length are reported.
SIGNIFICANCE = 0.01


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, sum) of a list of scores, in one pass (Ruzzo and Tompa).

    Each segment remembers the last one before it that starts at a lower running sum, so the search for it
    skips all between and the time is linear in the text.
    """
    places = np.flatnonzero(scores > 0)
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last lower one
    for i, low, high in zip(places.tolist(), total[places].tolist(), total[places + 1].tolist()):
        start, lower = i, len(found) - 1
        while lower >= 0 and found[lower][2] >= low:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < high:
            joined = lower
            start, _, low, _, lower = found[joined]
            del found[joined:]
        found.append((start, i + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # hashes, ascending
    scores: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def passages(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """The number of words of each text and its maximal segments."""
        hashes, counts = hash_words(texts, ALPHANUMERIC)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        scores = np.where(self.words[at] == hashes, self.scores[at], LOWEST)
        ends = np.cumsum(counts)
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            yield end - start, maximal_segments(scores[start:end])

    def surprise(self, size: int, score: float) -> float:
        """-log of the chance that a clean text of ``size`` words has a segment of at least ``score``."""
        # In logarithms, since the expected number of such segments can be too small for a float.
        expected = np.log(self.scale * max(size, 1)) - self.decay * score
        return float(-np.log(-np.expm1(-np.exp(expected)))) if expected > -27 else float(-expected)

    def evidence(self, size: int, segments: list[tuple[int, int, float]]) -> float:
        """The surprises of the best segment and, where significant, of all others."""
        found = sorted((self.surprise(size, s) for _, _, s in segments), reverse=True)
        return sum(x for i, x in enumerate(found) if i == 0 or x > -np.log(SIGNIFICANCE))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        hashes, counts = hash_words(strings(rows.column("text")), ALPHANUMERIC)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        first = np.ones(len(hashes), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        toxic = rows.column("toxic").to_numpy()[owner[first]]
        words, place = np.unique(hashes[first], return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.bincount(place, toxic, len(words))), pa.array(np.bincount(place, 1 - toxic, len(words)))],
            names=["word", "toxic", "clean"],
        )


def _chance(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of sum(weights * exp(x * scores)) = 1: the decay of chance segments."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.dot(weights, np.exp(np.minimum(middle * scores, 500))) < 1:
            low = middle
        else:
            high = middle
    return max(low, 0.05)


def logistic_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through 0/1 values y at x, by damped Newton steps."""
    columns, penalty = np.column_stack([x, np.ones(len(x))]), np.array([ridge, 0.0])
    loss = lambda w: np.mean(np.logaddexp(0, columns @ w) - y * (columns @ w)) + penalty @ w**2 / 2
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(columns @ w, -500, 500)))
        gradient = columns.T @ (p - y) / len(x) + penalty * w
        curvature = (columns.T * (p * (1 - p))) @ columns / len(x) + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curvature, gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit the model on (id, text, 0/1 label) rows, a bounded sample. Rows without a label are left out.

    Without toxic or without clean documents, no word counts as evidence and all texts get one score: near 0,
    or near 1 if all labelled documents are toxic.
    """
    rows = labelled.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("id"), text_of(text).alias("text"), F.col(toxic).cast("double").alias("toxic"))
    rows = written(rows, "toxicity-sample")
    totals = {int(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        prior = np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)) if totals else LOWEST
        return ToxicityModel(np.zeros(1, np.uint64), np.array([LOWEST]), intercept=float(prior))
    words = rows.select("text", "toxic").mapInArrow(_counted, "word long, toxic double, clean double").groupBy("word")
    counts = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
    # The size of the sample bounds this table.
    table = counts.toPandas()

    share = (table["toxic"] + table["clean"]).to_numpy() / sum(totals.values())
    a, b = table["toxic"].to_numpy() + PRIOR * share, np.maximum(table["clean"].to_numpy() + PRIOR * share, LEAST_CLEAN)
    odds = np.log(a / (totals[1] + PRIOR - a + 0.5)) - np.log(b / (totals[0] + PRIOR - b + 0.5))
    scores = np.clip(odds - 2 * np.sqrt(1 / a + 1 / b), LOWEST, HIGHEST)
    hashes = table["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    clean = table["clean"].to_numpy()
    decay = _chance(scores, clean / max(clean.sum(), 1))
    model = ToxicityModel(hashes[order], scores[order], decay)

    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [size * np.exp(-shared.value.decay * max([0.0, *(s for _, _, s in segments)])) for size, segments in shared.value.passages(strings(part.column("text")))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], names=["expected"])

    # The maximum-likelihood scale of the extreme-value distribution, from the clean documents.
    mean = rows.where("toxic = 0").select("text").mapInArrow(best, "expected double").agg(F.avg("expected")).first()[0]
    model = ToxicityModel(model.words, model.scores, decay, 1 / max(mean, 1e-9))
    # Two numbers for each document of the sample.
    points = _scored(rows.select("id", "text"), model).join(rows.select("id", "toxic"), "id").select("evidence", "toxic").toPandas()
    slope, intercept = logistic_curve(points["evidence"].to_numpy(), points["toxic"].to_numpy())
    return ToxicityModel(model.words, model.scores, decay, model.scale, slope, intercept)


def _scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(id, evidence, passages) of documents with (id, text)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start_word", pa.int64()), ("end_word", pa.int64()), ("chance", pa.float64())])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in slices(batches):
            evidence, passages = [], []
            for size, segments in model.passages(strings(rows.column("text"))):
                evidence.append(model.evidence(size, segments))
                chances = [(a, b, float(np.exp(-model.surprise(size, s)))) for a, b, s in segments]
                passages.append([dict(start_word=a, end_word=b, chance=c) for a, b, c in chances if c <= SIGNIFICANCE])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(evidence, pa.float64()), pa.array(passages, pa.list_(passage))], names=["id", "evidence", "passages"]
            )

    return documents.mapInArrow(scored, "id long, evidence double, passages array<struct<start_word:long,end_word:long,chance:double>>")


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, the probability that it is toxic, predicted (1 from 0.5 on) and its toxic passages.

    Passages give word positions, the end exclusive, and their chance in a clean text of that length.
    Empty and NULL texts have no passages and the score of a text without evidence.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), text_of(text).alias("text"))
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.intercept)))
    return _scored(rows, model).select(F.col("id").alias(doc_id), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "passages")
