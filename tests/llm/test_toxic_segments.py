"""Maximal segments against their recursive definition, and models from labels of one kind."""

import random
import time

import numpy as np
import pytest

from tessera.llm import toxicity


def by_definition(scores, start=0):
    """The best segment, then those of what lies before and after it. Needs scores without ties."""
    sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
    if not sums or max(sums.values()) <= 0:
        return []
    a, b = max(sums, key=sums.get)
    return by_definition(scores[:a], start) + [(start + a, start + b, sums[a, b])] + by_definition(scores[b:], start + b)


def test_segments_equal_their_definition():
    rng = random.Random(6)
    for _ in range(200):
        scores = [rng.uniform(-1, 1) + rng.choice([-0.3, 0, 0.3]) for _ in range(rng.randint(0, 25))]
        got, want = toxicity.maximal_segments(np.array(scores)), by_definition(scores)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in got], [s[2] for s in want])


def test_time_grows_in_proportion_to_the_text():
    """Rare positive words in a text whose running sum falls, as in clean texts."""

    def seconds(words):
        scores = np.tile([1.0, -1.5], words)
        start = time.process_time()
        assert len(toxicity.maximal_segments(scores)) == words
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 16 * seconds(20_000) + 0.1


@pytest.mark.parametrize("label, predicted", [(0, {0}), (1, {1}), (None, {0})])
def test_labels_of_one_kind_or_none_give_one_score(spark, label, predicted):
    rows = [(i, text, label) for i, text in enumerate(["some words", "more words", "", None, "some words"] * 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame)).collect()
    assert len(scored) == 25 and {r["predicted"] for r in scored} == predicted and len({r["score"] for r in scored}) == 1
