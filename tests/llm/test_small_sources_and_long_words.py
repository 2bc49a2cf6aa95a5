"""Sources far smaller than a slot of the mix, and words longer than the stretch hashed at once."""

from fractions import Fraction

import pytest

from tessera.llm import mixing
from tessera.llm.word_hashes import WINDOW, hash_words


def test_tiny_source_reaches_its_target_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCE_BLOCKS", 64)
    large = [(i, "large", "word " * 5_000) for i in range(200)]
    rows = [*large, (1000, "tiny", "a b c d e f g"), (1001, "tiny", "h " * 33), (1002, "empty", " ")]
    mix, sizes, targets = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    number = {r["source"]: r["number"] for r in targets.collect()}
    target = {r["number"]: r["target"] for r in targets.collect()}
    taken = dict(mix.join(sizes.select("row", "number"), "row").groupBy("number").agg({"words": "sum"}).collect())
    assert target[number["tiny"]] == 120 and taken[number["tiny"]] == pytest.approx(120, abs=4)
    assert taken[number["large"]] == pytest.approx(target[number["large"]], rel=0.01)
    assert number["empty"] not in taken


def test_golden_points_are_exact(spark):
    numbers = [0, 1, 2, (1 << 20) + 5, 10**10, (1 << 43) - 1]
    frame = spark.createDataFrame([(n,) for n in numbers], "n long")
    points = {r["n"]: r["p"] for r in frame.select("n", mixing._golden_point("n").alias("p")).collect()}
    assert points == {n: float(Fraction(n * mixing.STEP % mixing.POINTS, mixing.POINTS)) for n in numbers}


def test_a_word_over_the_window_is_one_word():
    long = "ab" * WINDOW
    hashes, counts = hash_words([f"x {long}c", f"{long}c yy", f"{long}d", ""])
    assert counts.tolist() == [2, 2, 1, 0]
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 4
