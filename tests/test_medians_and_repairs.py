"""Exact medians, ranks with ties, and positions put back on their route, on made-up rows."""

import random
import statistics

from pyspark.sql import functions as F

from tessera.operators.ordering import top_k_with_ties
from tessera.operators.stats import exact_medians
from tessera.plans import routes


def test_exact_medians_equal_sorted_ones(spark):
    rng = random.Random(3)
    groups = {(g, h): [round(rng.gauss(0, 30), rng.choice([0, 2])) for _ in range(n)] for g, h, n in [("a", 1, 1001), ("a", 2, 800), ("b", 1, 1), ("b", 2, 2)]}
    groups["c", 1] = [5.0] * 40 + [-1e12, 1e300]
    rows = [(g, h, v) for (g, h), values in groups.items() for v in values]
    rows += [("a", 1, None), ("a", 1, float("nan")), ("d", 1, None), (None, 1, 3.0)]
    frame = spark.createDataFrame(rows, "g string, h int, v double").repartition(5)
    for step in (0.5, 7.0, 1e6):
        assert {(r.g, r.h): r["median"] for r in exact_medians(frame, ["g", "h"], "v", step).collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_ranks_with_ties(spark):
    scores = [9.0, 8.0, 8.0, 7.0, 7.0, 7.0, 1.0, None]
    frame = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    ranks = lambda k: sorted((r["id"], r["rank"]) for r in top_k_with_ties(frame, k, "score").collect())
    assert ranks(1) == [(0, 1)]
    assert ranks(2) == ranks(3) == [(0, 1), (1, 2), (2, 2)]
    assert ranks(4) == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]
    assert ranks(50) == [*ranks(4), (6, 7)]


def test_misplaced_reports_are_repaired_or_kept_for_follow_up(spark, tmp_path):
    good = [("f", i, "v", 40.0 + i / 100, -74.0, "r") for i in range(9)]
    odd = [
        ("f", 20, "v", -74.0, 40.5, "r"),
        ("f", 21, "v", 40_100_000.0, -74_200_000.0, "r"),
        ("f", 22, "v", -74_000_000.0, 40.0, "r"),
        ("f", 23, "v", 10.0, 10.0, "r"),
        ("f", 24, "v", None, -74.0, "r"),
        ("f", 25, "v", float("nan"), -74.0, "r"),
        ("f", 26, "v", -74.0, 40.0, None),
        ("f", 27, "v", 400.0, 40.0, "only bad ones"),
    ]
    frame = spark.createDataFrame(good + odd + odd[:1], "source_file string, line_no long, vehicle_id string, latitude double, longitude double, inferred_route_id string")
    got = sorted((r.line_no, r.repair, r.new_latitude, r.new_longitude) for r in routes.position_repair(frame, str(tmp_path)).collect())
    assert got == [(20, "swapped", 40.5, -74.0)] * 2 + [(21, "scaled", 40.1, -74.2), (22, "both", 40.0, -74.0)]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "unrepaired")).select(F.col("line_no")).collect()] == [23]
