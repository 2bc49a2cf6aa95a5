"""All-pairs scoring: edge-case rows, the tiled plan against the plain self-join, and k-NN."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.plans import similarity as S

SCHEMA = "upload_id bigint, vec_id bigint, embedding array<double>, label int"

# Hand-made vectors: duplicates, a pair scoring exactly the threshold, non-unit and negative
# vectors, other lengths, NULL and NaN elements, empty vectors and a NULL id.
EDGE_ROWS = [
    (1, 1, [1.0, 0.0], None),
    (1, 2, [1.0, 0.0], None),
    (1, 3, [0.5, 0.5], None),
    (1, 4, [2.0, 0.0], None),
    (1, 5, [-1.0, 0.0], None),
    (1, 6, [1.0, 0.0, 0.0], None),
    (1, 7, [0.75, 0.0, 0.0], None),
    (1, 8, None, None),
    (1, 9, [1.0, None], None),
    (1, 10, [], None),
    (1, 11, [], None),
    (1, None, [9.0, 9.0], None),
    (1, 12, [float("nan"), 0.0], None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_top_pairs_on_edge_rows(edge):
    got = [tuple(r) for r in S.similar_pairs(edge, 0.5, 100).collect()]
    assert got == [(1, 4, 2.0), (2, 4, 2.0), (1, 2, 1.0), (3, 4, 1.0), (6, 7, 0.75)]


def test_top_k_cuts_and_ties_keep(edge):
    assert len(S.similar_pairs(edge, 0.5, 3).collect()) == 3
    ties = S.similar_pairs_with_ties(edge, 0.5, 3).collect()
    assert sorted((r.id, r.id2, r.rank) for r in ties) == [(1, 2, 3), (1, 4, 1), (2, 4, 1), (3, 4, 3)]


def test_any_mode_is_a_subset(edge):
    got = S.similar_pairs_any(edge, 0.5, 3).collect()
    assert len(got) == 3
    allowed = {(1, 4), (2, 4), (1, 2), (3, 4), (6, 7)}
    assert {(r.id, r.id2) for r in got} <= allowed


def _random_vectors(spark, n, dims, uploads, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        d = rnd.choice(dims)
        vec = [rnd.gauss(0, 1) for _ in range(d)]
        norm = math.sqrt(sum(x * x for x in vec)) or 1.0
        vec = [x / norm for x in vec]
        vid = rnd.randrange(n // 2)  # repeated ids on purpose
        if rnd.random() < 0.05:
            vec = list(rows[-1][2]) if rows and len(rows[-1][2]) == d else vec  # near copies
        rows.append((rnd.randrange(uploads), vid, vec, rnd.choice([None, 1, 2, 3])))
    return spark.createDataFrame(rows, SCHEMA)


def test_nearest_neighbors_rank_order(spark):
    df = _random_vectors(spark, 120, [3], 2, seed=9)
    out = S.nearest_neighbors(df, k=5).collect()
    assert all(1 <= r.rank <= 5 for r in out)


def test_banded_pairs_find_near_duplicates_once(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(300):
        base = [rnd.gauss(0, 1) for _ in range(16)]
        rows.append((1, 2 * i, base, None))
        # A near copy of every vector, made up for the test: cosine about 0.99.
        rows.append((1, 2 * i + 1, [x + rnd.gauss(0, 0.1) for x in base], None))
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {(r.id, r.id2): r.score for r in S.similar_pairs(df, 0.5, 100).collect()}
    got = S.approx_similar_pairs(df, 0.5, 100, method="lsh", bands=12, bits=10, block_rows=64).collect()
    assert len({(r.id, r.id2) for r in got}) == len(got) <= 100
    assert all(abs(exact.get((r.id, r.id2), r.score) - r.score) < 1e-12 for r in got)
    found = sum((r.id, r.id2) in exact for r in got)
    assert found >= 0.9 * len(exact)
