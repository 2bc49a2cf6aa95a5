"""Clusters of made-up vectors against plain k-means, and small or odd groups of them."""

import math
from collections import defaultdict

import numpy as np

from tessera.plans import clusters

ROWS = "upload_id long, vec_id long, embedding array<double>"


def cost_of_plain_kmeans(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    before = None
    while True:
        cluster = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if before is not None and (cluster == before).all():
            return ((x - centres[cluster]) ** 2).sum()
        before = cluster
        centres = np.stack([x[cluster == c].mean(axis=0) if (cluster == c).any() else centres[c] for c in range(k)])


def test_clusters_are_tight_and_complete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clusters, "SAMPLE", 300)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 6)) + rng.normal(size=(14, 6))[rng.integers(0, 14, 1500)] * 3
    rows = [(i % 7, i, v.tolist()) for i, v in enumerate(x)]
    few = [(1, 5000 + i, [float(i % 3), 1.0]) for i in range(12)]
    odd = [(1, None, [1.0] * 6), (1, 1, None), (1, 2, []), (1, 3, [math.nan] * 6), (1, 4, [None, 1.0]), (1, 6000, [7.0]), (1, 6000, [7.0])]
    frame = spark.createDataFrame(rows + few + odd, ROWS).repartition(4)
    found = defaultdict(list)
    for r in clusters.vector_clusters(frame, str(tmp_path)).collect():
        found[r["dim"]].append(r)
    assert {dim: len(r) for dim, r in found.items()} == {6: 1500, 2: 12, 1: 2}

    cluster = np.zeros(1500, int)
    distance = np.zeros(1500)
    for r in found[6]:
        cluster[r["vec_id"]], distance[r["vec_id"]] = r["cluster"], r["distance"]
    assert set(cluster) == set(range(10))
    means = np.stack([x[cluster == c].mean(axis=0) for c in range(10)])
    every = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    assert np.allclose(distance, every[np.arange(1500), cluster])
    assert (distance <= every.min(axis=1) + 1e-9).mean() >= 0.99
    assert (distance**2).sum() <= 1.05 * min(cost_of_plain_kmeans(x, 10, rng) for _ in range(10))

    assert len({r["cluster"] for r in found[2]}) == 3 and all(r["distance"] == 0 for r in found[2] + found[1])
    stored = clusters.load_means(spark, str(tmp_path))
    assert {r["dim"]: r["n"] for r in stored.groupBy("dim").agg({"rows": "sum"}).toDF("dim", "n").collect()} == {6: 1500, 2: 12, 1: 2}
    later = clusters.assign_clusters(spark.createDataFrame([(9, 1, [2.0, 1.1]), (9, 2, [1.0] * 4)], ROWS), stored).collect()
    two = next(r["cluster"] for r in found[2] if r["vec_id"] == 5002)
    assert sorted((r["vec_id"], r["cluster"]) for r in later) == [(1, two), (2, None)]


def test_no_usable_vectors(spark, tmp_path):
    assert clusters.vector_clusters(spark.createDataFrame([(1, None, [1.0]), (1, 1, None)], ROWS), str(tmp_path)).count() == 0
