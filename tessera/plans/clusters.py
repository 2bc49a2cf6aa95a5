"""Groups of similar embeddings, found without labels: k-means for all embedding lengths at once.

Starting points come from a bounded sample of each length, grouped many times over within one task. The
best few starts are then refined on all rows: each round is one pass that sends a row per cluster and
partition over the network, never an embedding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import ensure_checkpoint_dir
from tessera.functions.vectors import elements_finite

CLUSTERS = 10
#: Distinct embeddings per length from which starts are sought, the number of tries, and how many are refined.
SAMPLE, TRIES, STARTS = 4_000, 20, 3
#: Refinement ends when at most this share of the rows still changes its cluster, or after so many rounds.
SETTLED, ROUNDS = 0.001, 100

MEANS = "dim int, cluster int, rows long, centre array<double>, mean array<double>"
TALLY = "dim int, start int, cluster int, rows long, moved long, cost double, total array<double>, far double, far_row array<double>"


def _usable(vectors: DataFrame) -> DataFrame:
    complete = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    return vectors.where(complete & elements_finite("embedding")).withColumn("dim", F.size("embedding"))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centre."""
    middle = centres.mean(axis=0)
    near = centres - middle
    return ((near**2).sum(axis=1) - 2 * (rows - middle) @ near.T).argmin(axis=1)


def _first_centres(rows: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k distinct rows, each drawn with a chance that grows with its squared distance from those before."""
    chosen = [rng.choice(len(rows), p=weights / weights.sum())]
    distance = np.full(len(rows), np.inf)
    while len(chosen) < k:
        distance = np.minimum(distance, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
        distance[chosen] = 0
        chance = distance * weights
        if chance.sum() == 0:  # rows too close for their distance to be a number above 0
            chance = np.where(np.isin(np.arange(len(rows)), chosen), 0.0, 1.0)
        chosen.append(rng.choice(len(rows), p=chance / chance.sum()))
    return rows[chosen]


def _starts(k: int):
    """For the sample of one length: the centres of the ``STARTS`` best of ``TRIES`` groupings."""

    def find(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("place")
        rows, weights = np.stack(sample["embedding"].to_numpy()), sample["n"].to_numpy(float)
        rng, found = np.random.default_rng(1), []
        for _ in range(TRIES):
            centres = _first_centres(rows, weights, min(k, len(rows)), rng)
            before = None
            for _ in range(ROUNDS):
                cluster = _nearest(rows, centres)
                if before is not None and (cluster == before).all():
                    break
                before = cluster
                member = (cluster == np.arange(len(centres))[:, None]) * weights
                filled = member.sum(axis=1) > 0
                centres = centres.copy()
                centres[filled] = (member @ rows)[filled] / member.sum(axis=1)[filled, None]
            found.append((float((((rows - centres[before]) ** 2).sum(axis=1) * weights).sum()), centres))
        best = sorted(found, key=lambda f: f[0])[:STARTS]
        table = [(len(rows[0]), s, c, list(centre)) for s, (_, centres) in enumerate(best) for c, centre in enumerate(centres)]
        return pd.DataFrame(table, columns=["dim", "start", "cluster", "centre"])

    return find


def _tally(now: dict[int, np.ndarray], before: dict[int, np.ndarray]):
    """For one partition: each cluster's rows, their sum and cost, how many are new in it, and the farthest."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tallies: dict[tuple, list] = {}
        for frame in frames:
            for dim, part in frame.groupby("dim"):
                rows, n = np.stack(part["embedding"].to_numpy()), part["n"].to_numpy()
                for start, centres in enumerate(now[dim]):
                    cluster = _nearest(rows, centres)
                    moved = cluster != _nearest(rows, before[dim][start])
                    distance = ((rows - centres[cluster]) ** 2).sum(axis=1)
                    for c in np.unique(cluster):
                        own = np.flatnonzero(cluster == c)
                        far = own[distance[own].argmax()]
                        t = tallies.setdefault((dim, start, c), [0, 0, 0.0, 0.0, -1.0, None])
                        t[0] += n[own].sum()
                        t[1] += n[own][moved[own]].sum()
                        t[2] += (distance[own] * n[own]).sum()
                        t[3] = t[3] + n[own] @ rows[own]
                        if distance[far] > t[4]:
                            t[4:] = distance[far], rows[far]
        yield pd.DataFrame([(*key, *t) for key, t in tallies.items()], columns=[c.split()[0] for c in TALLY.split(", ")])

    return count


def cluster_means(vectors: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Group the usable rows of each length into k clusters, or one per distinct embedding if there are fewer.

    One row per length and cluster: its number of rows, the ``centre`` that rows are assigned by, and the
    ``mean`` of the rows assigned. What reaches the driver is this table, for ``STARTS`` starts.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    points = _usable(vectors).groupBy("dim", "embedding").agg(F.count("*").alias("n")).checkpoint()
    place = F.row_number().over(Window.partitionBy("dim").orderBy(F.xxhash64("embedding"), "embedding"))
    sample = points.withColumn("place", place).where(F.col("place") <= SAMPLE)
    starts = sample.groupBy("dim").applyInPandas(_starts(k), "dim int, start int, cluster int, centre array<double>")
    now = {dim: np.stack(part.sort_values(["start", "cluster"])["centre"].to_numpy()).reshape(part["start"].nunique(), -1, dim) for dim, part in starts.toPandas().groupby("dim")}
    before = {dim: np.zeros_like(centres) for dim, centres in now.items()}  # nearest to all rows: the first of them
    table: list[tuple] = []
    for _ in range(ROUNDS if now else 0):
        sums = points.mapInPandas(_tally(now, before), TALLY).groupBy("dim", "start", "cluster").agg(
            F.sum("rows").alias("rows"), F.sum("moved").alias("moved"), F.sum("cost").alias("cost"),
            Summarizer.sum(array_to_vector("total")).alias("total"), F.max("far").alias("far"), F.max_by("far_row", "far").alias("far_row"),
        )
        found: dict[tuple, dict] = {}
        for r in sums.collect():
            found.setdefault((r["dim"], r["start"]), {})[r["cluster"]] = r
        means, settled = {dim: centres.copy() for dim, centres in now.items()}, True
        for (dim, start), clusters in found.items():
            farthest = iter(sorted(clusters.values(), key=lambda r: -r["far"]))
            for c in range(now[dim].shape[1]):
                # An empty cluster starts anew at the row that is farthest from its own centre.
                means[dim][start, c] = clusters[c]["total"].toArray() / clusters[c]["rows"] if c in clusters else next(farthest)["far_row"]
            moved, rows = (sum(r[name] for r in clusters.values()) for name in ("moved", "rows"))
            settled &= len(clusters) == now[dim].shape[1] and moved <= SETTLED * rows
        if settled:
            break
        before, now = now, means
    for dim, centres in now.items():
        cost = lambda s: (-len(found[dim, s]), sum(r["cost"] for r in found[dim, s].values()))
        best = min(range(len(centres)), key=cost)
        table += [(int(dim), c, r["rows"], centres[best, c].tolist(), means[dim][best, c].tolist()) for c, r in sorted(found[dim, best].items())]
    return spark.createDataFrame(table, MEANS)


def assign_clusters(vectors: DataFrame, means: DataFrame) -> DataFrame:
    """Each usable row's cluster by the table of :func:`cluster_means`, and its distance from the cluster's mean.

    Rows of a length that the table doesn't know have neither.
    """
    known = {dim: part.sort_values("cluster") for dim, part in means.toPandas().groupby("dim")}
    known = {dim: (p["cluster"].to_numpy(), np.stack(p["centre"].to_numpy()), np.stack(p["mean"].to_numpy())) for dim, p in known.items()}

    def assign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, part in frame.groupby("dim"):
                out = part[["upload_id", "vec_id", "dim"]]
                if dim in known:
                    numbers, centres, mean = known[dim]
                    rows = np.stack(part["embedding"].to_numpy())
                    at = _nearest(rows, centres)
                    out = out.assign(cluster=numbers[at], distance=np.sqrt(((rows - mean[at]) ** 2).sum(axis=1)))
                else:
                    out = out.assign(cluster=None, distance=None)
                yield out

    rows = _usable(vectors).select(F.col("upload_id").cast("long"), F.col("vec_id").cast("long"), "dim", "embedding")
    return rows.mapInPandas(assign, "upload_id long, vec_id long, dim int, cluster int, distance double")


def load_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clusters that :func:`vector_clusters` stored under ``out_dir``, with their numbers of rows."""
    return spark.read.schema(MEANS).parquet(os.path.join(out_dir, "clusters"))


def vector_clusters(vectors: DataFrame, out_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Group all usable rows and store the clusters, so that later uploads can be assigned to them."""
    cluster_means(vectors, k).write.mode("overwrite").parquet(os.path.join(out_dir, "clusters"))
    return assign_clusters(vectors, load_means(vectors.sparkSession, out_dir))
