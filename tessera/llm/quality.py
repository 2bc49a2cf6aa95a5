"""Document quality from the text itself and from the sites that documents come from.

A logistic classifier on simple statistics of the text gives each document's own evidence. Sites are
judged in two levels, host and path. A level's rate of good documents is shrunk towards the level above
as an empirical Bayes estimate: the fewer documents a path or host has, and the less hosts differ from
one another, the closer it stays to its parent's rate. The document's odds are then moved by how far the
rate of its path is from that of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import slices, text_of, written

#: Labelled documents that the classifier is fitted on, picked by a hash of their id.
SAMPLE = 20_000

_CLASSES = {
    "upper": [65 <= b < 91 for b in range(256)],
    "letter": [65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)],
    "digit": [48 <= b < 58 for b in range(256)],
    "space": [b in (9, 10, 11, 12, 13, 32) for b in range(256)],
    "stop": [chr(b) in ".,;:'" for b in range(256)],
    "symbol": [32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'" for b in range(256)],
    "newline": [b == 10 for b in range(256)],
}


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put shares of kinds of characters, of repeated symbols, and the logarithm of the length in place of the text."""
    kinds = [np.array(flags) for flags in _CLASSES.values()]
    for rows in slices(batches):
        parts = [t.as_buffer() for t in rows.column("text")]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        sizes = np.array([p.size for p in parts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        share = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64) / (sizes + 1)
        columns = [share(kind[data]) for kind in kinds]
        repeated = np.append(data[1:] == data[:-1], False) & np.array(_CLASSES["symbol"])[data]
        features = np.column_stack([*columns, share(repeated), np.log1p(sizes) / 10])
        others = [name for name in rows.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*map(rows.column, others), pa.array(list(features), pa.list_(pa.float64()))], names=[*others, "features"]
        )


def text_features(texts: DataFrame) -> DataFrame:
    """The rows with a vector ``features`` in place of ``text``; an empty text has no characters of any kind."""
    others = texts.drop("text")
    schema = others.withColumn("features", F.array(F.lit(0.0))).schema
    return texts.mapInArrow(_measured, schema).select(*others.columns, array_to_vector("features").alias("features"))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> LogisticRegressionModel | float:
    """Fit on a bounded sample of rows with a 0/1 label; rows without one are left out.

    Labels of one kind give that label as the score of every text, and no labels 0.5.
    """
    rows = written(labelled.where(F.col(label).isNotNull()).select(text_of(text).alias("text"), F.col(label).cast("double").alias("label")), "quality-sample")
    labels = rows.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if labels["low"] is None:
        return 0.5
    if labels["low"] == labels["high"]:
        return labels["low"]
    return LogisticRegression(regParam=1e-4, maxIter=50).fit(text_features(rows))


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def score_quality(
    documents: DataFrame, model: LogisticRegressionModel | float, host: str, path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its id, text_score, site_score (its path's rate), score and keep (score of 0.5 or more).

    NULL hosts are one host, and NULL paths one path of their host. A document's own evidence isn't
    counted twice: its site's rate leaves it out. Rows that repeat an id are documents of their own.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))  # NULL apart from the empty name
    rows = documents.select(F.col(doc_id).alias("id"), name(host).alias("host"), name(path).alias("path"), text_of(text).alias("text"))
    if isinstance(model, float):
        rows = rows.drop("text").withColumn("text_score", F.lit(model))
    else:
        rows = model.transform(text_features(rows)).select("id", "host", "path", vector_to_array("probability")[1].alias("text_score"))
    rows = written(rows, "quality-scores")

    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    rate = F.col("host_good") / F.col("host_n")
    whole = hosts.agg(
        F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.count("*").alias("hosts"), F.sum(rate * rate * F.col("host_n")).alias("squares"), F.sum(1.0 / F.col("host_n")).alias("inverse")
    ).first()
    if not whole["n"]:
        return rows.select(F.col("id").alias(doc_id), "text_score", F.lit(0.0).alias("site_score"), F.col("text_score").alias("score"), F.lit(True).alias("keep"))
    mean = min(max(whole["good"] / whole["n"], 1e-6), 1 - 1e-6)
    # Method of moments: what hosts differ by beyond the chance of their sizes sets the prior's strength.
    chance = mean * (1 - mean) * whole["hosts"] / whole["n"]
    between = max(whole["squares"] / whole["n"] - mean**2 - chance, 1e-5)
    strength = max(mean * (1 - mean) / between - 1, 1.0)

    levels = written(paths.join(hosts, "host"), "quality-sites")
    own = F.col("text_score")
    host_rate = (F.col("host_good") - own + strength * mean) / (F.col("host_n") - 1 + strength)
    path_rate = (F.col("good") - own + strength * host_rate) / (F.col("n") - 1 + strength)
    odds = _logit(own) + _logit(path_rate) - _logit(F.lit(mean))
    return (
        rows.join(levels, ["host", "path"])
        .select(F.col("id").alias(doc_id), "text_score", path_rate.alias("site_score"), (1 / (1 + F.exp(-odds))).alias("score"))
        .withColumn("keep", F.col("score") >= 0.5)
    )
