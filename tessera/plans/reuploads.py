"""Which vectors of an upload came before: matching each upload against all earlier ones.

An id's uploads are not compared with each other one by one. The distinct embeddings of an id are
compared once, and uploads that carry the same embeddings of an id (its *version set*) share the outcome,
so a test vector that comes with every upload is one comparison and a sorted list of uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import dot, elements_finite, norm

#: Uploads are counted within stretches of so many ids, so that an id in every upload is split over tasks.
STRETCH = 1 << 16


def _version(embedding: str = "embedding") -> Column:
    """A digest that is equal for equal embeddings: NULL equals NULL, NaN equals NaN, -0.0 equals 0.0."""
    return F.sha2(F.coalesce(F.to_json(F.transform(embedding, lambda x: x + F.lit(0.0))), F.lit("null")), 256)


def _near_versions(versions: DataFrame, min_cosine: float) -> DataFrame:
    """(vec_id, version, other) for distinct embeddings of an id whose cosine is at least ``min_cosine``."""
    usable = versions.where(F.col("embedding").isNotNull() & elements_finite("embedding")).withColumn("norm", norm("embedding"))
    usable = usable.where(F.col("norm") > 0).withColumn("dim", F.size("embedding"))
    others = usable.select("vec_id", "dim", F.col("version").alias("other"), F.col("embedding").alias("embedding2"), F.col("norm").alias("norm2"))
    cosine = dot("embedding", "embedding2") / (F.col("norm") * F.col("norm2"))
    pairs = usable.join(others, ["vec_id", "dim"]).where(F.col("version") < F.col("other")).where(cosine >= min_cosine).select("vec_id", "version", "other")
    return pairs.unionByName(pairs.select("vec_id", F.col("other").alias("version"), F.col("version").alias("other")))


def upload_duplicate_report(vectors: DataFrame, min_cosine: float = 0.999) -> DataFrame:
    """Per upload and vec_id sent before with an equal or near-equal embedding: how, first when, how often.

    Every earlier upload (smaller upload_id) counts. Rows without an id take no part.
    """
    rows = vectors.where("vec_id IS NOT NULL").select("upload_id", "vec_id", "embedding", _version().alias("version"))
    uploads = rows.groupBy("upload_id", "vec_id").agg(F.sort_array(F.collect_set("version")).alias("versions"))
    uploads = uploads.withColumn("set", F.sha2(F.array_join("versions", ""), 256))
    sets = uploads.select("vec_id", "set", F.explode("versions").alias("version")).distinct()
    versions = rows.groupBy("vec_id", "version").agg(F.first("embedding").alias("embedding"))

    equal = versions.select("vec_id", "version", F.col("version").alias("other"), F.lit(True).alias("equal"))
    matches = equal.unionByName(_near_versions(versions, min_cosine).withColumn("equal", F.lit(False)))
    holders = sets.select("vec_id", F.col("set").alias("other_set"), F.col("version").alias("other"))
    matched_sets = sets.join(matches, ["vec_id", "version"]).join(holders, ["vec_id", "other"]).groupBy("vec_id", "set", "other_set").agg(F.max("equal").alias("equal"))

    # All uploads that match a version set, its own among them, in the order of their ids.
    members = uploads.select("vec_id", F.col("set").alias("other_set"), "upload_id")
    matched = matched_sets.join(members, ["vec_id", "other_set"]).withColumn("stretch", F.floor(F.col("upload_id") / STRETCH))
    key = ["vec_id", "set"]
    parts = matched.groupBy(*key, "stretch").agg(
        F.count("*").alias("uploads"), F.min("upload_id").alias("first"), F.min(F.when(F.col("equal"), F.col("upload_id"))).alias("first_equal")
    )
    earlier_parts = Window.partitionBy(*key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    parts = parts.select(
        *key,
        "stretch",
        F.coalesce(F.sum("uploads").over(earlier_parts), F.lit(0)).alias("before"),
        F.min("first").over(whole).alias("first"),
        F.min("first_equal").over(whole).alias("first_equal"),
    )
    within = F.row_number().over(Window.partitionBy(*key, "stretch").orderBy("upload_id")) - 1
    placed = matched.withColumn("within", within).where(F.col("set") == F.col("other_set")).join(parts, [*key, "stretch"])
    return placed.where(F.col("first") < F.col("upload_id")).select(
        "upload_id",
        "vec_id",
        F.when(F.col("first_equal") < F.col("upload_id"), "equal").otherwise("near").alias("match"),
        F.col("first").alias("first_upload_id"),
        (F.col("before") + F.col("within")).cast("long").alias("earlier_uploads"),
    )
