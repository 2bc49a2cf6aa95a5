"""Exact de-duplication by progressive refinement.

Texts are equal when they are identical after replacing each run of white space by one space.
Documents are first compared by length, then by a hash of their first characters; the full content
is hashed only for documents that still share both with another. What survives a level is passed on
as a set of hash buckets, at most ``BUCKETS`` numbers whatever the size of the corpus, so no text is
ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of, written

#: Bound on the broadcast set of surviving buckets. Two texts that share a bucket by chance only cost a hash.
BUCKETS = 1 << 20
PREFIX_CHARS = 256


def normalized(text: str = "text") -> Column:
    return F.regexp_replace(text_of(text), r"[\x20\x09-\x0D]+", " ")


def _sketched(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).alias("id"), normalized(text).alias("content")).select(
        "id",
        "content",
        F.octet_length("content").alias("size"),
        F.xxhash64(F.substring("content", 1, PREFIX_CHARS)).alias("prefix"),
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("size", "prefix"), F.lit(BUCKETS)).cast("int")


def duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of two or more equal texts: text_sha256, keep_id (the smallest id) and group_size."""
    sketched = _sketched(documents, doc_id, text)
    sketches = written(sketched.select("size", "prefix"), "text-sketches").groupBy("size", "prefix").count()
    lengths = sketches.groupBy("size").agg(F.sum("count").alias("docs")).where("docs > 1").select("size")
    buckets = sketches.where("count > 1").join(lengths, "size", "left_semi").select(_bucket().alias("bucket")).distinct()
    return (
        sketched.withColumn("bucket", _bucket())
        .join(F.broadcast(buckets), "bucket", "left_semi")
        .select("id", F.sha2("content", 256).alias("text_sha256"))
        .groupBy("text_sha256")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def mark_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    keep_id is the smallest id among equal texts. NULL texts equal empty ones. Rows that repeat an id
    and its text count towards the size and are marked alike.
    """
    groups = written(duplicate_groups(documents, doc_id, text), "duplicate-groups")
    hashed = documents.select(F.col(doc_id).alias("id"), F.sha2(normalized(text), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "id")
    return hashed.join(groups, "text_sha256", "left").select(
        F.col("id").alias(doc_id),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
