"""The result relay: unpack posted result documents and archive one snapshot per second of receipt.

A post is accepted when its body is one JSON object holding an array ``data`` whose elements are
all objects with a ``values`` member. Its run stamp is the receipt time in whole epoch seconds; of
several accepted posts with one stamp, the latest (then the largest post id) wins and replaces the
others. Snapshots ``{"data": [values, ...]}`` are stored one folder per stamp with dynamic
partition overwrite, so a later post with the same stamp replaces that snapshot only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.times import epoch_micros
from tessera.functions.json import compact_json, field, with_parsed_json
from tessera.sources.sinks import replace_partitions

RELAY_ROWS = T.StructType(
    [
        T.StructField("run_ts", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("values_json", T.StringType()),
    ]
)


def epoch_seconds(ts: str) -> F.Column:
    """A timestamp without time zone as whole epoch seconds, floored."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def classify_posts(posts: DataFrame) -> DataFrame:
    """Posts with their parsed body ``doc``, ``data`` array and rejection ``reason`` (NULL if accepted)."""
    staged = with_parsed_json(posts.select("post_id", "received_at", "body"), "body", "doc").drop("body")
    data = field(F.col("doc"), "data", "array<variant>")
    # A member lookup is NULL on anything but an object, so it also tells objects apart.
    staged = staged.select("*", data.alias("data"))
    good_element = F.forall("data", lambda e: field(e, "values").isNotNull())
    reason = (
        F.when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(~good_element, F.lit("bad_element"))
    )
    return staged.select("post_id", "received_at", "data", reason.alias("reason"))


def rejected_posts(posts: DataFrame) -> DataFrame:
    return classify_posts(posts).where(F.col("reason").isNotNull()).select("post_id", "received_at", "reason")


def winning_posts(posts: DataFrame) -> DataFrame:
    """Accepted posts that win their run stamp: latest receipt, then largest post id."""
    return _winners(classify_posts(posts))


def _winners(classified: DataFrame) -> DataFrame:
    accepted = classified.where(F.col("reason").isNull()).withColumn("run_ts", epoch_seconds("received_at"))
    # A stamp holds the posts of one second, so its window group stays small.
    latest = Window.partitionBy("run_ts").orderBy(F.desc("received_at"), F.desc("post_id"))
    ranked = accepted.withColumn("_r", F.row_number().over(latest))
    return ranked.where(F.col("_r") == 1).select("run_ts", "post_id", "data")


def unpack(winners: DataFrame) -> DataFrame:
    """One row per element of each winning post: run_ts, post_id, pos and values_json."""
    exploded = winners.select("run_ts", "post_id", F.posexplode("data").alias("pos", "element"))
    return exploded.select(
        "run_ts", "post_id", F.col("pos").cast("int"), compact_json(field(F.col("element"), "values")).alias("values_json")
    )


def relay(posts: DataFrame) -> DataFrame:
    return unpack(winning_posts(posts))


SNAPSHOT = T.StructType([T.StructField("value", T.StringType()), T.StructField("run_ts", T.LongType())])


def snapshot_documents(winners: DataFrame) -> DataFrame:
    """``run_ts`` and its snapshot ``{"post_id": id, "data": [values, ...]}``, values in order."""
    rows = unpack(winners)
    packed = rows.groupBy("run_ts").agg(F.sort_array(F.collect_list(F.struct("pos", "values_json"))).alias("_v"))
    items = packed.select("run_ts", F.array_join(F.transform("_v", lambda c: c["values_json"]), ",").alias("_items"))
    docs = winners.select("run_ts", "post_id").join(items, "run_ts", "left")
    body = F.concat(
        F.lit('{"post_id":'), F.col("post_id").cast("string"), F.lit(',"data":['), F.coalesce("_items", F.lit("")), F.lit("]}")
    )
    return docs.select("run_ts", body.alias("document"))


def read_snapshots(spark, out_dir: str) -> DataFrame:
    """The archived snapshots unpacked again: one row per element of each stamp's winning post."""
    path = os.path.join(out_dir, "snapshots")
    stored = spark.read.schema(SNAPSHOT).text(path)
    doc = F.parse_json(F.col("value"))
    parsed = stored.select("run_ts", field(doc, "post_id", "bigint").alias("post_id"), field(doc, "data", "array<variant>").alias("data"))
    # A plain posexplode would first filter on the parsed array, and so parse each document once more.
    exploded = parsed.select("run_ts", "post_id", F.posexplode_outer("data").alias("pos", "values")).where(F.col("pos").isNotNull())
    return exploded.select("run_ts", "post_id", F.col("pos").cast("int"), compact_json(F.col("values")).alias("values_json"))


def archive(posts: DataFrame, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Run the relay: one snapshot folder per stamp, rejects quarantined; returns the snapshots read back.

    Bodies are parsed once; the parsed posts are kept (memory, spilling to disk) for the two writes.
    Each stamp's snapshot is one file, replaced when a later post wins the stamp.
    """
    from pyspark import StorageLevel

    spark = posts.sparkSession
    classified = classify_posts(posts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        winners = _winners(classified)
        snapshots = snapshot_documents(winners).repartition("run_ts")
        replace_partitions(snapshots, os.path.join(out_dir, "snapshots"), ["run_ts"], fmt="text")
        # Rejects are kept per batch, so a replayed batch replaces its own rejects and no other's.
        rejects = classified.where(F.col("reason").isNotNull()).select("post_id", "received_at", "reason")
        replace_partitions(
            rejects.withColumn("batch_id", F.lit(batch_id).cast("long")),
            os.path.join(out_dir, "quarantine"),
            ["batch_id"],
        )
    finally:
        classified.unpersist()
    return read_snapshots(spark, out_dir)
