"""Streaming relay and upload jobs: result posts and upload files handled as they arrive.

Both reuse the batch logic for each micro-batch inside ``foreachBatch``. Their writes replace
exactly the partitions (run stamps, uploads) a batch touches, and the arrival order of the input
(receipt time, then id) makes a later post or upload win, so a replayed batch changes nothing and
a restart resumes from the checkpoint without losing or repeating work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import relay, uploads
from tessera.plans.etl import path_exists
from tessera.sources.tables import RESULT_POSTS, VECTOR_FILES
from tessera.streaming.feeds import _run, file_stream


def relay_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Unpack arriving posts and archive one snapshot per epoch second; returns the archived rows."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        relay.archive(batch, out_dir, batch_id)

    posts = file_stream(spark, source_dir, RESULT_POSTS, files_per_batch)
    _run(posts.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    if not path_exists(spark, os.path.join(out_dir, "snapshots")):
        return spark.createDataFrame([], relay.RELAY_ROWS)
    return relay.read_snapshots(spark, out_dir)


def upload_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score each arriving upload file and publish its result document; returns the stored pairs."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        uploads.serve_uploads(batch, out_dir)

    files = file_stream(spark, source_dir, VECTOR_FILES, files_per_batch)
    _run(files.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    if not path_exists(spark, os.path.join(out_dir, "pairs")):
        return spark.createDataFrame([], uploads.STORED_PAIRS).select("upload_id", "id", "id2", "score", "pos")
    # An upload without pairs stores one empty row.
    stored = spark.read.schema(uploads.STORED_PAIRS).parquet(os.path.join(out_dir, "pairs")).where("pos IS NOT NULL")
    return stored.select("upload_id", "id", "id2", "score", "pos")
