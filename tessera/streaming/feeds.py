"""Streaming position-report jobs: load, de-duplicate, count and track feed files as they arrive.

Each job reads a folder that feed files arrive in (one file per feed file, in arrival order), with
an explicit schema, and keeps its progress in a checkpoint folder, so a restart after a stop
resumes with the first unprocessed file. Sinks are ``foreachBatch`` writers whose effect is
idempotent for a batch (they replace exactly the partitions the batch touches, or write a new
version named by the batch id), so the replay of a half-committed batch after a failure neither
loses nor repeats a row. The functions run the stream with ``availableNow`` (every file present,
then stop) and return the stored result.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.reports import REPORT_IDENTITY, clean_position, hour_bucket
from tessera.functions.times import epoch_micros, hour_text_from_micros
from tessera.plans import etl
from tessera.sources.feed import distinct_lines, parse_feed_lines
from tessera.sources.sinks import replace_partitions
from tessera.sources.tables import POSITION_REPORTS, REPORT_COLUMNS, REPORT_LINES


#: Size of the files that a batch takes. Many small files make few batches, and a long feed makes batches no larger.
BATCH_BYTES = 1 << 27


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Files as they arrive, ``files_per_batch`` at a time, or up to ``BATCH_BYTES`` of them when that is None."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def _run(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a stream over every file present, then stop.

    The stream copies the session's settings when it starts, and its first batch fixes the number
    of state-store partitions in the checkpoint for good. That number follows the cluster's
    parallelism here rather than the session's shuffle setting, which is often sized for batch
    jobs and would make every micro-batch open that many state stores per stateful operator.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


# ---------------------------------------------------------------------------------------------
# Raw feed files: parse, clean, append once
# ---------------------------------------------------------------------------------------------


def load_feed_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse arriving raw feed files into the reports table, quarantining rejected lines."""
    reports_path = os.path.join(out_dir, "reports")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def commit(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and kept (memory, spilling to disk) for both writes.
        parsed = parse_feed_lines(distinct_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            data = parsed.where(F.col("kind") == "data").select(*REPORT_COLUMNS)
            replace_partitions(etl.with_buckets(data).select(*etl.CLEAN_COLUMNS), reports_path, ["source_file"])
            rejects = parsed.where(F.col("kind") == "reject").select("source_file", "line_no", "line", "reason")
            replace_partitions(rejects, quarantine_path, ["source_file"])
        finally:
            parsed.unpersist()

    lines = file_stream(spark, source_dir, REPORT_LINES, files_per_batch)
    _run(lines.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    return etl.read_reports_table(spark, reports_path)


# ---------------------------------------------------------------------------------------------
# First sighting of each report
# ---------------------------------------------------------------------------------------------

_FIRSTS = T.StructType([*POSITION_REPORTS.fields, T.StructField("batch_id", T.LongType())])


def dedup_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Emit each report (rows equal except line_no) once, on its first arrival, across restarts.

    The stored reports tell which ones were seen: a batch adds those that no earlier batch stored. A
    report names its feed file, so only stored reports of the batch's range of file names are read.
    """
    table = os.path.join(out_dir, "reports")

    def commit(batch: DataFrame, batch_id: int) -> None:
        names = batch.agg(F.min("source_file").alias("low"), F.max("source_file").alias("high")).first()
        stored = etl.read_or_empty(spark, table, _FIRSTS).where(F.col("batch_id") < batch_id)
        near = stored.where(F.col("source_file").isNull() | F.col("source_file").between(names["low"], names["high"]))
        firsts = batch.groupBy(*REPORT_IDENTITY).agg(F.min("line_no").alias("line_no"))
        if not near.isEmpty():
            seen = near.select(*[F.col(c).alias(f"_seen_{c}") for c in REPORT_IDENTITY])
            same = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in REPORT_IDENTITY]
            firsts = firsts.join(seen, same, "left_anti")
        firsts.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    rows = file_stream(spark, source_dir, POSITION_REPORTS, files_per_batch)
    _run(rows.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    return etl.read_or_empty(spark, table, _FIRSTS).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Hourly counts per route, late rows included
# ---------------------------------------------------------------------------------------------

_KEYS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("report_key", T.StringType()),
        T.StructField("report_hour", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
#: The columns of the stored reports that the counts need.
_COUNTED = ["route_id", "vehicle_id", "report_hour"]
_COUNTS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("reports", T.LongType()),
        T.StructField("vehicles", T.LongType()),
        T.StructField("report_hour", T.StringType()),
    ]
)


def report_fingerprint() -> F.Column:
    """A 256-bit digest of the report identity (all columns but line_no), NULLs and NaNs included.

    The time goes in as whole microseconds, since JSON text would keep milliseconds only.
    """
    exact = [epoch_micros(c).alias(c) if c == "time_received" else F.col(c) for c in REPORT_IDENTITY]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def hourly_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct reports and vehicles per route and hour, updated after every batch.

    Distinct reports are stored per hour, each under the batch that first saw it; a batch adds the
    reports no earlier batch stored (a late row just touches an older hour) and recounts only the
    hours it touched. Both tables are replaced per touched partition, so a replayed batch writes
    the same rows again.
    """
    keys_path = os.path.join(out_dir, "report_keys")
    counts_path = os.path.join(out_dir, "counts")

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(clean_position() & F.col("time_received").isNotNull())
        new = rows.select(
            F.col("inferred_route_id").alias("route_id"),
            "vehicle_id",
            report_fingerprint().alias("report_key"),
            hour_bucket().alias("report_hour"),
        ).distinct()
        # Worked out once and kept (memory, spilling to disk) for the list of hours, the new keys and the counts.
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store(new, batch_id)
        finally:
            new.unpersist()

    def store(new: DataFrame, batch_id: int) -> None:
        # The hours a batch touches are few (a feed file spans about a day); only they are recounted.
        touched = [r["report_hour"] for r in new.select("report_hour").distinct().collect()]
        if not touched:
            return
        if not etl.path_exists(spark, keys_path):
            add(new, new, batch_id)
            return
        stored = spark.read.schema(_KEYS).parquet(keys_path)
        earlier = stored.where(F.col("report_hour").isin(touched) & (F.col("batch_id") < batch_id))
        seen = earlier.select("report_key", "report_hour")
        fresh = new.join(seen, ["report_key", "report_hour"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add(fresh, fresh.select(*_COUNTED).unionByName(earlier.select(*_COUNTED)), batch_id)
        finally:
            fresh.unpersist()

    def add(fresh: DataFrame, current: DataFrame, batch_id: int) -> None:
        """Store the counts of all reports of the hours a batch touched, and the reports first seen in it."""
        counts = current.groupBy("route_id", "report_hour").agg(
            F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_id").alias("vehicles")
        )
        replace_partitions(counts.select(*_COUNTS.fieldNames()), counts_path, ["report_hour"])
        # Written last, since Spark drops kept rows that were read from a folder when that folder is written to.
        keys = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(keys.select(*_KEYS.fieldNames()), keys_path, ["report_hour", "batch_id"])

    reports = file_stream(spark, source_dir, POSITION_REPORTS, files_per_batch)
    _run(reports.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    counts = etl.read_or_empty(spark, counts_path, _COUNTS)
    return counts.select("route_id", "report_hour", "reports", "vehicles")


_HOURLY = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("report_hour", T.StringType()),
        T.StructField("reports", T.LongType()),
        T.StructField("vehicles", T.LongType()),
    ]
)


def hourly_counts_with_watermark(
    spark: SparkSession, source_dir: str, out_dir: str, lateness: str = "2 hours", files_per_batch: int = 2
) -> DataFrame:
    """Hourly reports and vehicles per route with a lateness limit, in event time.

    Reports older than the watermark (the latest time seen minus ``lateness``) are dropped, so an
    hour is closed once the watermark passes its end; repeats within the limit count once. Counts
    are emitted in update mode and upserted per (route, hour) into a table versioned by batch, so
    hours still open when the input ends are stored too. The watermark moves on between batches, so
    ``files_per_batch`` should be the files that arrive within hours, not days. Vehicles are an approximate distinct
    count, whose sketch stays small while an hour has few of them.
    """
    versions = os.path.join(out_dir, "versions")

    def path(v: int) -> str:
        return os.path.join(versions, f"v={v:012d}")

    rows = file_stream(spark, source_dir, POSITION_REPORTS, files_per_batch)
    # Event time is the wall-clock time read as UTC, so windows never shift with the session zone.
    timed = rows.where(clean_position() & F.col("time_received").isNotNull()).withColumn(
        "event_time", F.timestamp_micros(epoch_micros("time_received"))
    )
    once = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(REPORT_IDENTITY)
    counts = once.groupBy(F.window("event_time", "1 hour").alias("w"), F.col("inferred_route_id").alias("route_id")).agg(
        F.count(F.lit(1)).alias("reports"), F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", 14)).alias("vehicles")
    )
    updates = counts.select(
        "route_id", hour_text_from_micros(F.unix_micros(F.col("w.start"))).alias("report_hour"), "reports", "vehicles"
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        previous = (
            spark.read.schema(_HOURLY).parquet(path(batch_id - 1))
            if batch_id > 0
            else spark.createDataFrame([], _HOURLY)
        )
        keys = ["route_id", "report_hour"]
        # Kept, since each use of the batch would run its aggregation and its state anew.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = previous.join(batch.select(*keys), [previous[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
            kept.unionByName(batch.select(*_HOURLY.fieldNames())).write.mode("overwrite").parquet(path(batch_id))
        finally:
            batch.unpersist()

    _run(updates.writeStream.outputMode("update").foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    if not etl.path_exists(spark, versions):
        return spark.createDataFrame([], _HOURLY)
    latest = max(int(r["v"]) for r in spark.read.parquet(versions).select("v").distinct().collect())
    return spark.read.schema(_HOURLY).parquet(path(latest)).select(*_HOURLY.fieldNames())


# ---------------------------------------------------------------------------------------------
# Current position per vehicle
# ---------------------------------------------------------------------------------------------


def last_position_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert each batch's latest clean report per vehicle into a table keyed by vehicle.

    Batch n reads version n - 1 of the table and writes version n, so a replayed batch rewrites
    the same version from the same inputs. A missing version n - 1 fails the batch.
    """
    versions = os.path.join(out_dir, "versions")

    def path(v: int) -> str:
        return os.path.join(versions, f"v={v:012d}")

    def commit(batch: DataFrame, batch_id: int) -> None:
        previous = (
            spark.read.schema(etl.POSITIONS).parquet(path(batch_id - 1))
            if batch_id > 0
            else spark.createDataFrame([], etl.POSITIONS)
        )
        etl.merge_positions(previous, batch).write.mode("overwrite").parquet(path(batch_id))

    reports = file_stream(spark, source_dir, POSITION_REPORTS, files_per_batch)
    _run(reports.writeStream.foreachBatch(commit), os.path.join(out_dir, "_checkpoint"))
    if not etl.path_exists(spark, versions):
        return spark.createDataFrame([], etl.POSITIONS)
    latest = max(int(r["v"]) for r in spark.read.parquet(versions).select("v").distinct().collect())
    return spark.read.schema(etl.POSITIONS).parquet(path(latest)).select(*etl.POSITION_COLUMNS)
