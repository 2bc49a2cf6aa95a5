"""Streams resume after a stop: part of the feed, a stop, the rest, and the final tables equal batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff
from tessera.plans import reports as R
from tessera.sources import tables
from tessera.streaming import feeds, requests


def _arrive(spark, reports, names, folder, start):
    """Write each named feed file as its own Parquet file, in order, into ``folder``."""
    for i, name in enumerate(names, start=start):
        part = os.path.join(folder + ".parts", f"{i:04d}")
        reports.where(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.replace(os.path.join(part, f), os.path.join(folder, f"{i:04d}.parquet"))


@pytest.fixture(scope="module")
def feed(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    names = [r.source_file for r in reports.select("source_file").distinct().orderBy("source_file").collect()]
    return reports, names


@pytest.mark.parametrize(
    "stream, batch",
    [
        (feeds.dedup_stream, R.dedup_reports),
        (feeds.hourly_counts_stream, R.hourly_route_counts),
        (feeds.last_position_stream, R.last_position_by_vehicle),
    ],
)
def test_resume_after_stop(spark, feed, stream, batch):
    reports, names = feed
    folder = tempfile.mkdtemp(prefix="incoming-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = max(1, len(names) // 2)
    _arrive(spark, reports, names[:half], folder, 0)
    stream(spark, folder, out, files_per_batch=1)
    _arrive(spark, reports, names[half:], folder, half)
    final = stream(spark, folder, out, files_per_batch=1).collect()
    again = stream(spark, folder, out, files_per_batch=1).collect()
    want = batch(reports).collect()
    assert diff(final, want) is None
    assert diff(again, want) is None


def test_times_a_microsecond_apart_are_two_reports(spark, feed):
    report = feed[0].where("time_received IS NOT NULL").limit(1)
    moved = report.withColumn("time_received", F.col("time_received") + F.expr("INTERVAL '0.000001' SECOND"))
    assert report.unionByName(moved).select(feeds.report_fingerprint()).distinct().count() == 2


@pytest.mark.parametrize("stream, table", [
    (feeds.load_feed_stream, tables.report_lines),
    (requests.upload_stream, tables.vector_files),
    (feeds.hourly_counts_stream, tables.position_reports),
    (feeds.last_position_stream, tables.position_reports),
    (feeds.dedup_stream, tables.position_reports),
    (requests.relay_stream, tables.result_posts),
])
def test_many_small_files_make_one_batch(spark, sf001, stream, table):
    folder, out = tempfile.mkdtemp(prefix="incoming-"), tempfile.mkdtemp(prefix="stream-out-")
    table(spark, sf001).limit(40).repartition(6).write.mode("overwrite").parquet(folder)
    stream(spark, folder, out)
    assert [f for f in os.listdir(os.path.join(out, "_checkpoint", "commits")) if f.isdigit()] == ["0"]


def test_hourly_counts_take_a_batch_from_memory_and_count_resent_reports_once(spark, feed, monkeypatch):
    reports, names = feed
    day = reports.where(F.col("source_file") == names[0]).limit(200)
    # Made up for the test: rows without a route, and a second file that sends half of the reports again.
    first = day.withColumn("inferred_route_id", F.when(F.col("line_no") % 3 > 0, F.col("inferred_route_id")))
    again = first.where("line_no % 2 = 0").withColumn("line_no", F.col("line_no") + 1000)
    late = first.withColumn("distance_along_trip", F.lit(-1.0))
    folder, out = tempfile.mkdtemp(prefix="incoming-"), tempfile.mkdtemp(prefix="stream-out-")
    read, write = [], feeds.replace_partitions
    monkeypatch.setattr(feeds, "replace_partitions", lambda df, *args: (read.extend(df.inputFiles()), write(df, *args)))
    for part in (first, again.unionByName(late)):
        part.coalesce(1).write.mode("append").parquet(folder)
        counts = feeds.hourly_counts_stream(spark, folder, out).collect()
    assert diff(counts, R.hourly_route_counts(first.unionByName(again).unionByName(late)).collect()) is None
    assert any("batch_id=0" in f for f in read) and not any("batch_id=1" in f for f in read)
    assert sum(r.reports for r in counts) == 2 * sum(r.reports for r in R.hourly_route_counts(first).collect())
