"""Stop times as buses really keep them, derived from position reports.

A visit is all reports of one vehicle on one trip heading for one stop on one service day. It arrives
with its report closest to the stop. Service days run from 03:00 to 03:00, so a night trip belongs to the
day it began on, and its clock times go beyond 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.reports import clean_position
from tessera.functions.times import MICROS_PER_DAY, epoch_micros

SERVICE_DAY_START = 3 * 3_600_000_000


def towards_stops(reports: DataFrame) -> DataFrame:
    """Clean reports with a time, trip, stop and stop distance; adds ``micros`` and ``service_day`` (days since 1970)."""
    distance = F.col("next_scheduled_stop_distance")
    usable = reports.where(
        clean_position()
        & F.col("time_received").isNotNull()
        & F.col("inferred_trip_id").isNotNull()
        & F.col("next_scheduled_stop_id").isNotNull()
        & distance.isNotNull()
        & ~F.isnan(distance)
    ).withColumn("micros", epoch_micros("time_received"))
    return usable.withColumn("service_day", F.floor((F.col("micros") - SERVICE_DAY_START) / MICROS_PER_DAY))


def stop_arrivals(reports: DataFrame) -> DataFrame:
    """One row per visit: vehicle_id, trip_id, stop_id, service_day and ``arrival`` in microseconds since 1970.

    The closest report counts, of equally close ones the earliest. It is found by a partial aggregate, so
    a vehicle that keeps reporting from one spot costs one row per task, and resent reports change nothing.
    """
    closest = F.min(F.struct("next_scheduled_stop_distance", "micros"))
    visit = ["vehicle_id", F.col("inferred_trip_id").alias("trip_id"), F.col("next_scheduled_stop_id").alias("stop_id"), "service_day"]
    return towards_stops(reports).groupBy(*visit).agg(closest.alias("closest")).select(
        "vehicle_id", "trip_id", "stop_id", "service_day", F.col("closest.micros").alias("arrival")
    )


def observed_stop_times(reports: DataFrame) -> DataFrame:
    """Per trip and stop: days served, arrivals, and the first, median and last arrival.

    Clock times are seconds since midnight of the service day. The median is exact; of an even number of
    arrivals it is the mean of the middle two.
    """
    seconds = (F.col("arrival") - F.col("service_day") * MICROS_PER_DAY) / 1e6
    return stop_arrivals(reports).withColumn("seconds", seconds).groupBy("trip_id", "stop_id").agg(
        F.count_distinct("service_day").alias("days"),
        F.count("*").alias("arrivals"),
        F.min("seconds").alias("first_seconds"),
        F.median("seconds").alias("median_seconds"),
        F.max("seconds").alias("last_seconds"),
    )
