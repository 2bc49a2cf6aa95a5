"""What the reports tell about routes: their stops in driving order, and positions written down wrongly."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.reports import REPORT_IDENTITY, clean_position
from tessera.operators.stats import exact_medians

#: Positions at most so many degrees from their route's centre, in either direction, belong to the route.
REACH = 1.0
#: Medians are searched in steps of this width: degrees, and metres along a trip.
DEGREES, METRES = 0.01, 10.0


# ---------------------------------------------------------------------------------------------
# Stops
# ---------------------------------------------------------------------------------------------


def _distance(column: str) -> Column:
    # NaN compares greater than every number.
    return F.col(column).between(0.0, 1.7976931348623157e308)


def route_stop_map(reports: DataFrame) -> DataFrame:
    """Each route's stops by direction, numbered from 1 by their distance along the route.

    A report places the stop it is heading for at its own distance along the trip plus the distance left.
    A stop's ``metres`` is the median of these; its coordinates are those of the report closest to it.
    Resent reports count once.
    """
    known = F.col("inferred_route_id").isNotNull() & F.col("inferred_direction_id").isNotNull() & F.col("next_scheduled_stop_id").isNotNull()
    usable = reports.where(clean_position() & known & _distance("distance_along_trip") & _distance("next_scheduled_stop_distance"))
    placed = usable.select(*REPORT_IDENTITY).distinct().select(
        F.col("inferred_route_id").alias("route_id"),
        F.col("inferred_direction_id").cast("int").alias("direction_id"),
        F.col("next_scheduled_stop_id").alias("stop_id"),
        (F.col("distance_along_trip") + F.col("next_scheduled_stop_distance")).alias("metres"),
        F.struct("next_scheduled_stop_distance", "latitude", "longitude").alias("place"),
    )
    stop = ["route_id", "direction_id", "stop_id"]
    places = placed.groupBy(*stop).agg(F.count("*").alias("reports"), F.min("place").alias("place"))
    stops = places.join(exact_medians(placed, stop, "metres", METRES), stop).withColumn("metres", F.round("median", 3))
    number = F.row_number().over(Window.partitionBy("route_id", "direction_id").orderBy("metres", "stop_id"))
    return stops.select(*stop, number.alias("stop_no"), "metres", "place.latitude", "place.longitude", "reports")


# ---------------------------------------------------------------------------------------------
# Positions
# ---------------------------------------------------------------------------------------------


def route_centres(reports: DataFrame) -> DataFrame:
    """Per route the median latitude and the median longitude of its clean reports."""
    clean = reports.where(clean_position() & F.col("inferred_route_id").isNotNull())
    middle = lambda column, name: exact_medians(clean, ["inferred_route_id"], column, DEGREES).withColumnRenamed("median", name)
    return middle("latitude", "centre_latitude").join(middle("longitude", "centre_longitude"), "inferred_route_id")


def _reading(latitude: Column, longitude: Column) -> Column:
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def misplaced_reports(reports: DataFrame, centres: DataFrame) -> DataFrame:
    """Reports away from their route, each with the first reading of its coordinates that lies on it.

    ``repair`` is 'swapped' (latitude and longitude exchanged), 'scaled' (given in millionths of a degree),
    'both', or NULL where no reading helps. Reports without coordinates or without a centre are left out.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    degrees = lambda c: F.when(F.abs(c) > 180, c / 1_000_000).otherwise(c)
    fits = lambda r: (F.abs(r["latitude"] - F.col("centre_latitude")) <= REACH) & (F.abs(r["longitude"] - F.col("centre_longitude")) <= REACH)
    readings = {
        "swapped": _reading(longitude, latitude),
        "scaled": _reading(degrees(latitude), degrees(longitude)),
        "both": _reading(degrees(longitude), degrees(latitude)),
    }
    found = F.coalesce(*[F.when(fits(r), F.struct(F.lit(name).alias("repair"), r.alias("new"))) for name, r in readings.items()])
    given = reports.where(latitude.isNotNull() & longitude.isNotNull() & ~F.isnan(latitude) & ~F.isnan(longitude))
    away = given.join(centres, "inferred_route_id").where(~fits(_reading(latitude, longitude)))
    return away.withColumn("found", found).select(
        "source_file", "line_no", "vehicle_id", "latitude", "longitude", "found.repair",
        F.col("found.new.latitude").alias("new_latitude"), F.col("found.new.longitude").alias("new_longitude"),
    )


def position_repair(reports: DataFrame, out_dir: str) -> DataFrame:
    """The repaired reports. Those that no reading repairs are stored in ``out_dir``/unrepaired for follow-up."""
    spark = reports.sparkSession
    path = os.path.join(out_dir, "misplaced")
    misplaced_reports(reports, route_centres(reports)).write.mode("overwrite").parquet(path)
    misplaced = spark.read.parquet(path)
    unrepaired = misplaced.where("repair IS NULL").drop("repair", "new_latitude", "new_longitude")
    unrepaired.write.mode("overwrite").parquet(os.path.join(out_dir, "unrepaired"))
    return misplaced.where("repair IS NOT NULL")
