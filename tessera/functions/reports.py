"""Column expressions for position reports: the cleaning rule, time buckets and feed-file dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.times import day_text, hour_text

DATE_PATTERN = "yyyy-MM-dd"
FILE_DATE_REGEX = r"bus_positions_(\d{4}-\d{2}-\d{2})"

# Report columns other than line_no: rows equal in all of these are one report.
REPORT_IDENTITY = [
    "source_file",
    "time_received",
    "vehicle_id",
    "latitude",
    "longitude",
    "distance_along_trip",
    "inferred_direction_id",
    "inferred_phase",
    "inferred_route_id",
    "inferred_trip_id",
    "next_scheduled_stop_distance",
    "next_scheduled_stop_id",
]


def _in_range(c: Column, bound: float) -> Column:
    # NULL and NaN both fail: NaN compares greater than every number in Spark.
    return F.coalesce(c.between(-bound, bound) & ~F.isnan(c), F.lit(False))


def latitude_ok(lat: str = "latitude") -> Column:
    return _in_range(F.col(lat), 90.0)


def longitude_ok(lon: str = "longitude") -> Column:
    return _in_range(F.col(lon), 180.0)


def zero_point(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.coalesce((F.col(lat) == 0) & (F.col(lon) == 0), F.lit(False))


def clean_position(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Coordinates in range (bounds included, NULL and NaN failing) and not the point (0, 0)."""
    return latitude_ok(lat) & longitude_ok(lon) & ~zero_point(lat, lon)


def reject_reason(lat: str = "latitude", lon: str = "longitude") -> Column:
    """The first cleaning rule a row breaks, or NULL when it passes."""
    return (
        F.when(~latitude_ok(lat), F.lit("bad_latitude"))
        .when(~longitude_ok(lon), F.lit("bad_longitude"))
        .when(zero_point(lat, lon), F.lit("zero_point"))
    )


def hour_bucket(ts: str = "time_received") -> Column:
    """The timestamp floored to its hour, as text; NULL for a NULL time. No time-zone shift."""
    return hour_text(ts)


def date_bucket(ts: str = "time_received") -> Column:
    """The timestamp's calendar day, as text; NULL for a NULL time. No time-zone shift."""
    return day_text(ts)


def report_date(ts: str = "time_received") -> Column:
    return F.to_date(F.col(ts))


def file_date(source_file: str = "source_file") -> Column:
    """The date in a feed file name ``bus_positions_<yyyy-mm-dd>_<shard>.tsv``."""
    text = F.regexp_extract(F.col(source_file), FILE_DATE_REGEX, 1)
    return F.try_to_date(F.when(text != "", text), DATE_PATTERN)


def report_key(cols=REPORT_IDENTITY) -> Column:
    """One value per report: equal for rows that differ only in line_no (NULLs and NaNs equal)."""
    return F.struct(*[F.col(c) for c in cols])
