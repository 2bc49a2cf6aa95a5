"""Position-report jobs: cleaning, de-duplication, summaries and track analytics.

Each function takes a DataFrame with the ``position_reports`` columns and returns a lazy DataFrame.
Counting "distinct reports" always de-duplicates first with a ``groupBy`` on the report identity
(all columns but ``line_no``), whose partial aggregation removes repeats map-side before the shuffle,
then counts; no per-group array of rows is ever built except in :func:`reports_by_vehicle`, where
the list itself is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.reports import (
    REPORT_IDENTITY,
    clean_position,
    date_bucket,
    file_date,
    hour_bucket,
    reject_reason,
    report_date,
)
from tessera.functions.times import hour_key, micros_between
from tessera.operators.ordering import top_k
from tessera.operators.stats import summary_statistics
from tessera.operators.tracks import successive
from tessera.sources.tables import REPORT_COLUMNS

EARTH_RADIUS_M = 6_371_000.0


# ---------------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------------


def clean_reports(reports: DataFrame) -> DataFrame:
    """Keep rows with usable coordinates and add ``report_hour`` and ``report_date`` as text."""
    return reports.where(clean_position()).select(
        *REPORT_COLUMNS,
        hour_bucket().alias("report_hour"),
        date_bucket().alias("report_date"),
    )


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Rows the cleaning step drops, with the first rule each breaks."""
    return (
        reports.select(
            "source_file", "line_no", "vehicle_id", "time_received", "latitude", "longitude",
            reject_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def timed_clean(reports: DataFrame) -> DataFrame:
    """Clean rows with a known receive time: the input of every per-day and per-hour summary."""
    return reports.where(clean_position() & F.col("time_received").isNotNull())


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per report (rows equal except ``line_no``), keeping the smallest ``line_no``."""
    kept = reports.groupBy(*REPORT_IDENTITY).agg(F.min("line_no").alias("line_no"))
    return kept.select(*REPORT_COLUMNS)


def _distinct_reports(reports: DataFrame, extra=()) -> DataFrame:
    """The report identity columns, once per report, plus any derived columns."""
    return reports.select(*REPORT_IDENTITY, *extra).distinct()


# ---------------------------------------------------------------------------------------------
# Daily and hourly summaries
# ---------------------------------------------------------------------------------------------


def daily_vehicle_summary(reports: DataFrame) -> DataFrame:
    one = _distinct_reports(timed_clean(reports)).withColumn("report_date", report_date())
    return one.groupBy("vehicle_id", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time_received").alias("first_time"),
        F.max("time_received").alias("last_time"),
        F.count_distinct("inferred_route_id").alias("routes"),
    )


def route_daily_summary(reports: DataFrame) -> DataFrame:
    rows = timed_clean(reports).where(F.col("inferred_route_id").isNotNull())
    one = _distinct_reports(rows).withColumn("report_date", report_date())
    return one.groupBy(F.col("inferred_route_id").alias("route_id"), "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("inferred_trip_id").alias("trips"),
    )


def hourly_route_counts(reports: DataFrame) -> DataFrame:
    one = _distinct_reports(timed_clean(reports)).withColumn("report_hour", hour_bucket())
    return one.groupBy(F.col("inferred_route_id").alias("route_id"), "report_hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def grid_cell_counts(reports: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    scale = 1.0 / cell_degrees
    one = _distinct_reports(timed_clean(reports)).select(
        "vehicle_id",
        report_date().alias("report_date"),
        F.floor(F.col("latitude") * F.lit(scale)).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * F.lit(scale)).cast("int").alias("cell_lon"),
    )
    return one.groupBy("report_date", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def stuck_vehicles(reports: DataFrame, min_reports: int = 5, reports_per_spot: int = 5) -> DataFrame:
    """Vehicle-days with at least ``min_reports`` reports from at most one spot per ``reports_per_spot``."""
    one = _distinct_reports(timed_clean(reports)).select(
        "vehicle_id",
        report_date().alias("report_date"),
        F.floor(F.col("latitude") * F.lit(10000.0)).alias("spot_lat"),
        F.floor(F.col("longitude") * F.lit(10000.0)).alias("spot_lon"),
    )
    per_day = one.groupBy("vehicle_id", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("spot_lat", "spot_lon").alias("spots"),
    )
    stuck = (F.col("reports") >= min_reports) & (F.col("spots") * reports_per_spot <= F.col("reports"))
    return per_day.select("vehicle_id", "report_date", "reports", "spots", stuck.alias("stuck")).where("stuck")


def route_bounding_boxes(reports: DataFrame) -> DataFrame:
    rows = reports.where(clean_position() & F.col("inferred_route_id").isNotNull())
    one = _distinct_reports(rows)
    return one.groupBy(F.col("inferred_route_id").alias("route_id")).agg(
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.count(F.lit(1)).alias("reports"),
    )


def route_phase_mix(reports: DataFrame) -> DataFrame:
    one = _distinct_reports(reports)
    counts = one.groupBy(F.col("inferred_route_id").alias("route_id"), F.col("inferred_phase").alias("phase")).agg(
        F.count(F.lit(1)).alias("reports")
    )
    route_total = F.sum("reports").over(Window.partitionBy("route_id"))
    return counts.withColumn("share", F.col("reports") / route_total)


def depot_daily_reports(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Reports per depot and day; a route listed under several depots counts for each depot once."""
    depots = routes.where(F.col("route_id").isNotNull()).select("route_id", "depot").distinct()
    rows = timed_clean(reports).where(F.col("inferred_route_id").isNotNull())
    one = _distinct_reports(rows).withColumn("report_date", report_date())
    matched = one.join(depots, one["inferred_route_id"] == depots["route_id"], "inner")
    return matched.groupBy("depot", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("route_id").alias("routes"),
    )


def feed_file_summary(reports: DataFrame) -> DataFrame:
    day_start = file_date().cast("timestamp_ntz")
    late = F.col("time_received").isNotNull() & (F.col("time_received") < day_start)
    per_row = reports.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("time_received").alias("first_time"),
        F.max("time_received").alias("last_time"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(~clean_position()).alias("rejected"),
    )
    per_report = _distinct_reports(reports).groupBy("source_file").agg(F.count(F.lit(1)).alias("reports"))
    return per_row.join(per_report, "source_file").select(
        "source_file", "rows", "reports", "vehicles", "first_time", "last_time", "late", "rejected"
    )


def late_reports(reports: DataFrame) -> DataFrame:
    """Rows received before the day named in their feed file, with the lag in hours."""
    fd = file_date()
    day_start = fd.cast("timestamp_ntz")
    rows = reports.select("source_file", "line_no", "vehicle_id", "time_received", fd.alias("file_date"), day_start.alias("_start"))
    late = rows.where(F.col("time_received").isNotNull() & (F.col("time_received") < F.col("_start")))
    lag = micros_between("time_received", "_start").cast("double") / F.lit(3.6e9)
    return late.select("source_file", "line_no", "vehicle_id", "time_received", "file_date", lag.alias("lag_hours"))


# ---------------------------------------------------------------------------------------------
# Collection statistics
# ---------------------------------------------------------------------------------------------


def distance_summary(reports: DataFrame) -> DataFrame:
    return summary_statistics(reports, "distance_along_trip")


def distance_summary_by_route(reports: DataFrame) -> DataFrame:
    keyed = reports.withColumnRenamed("inferred_route_id", "route_id")
    return summary_statistics(keyed, "distance_along_trip", by=["route_id"])


def route_skew_profile(reports: DataFrame) -> DataFrame:
    counts = reports.groupBy(F.col("inferred_route_id").alias("route_id")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per route: the totals below run over that small table only.
    everything = Window.partitionBy()
    return counts.select(
        "route_id",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("rows"))).alias("rank"),
    )


def approx_distinct_vehicles(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = timed_clean(reports).where(F.col("inferred_route_id").isNotNull())
    return rows.groupBy(F.col("inferred_route_id").alias("route_id"), report_date().alias("report_date")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
    )


def approx_distance_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = reports.where(F.col("distance_along_trip").isNotNull())
    q = F.percentile_approx("distance_along_trip", [0.5, 0.9, 0.99], accuracy)
    per_route = rows.groupBy(F.col("inferred_route_id").alias("route_id")).agg(q.alias("_q"))
    return per_route.select("route_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------------------------------------
# Keyed operations
# ---------------------------------------------------------------------------------------------


def last_position_by_vehicle(reports: DataFrame) -> DataFrame:
    """Each vehicle's latest clean report; ties go to the larger file name, then line number."""
    latest = F.max(
        F.struct("time_received", "source_file", "line_no", "latitude", "longitude", "inferred_route_id")
    )
    per_vehicle = timed_clean(reports).groupBy("vehicle_id").agg(latest.alias("_last"))
    return per_vehicle.select(
        "vehicle_id",
        *[F.col("_last")[c].alias(c) for c in ["time_received", "latitude", "longitude", "inferred_route_id", "source_file", "line_no"]],
    )


def first_report_per_file(reports: DataFrame) -> DataFrame:
    first = F.min(F.struct("line_no", "time_received", "vehicle_id", "latitude", "longitude"))
    per_file = reports.groupBy("source_file").agg(first.alias("_first"))
    return per_file.select(
        "source_file", *[F.col("_first")[c].alias(c) for c in ["line_no", "time_received", "vehicle_id", "latitude", "longitude"]]
    )


def reports_by_vehicle(reports: DataFrame) -> DataFrame:
    """Each vehicle's reports as one array ordered by time (NULL first), file and line."""
    item = F.struct(
        F.col("time_received").isNotNull().alias("_has_time"),
        "time_received", "source_file", "line_no", "latitude", "longitude",
    )
    gathered = reports.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list(item).alias("_items"))
    track = F.transform(
        F.array_sort("_items"),
        lambda x: F.struct(
            x["time_received"].alias("time_received"), x["latitude"].alias("latitude"), x["longitude"].alias("longitude")
        ),
    )
    return gathered.select("vehicle_id", "n", track.alias("track"))


def reports_with_routes(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Inner join on route id where NULL matches NULL and repeated keys multiply."""
    r = reports.select("source_file", "line_no", "vehicle_id", "inferred_route_id")
    lst = routes.select(F.col("route_id").alias("_rid"), "route_name", "depot", "express")
    joined = r.join(lst, r["inferred_route_id"].eqNullSafe(lst["_rid"]), "inner")
    return joined.select(
        "source_file", "line_no", "vehicle_id", F.col("inferred_route_id").alias("route_id"), "route_name", "depot", "express"
    )


def farthest_reports(reports: DataFrame, n: int = 100) -> DataFrame:
    rows = reports.where(F.col("distance_along_trip").isNotNull()).select(
        "source_file", "line_no", "vehicle_id", "distance_along_trip"
    )
    order = [F.desc("distance_along_trip"), F.asc("source_file"), F.asc("line_no")]
    best = top_k(rows, n, order)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(pos.alias("pos"), "source_file", "line_no", "vehicle_id", "distance_along_trip")


def report_preview(reports: DataFrame, n: int = 20) -> DataFrame:
    return reports.select(*REPORT_COLUMNS).limit(n)


# ---------------------------------------------------------------------------------------------
# Tracks
# ---------------------------------------------------------------------------------------------


def _hour(ts: str) -> F.Column:
    return hour_key(ts)


def vehicle_track_gaps(reports: DataFrame, minutes: float = 10.0) -> DataFrame:
    times = timed_clean(reports).select("vehicle_id", "time_received").distinct()
    pairs = successive(times, "vehicle_id", ["time_received"], _hour("time_received"))
    gap = micros_between("prev_time_received", "time_received").cast("double") / F.lit(6e7)
    return pairs.select(
        "vehicle_id",
        F.col("prev_time_received").alias("gap_start"),
        F.col("time_received").alias("gap_end"),
        gap.alias("gap_minutes"),
    ).where(F.col("gap_minutes") > minutes)


def _haversine(lat1, lon1, lat2, lon2) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def vehicle_speed_outliers(reports: DataFrame, max_speed: float = 40.0) -> DataFrame:
    rows = dedup_reports(timed_clean(reports))
    pairs = successive(
        rows, "vehicle_id", ["time_received", "source_file", "line_no"], _hour("time_received"), carry=["latitude", "longitude"]
    )
    seconds = micros_between("prev_time_received", "time_received").cast("double") / F.lit(1e6)
    metres = _haversine(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    moves = pairs.where(F.col("time_received") > F.col("prev_time_received")).select(
        "vehicle_id",
        F.col("prev_time_received").alias("from_time"),
        F.col("time_received").alias("to_time"),
        metres.alias("metres"),
        seconds.alias("_seconds"),
    )
    speed = F.try_divide(F.col("metres"), F.col("_seconds"))
    return moves.select("vehicle_id", "from_time", "to_time", "metres", speed.alias("speed")).where(
        F.col("speed") > max_speed
    )


def vehicle_route_changes(reports: DataFrame) -> DataFrame:
    rows = dedup_reports(timed_clean(reports).where(F.col("inferred_route_id").isNotNull()))
    pairs = successive(
        rows, "vehicle_id", ["time_received", "source_file", "line_no"], _hour("time_received"), carry=["inferred_route_id"]
    )
    return pairs.where(F.col("inferred_route_id") != F.col("prev_inferred_route_id")).select(
        "vehicle_id",
        "time_received",
        "source_file",
        "line_no",
        F.col("prev_inferred_route_id").alias("from_route"),
        F.col("inferred_route_id").alias("to_route"),
    )


def sum_count_by_vehicle(reports: DataFrame) -> DataFrame:
    """The (sum, count) aggregate of distances per vehicle, run as a user-defined two-phase aggregate."""
    from tessera.operators.custom import aggregate_by_key, sum_count_spec

    rows = reports.select("vehicle_id", F.col("distance_along_trip").alias("value"))
    out = aggregate_by_key(rows, key="vehicle_id", value="value", spec=sum_count_spec())
    return out.select("vehicle_id", F.col("state_0").alias("total"), F.col("state_1").cast("long").alias("n"))


def vehicle_daily_distance(reports: DataFrame) -> DataFrame:
    """Per vehicle and day: distinct clean reports, legs between consecutive ones, and metres driven.

    The track is the de-duplicated clean reports in (time, file, line) order; a leg joins two
    consecutive reports of the same calendar day, and its length is the great-circle distance.
    Metres are rounded to the millimetre.
    """
    rows = dedup_reports(timed_clean(reports))
    pairs = successive(
        rows, "vehicle_id", ["time_received", "source_file", "line_no"], _hour("time_received"), carry=["latitude", "longitude"]
    )
    legs = pairs.where(F.to_date("prev_time_received") == F.to_date("time_received")).select(
        "vehicle_id",
        F.to_date("time_received").alias("report_date"),
        _haversine(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")).alias("metres"),
    )
    per_leg = legs.groupBy("vehicle_id", "report_date").agg(F.count(F.lit(1)).alias("legs"), F.sum("metres").alias("metres"))
    days = rows.groupBy("vehicle_id", report_date().alias("report_date")).agg(F.count(F.lit(1)).alias("reports"))
    joined = days.join(per_leg, ["vehicle_id", "report_date"], "left")
    return joined.select(
        "vehicle_id",
        "report_date",
        "reports",
        F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
        F.round(F.coalesce("metres", F.lit(0.0)), 3).alias("metres"),
    )


def route_headway_summary(reports: DataFrame) -> DataFrame:
    """Per route, stop and hour: arrivals and the minutes between consecutive arrivals at the stop.

    A visit is one vehicle on one trip heading for one stop on one day; it arrives with its report closest
    to the stop (smallest distance to it, then earliest time, file and line). Arrivals at a
    (route, stop) are taken in time order (then vehicle, trip); each arrival after the first has a
    headway, the minutes since the previous one, counted in the hour of the later arrival. An hour with
    only a first arrival has no headway. Uses
    de-duplicated clean reports with a time, route, trip, stop and stop distance.
    """
    rows = dedup_reports(timed_clean(reports)).where(
        F.col("inferred_route_id").isNotNull()
        & F.col("inferred_trip_id").isNotNull()
        & F.col("next_scheduled_stop_id").isNotNull()
        & F.col("next_scheduled_stop_distance").isNotNull()
        & ~F.isnan("next_scheduled_stop_distance")
    )
    closest = F.min(
        F.struct("next_scheduled_stop_distance", "time_received", "source_file", "line_no", "inferred_route_id")
    )
    visits = rows.groupBy("vehicle_id", "inferred_trip_id", "next_scheduled_stop_id", date_bucket().alias("_day")).agg(closest.alias("_v"))
    arrivals = visits.select(
        F.concat_ws("\u0000", F.col("_v.inferred_route_id"), "next_scheduled_stop_id").alias("_stop_key"),
        F.col("_v.inferred_route_id").alias("route_id"),
        F.col("next_scheduled_stop_id").alias("stop_id"),
        F.col("_v.time_received").alias("arrival"),
        "vehicle_id",
        F.col("inferred_trip_id").alias("trip_id"),
    )
    pairs = successive(
        arrivals, "_stop_key", ["arrival", "vehicle_id", "trip_id"], hour_key("arrival"), carry=["route_id", "stop_id"]
    )
    headways = pairs.select(
        "route_id",
        "stop_id",
        hour_bucket("arrival").alias("hour"),
        (micros_between("prev_arrival", "arrival").cast("double") / F.lit(6e7)).alias("minutes"),
    )
    # Arrivals and headways meet as rows of one aggregation; a headway row is not another arrival.
    counted = arrivals.select("route_id", "stop_id", hour_bucket("arrival").alias("hour"), F.lit(None).cast("double").alias("minutes"), F.lit(1).alias("_n"))
    return counted.unionByName(headways.withColumn("_n", F.lit(0))).groupBy("route_id", "stop_id", "hour").agg(
        F.sum("_n").alias("arrivals"),
        F.round(F.avg("minutes"), 6).alias("mean_headway_minutes"),
        F.max("minutes").alias("max_headway_minutes"),
    )
