"""Parsing of tab-separated position-report feed files.

Two entry points share one set of rules:

* :func:`read_feed_files` reads feed files from storage with Spark's CSV reader (header, tab
  separator, the null token ``null``, an explicit schema), for files that are known to be clean.
* :func:`parse_feed_lines` parses raw feed lines (``source_file, line_no, line``) with column
  expressions and classifies every line as data, header/blank, or rejected with a reason. It is the
  quarantine-aware path used by the ETL: nothing a malformed line contains can fail the job.

Rules: one trailing carriage return is stripped; empty lines and header lines are not data; a data
line has exactly eleven tab-separated fields in header order; ``null`` or an empty field is NULL;
the time reads ``yyyy-MM-dd HH:mm:ss`` and must name a real time; numbers are plain decimals with a
dot, or ``NaN``; the direction is an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.barrier import fence
from tessera.sources.tables import POSITION_REPORT_FIELDS
from tessera.sources.text_files import read_text_lines

FEED_COLUMNS = [f.name for f in POSITION_REPORT_FIELDS.fields]
HEADER_LINE = "\t".join(FEED_COLUMNS)
NULL_TOKEN = "null"

TIME_REGEX = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
DECIMAL_REGEX = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
INTEGER_REGEX = r"^[+-]?\d+\z"
DOUBLE_FIELDS = ["latitude", "longitude", "distance_along_trip", "next_scheduled_stop_distance"]


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files with their header, the null token and an explicit schema."""
    reader = spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    return reader.csv(
        path,
        schema=POSITION_REPORT_FIELDS,
        sep="\t",
        header=True,
        nullValue=NULL_TOKEN,
        mode="PERMISSIVE",
    ).withColumn("source_file", F.col("_metadata.file_name"))


def _raw(field: Column) -> Column:
    """A field as text, NULL for the null token or an empty field."""
    return F.when((field != NULL_TOKEN) & (field != ""), field)


def _time_value(text: Column) -> Column:
    # The regex fixes every position, so the parts are plain substrings.
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(text, start, length).cast("int") for start, length in spans]
    return F.when(text.rlike(TIME_REGEX), F.try_make_timestamp_ntz(*parts))


def _double_value(text: Column) -> Column:
    return F.when(text == "NaN", F.lit(float("nan"))).when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))


def _double_ok(text: Column) -> Column:
    return text.isNull() | (text == "NaN") | text.rlike(DECIMAL_REGEX)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify raw lines and type the data lines.

    Returns ``source_file, line_no, line`` (as stored), ``kind`` (``data``, ``skip`` or
    ``reject``), ``reason`` (for rejects: ``field_count``, ``bad_time`` or ``bad_number``) and the
    eleven typed report columns (NULL unless ``kind`` is ``data``).
    """
    text = F.regexp_replace("line", r"\r\z", "")
    staged = lines.select("source_file", "line_no", "line", text.alias("_text"))
    fields = F.split(F.col("_text"), "\t", -1)
    staged = staged.select("*", fields.alias("_f"), F.size(fields).alias("_nf"))
    raw = {name: _raw(F.get(F.col("_f"), i)) for i, name in enumerate(FEED_COLUMNS)}
    staged = fence(staged.select("source_file", "line_no", "line", "_text", "_nf", *[c.alias(f"_r_{n}") for n, c in raw.items()]))

    r = {n: F.col(f"_r_{n}") for n in FEED_COLUMNS}
    time_value = _time_value(r["time_received"])
    direction_ok = r["inferred_direction_id"].isNull() | (
        r["inferred_direction_id"].rlike(INTEGER_REGEX) & r["inferred_direction_id"].try_cast("int").isNotNull()
    )
    numbers_ok = direction_ok
    for name in DOUBLE_FIELDS:
        numbers_ok = numbers_ok & _double_ok(r[name])
    skip = (F.col("_text") == "") | (F.col("_text") == HEADER_LINE)
    reason = (
        F.when(skip, F.lit(None))
        .when(F.col("_nf") != len(FEED_COLUMNS), F.lit("field_count"))
        .when(r["time_received"].isNotNull() & time_value.isNull(), F.lit("bad_time"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    kind = F.when(skip, "skip").when(reason.isNotNull(), "reject").otherwise("data")
    typed = {
        "time_received": time_value,
        "vehicle_id": r["vehicle_id"],
        "latitude": _double_value(r["latitude"]),
        "longitude": _double_value(r["longitude"]),
        "distance_along_trip": _double_value(r["distance_along_trip"]),
        "inferred_direction_id": r["inferred_direction_id"].try_cast("int"),
        "inferred_phase": r["inferred_phase"],
        "inferred_route_id": r["inferred_route_id"],
        "inferred_trip_id": r["inferred_trip_id"],
        "next_scheduled_stop_distance": _double_value(r["next_scheduled_stop_distance"]),
        "next_scheduled_stop_id": r["next_scheduled_stop_id"],
    }
    classified = staged.select("*", kind.alias("kind"), reason.alias("reason"))
    is_data = F.col("kind") == "data"
    return fence(classified.select(
        "source_file",
        "line_no",
        "line",
        "kind",
        "reason",
        *[F.when(is_data, expr).cast(POSITION_REPORT_FIELDS[name].dataType).alias(name) for name, expr in typed.items()],
    ))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each physical line once: rows with the same file and line number are copies."""
    return lines.dropDuplicates(["source_file", "line_no"])


def parsed_reports(lines: DataFrame) -> DataFrame:
    """The data lines of a feed as typed reports, rejected and skipped lines left out."""
    parsed = parse_feed_lines(lines).where(F.col("kind") == "data")
    return parsed.select("source_file", "line_no", *FEED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every line that is neither data nor header/blank, with its reason."""
    parsed = parse_feed_lines(distinct_lines(lines)).where(F.col("kind") == "reject")
    return parsed.select("source_file", "line_no", "line", "reason")


def read_feed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The raw lines of feed files: ``source_file, line_no, line``. Lines end at ``\\n`` alone."""
    lines = read_text_lines(spark, paths, line_sep="\n")
    return lines.select(F.col("file_name").alias("source_file"), "line_no", "line")
