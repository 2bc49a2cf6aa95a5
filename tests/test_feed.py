"""Feed-line parsing, the cleaning rule, and idempotent loads."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff
from tessera.plans import reports as R
from tessera.sources.feed import HEADER_LINE, parse_feed_lines

# Feed lines and coordinates below are made up for the test.
GOOD = "2014-08-01 05:59:59\tBUS1\t40.7\t-73.9\t10.5\t1\tIN_PROGRESS\tR1\tT1\t5.0\tS1"
LINES = [
    ("f_2014-08-01.tsv", 0, HEADER_LINE),
    ("f_2014-08-01.tsv", 1, GOOD),
    ("f_2014-08-01.tsv", 2, GOOD + "\r"),
    ("f_2014-08-01.tsv", 3, ""),
    ("f_2014-08-01.tsv", 4, "2014-08-01 05:59:59\tBUS1\t40.7"),
    ("f_2014-08-01.tsv", 5, GOOD.replace("2014-08-01 05:59:59", "08/01/2014 05:59:59")),
    ("f_2014-08-01.tsv", 6, GOOD.replace("2014-08-01 05:59:59", "2014-02-30 05:59:59")),
    ("f_2014-08-01.tsv", 7, GOOD.replace("40.7", "40,7")),
    ("f_2014-08-01.tsv", 8, GOOD.replace("40.7", "N/A")),
    ("f_2014-08-01.tsv", 9, GOOD.replace("40.7", "NaN")),
    ("f_2014-08-01.tsv", 10, GOOD.replace("\t1\t", "\tnull\t").replace("10.5", "")),
    ("f_2014-08-01.tsv", 11, GOOD.replace("\t1\t", "\t1.5\t")),
    ("f_2014-08-01.tsv", 12, HEADER_LINE + "\r"),
]


def test_classification(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no bigint, line string")
    got = {r.line_no: (r.kind, r.reason) for r in parse_feed_lines(lines).collect()}
    assert got[0] == ("skip", None) and got[3] == ("skip", None) and got[12] == ("skip", None)
    assert got[1] == ("data", None) and got[2] == ("data", None) and got[9] == ("data", None)
    assert got[10] == ("data", None)
    assert got[4] == ("reject", "field_count")
    assert got[5] == ("reject", "bad_time") and got[6] == ("reject", "bad_time")
    assert got[7] == ("reject", "bad_number") and got[8] == ("reject", "bad_number") and got[11] == ("reject", "bad_number")
    row = parse_feed_lines(lines).where("line_no = 10").first()
    assert row.inferred_direction_id is None and row.distance_along_trip is None


COORDS = [
    (40.7, -73.9, True), (90.0, 180.0, True), (-90.0, -180.0, True), (0.0, 0.0, False), (0.0, 10.0, True),
    (90.5, 10.0, False), (10.0, -180.5, False), (None, 5.0, False), (float("nan"), 5.0, False),
]


def test_cleaning_rule_and_rejects_partition_the_input(spark):
    rows = [("f", i, None, "V", la, lo, None, None, None, None, None, None, None) for i, (la, lo, _) in enumerate(COORDS)]
    from tessera.sources.tables import POSITION_REPORTS

    df = spark.createDataFrame(rows, POSITION_REPORTS)
    kept = {r.line_no for r in R.clean_reports(df).collect()}
    assert kept == {i for i, (_, _, ok) in enumerate(COORDS) if ok}
    rejected = {r.line_no: r.reason for r in R.rejected_reports(df).collect()}
    assert set(rejected) | kept == set(range(len(COORDS))) and not set(rejected) & kept
    assert rejected[3] == "zero_point" and rejected[7] == "bad_latitude" and rejected[6] == "bad_longitude"
