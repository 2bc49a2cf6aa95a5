"""Typed readers for the shop's Parquet tables.

Every reader passes an explicit schema, so a file whose types drift fails loudly instead of being
silently re-inferred, and Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION_REPORT_FIELDS = T.StructType(
    [
        T.StructField("time_received", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("distance_along_trip", T.DoubleType()),
        T.StructField("inferred_direction_id", T.IntegerType()),
        T.StructField("inferred_phase", T.StringType()),
        T.StructField("inferred_route_id", T.StringType()),
        T.StructField("inferred_trip_id", T.StringType()),
        T.StructField("next_scheduled_stop_distance", T.DoubleType()),
        T.StructField("next_scheduled_stop_id", T.StringType()),
    ]
)

POSITION_REPORTS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + POSITION_REPORT_FIELDS.fields
)

REPORT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("depot", T.StringType()),
        T.StructField("express", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

VECTORS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)

VECTOR_BATCHES = T.StructType([f for f in VECTORS.fields if f.name != "label"])

VECTOR_FILES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RESULT_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

TEXTS = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "position_reports": POSITION_REPORTS,
    "report_lines": REPORT_LINES,
    "routes": ROUTES,
    "vectors": VECTORS,
    "vector_batches": VECTOR_BATCHES,
    "vector_files": VECTOR_FILES,
    "result_posts": RESULT_POSTS,
    "texts": TEXTS,
}

REPORT_COLUMNS = [f.name for f in POSITION_REPORTS.fields]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables from a folder of ``<name>.parquet`` files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routes")


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vectors")


def vector_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vector_batches")


def vector_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vector_files")


def result_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_posts")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "texts")
