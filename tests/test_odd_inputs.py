"""Inputs that once went wrong: large and malformed JSON, reruns, copied lines, trips on several days."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import with_parsed_json
from tessera.operators.records import map_records
from tessera.plans import reports, uploads

BIG = 2**53 + 1


def test_text_after_the_first_json_value_is_refused(spark):
    # Made-up bodies, deliberately malformed.
    bodies = ['{"a":1}', ' [1, 2] ', '{"data":[]} junk }', '{"a":1}{"b":2}', "1 2", '1,2', '1],["x"', "", "null", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    parsed = {r["n"] for r in with_parsed_json(rows, "body", "doc").where("doc IS NOT NULL").collect()}
    assert parsed == {0, 1, 8}


def upload(spark, number, encoding, body):
    return spark.createDataFrame([(number, encoding, body)], "upload_id long, encoding string, body string")


def test_array_body_beyond_the_size_of_a_parsed_value(spark, tmp_path):
    record = '{"id": %d, "embedding": [%s]}' % (BIG, ", ".join(["0.12345678901234"] * 8000))
    body = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit(record), 1200 + F.col("id").cast("int")), ",\n"), F.lit("]"))
    large = spark.range(1).select(F.lit(1).cast("long").alias("upload_id"), F.lit("array").alias("encoding"), body.alias("body"))
    large.write.parquet(str(tmp_path / "large"))
    large = spark.read.parquet(str(tmp_path / "large"))
    assert large.select(F.length("body")).first()[0] > 150_000_000
    found = uploads.upload_records(large).groupBy("reason", F.try_variant_get("record", "$.id", "bigint").alias("id")).count().collect()
    assert [tuple(r) for r in found] == [(None, BIG, 1200)]


def test_cut_off_array_body_is_refused_whole(spark):
    found = uploads.upload_records(upload(spark, 1, "array", '[{"id": 1, "embedding": [1.0]}, {"id": 2')).collect()
    assert [(r["rec_no"], r["reason"]) for r in found] == [(-1, "bad_body")]


def test_upload_sent_again_replaces_pairs_and_rejects(spark, tmp_path):
    first = '[{"id": 1, "embedding": [1.0, 0]}, {"id": 2, "embedding": [1.0, 0]}, 7]'
    assert uploads.serve_uploads(upload(spark, 5, "array", first), str(tmp_path)).count() == 1
    again = '[{"id": 1, "embedding": [1.0, 0]}, {"id": 2, "embedding": [0, 1.0]}]'
    assert uploads.serve_uploads(upload(spark, 5, "array", again), str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "quarantine")).where("reason IS NOT NULL").count() == 0


def test_records_keep_whole_numbers_beside_nulls(spark):
    rows = spark.createDataFrame([(BIG, "a"), (None, "b")], "id long, word string")
    made = map_records(rows, lambda w: (w.upper(),), ["word"], T.StructType([T.StructField("upper", T.StringType())]), keep=["id"])
    assert {tuple(r) for r in made.collect()} == {(BIG, "A"), (None, "B")}
