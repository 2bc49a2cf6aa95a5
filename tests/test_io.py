"""Round trips through the readers and writers, in fresh temporary folders."""

import json
import os
import tempfile

from pyspark.ml.functions import array_to_vector

from tessera.functions.vectors import dot, dot_ml
from tessera.plans.uploads import read_vector_json
from tessera.sources.feed import HEADER_LINE, read_feed_files
from tessera.sources.sinks import replace_partitions, write_json


# Every file written below is made up for the test.


def test_feed_files_read_with_header_and_null_token(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = [
        "2014-08-01 05:59:59\tBUS1\t40.7\t-73.9\t10.5\t1\tIN_PROGRESS\tR1\tT1\t5.0\tS1",
        "2014-08-01 06:00:01\tBUS2\tnull\t-73.9\tnull\tnull\tLAYOVER_BEFORE\tnull\tnull\t5.0\tnull",
    ]
    with open(os.path.join(folder, "bus_positions_2014-08-01_s1.tsv"), "w") as fh:
        fh.write(HEADER_LINE + "\n" + "\n".join(rows) + "\n")
    got = sorted(read_feed_files(spark, folder).collect(), key=lambda r: r.vehicle_id)
    assert [r.vehicle_id for r in got] == ["BUS1", "BUS2"]
    assert got[1].latitude is None and got[1].inferred_route_id is None and got[1].distance_along_trip is None
    assert got[0].time_received.hour == 5 and got[0].source_file == "bus_positions_2014-08-01_s1.tsv"


def test_vector_json_in_lines_and_arrays(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    records = [{"id": 1, "embedding": [1, 0]}, {"id": 2, "embedding": [0.5, 0.5]}]
    with open(os.path.join(folder, "lines.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    multi = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(multi, "multi.json"), "w") as fh:
        fh.write(json.dumps(records, indent=2))
    for df in (read_vector_json(spark, folder), read_vector_json(spark, multi, multiline=True)):
        assert sorted((r.id, tuple(r.embedding)) for r in df.collect()) == [(1, (1.0, 0.0)), (2, (0.5, 0.5))]


def test_json_and_partitioned_writes_round_trip(spark):
    df = spark.createDataFrame([(1, "a", "2031-03-02"), (2, "b", "2031-03-03")], "k int, v string, d string")
    out = tempfile.mkdtemp(prefix="sink-")
    write_json(df, os.path.join(out, "json"))
    assert sorted(map(tuple, spark.read.schema(df.schema).json(os.path.join(out, "json")).collect())) == sorted(map(tuple, df.collect()))
    part = os.path.join(out, "parts")
    replace_partitions(df, part, ["d"])
    replace_partitions(spark.createDataFrame([(3, "c", "2031-03-03")], df.schema), part, ["d"])
    back = sorted((r.k, r.d) for r in spark.read.schema(df.schema).parquet(part).collect())
    assert back == [(1, "2031-03-02"), (3, "2031-03-03")]


def test_dot_of_ml_vectors_equals_array_dot(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [0.5, -1.0, 2.0])], "a array<double>, b array<double>")
    r = df.select(dot("a", "b").alias("x"), dot_ml(array_to_vector("a"), array_to_vector("b")).alias("y")).first()
    assert r.x == r.y == 4.5
