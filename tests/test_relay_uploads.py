"""Result relay and upload decoding on made-up documents (ids and scores are invented for the test)."""

import datetime
import json
import tempfile

from tessera.plans import relay, uploads

T0 = datetime.datetime(2031, 3, 2, 11, 0, 0)
POSTS = [
    (1, T0, ""),
    (2, T0, '{"nodata": 1}'),
    (3, T0, '{"data": [{"values": [1, 2, 0.5]}, 7]}'),
    (4, T0, '{"data": [{"values": [1, 2, 0.5]}]} trailing'),
    (5, T0 + datetime.timedelta(seconds=1), '{"data": [{"values": [9007199254740993, 2, 0.75]}, {"values": null}], "extra": 1}'),
    (6, T0 + datetime.timedelta(seconds=1, microseconds=5), '{"data": [{"values": [3, 4, 0.9]}]}'),
    (7, T0 + datetime.timedelta(seconds=2), '{"data": []}'),
    (8, T0 + datetime.timedelta(seconds=3), '{"data": [{"values": [1, "2", 0.5]}]'),
]


def test_rejects_with_reasons(spark):
    posts = spark.createDataFrame(POSTS, "post_id bigint, received_at timestamp_ntz, body string")
    got = {r.post_id: r.reason for r in relay.rejected_posts(posts).collect()}
    assert got == {1: "not_json", 2: "no_data", 3: "bad_element", 4: "not_json", 8: "not_json"}


def test_latest_post_wins_its_second_and_snapshots_read_back(spark):
    posts = spark.createDataFrame(POSTS, "post_id bigint, received_at timestamp_ntz, body string")
    out = tempfile.mkdtemp(prefix="relay-")
    rows = sorted(map(tuple, relay.archive(posts, out).collect()))
    stamp = int((T0 + datetime.timedelta(seconds=1) - datetime.datetime(1970, 1, 1)).total_seconds())
    assert [(r[0], r[1], r[2]) for r in rows] == [(stamp, 6, 0)]
    assert json.loads(rows[0][3]) == [3, 4, 0.9]
    again = sorted(map(tuple, relay.archive(posts, out).collect()))
    assert again == rows


def test_stored_snapshots_are_parsed_once_and_empty_ones_give_no_rows(spark, tmp_path):
    # Documents made up for the test.
    for stamp, text in {1: '{"post_id":7,"data":[[1],null]}', 2: '{"post_id":8,"data":[]}'}.items():
        (tmp_path / "snapshots" / f"run_ts={stamp}").mkdir(parents=True)
        (tmp_path / "snapshots" / f"run_ts={stamp}" / "part.txt").write_text(text)
    stored = relay.read_snapshots(spark, str(tmp_path))
    assert [tuple(r) for r in stored.orderBy("pos").collect()] == [(1, 7, 0, "[1]"), (1, 7, 1, "null")]
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]


def test_posts_are_archived_by_many_tasks(spark, tmp_path, monkeypatch):
    posts = spark.createDataFrame(POSTS, "post_id bigint, received_at timestamp_ntz, body string").repartition(4)
    tasks, write = {}, relay.replace_partitions

    def recorded(frame, path, *args, **options):
        tasks[path.rsplit("/", 1)[1]] = frame.rdd.getNumPartitions()
        write(frame, path, *args, **options)

    monkeypatch.setattr(relay, "replace_partitions", recorded)
    relay.archive(posts, str(tmp_path))
    assert tasks["quarantine"] == 4
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 5


def test_big_ids_stay_exact(spark):
    posts = spark.createDataFrame(POSTS[4:5], "post_id bigint, received_at timestamp_ntz, body string")
    got = [r.values_json for r in relay.relay(posts).orderBy("pos").collect()]
    assert got == ["[9007199254740993,2,0.75]", "null"]


def _files(spark):
    lines_body = "\n".join(
        [
            '{"id": 1, "embedding": [1, 0]}',
            '{"id": 2, "embedding": [1.0, 0.0], "meta": {"a": 1}}',
            "",
            " \t ",
            '{"id": "3", "embedding": [1, 0]}',
            '{"id": 4.5, "embedding": [1, 0]}',
            '{"id": 5, "embedding": [1, null]}',
            '{"id": 6, "embedding": []}',
            '{"embedding": [1, 0]}',
            '{"id": 7, "embedding": [0.9, 0.1]',
        ]
    )
    array_body = json.dumps([{"id": 9223372036854775807, "embedding": [1, 1]}, {"id": 10, "embedding": [1, 1]}])
    multiline_body = json.dumps([{"id": 11, "embedding": [0.6, 0.8]}, {"id": 12, "embedding": [0.6, 0.8]}], indent=2)
    rows = [
        (100, "a.json", "lines", T0, lines_body),
        (101, "b.json", "array", T0, array_body),
        (102, "c.json", "multiline", T0, multiline_body),
        (103, "d.json", "array", T0, "[{\"id\": 1, "),
    ]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, encoding string, received_at timestamp_ntz, body string")


def test_decode_and_reject(spark):
    files = _files(spark)
    good = sorted((r.upload_id, r.vec_id, tuple(r.embedding)) for r in uploads.decoded_vectors(files).collect())
    assert good == [
        (100, 1, (1.0, 0.0)),
        (100, 2, (1.0, 0.0)),
        (101, 10, (1.0, 1.0)),
        (101, 9223372036854775807, (1.0, 1.0)),
        (102, 11, (0.6, 0.8)),
        (102, 12, (0.6, 0.8)),
    ]
    reasons = sorted((r.upload_id, r.reason) for r in uploads.rejected_records(files).collect())
    assert reasons == [(100, "bad_json")] + [(100, "bad_record")] * 5 + [(103, "bad_body")]


def test_pairs_per_upload_and_documents(spark):
    files = _files(spark)
    out = tempfile.mkdtemp(prefix="uploads-")
    pairs = sorted(map(tuple, uploads.serve_uploads(files, out).collect()))
    assert [(p[0], p[1], p[2], p[4]) for p in pairs] == [
        (100, 1, 2, 1),
        (101, 10, 9223372036854775807, 1),
        (102, 11, 12, 1),
    ]
    docs = {r.upload_id: r.value for r in spark.read.text(out + "/documents").collect()}
    assert json.loads(docs[101]) == {"data": [[10, 9223372036854775807, 2.0]]}
    assert json.loads(docs[103]) == {"data": []}
