"""Jobs over folders of files: feed files loaded once each, vector files scored as one dataset."""

import json

import pytest

from tessera.plans import uploads
from tessera.sources.feed import HEADER_LINE


def report(vehicle, latitude="40.5", time="2031-03-02 10:00:00"):
    """One feed line, made up for the test."""
    return "\t".join([time, vehicle, latitude, "-73.9", "12.5", "1", "IN_PROGRESS", "R1", "T1", "30.0", "S1"])


def put(folder, name, *lines):
    (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())


@pytest.fixture
def feed(tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    # A carriage return inside a line doesn't end it, one at its end isn't part of it.
    put(folder, "a.tsv", HEADER_LINE, report("bus 1") + "\r", "", "broken\rline", report("bus 1"), report("bus 2", "0.0\r1"))
    put(folder, "b.tsv", HEADER_LINE, report("bus 3"), report("bus 4", "95.0"))
    put(folder, "empty.tsv")
    return folder


def vehicles(table):
    return sorted((r["source_file"], r["line_no"], r["vehicle_id"]) for r in table.collect())


def vector_file(folder, upload, encoding, body):
    target = folder / f"upload_id={upload}" / f"encoding={encoding}"
    target.mkdir(parents=True)
    (target / "vectors.json").write_text(body, encoding="utf-8")


def test_vector_files_are_one_dataset(spark, tmp_path):
    folder, out = tmp_path / "vectors", tmp_path / "out"
    big = 2**53 + 1
    record = lambda i, *v: json.dumps({"id": i, "embedding": v})
    vector_file(folder, 1, "lines", record(big, 1.0, 0.0) + "\n\n" + record("7", 1.0) + "\n" + '{"id": 3, "embe')
    vector_file(folder, 2, "array", "[" + record(big + 1, 1, 0.5) + "," + record(4, None) + "]")
    vector_file(folder, 3, "multiline", "[\n  " + record(5, 0.25, 0.0) + ",\n  " + record(5, 2.0, 0.0) + "\n]\n")
    vector_file(folder, 4, "array", "[" + record(6, 9.0, 9.0))
    vector_file(folder, 5, "xml", "<a/>")

    got = [tuple(r) for r in uploads.folder_similar_pairs(spark, str(folder), str(out)).collect()]
    # Pairs across files count, rows that share an id don't pair, ids above 2**53 stay exact.
    assert got == [(5, big, 2.0), (5, big + 1, 2.0), (big, big + 1, 1.0)]
    (document,) = [r["value"] for r in spark.read.text(str(out / "document")).collect()]
    assert json.loads(document) == {"data": [list(r) for r in got]}
    rejects = {(r["upload_id"], r["rec_no"], r["reason"]) for r in spark.read.parquet(str(out / "quarantine")).collect()}
    assert rejects == {(1, 2, "bad_record"), (1, 3, "bad_json"), (2, 1, "bad_record"), (4, -1, "bad_body"), (5, -1, "unknown_encoding")}
