"""Matching uploads with earlier ones, label centres, and the stored classifier, on made-up vectors."""

import math
import random

import pytest

from tessera.plans import labels, reuploads

ROWS = "upload_id long, vec_id long, embedding array<double>"
LABELLED = ROWS + ", label int"


def test_every_earlier_upload_counts(spark, monkeypatch):
    monkeypatch.setattr(reuploads, "STRETCH", 2)
    near = [1.0, 0.001]
    rows = [(u, 1, [1.0, 0.0]) for u in range(1, 8)]
    rows += [(3, 1, [0.0, 5.0]), (8, 1, near), (9, 1, [0.0, 1.0]), (10, 1, [1.0])]
    rows += [(1, 2, None), (2, 2, [math.nan, None]), (4, 2, None), (5, 2, [math.nan, None]), (6, 2, [0.0]), (7, 2, [-0.0])]
    rows += [(1, None, [1.0]), (2, None, [1.0]), (7, 1, [1.0, 0.0])]
    got = sorted(map(tuple, reuploads.upload_duplicate_report(spark.createDataFrame(rows, ROWS)).collect()))
    want = [(u, 1, "equal", 1, u - 1) for u in range(2, 8)] + [(8, 1, "near", 1, 7), (9, 1, "near", 3, 1)]
    want += [(4, 2, "equal", 1, 1), (5, 2, "equal", 2, 1), (7, 2, "equal", 6, 1)]
    assert got == sorted(want)


def test_centres_are_dense_means_and_ties_go_to_the_own_label(spark):
    rows = [
        (1, 1, [1.0, 0.0], 2),
        (1, 2, [0.0, 1.0], 2),
        (1, 3, [1.0, 0.0], 5),
        (1, 4, [0.0, 1.0], 5),
        (1, None, [4.0, 4.0, 4.0], 7),
        (1, 6, [math.inf], 1),
        (1, 7, None, 1),
        (1, 8, [1.0, 1.0], None),
    ]
    frame = spark.createDataFrame(rows, LABELLED)
    centres = labels.label_centres(frame)
    assert {(r["label"], r["dim"], r["rows"], tuple(r["centre"].toArray())) for r in centres.collect()} == {
        (2, 2, 2, (0.5, 0.5)), (5, 2, 2, (0.5, 0.5)), (7, 3, 1, (4.0, 4.0, 4.0)),
    }
    judged = {r["vec_id"]: (r["best_label"], r["suspect"]) for r in labels.suspect_labels(frame, centres).collect()}
    assert judged == {1: (2, False), 2: (2, False), 3: (5, False), 4: (5, False), None: (7, False)}


@pytest.fixture(scope="module")
def clusters(spark):
    """Three labels around three directions, in two lengths, and a few odd rows."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        label, size = i % 3, 4 if i % 2 else 3
        vector = [rng.gauss(3.0 if k == (label + size) % 3 else 0.0, 0.4) for k in range(size)]
        rows.append((i // 50, i, vector, None if i % 7 == 0 else 10 * label - 3))
    rows += [(9, 1000, [1.0] * 9, None), (9, 1001, [0.0] * 3, None), (9, 1002, [], None), (9, None, [1.0, 1.0, 1.0], 7), (9, 1003, [math.nan], 7)]
    return spark.createDataFrame(rows, LABELLED)


def test_label_model_is_accurate_stored_and_reused(spark, clusters, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    first = sorted(map(tuple, labels.label_vectors(clusters, out).collect()), key=repr)
    asked = {r["vec_id"] for r in clusters.collect() if r["vec_id"] is not None and (r["label"] is None or r["vec_id"] % 5 == 0)} - {1002, 1003}
    assert {r[1] for r in first} == asked
    assert {r[3] for r in first} <= {-3, 7, 17}
    accuracy = spark.read.parquet(out + "/accuracy").first()
    confusion = spark.read.parquet(out + "/confusion").collect()
    held_out = [r for r in first if r[2] is not None]
    assert accuracy["rows"] == len(held_out) == sum(r["rows"] for r in confusion) and accuracy["accuracy"] > 0.9

    monkeypatch.setattr(labels, "train_label_model", lambda *_: pytest.fail("trained again"))
    assert sorted(map(tuple, labels.label_vectors(clusters, out).collect()), key=repr) == first


def test_held_out_labels_do_not_reach_the_model(spark, clusters, tmp_path):
    changed = labels.F.when(labels._held_out(), labels.F.lit(99)).otherwise(labels.F.col("label"))
    labelled = clusters.where("label IS NOT NULL")
    predictions = lambda frame, name: {(r["vec_id"], r["predicted"]) for r in labels.label_vectors(frame, str(tmp_path / name)).where("vec_id % 5 = 0").collect()}
    assert predictions(labelled, "right") == predictions(labelled.withColumn("label", changed), "wrong")


def test_label_model_without_or_with_one_label(spark, clusters, tmp_path):
    assert labels.label_vectors(clusters.where("label IS NULL"), str(tmp_path / "none")).count() == 0
    one = clusters.where("label IS NULL OR label = 7")
    assert {r["predicted"] for r in labels.label_vectors(one, str(tmp_path / "one")).collect()} == {7}
