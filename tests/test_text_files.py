"""Text files read one record per line keep exact 0-based line numbers, even when split."""

import os
import tempfile

from tessera.plans import texts as X
from tessera.sources.text_files import book_lines_from_files, read_text_lines


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    body = "".join(f"line {i}{' x' * (i % 7)}" + ("\r\n" if i % 3 == 0 else "\n") for i in range(3000)) + "\n\rlast"
    os.makedirs(os.path.join(folder, "text_id=7"))
    with open(os.path.join(folder, "text_id=7", "book.txt"), "w", newline="") as fh:
        fh.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.line_no, r.line) for r in book_lines_from_files(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = list(enumerate(body.replace("\r\n", "\n").replace("\r", "\n").split("\n")))
    assert got == want


def test_files_match_bodies(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    bodies = {1: "I. One\n\nbody\nII. Two\nTHE END\n", 2: "a b\r\nc"}
    for tid, body in bodies.items():
        os.makedirs(os.path.join(folder, f"text_id={tid}"))
        with open(os.path.join(folder, f"text_id={tid}", "b.txt"), "w", newline="") as fh:
            fh.write(body)
    from_files = sorted(map(tuple, book_lines_from_files(spark, folder).collect()))
    texts = spark.createDataFrame(list(bodies.items()), "text_id bigint, body string")
    from_bodies = sorted(map(tuple, X.book_lines(texts).collect()))
    assert from_files == from_bodies
    assert read_text_lines(spark, folder).count() == len(from_bodies)
