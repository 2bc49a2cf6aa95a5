"""Text jobs on hand-made books: line splitting, headings, chapters, words and reversal."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import is_blank, trim_blanks
from tessera.plans import texts as X

# Books made up for the test: headings, decoys, blank lines, CRLF, empty and NULL bodies.
BOOKS = [
    (1, "Book", "Preface\nI. First\nbody\n\nII. Second\n III. indented\niv. lower\nL. Fifty\nIIII.x\nTHE END\ntail"),
    (2, "Crlf", "a b\r\nc\rd\n"),
    (3, "Empty", ""),
    (4, "Null", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    texts = spark.createDataFrame(BOOKS, "text_id bigint, title string, body string")
    return texts, X.book_lines(texts)


def test_lines_split_at_every_separator(lines):
    _, ln = lines
    got = sorted((r.text_id, r.line_no, r.line) for r in ln.where("text_id = 2").collect())
    assert got == [(2, 0, "a b"), (2, 1, "c"), (2, 2, "d")]
    assert ln.where("text_id in (3, 4)").count() == 0
    assert ln.where("text_id = 1").count() == 11


def test_headings(lines):
    _, ln = lines
    got = [(r.line_no, r.line) for r in X.chapter_index(ln).orderBy("line_no").collect()]
    assert got == [(1, "I. First"), (4, "II. Second"), (8, "IIII.x"), (9, "THE END")]


def test_chapter_table_and_sizes(lines):
    _, ln = lines
    table = [(r.chapter_no, r.start_line, r.end_line, r.chapters) for r in X.chapter_table(ln).orderBy("chapter_no").collect()]
    assert table == [(1, 1, 4, 3), (2, 4, 8, 3), (3, 8, 9, 3)]
    sizes = [(r.chapter_no, r.lines, r.words) for r in X.chapter_word_counts(ln).orderBy("chapter_no").collect()]
    assert sizes == [(1, 2, 1), (2, 3, 6), (3, 0, 0)]


def test_reverse_words(spark):
    rows = [(1, 0, "ab cd"), (1, 1, "a  b"), (1, 2, ""), (1, 3, "été ")]
    ln = spark.createDataFrame(rows, "text_id bigint, line_no bigint, line string")
    got = [r.reversed for r in X.reverse_text(ln).orderBy("line_no").collect()]
    assert got == ["ba\n dc\n ", "a\n \n b\n ", "\n ", "été\n \n "]


def test_word_counts_keep_empty_words(spark):
    ln = spark.createDataFrame([(1, 0, "a b  a")], "text_id bigint, line_no bigint, line string")
    got = {r.word: r.n for r in X.word_counts(ln).collect()}
    assert got == {"a": 2, "b": 1, "": 1}


def test_text_stats_include_empty_books(lines):
    texts, ln = lines
    got = {r.text_id: (r.lines, r.blank_lines, r.headings, r.max_line_chars) for r in X.text_stats(texts, ln).collect()}
    assert got[3] == (0, 0, 0, None) and got[4] == (0, 0, 0, None)
    assert got[1] == (11, 1, 4, len(" III. indented"))


def test_corpus_index_is_gapless_and_zip_fails_on_unequal_sides(spark, lines):
    _, ln = lines
    idx = sorted(r.idx for r in X.corpus_line_index(ln).collect())
    assert idx == list(range(len(idx)))
    zipped = X.zip_text_lines(ln).collect()
    assert len(zipped) == len(idx)
    from tessera.operators.ordering import zip_by_position

    left = spark.createDataFrame([(0, "a"), (1, "b")], "idx bigint, v string")
    right = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "idx bigint, w int")
    with pytest.raises(Exception):
        zip_by_position(left, right).collect()


def test_row_index_by_ranges_equals_a_global_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.ordering import with_row_index

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v")).repartition(7)
    got = with_row_index(df, F.floor(F.col("k") / 250), [F.col("k"), F.col("v")])
    want = df.withColumn("idx", F.row_number().over(Window.orderBy("k", "v")) - 1)
    assert sorted(map(tuple, got.select("k", "v", "idx").collect())) == sorted(map(tuple, want.select("k", "v", "idx").collect()))


def test_rows_per_partition(spark):
    from tessera.operators.stats import rows_per_partition

    df = spark.range(0, 100).repartition(4)
    got = rows_per_partition(df).collect()
    assert sum(r.rows for r in got) == 100 and abs(sum(r.share for r in got) - 1) < 1e-12


def test_map_records_runs_a_python_function_per_line(spark, lines):
    from pyspark.sql import types as T

    from tessera.operators.records import map_records

    def reverse_line(line):
        if line is None:
            return (None,)
        return ("".join(w[::-1] + "\n " for w in line.split(" ")),)

    _, ln = lines
    out = T.StructType([T.StructField("reversed", T.StringType())])
    got = sorted(map(tuple, map_records(ln, reverse_line, ["line"], out, keep=["text_id", "line_no"]).collect()))
    want = sorted(map(tuple, X.reverse_text(ln).collect()))
    assert got == want


def test_other_line_separators_are_not_trailing_blanks(spark):
    lines = ["  a \t", " \t", "", "a  \u2028", " \u0085"]
    frame = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [tuple(r) for r in frame.select(trim_blanks(F.col("line")), is_blank(F.col("line"))).collect()]
    assert got == [("a", False), ("", True), ("", True), ("a  \u2028", False), ("\u0085", False)]


def test_normal_form_makes_equivalent_lines_equal_and_changes_nothing_else(spark):
    lines = ["\u00e9 A\tb ", "e\u0301 A\tb ", "\u212b", "", "\ufb01", "a\u0327\u0301", "a\u0301\u0327"]
    frame = spark.createDataFrame([(1, i, t) for i, t in enumerate(lines)], "text_id long, line_no long, line string")
    once = X.each_line(frame)
    got = {r["line_no"]: r["line"] for r in once.collect()}
    assert got[0] == got[1] == lines[0] and got[5] == got[6] and got[2] == "\u00c5" and got[3] == "" and got[4] == "\ufb01"
    assert {r["line_no"] for r in once.where("changed").collect()} == {i for i, t in enumerate(lines) if got[i] != t}
    assert X.each_line(once.drop("changed")).where("changed").count() == 0


def test_each_line_takes_any_function_of_one_record(spark):
    frame = spark.createDataFrame([(1, 0, "ab"), (2, 5, "")], "text_id long, line_no long, line string")
    got = X.each_line(frame, lambda text_id, line_no, line: (text_id * 10 + line_no + len(line),), T.StructType([T.StructField("n", T.LongType())]))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 12), (2, 5, 25)]


def test_chapter_keywords_order_ties_by_word_and_skip_single_chapters(spark):
    body = "I. A\nZeta zeta École ét common\nII. B\ncommon beta-alpha\nTHE END"
    texts = spark.createDataFrame([(1, "t", body), (2, "u", "I. A\nword\nTHE END"), (3, "v", None)], "text_id long, title string, body string")
    got = [(r["chapter_no"], r["rank"], r["word"], r["n"], r["weight"]) for r in X.chapter_keywords(X.book_lines(texts)).collect()]
    assert sorted(got) == [
        (1, 1, "zeta", 2, 1.386294), (1, 2, "ét", 1, 0.693147), (1, 3, "école", 1, 0.693147),
        (2, 1, "alpha", 1, 0.693147), (2, 2, "beta", 1, 0.693147),
    ]
