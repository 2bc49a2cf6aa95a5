"""Jobs over plain-text books: line numbering, chapters, word counts and word reversal.

Books arrive as rows ``(text_id, title, body)``; :func:`book_lines` turns bodies into numbered lines
(0-based, blank lines included). Word and line aggregates are ordinary ``groupBy`` jobs with partial
aggregation, so a very common word or a very long book does not gather in one task beyond the one
row its body already is.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import (
    count_tokens,
    is_blank,
    is_heading,
    reverse_words,
    split_lines,
    split_words,
    trim_blanks,
    unicode_words,
)
from tessera.operators.ordering import top_k_per_group, with_range_offsets, zip_by_position
from tessera.operators.records import map_records


def book_lines(texts: DataFrame) -> DataFrame:
    """``(text_id, line_no, line)`` for every line of every book, line_no from 0."""
    return texts.select("text_id", F.posexplode(split_lines(F.col("body"))).alias("line_no", "line")).select(
        "text_id", F.col("line_no").cast("long"), "line"
    )


def chapter_index(lines: DataFrame) -> DataFrame:
    """Every heading line with its line number."""
    return lines.where(is_heading(F.col("line"))).select("text_id", "line_no", "line")


def chapter_table(lines: DataFrame) -> DataFrame:
    """Chapters between consecutive headings; the last heading only closes the one before it."""
    heads = chapter_index(lines)
    by_book = Window.partitionBy("text_id").orderBy("line_no")
    spans = heads.select(
        "text_id",
        F.col("line").alias("title"),
        F.col("line_no").alias("start_line"),
        F.lead("line_no").over(by_book).alias("end_line"),
        F.row_number().over(by_book).cast("int").alias("chapter_no"),
    ).where(F.col("end_line").isNotNull())
    counts = spans.groupBy("text_id").agg(F.count(F.lit(1)).cast("int").alias("chapters"))
    return spans.join(counts, "text_id").select("text_id", "chapter_no", "title", "start_line", "end_line", "chapters")


def chapter_bodies(lines: DataFrame, *columns: Column) -> DataFrame:
    """(text_id, start_line, *columns) for every line after a heading; start_line is that heading's number."""
    marked = lines.select("text_id", "line_no", is_heading(F.col("line")).alias("_head"), *columns)
    running = Window.partitionBy("text_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    heading = F.last(F.when(F.col("_head"), F.col("line_no")), ignorenulls=True).over(running)
    return marked.withColumn("start_line", heading).where(~F.col("_head") & F.col("start_line").isNotNull()).drop("line_no", "_head")


def chapter_terms(lines: DataFrame) -> DataFrame:
    """(text_id, chapter_no, title, chapters, word, n): how often each word occurs in each chapter's body.

    Words are stretches of letters and combining marks of any script, in lower case.
    """
    words = chapter_bodies(lines, unicode_words(F.col("line")).alias("_words"))
    counted = words.select("text_id", "start_line", F.explode("_words").alias("word")).groupBy("text_id", "start_line", "word").agg(F.count("*").alias("n"))
    chapters = chapter_table(lines).select("text_id", "start_line", "chapter_no", "title", "chapters")
    return counted.join(chapters, ["text_id", "start_line"]).drop("start_line")


def chapter_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k words that most set each chapter apart from its book's other chapters.

    A word's weight is its number of occurrences times ln(chapters / chapters that hold it), to 6 decimals.
    Equal weights are ordered by word.
    """
    terms = chapter_terms(lines)
    holding = terms.groupBy("text_id", "word").agg(F.count("*").alias("holding"))
    weight = F.round(F.col("n") * F.ln(F.col("chapters") / F.col("holding")), 6)
    weighed = terms.join(holding, ["text_id", "word"]).withColumn("weight", weight).where("weight > 0")
    best = top_k_per_group(weighed, k, ["text_id", "chapter_no"], [F.desc("weight"), F.asc("word")], "rank")
    return best.select("text_id", "chapter_no", "title", F.col("rank").cast("int"), "word", "n", "weight")


def normal_form(text_id: int, line_no: int, line: str) -> tuple[str, bool]:
    """The line in Unicode Normalization Form C, and whether that changed it."""
    normal = unicodedata.normalize("NFC", line)
    return normal, normal != line


NORMAL_LINE = T.StructType([T.StructField("line", T.StringType()), T.StructField("changed", T.BooleanType())])


def each_line(lines: DataFrame, function: Callable[[int, int, str], tuple] = normal_form, outputs: T.StructType = NORMAL_LINE) -> DataFrame:
    """text_id, line_no and what the caller's ``function(text_id, line_no, line)`` makes of every line.

    It returns one value for each field of ``outputs``. By default lines are normalised, so that text that
    looks equal but is encoded differently compares equal.
    """
    return map_records(lines, function, ["text_id", "line_no", "line"], outputs, keep=["text_id", "line_no"])


def chapter_word_counts(lines: DataFrame) -> DataFrame:
    """Lines and words in the body of every chapter (the lines after its heading)."""
    chapters = chapter_table(lines)
    owned = chapter_bodies(lines, count_tokens(F.col("line")).alias("_words"))
    sizes = owned.groupBy("text_id", "start_line").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_words").cast("long").alias("words")
    )
    joined = chapters.join(sizes, ["text_id", "start_line"], "left")
    return joined.select(
        "text_id",
        "chapter_no",
        "title",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
    )


def reverse_text(lines: DataFrame) -> DataFrame:
    return lines.select("text_id", "line_no", reverse_words(F.col("line")).alias("reversed"))


def corpus_line_index(lines: DataFrame) -> DataFrame:
    """A gapless 0-based index over all lines in (text_id, line_no) order."""
    indexed = with_range_offsets(lines, "text_id", "line_no", "idx")
    return indexed.select("idx", "text_id", "line_no", "line")


def word_counts(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(split_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_text(lines: DataFrame) -> DataFrame:
    words = lines.select("text_id", F.explode(split_words(F.col("line"))).alias("word"))
    return words.groupBy("text_id", "word").agg(F.count(F.lit(1)).alias("n"))


def text_stats(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per book: lines, blank lines, headings, words and the longest line; empty books give zeros."""
    line = F.col("line")
    per_book = lines.groupBy("text_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(line)).alias("blank_lines"),
        F.count_if(is_heading(line)).alias("headings"),
        F.sum(count_tokens(line)).cast("long").alias("words"),
        F.max(F.length(line)).cast("int").alias("max_line_chars"),
    )
    joined = texts.select("text_id", "title").join(per_book, "text_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "text_id",
        "title",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce("headings", zero).alias("headings"),
        F.coalesce("words", zero).alias("words"),
        "max_line_chars",
    )


def text_head(lines: DataFrame, n: int = 10) -> DataFrame:
    return lines.where(F.col("line_no") < n).select("text_id", "line_no", "line")


def repeated_lines(lines: DataFrame, min_chars: int = 20) -> DataFrame:
    """Trimmed lines of at least ``min_chars`` code points found in two or more books."""
    trimmed = lines.select("text_id", trim_blanks(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    counted = trimmed.groupBy("line").agg(
        F.count_distinct("text_id").alias("texts"), F.count(F.lit(1)).alias("occurrences")
    )
    return counted.where(F.col("texts") >= 2)


def zip_text_lines(lines: DataFrame) -> DataFrame:
    """The i-th corpus line beside the i-th reversed line, paired by position alone."""
    left = corpus_line_index(lines).select("idx", "line")
    right = with_range_offsets(reverse_text(lines), "text_id", "line_no", "idx").select("idx", "reversed")
    return zip_by_position(left, right, "idx")
