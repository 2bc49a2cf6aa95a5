"""Plain-text files read one record per line, with each line's 0-based number in its file.

``spark.read.text`` splits a large file across tasks and loses line positions. Each split is
identified by its file and start offset (``_metadata``); inside a split, rows keep their order in
``monotonically_increasing_id`` (a split is read by one task, row after row). Counting the lines
of every split gives a small table with one row per split, whose running sum per file is each
split's first line number. No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """``file_path, file_name, line_no, line`` plus any partition columns of the folder layout.

    Lines end at ``line_sep``; without it at ``\\n``, ``\\r\\n`` or a lone ``\\r``. Blank lines are kept, and
    a separator at the very end of a file starts no further line. A ``schema`` (value, then the partition
    columns) fixes the partition columns' types, which are inferred otherwise.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    raw = reader.text(path, lineSep=line_sep).select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["file_path", "_block"])
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long")
    extra = [c for c in raw.columns if c not in ("value", "file_path", "_block", "_row")]
    return numbered.select(*extra, "file_path", line_no.alias("line_no"), F.col("value").alias("line"))


def book_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of books stored one file per book under ``text_id=<id>`` folders."""
    lines = read_text_lines(spark, path)
    return lines.select(F.col("text_id").cast("long").alias("text_id"), "line_no", "line")
