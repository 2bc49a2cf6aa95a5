"""The upload request path: decode raw JSON upload files, quarantine bad records, score each upload.

Upload bodies come in three encodings: ``lines`` (one JSON object per non-blank line), ``array``
(a one-line JSON array) and ``multiline`` (an indented JSON array). A record is valid when it is an
object whose ``id`` is a JSON integer in 64-bit range and whose ``embedding`` is a non-empty array of
JSON numbers with no NULL. Decoding is column expressions over Spark's VARIANT type, so ids above
2^53 stay exact and nothing leaves the JVM until the tile kernels score the pairs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import field, is_integer, is_number, with_json_items, with_parsed_json
from tessera.plans.similarity import pair_order, pairs_per_upload, similar_pairs
from tessera.sources.sinks import EMPTY_DOCUMENT, json_cells, pack_document, replace_partitions, write_pairs_with_document
from tessera.sources.text_files import read_text_lines

STORED_PAIRS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id2", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("upload_id", T.LongType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("embedding", T.ArrayType(T.DoubleType()))]
)

#: Folders that vector files lie in: ``upload_id=<id>/encoding=<encoding>/<file>``.
FOLDER_LAYOUT = [T.StructField("upload_id", T.LongType()), T.StructField("encoding", T.StringType())]


def read_vector_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read upload files from storage with the fixed record schema (one object per line, or arrays)."""
    return spark.read.schema(RECORD_SCHEMA).json(path, multiLine=multiline, mode="PERMISSIVE")


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record candidate of the vector files in ``folder``, as :func:`upload_records` gives them.

    Files with one object per line are read line by line, so a large one is split over tasks. A JSON
    array has to be read as a whole, so such a file is one task's work.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), *FOLDER_LAYOUT])
    by_line = F.col("encoding") == "lines"
    lines = read_text_lines(spark, folder, line_sep="\n", schema=schema).where(by_line)
    bodies = spark.read.schema(schema).text(folder, wholetext=True).where(~by_line).withColumnRenamed("value", "body")
    numbered = lines.select("upload_id", F.col("line_no").cast("int").alias("rec_no"), F.col("line").alias("_text"))
    return _judged_records(_records_of_lines(numbered).unionByName(_records_of_bodies(bodies)))


def upload_records(files: DataFrame) -> DataFrame:
    """Every record candidate of every upload: ``upload_id, rec_no, record`` (variant) and ``reason``.

    ``reason`` is NULL for valid records, else ``bad_json`` (a line that does not parse),
    ``bad_body`` (an array body that does not parse as an array), ``unknown_encoding`` or
    ``bad_record`` (parsed, but not an object with an integer id and a numeric embedding).
    """
    lines = files.where(F.col("encoding") == "lines").select(
        "upload_id", F.posexplode(F.split("body", "\n", -1)).alias("rec_no", "_text")
    )
    return _judged_records(_records_of_lines(lines).unionByName(_records_of_bodies(files.where(F.col("encoding") != "lines"))))


def _records_of_lines(lines: DataFrame) -> DataFrame:
    """Parse lines (upload_id, rec_no, _text) that hold one JSON object each."""
    lines = lines.select("upload_id", "rec_no", F.regexp_replace("_text", r"\r\z", "").alias("_text")).where(
        ~F.col("_text").rlike(r"^\s*$")
    )
    return with_parsed_json(lines, "_text", "record").select("upload_id", "rec_no", "record").withColumn(
        "reason", F.when(F.col("record").isNull(), F.lit("bad_json"))
    )


def _records_of_bodies(files: DataFrame) -> DataFrame:
    """Cut files (upload_id, encoding, body) that are one JSON array each into their records."""
    # An array body is cut into its records first, so its size has no limit but a string's.
    bodies = with_json_items(files.where(F.col("encoding").isin("array", "multiline")).select("upload_id", "body"), "body", "_items")
    entry = lambda no, text, reason: F.struct(no.cast("int").alias("rec_no"), text.cast("string").alias("_text"), reason.cast("string").alias("reason"))
    entries = F.transform("_items", lambda text, no: entry(no, F.coalesce(text, F.lit("null")), F.lit(None)))
    bad_body = F.array(entry(F.lit(-1), F.lit(None), F.lit("bad_body")))
    array_records = bodies.select("upload_id", F.explode(F.coalesce(entries, bad_body)).alias("_r")).select("upload_id", "_r.*")
    parsed = F.coalesce(F.try_parse_json("_text"), F.col("_text").cast("variant"))
    from_arrays = array_records.select("upload_id", "rec_no", F.explode(F.array(parsed)).alias("record"), "reason")

    unknown = files.where(~F.col("encoding").isin("lines", "array", "multiline")).select(
        "upload_id", F.lit(-1).alias("rec_no"), F.lit(None).cast("variant").alias("record"), F.lit("unknown_encoding").alias("reason")
    )
    return from_arrays.unionByName(unknown)


def _judged_records(records: DataFrame) -> DataFrame:
    """Give parsed records that aren't valid vectors the reason ``bad_record``."""
    rec = F.col("record")
    emb = field(rec, "embedding", "array<variant>")
    valid = (
        is_integer(field(rec, "id"))
        & F.coalesce(F.size(emb) > 0, F.lit(False))
        & F.coalesce(F.forall(emb, lambda x: is_number(x)), F.lit(False))
    )
    return records.select(
        "upload_id",
        F.col("rec_no").cast("int"),
        "record",
        F.coalesce(F.col("reason"), F.when(~valid, F.lit("bad_record"))).alias("reason"),
    )


def decoded_vectors(files: DataFrame | None, records: DataFrame | None = None) -> DataFrame:
    """Valid records as ``upload_id, vec_id, embedding``."""
    recs = (records if records is not None else upload_records(files)).where(F.col("reason").isNull())
    return recs.select(
        "upload_id",
        field(F.col("record"), "id", "bigint").alias("vec_id"),
        field(F.col("record"), "embedding", "array<double>").alias("embedding"),
    )


def rejected_records(files: DataFrame | None, records: DataFrame | None = None) -> DataFrame:
    """The quarantine: unparsable lines, invalid records and unparsable bodies, with the reason."""
    recs = (records if records is not None else upload_records(files)).where(F.col("reason").isNotNull())
    return recs.select("upload_id", "rec_no", F.to_json("record").alias("record"), "reason")


def upload_similar_pairs(files: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    return pairs_per_upload(decoded_vectors(files), threshold, k)


def folder_similar_pairs(spark: SparkSession, folder: str, out_dir: str, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """The first k pairs above ``threshold`` over all vector files in ``folder`` taken as one dataset.

    Also writes the result document, and the rejected lines, records and files with their upload and
    reason under ``quarantine``. Files are read and parsed once.
    """
    from pyspark import StorageLevel

    records = stored_records(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_records(None, records).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        best = similar_pairs(decoded_vectors(None, records), threshold, k)
        return write_pairs_with_document(best, out_dir, pair_order()).orderBy(*pair_order())
    finally:
        records.unpersist()


def serve_uploads(files: DataFrame, out_dir: str, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """Score every upload, write one result document per upload and quarantine bad records.

    Documents, pairs and rejects are partitioned by upload. An upload without pairs or rejects stores an
    empty row, so that a rerun replaces whatever it had before. Returns the stored pairs.
    """
    from pyspark import StorageLevel

    spark = files.sparkSession
    pairs_path = os.path.join(out_dir, "pairs")
    # Bodies are decoded once and kept (memory, spilling to disk) for the pairs and the quarantine.
    records = upload_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pairs = pairs_per_upload(decoded_vectors(files, records), threshold, k)
        uploads = files.select("upload_id").distinct()
        replace_partitions(uploads.join(pairs, "upload_id", "left"), pairs_path, ["upload_id"])
        rejects = uploads.join(rejected_records(files, records), "upload_id", "left")
        replace_partitions(rejects, os.path.join(out_dir, "quarantine"), ["upload_id"])
    finally:
        records.unpersist()
    stored = spark.read.schema(STORED_PAIRS).parquet(pairs_path).where("pos IS NOT NULL").join(uploads, "upload_id", "left_semi")
    docs = pack_document(stored, ["upload_id"], json_cells("id", "id2", "score"))
    documents = uploads.join(docs, "upload_id", "left").select(
        "upload_id", F.coalesce("document", F.lit(EMPTY_DOCUMENT)).alias("document")
    )
    replace_partitions(documents, os.path.join(out_dir, "documents"), ["upload_id"], fmt="text")
    return stored.select("upload_id", "id", "id2", "score", "pos")
