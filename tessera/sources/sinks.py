"""Writers: result documents, idempotent appends, partitioned snapshots, JSON and JDBC.

Appends that must survive retries are written with dynamic partition overwrite: each write
replaces exactly the partitions (feed files, dates, stamps) its rows belong to, so writing the same
rows again leaves one copy. Spark's commit protocol stages the files and moves whole partitions at
job commit, so a job that dies half-way leaves the previous partitions as they were.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPTY_DOCUMENT = '{"data":[]}'


def json_cells(*cols: str) -> Column:
    """A JSON array of the given columns; integers stay integers (no ``.0``), doubles round-trip."""
    return F.to_json(F.array(*[F.col(c).cast("variant") for c in cols]))


def pack_document(rows: DataFrame, group: Sequence[str], cells: Column, pos: str = "pos") -> DataFrame:
    """``{"data": [cell, ...]}`` per group, cells in ``pos`` order. Groups must be bounded in size."""
    packed = rows.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct(F.col(pos), cells.alias("cell")))).alias("_cells"))
    body = F.concat(F.lit('{"data":['), F.array_join(F.transform("_cells", lambda c: c["cell"]), ","), F.lit("]}"))
    return packed.select(*group, body.alias("document"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column DataFrame of JSON text as a single file in ``path``."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def write_pairs_with_document(pairs: DataFrame, out_dir: str, order: Sequence[Column]) -> DataFrame:
    """Store a bounded ranked pair list and its JSON result document; return the stored pairs.

    The pairs are computed once and written as Parquet; the document ``{"data": [[id, id2,
    score], ...]}`` is built from that copy, in ``order``, and replaces the previous one.
    """
    spark = pairs.sparkSession
    pairs_path = os.path.join(out_dir, "pairs")
    pairs.write.mode("overwrite").parquet(pairs_path)
    stored = spark.read.parquet(pairs_path)
    numbered = stored.withColumn("pos", F.row_number().over(Window.orderBy(*order))).withColumn("_all", F.lit(0))
    docs = pack_document(numbered, ["_all"], json_cells("id", "id2", "score"))
    base = spark.range(1).select(F.lit(0).alias("_all"))
    doc = base.join(docs, "_all", "left").select(F.coalesce("document", F.lit(EMPTY_DOCUMENT)).alias("document"))
    write_document(doc, os.path.join(out_dir, "document"))
    return stored


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it has rows for.

    The rebalance hint lets adaptive execution group rows by partition value into files of a
    sensible size: small values share a task (few files per folder), while a value holding a
    large share of the rows is split over several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Store a dataset as JSON lines at ``path``, replacing the previous one."""
    df.write.mode("overwrite").json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Append (or otherwise write) rows to a database table over JDBC, one transaction per task."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties)
