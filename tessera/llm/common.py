"""Shared pieces of the corpus operators: folders for intermediate tables, text columns, Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import ensure_checkpoint_dir

#: Bytes of text that a task works on at once; a longer text is worked on alone.
SLICE_BYTES = 500_000


def text_of(name: str = "text") -> Column:
    """The text column as a string, NULL as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can read: ``spark.checkpoint.dir``, or the library's own if unset."""
    return spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a read and not the work before it, and leaves both
    sides of a later join as plain scans, which adaptive execution can split when a key is hot.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a ``text`` column into runs of rows with at most ``SLICE_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers are kept for later tasks


def strings(column: pa.StringArray) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()
