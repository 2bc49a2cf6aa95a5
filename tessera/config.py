"""Where jobs keep what they write, and the session settings they rely on.

Jobs that persist state (appended tables, quarantines, snapshots, stream checkpoints) write under an
output root. It is read from the session setting ``spark.tessera.output.dir`` and falls back to the
session's warehouse folder, which on a cluster is shared storage. Lineage is cut with
``DataFrame.checkpoint`` in the folder named by ``spark.checkpoint.dir``; a folder under the output
root is used only when the session names none.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tessera.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tessera")
    return root.removeprefix("file:")


def dataset_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder a job keeps its output and state in, for one input folder."""
    return os.path.join(output_root(spark), job, dataset_key(source))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def default_parallelism(spark: SparkSession) -> int:
    """Number of tasks that keeps every core busy for CPU-heavy stages."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
