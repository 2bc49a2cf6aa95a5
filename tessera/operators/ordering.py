"""Ordering operators: top-k, rank with ties, global gapless index and positional zip.

None of them moves the whole table into one task: top-k plans as ``TakeOrderedAndProject``
(each partition keeps its own k first), ranks with ties are found on those k rows and joined back, and
the global index numbers rows inside ranges and adds each range's
offset from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in the given total order."""
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, k: int, score: str, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending score (1 + rows with a strictly greater score) is at most k.

    Only the first k rows are ranked, in one task. All rows then take the rank of their score, so any
    number of ties stays spread out. ``df`` is read twice; checkpoint it first if it is costly.
    Rows with a NULL score have no rank.
    """
    first = top_k(df.select(score).where(F.col(score).isNotNull()), k, [F.desc(score)])
    ranked = first.select(F.col(score).alias("_score"), F.rank().over(Window.orderBy(F.desc(score))).alias(rank_col)).distinct()
    return df.join(F.broadcast(ranked), F.col(score) == F.col("_score")).drop("_score")


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """The first k rows of every group, numbered from 1 in ``pos_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= k)


def with_range_offsets(df: DataFrame, range_col: str, local_index: str, out_col: str = "idx") -> DataFrame:
    """Global 0-based index in (range_col, local_index) order, for rows numbered 0.. within each range.

    The ranges are counted in one aggregation; their running offsets are computed over that small
    table (one row per range) and joined back, so the rows themselves are never sorted globally.
    """
    sizes = df.groupBy(range_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(range_col, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return df.join(offsets, range_col).withColumn(out_col, (F.col("_offset") + F.col(local_index)).cast("long")).drop("_offset")


def with_row_index(df: DataFrame, range_col: Column, order: Sequence[Column], out_col: str = "idx") -> DataFrame:
    """A gapless 0-based index in the order (range_col, *order), without a single-partition sort.

    ``range_col`` must not decrease along ``order`` (for example a date, a coarse bucket of the
    order key, or a file name); rows are numbered inside each range with ``row_number`` and shifted
    by the number of rows in earlier ranges. A range is numbered by one task, so ranges should be
    fine enough to stay small.
    """
    staged = df.withColumn("_range", range_col)
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    numbered = staged.withColumn("_local", local)
    return with_range_offsets(numbered, "_range", "_local", out_col).drop("_range", "_local")


def zip_by_position(left: DataFrame, right: DataFrame, idx: str = "idx") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` by a 0-based index column.

    Both sides must carry the same index values 0..n-1. When their row counts differ the job fails
    with an error at execution and returns no rows.
    """
    l_cols = [c for c in left.columns if c != idx]
    r_cols = [c for c in right.columns if c != idx]
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{idx}") == F.col(f"r.{idx}"), "full_outer")
    missing = F.col(f"l.{idx}").isNull() | F.col(f"r.{idx}").isNull()
    checked = F.when(missing, F.raise_error(F.lit("zip_by_position: the two sides differ in length"))).otherwise(
        F.coalesce(F.col(f"l.{idx}"), F.col(f"r.{idx}"))
    )
    return joined.select(
        checked.cast("long").alias(idx),
        *[F.col(f"l.{c}").alias(c) for c in l_cols],
        *[F.col(f"r.{c}").alias(c) for c in r_cols],
    )
