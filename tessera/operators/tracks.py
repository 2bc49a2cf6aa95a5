"""Consecutive rows of an entity's track, without sending a whole track to one task.

``Window.partitionBy(entity).orderBy(time)`` puts every row of an entity in one task, so a vehicle
holding a large share of the feed becomes a straggler. Here the window runs per (entity, time
bucket) instead, and the one pair per bucket boundary that it misses (the last row of a bucket and
the first row of the entity's next non-empty bucket) is recovered from a small table with one row
per (entity, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def successive(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """Each row with the row before it in ``order`` within its ``entity``.

    ``bucket`` must not decrease along ``order`` (for example the hour of the first order column),
    and ``order`` must not be NULL. Returns ``entity``, ``prefix + c`` for the earlier row and
    ``c`` for the later row, for every c in ``order`` and ``carry``. The first row of each entity
    has no predecessor and gives no row.
    """
    cols = list(dict.fromkeys([*order, *carry]))
    staged = df.select(entity, *cols, bucket.alias("_b"))

    within = Window.partitionBy(entity, "_b").orderBy(*order)
    inner = staged.select(
        entity,
        *[F.lag(c).over(within).alias(prefix + c) for c in cols],
        *cols,
        F.row_number().over(within).alias("_rn"),
    ).where(F.col("_rn") > 1).drop("_rn")

    packed = F.struct(*[F.col(c) for c in cols])
    edges = staged.groupBy(entity, "_b").agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    across = Window.partitionBy(entity).orderBy("_b")
    stitched = (
        edges.select(entity, F.lag("_last").over(across).alias("_prev"), "_first")
        .where(F.col("_prev").isNotNull())
        .select(
            entity,
            *[F.col("_prev")[c].alias(prefix + c) for c in cols],
            *[F.col("_first")[c].alias(c) for c in cols],
        )
    )
    return inner.unionByName(stitched)
