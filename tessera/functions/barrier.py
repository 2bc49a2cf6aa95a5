"""A plan barrier that keeps computed columns from being recomputed inside later expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-element ``explode``.

    The optimizer pushes filters through projections by substituting each column's expression,
    so a filter on a costly derived column (a parse, a classification) would evaluate that
    expression again, and large substitutions can outgrow code generation. It cannot push a
    filter on generated columns below a ``Generate`` node, so the columns are computed once.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_fenced")).select("_fenced.*")
