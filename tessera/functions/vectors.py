"""Column expressions over embeddings stored as ``array<double>``.

All of these are Catalyst expressions (higher-order functions over arrays), so they run inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_size(vec) -> Column:
    """Length of the embedding; NULL for a NULL embedding."""
    v = _col(vec)
    return F.when(v.isNotNull(), F.size(v))


def elements_finite(vec) -> Column:
    """True when no element is NULL, NaN or infinite (an empty array passes)."""
    return F.forall(
        _col(vec), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))
    )


def has_null_element(vec) -> Column:
    return F.exists(_col(vec), lambda x: x.isNull())


def has_non_finite_element(vec) -> Column:
    return F.exists(_col(vec), lambda x: F.isnan(x) | (F.abs(x) == F.lit(INF)))


def scorable(id_col, vec) -> Column:
    """A row takes part in pair scoring: it has an id and a fully finite embedding."""
    v = _col(vec)
    return _col(id_col).isNotNull() & v.isNotNull() & elements_finite(v)


def dot(a, b) -> Column:
    """Dot product summed left to right in double; 0 for empty arrays. Not normalised."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def self_dot(vec) -> Column:
    """Sum of squared elements, left to right; NULL when the array or an element is NULL."""
    v = _col(vec)
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def norm(vec) -> Column:
    return F.sqrt(self_dot(vec))


def dot_ml(a, b) -> Column:
    """Dot product of two ML vector columns, through their arrays; no Python function involved."""
    from pyspark.ml.functions import vector_to_array

    return dot(vector_to_array(_col(a)), vector_to_array(_col(b)))
