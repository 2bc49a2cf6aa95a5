"""User-defined aggregates in two phases: partial states per partition, then a merge per key.

An :class:`AggregateSpec` names a zero state, a ``partial`` function that folds one key's values of
one partition into a state, and a ``merge`` function that combines states. Phase one runs in
``mapInArrow`` and emits at most one state per key per partition, so even a key holding a third
of all rows reaches phase two as a handful of states; phase two is ``groupBy(key).applyInArrow``.
The merge must be associative and commutative with the zero as identity, so the result does not
depend on how rows are split.

Whole numbers reach ``partial`` as 64-bit integers and other numbers as doubles, with a mask of the
NULL ones. States are doubles, or 64-bit integers where ``state_type`` is ``LongType``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class AggregateSpec:
    zero: tuple
    partial: Callable[[np.ndarray, np.ndarray], tuple]  # (values, is_null) -> state
    merge: Callable[[np.ndarray], tuple]  # states as rows of a 2-D array -> state
    state_type: T.DataType = T.DoubleType()


def sum_count_spec() -> AggregateSpec:
    """State (sum, count) of the non-NULL values, starting from (0, 0)."""

    def partial(values, is_null):
        kept = values[~is_null]
        return (float(np.sum(kept, dtype=np.float64)), float(len(kept)))

    def merge(states):
        return (float(np.sum(states[:, 0])), float(np.sum(states[:, 1])))

    return AggregateSpec(zero=(0.0, 0.0), partial=partial, merge=merge)


def fold_spec(zero: float, op: Callable[[np.ndarray], float], state_type: T.DataType = T.DoubleType()) -> AggregateSpec:
    """A fold with one operator for both phases; ``op`` reduces a 1-D array and must be associative.

    With ``LongType`` states and a whole-number zero, whole numbers stay exact.
    """
    start = np.asarray([zero], dtype=_state_dtype(state_type))

    def partial(values, is_null):
        return (op(np.concatenate([start, values[~is_null].astype(start.dtype)])),)

    def merge(states):
        return (op(np.concatenate([start, states[:, 0]])),)

    return AggregateSpec(zero=(zero,), partial=partial, merge=merge, state_type=state_type)


def _state_dtype(state_type: T.DataType) -> type:
    return np.int64 if isinstance(state_type, T.LongType) else np.float64


def aggregate_by_key(df: DataFrame, key: str, value: str, spec: AggregateSpec) -> DataFrame:
    """Run ``spec`` per value of ``key``; returns ``key`` and ``state_0 .. state_{s-1}``."""
    names = [f"state_{i}" for i in range(len(spec.zero))]
    dtype = _state_dtype(spec.state_type)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), *[T.StructField(n, spec.state_type) for n in names]])
    whole = isinstance(df.schema[value].dataType, T.IntegralType)
    number = F.col(value).cast("long" if whole else "double")
    staged = df.select(key, F.coalesce(number, F.lit(0)).alias("_v"), F.col(value).isNull().alias("_null"))

    def partial_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            keys = batch.column(0).dictionary_encode(null_encoding="encode")
            codes = keys.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            values = batch.column(1).to_numpy()[order]
            is_null = batch.column(2).to_numpy(zero_copy_only=False)[order]
            ends = np.cumsum(np.bincount(codes, minlength=len(keys.dictionary)))
            for k, start, end in zip(keys.dictionary.to_pylist(), [0, *ends[:-1]], ends):
                acc.setdefault(k, []).append(spec.partial(values[start:end], is_null[start:end]))
        if acc:
            states = np.asarray([spec.merge(np.asarray(found, dtype=dtype)) for found in acc.values()], dtype=dtype)
            yield pa.RecordBatch.from_arrays([pa.array(list(acc), key_type), *[pa.array(c) for c in states.T]], names=[key, *names])

    def final_state(table: pa.Table) -> pa.Table:
        states = np.column_stack([table.column(n).to_numpy() for n in names])
        merged = np.asarray(spec.merge(np.vstack([np.asarray([spec.zero], dtype=dtype), states])), dtype=dtype)
        return pa.table([table.column(key).slice(0, 1), *[pa.array([m]) for m in merged]], names=[key, *names])

    return staged.mapInArrow(partial_states, schema).groupBy(key).applyInArrow(final_state, schema)
