"""Run a user's Python function on every record, in Arrow batches rather than row by row.

For logic with no built-in expression. Each task streams its partition through ``mapInArrow``
in batches; the function sees one record's values at a time, and its results become the listed
output columns. Prefer column expressions where they exist: they stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_records(
    df: DataFrame,
    fn: Callable[..., tuple],
    inputs: Sequence[str],
    outputs: T.StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn(*values)`` to every record; it returns one value per field of ``outputs``.

    ``keep`` columns are passed through unchanged in front of the outputs.
    """
    keep = list(keep)
    inputs = list(inputs)
    schema = T.StructType([df.schema[c] for c in keep] + list(outputs.fields))
    names = [f.name for f in outputs.fields]

    arrow_types = [to_arrow_type(f.dataType) for f in outputs.fields]

    def run(batches):
        for batch in batches:
            results = [fn(*values) for values in zip(*(batch.column(c).to_pylist() for c in inputs))]
            made = [pa.array([r[i] for r in results], kind) for i, kind in enumerate(arrow_types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, names=keep + names)

    return df.select(*dict.fromkeys(keep + inputs)).mapInArrow(run, schema)
