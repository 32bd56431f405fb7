"""Small helpers for functions that Spark runs over Arrow batches.

Arrow keeps every column as it is; pandas would turn integers with NULLs into floats.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa


def with_column(batch: pa.RecordBatch, name: str, values: Iterable, kind: pa.DataType) -> pa.RecordBatch:
    """``batch`` with a column replaced, or added at the end."""
    column = pa.array(values, kind)
    at = batch.schema.get_field_index(name)
    return batch.append_column(name, column) if at < 0 else batch.set_column(at, name, column)


def unused_name(columns: Iterable[str], name: str) -> str:
    """``name``, led by as many underscores as it takes to clash with no column."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
