"""Relational tables over JDBC.

The connection URL, driver class and credentials always come from the caller. A plain
JDBC read is a single task, so large tables should be read in parallel slices: either
a numeric ``partition_column`` with bounds, or explicit ``predicates`` (one slice per
predicate, for tables keyed by text such as a session hash).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (``schema.table`` allowed); column types come from the database.

    With ``partition_column`` every slice reads a stride of the bounds; rows outside the
    bounds still land in the first or last slice, so no row is lost. With ``predicates``
    each predicate becomes one slice and the caller must make them cover every row once.
    """
    props = {"fetchsize": str(fetch_size)}
    props.update(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def hash_slice_predicates(column: str, slices: int) -> list[str]:
    """Predicates that split a table keyed by lower-case hex text into ``slices`` even parts."""
    return key_slice_predicates(column, [f"{(i << 32) // slices:08x}" for i in range(1, slices)])


def key_slice_predicates(column: str, bounds: list[str]) -> list[str]:
    """Predicates for the key ranges between ascending ``bounds``, one more than there are bounds.

    Every key, whatever its text, is in exactly one range; the last one also has NULL.
    """
    quoted = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
    if not quoted:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(quoted, quoted[1:])]
    return [f"{column} < {quoted[0]}", *inner, f"{column} >= {quoted[-1]} OR {column} IS NULL"]
