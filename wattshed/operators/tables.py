"""Small DataFrame helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.errors import DataCheckError
from wattshed.functions.stats import alias_columns

# Label for a rolled-up grouping column in subtotal rows.
ALL = "(all)"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_partitions`` partitions. Pass 0 to let Spark choose the number."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column.

    Unlike ``dropna``, per-column predicates are pushed down into scans and joins, and keep planning fast on wide tables.
    """
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in df.columns))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in a single scan, returning one row."""
    return df.agg(
        *alias_columns(
            {name: F.count_if(condition) for name, condition in conditions.items()}
        )
    )


def unpivot_metrics(metrics: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Unpivot one wide row of metrics into one (name, value) row per metric."""
    return metrics.unpivot([], metrics.columns, name_col, value_col)


def require_zero_counts(counts: Mapping[str, int], subject: str) -> None:
    """Raise ``DataCheckError`` listing the non-zero counts, if there are any."""
    violations = {name: count for name, count in counts.items() if count}
    if violations:
        raise DataCheckError(f"{subject} failed its checks: {violations}")


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side results, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
