"""Parquet tables with schema and layout metadata stored in a sidecar file.

Nearly all operations on readings are keyed by building. When ``spark.wattshed.buckets`` is set, tables that opt in
are bucketed by building, so per-building windows, aggregations and joins need no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.sources.folders import Folder

BUCKETS_SETTING = "spark.wattshed.buckets"
BUCKET_KEY = "building_id"
LAYOUT_FILE = "_layout.json"
COMPRESSION = "zstd"


def get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, "0"))


def write_table(
    df: DataFrame,
    path: str,
    by_building: bool = False,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, Any] | None = None,
    default_buckets: int = 0,
) -> DataFrame:
    """Write ``df`` to a new directory and read it back. ``properties`` are saved in the table metadata."""
    spark = df.sparkSession
    partition_cols = list(partition_by)
    num_buckets = (
        (get_bucket_count(spark) or default_buckets)
        if by_building and BUCKET_KEY in df.columns
        else 0
    )
    if num_buckets:
        with _temporary_catalog_table(spark) as table_name:
            df.repartition(num_buckets, BUCKET_KEY).write.bucketBy(
                num_buckets, BUCKET_KEY
            ).saveAsTable(
                table_name,
                format="parquet",
                partitionBy=partition_cols,
                path=path,
                compression=COMPRESSION,
            )
    else:
        df.write.parquet(path, partitionBy=partition_cols, compression=COMPRESSION)
    layout = {
        "schema": df.schema.jsonValue(),
        "buckets": num_buckets,
        "properties": properties or {},
    }
    Folder(spark, path).create_text(LAYOUT_FILE, json.dumps(layout))
    return _open(spark, path, df.schema, num_buckets)


def read_table(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read a table from one or more directories that share a schema."""
    layout = _layout(spark, path)
    schema = StructType.fromJson(layout["schema"])
    if extra_paths:
        return spark.read.schema(schema).parquet(path, *extra_paths)
    return _open(spark, path, schema, layout["buckets"])


def read_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(_layout(spark, path)["schema"])


def read_properties(spark: SparkSession, path: str) -> dict[str, Any]:
    return _layout(spark, path).get("properties", {})


def _layout(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(Folder(spark, path).read_text(LAYOUT_FILE))


def _open(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    if not num_buckets:
        return spark.read.schema(schema).parquet(path)
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"wattshed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
