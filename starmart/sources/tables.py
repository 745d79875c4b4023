"""Source tables stored as Parquet in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one source table, with a declared schema when one is given.

    A declared schema is never inferred from the data, so a file that lacks
    a column or holds it with another type fails the read instead of
    silently changing the warehouse's types.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
