"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import shared_folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/starmart/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that differ between two evaluations (row numbers) stay fixed.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, label: str, name: str) -> DataFrame:
    """``df`` stored with a row number of its own for each row in column ``name``.

    The number tells repeated rows and rows without an id apart.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label)
