"""Shared plumbing of the jobs: where scratch warehouses live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starmart.plans.warehouse import Warehouse


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised intermediate data.

    Read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage; every executor and a restarted driver can see it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return folder.rstrip("/")


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse under the shared folder, private to one run.

    Its databases carry a unique prefix so that runs never collide in the
    session catalog.  The tables are kept: DataFrames returned by a job read
    them lazily.
    """
    run = uuid.uuid4().hex[:10]
    wh = Warehouse(spark, f"{shared_folder(spark)}/starmart/{label}-{run}", prefix=f"{label}_{run}_")
    wh.create_layers()
    return wh
