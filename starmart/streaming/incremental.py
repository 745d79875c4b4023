"""Stream arriving booking extracts through bronze, silver and gold.

Each arrival is a folder of Parquet files, announced by one small file of its
own once it is complete (:func:`announce_arrival`).  The stream reads the
announcements, oldest first, and ``foreachBatch`` runs the batch pipeline
(:func:`starmart.plans.rides.pipelines.apply_batch`) on the whole folder, so
that the strict per-layer high-water marks never part an arrival's files.

Progress lives in the checkpoint: which arrivals have been taken and which
micro-batches committed.  ``foreachBatch`` is at-least-once, so a
micro-batch interrupted part way (say after bronze) runs again after a
restart.  That is harmless: every layer reads its own mark before writing,
so bronze finds nothing new while silver and gold catch up, and all three
layers run for every micro-batch, empty or not.  No state store is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.rides import pipelines
from starmart.plans.warehouse import Warehouse


ARRIVAL_SCHEMA = "arrival long, path string"


def announce_arrival(spark: SparkSession, announcements: str, arrival: int, path: str) -> None:
    """Tell streams on the folder ``announcements`` that the extract in folder ``path`` is complete."""
    row = spark.createDataFrame([(arrival, path)], ARRIVAL_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(announcements)


def start_incremental_load(
    spark: SparkSession,
    announcements: str,
    schema: T.StructType,
    wh: Warehouse,
    checkpoint: str,
    lookups: Callable[[], Mapping[str, DataFrame]],
    available_now: bool = True,
    after_bronze: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the stream; returns the running query.

    The announced folders hold Parquet extracts with the booking source
    ``schema``.  ``lookups`` returns the current lookup extracts for each
    arrival.  With ``available_now`` the query processes what has arrived,
    one arrival per micro-batch, and stops.
    ``after_bronze(batch_id)`` is called between the bronze and silver
    steps (a hook for operational checks).
    """
    arrivals = (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("latestFirst", "false")
        .parquet(announcements)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        bwh = wh.bind(batch.sparkSession)
        for arrival in batch.orderBy("arrival").collect():
            bwh.create_layers()
            extract = batch.sparkSession.read.schema(schema).parquet(arrival["path"])
            pipelines.bronze_incremental_load(bwh, extract, dict(lookups()))
            if after_bronze is not None:
                after_bronze(batch_id)
            pipelines.refresh_silver(bwh)
            pipelines.refresh_gold(bwh)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
