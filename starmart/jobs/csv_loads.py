"""Jobs reading the raw booking CSV part files, held as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import scratch_warehouse
from starmart.plans.rides import source_load
from starmart.sources.tables import read_source


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "booking_csv_lines")


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every booking line that converts; the rest are quarantined.

    Lines are parsed once into ``bronze.booking_lines`` of a fresh warehouse,
    with their verdict; loaded rows and the quarantine
    (``bronze.booking_line_rejects``: file, line number, text and reason)
    are then routed from the stored verdict.  Filtering the unparsed plan on
    the verdict instead would make Spark push the filter below the parsing
    and evaluate the field split once per referenced field.
    """
    lines = _lines(spark, tables_dir)
    wh = scratch_warehouse(spark, "typed_scan")
    wh.overwrite(source_load.typed_lines(lines, keep_text=True), "bronze", "booking_lines")
    stored = wh.read("bronze", "booking_lines")
    rejects = stored.where(F.col("reject_reason").isNotNull()).select("file_name", "line_no", "text", "reject_reason")
    wh.overwrite(rejects, "bronze", "booking_line_rejects")
    return stored.where(F.col("reject_reason").isNull()).drop("reject_reason", "text")


def csv_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part file: data lines, lines that load and lines rejected; a file with a header only has none."""
    lines = _lines(spark, tables_dir)
    reason = F.col("reject_reason")
    verdicts = source_load.typed_lines(lines).select("file_name", reason.isNull().cast("int").alias("loaded"))
    files = lines.select("file_name", F.lit(None).cast("int").alias("loaded"))
    return verdicts.unionByName(files).groupBy("file_name").agg(
        F.count("loaded").alias("data_lines"),
        F.count_if(F.col("loaded") == 1).alias("loaded"),
        F.count_if(F.col("loaded") == 0).alias("rejected"),
    )


def source_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the part files that load whole, in file-name order.

    Every file's verdict and reason go to ``bronze.booking_files`` of a fresh warehouse.
    """
    wh = scratch_warehouse(spark, "source_load")
    rows, verdicts = source_load.load_booking_files(_lines(spark, tables_dir), wh)
    wh.overwrite(verdicts, "bronze", "booking_files")
    return rows
