"""Runnable jobs of the ride-booking warehouse.

Every job is a function ``(spark, tables_dir) -> DataFrame``: it reads the
source tables stored as Parquet in ``tables_dir`` (``ride_bookings.parquet``,
``location_zones.parquet`` and so on), runs one piece of the warehouse's
work on Spark and returns the result as a DataFrame.  Modules group the jobs
by area: reports, checks, scalar rules, relational operators, models, CSV
loading, pipelines, streaming and context retrieval.
"""
