"""starmart: build and incrementally maintain star-schema warehouses on Spark.

The package is organised by role:

* ``starmart.functions`` - Column expressions (cleaning, parsing, hash keys,
  calendar parts).  Everything is a built-in Spark expression, so it runs
  inside whole-stage code generation.
* ``starmart.sources`` - readers: Parquet source tables, CSV files and CSV
  lines, JDBC.
* ``starmart.operators`` - reusable DataFrame operators: high-water marks,
  upserts, anti joins, key lookups, aggregates, data checks and context
  retrieval.
* ``starmart.plans`` - the warehouse catalog (layers of tables) and the
  ride-booking pipeline assembled from the operators.
* ``starmart.streaming`` - the same pipeline driven by Structured Streaming.
* ``starmart.jobs`` - runnable jobs, each taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
