"""A layered warehouse of Parquet tables in the Spark catalog.

Each layer (``bronze``, ``silver``, ``gold``) is a catalog database whose
files live under ``<location>/<layer>.db``; tables are managed Parquet
tables and models that store nothing are catalog views.  Everything goes
through ``spark.table`` / ``saveAsTable`` / SQL DDL, so the same code runs
against a session's in-memory catalog or a shared metastore.

``prefix`` namespaces the databases (``<prefix>bronze`` …) so that several
warehouses can live in one session without colliding.

Writes are Spark jobs with task-level commit, so a lost executor only
re-runs its tasks.  A table cannot be overwritten by a query that reads it,
so upserts first write the merged rows to a staging table in the same layer
(a materialised cut of the lineage on shared storage), then replace the
target from it and drop the staging table.  Whole partitions are not copied:
the target takes over the staged files.  A property of the staging table
says how to finish; if a run stops part way, :meth:`Warehouse.create_layers`
of the next one repeats the replacement before anything reads the target.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.incremental import merge_upsert, new_keys, schema_sync
from starmart.operators.joins import possible_matches

LAYERS = ("bronze", "silver", "gold")
_PENDING = "starmart.pending"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Hash keys are long and hardly compress as text, unless a dictionary holds
# each distinct one once: the keys of all seconds of the day take 6 MB.
_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}

# A task writes up to so many partitions side by side.  Without this Spark sorts
# all rows by partition first, and wide ones (long hash keys) spill to disk.
_SIDE_BY_SIDE = ("spark.sql.maxConcurrentOutputFileWriters", "64")

# An upsert of more rows first sorts out the stored keys that it cannot hold, and its own that are new.
_MANY = 20_000


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def one_of(column: str, values: Sequence) -> Column:
    """Whether a column has one of the values, among which None stands for NULL."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


class Change(NamedTuple):
    """What a write did: the partitions it rewrote and by how many rows the table grew."""

    partitions: list
    added: int


class Warehouse:
    """Catalog databases for the layers of one warehouse.

    The session gets ``spark.sql.maxConcurrentOutputFileWriters`` unless it has
    a value of its own, so that writes by partition need no sort.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "", layers: Sequence[str] = LAYERS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix
        self.layers = tuple(layers)
        if spark.conf.get(_SIDE_BY_SIDE[0]) == "0":
            spark.conf.set(*_SIDE_BY_SIDE)

    def bind(self, spark: SparkSession) -> "Warehouse":
        """The same warehouse seen through another session.

        Structured Streaming runs ``foreachBatch`` in a clone of the session
        whose table cache is its own; reads and writes inside a micro-batch
        must go through that session to see each other.
        """
        return Warehouse(spark, self.location, self.prefix, self.layers)

    def refresh(self, layer: str, table: str) -> None:
        """Forget cached file listings of a table written by another session."""
        if self.exists(layer, table):
            self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")

    # ----------------------------------------------------------------- names
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        """Quoted ``database.table`` name for SQL text and ``spark.table``."""
        return f"{_quote(self.database(layer))}.{_quote(table)}"

    # ---------------------------------------------------------------- layers
    def create_layers(self, layers: Iterable[str] | None = None) -> None:
        """Create the layer databases that do not exist yet and finish writes that a stopped run left."""
        for layer in layers or self.layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} "
                f"LOCATION '{self.location}/{layer}.db'"
            )
            for row in self.spark.sql(f"SHOW TABLES IN {_quote(self.database(layer))} LIKE '_staging_*'").collect():
                self._finish(layer, row["tableName"].removeprefix("_staging_"))

    def tables(self, layer: str) -> list[tuple[str, bool]]:
        """``(name, is_view)`` of every table and view in a layer."""
        db = self.database(layer)
        if not self.spark.catalog.databaseExists(db):
            return []
        return [
            (t.name, t.tableType == "VIEW")
            for t in self.spark.catalog.listTables(db)
            if not t.isTemporary
        ]

    def reset(self, layers: Iterable[str] | None = None, drop: bool = False) -> None:
        """Make the next run a full build.

        Missing layers are created.  Tables are emptied with ``TRUNCATE``
        (keeping their definitions) or, with ``drop``, the layers are dropped
        and recreated.  Views store no rows and are kept.  Running it twice
        is harmless.
        """
        layers = list(layers or self.layers)
        if drop:
            for layer in layers:
                self.spark.sql(f"DROP DATABASE IF EXISTS {_quote(self.database(layer))} CASCADE")
        self.create_layers(layers)
        for layer in layers:
            for name, is_view in self.tables(layer):
                if not is_view:
                    self.spark.sql(f"TRUNCATE TABLE {self.qualified(layer, name)}")

    # ---------------------------------------------------------------- tables
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def read_if_exists(self, layer: str, table: str) -> DataFrame | None:
        return self.read(layer, table) if self.exists(layer, table) else None

    def read_filled(self, layer: str, table: str) -> DataFrame | None:
        """The table, or None if it is missing or has no rows (as after a reset)."""
        df = self.read_if_exists(layer, table)
        return None if df is None or df.isEmpty() else df

    def newest(self, layer: str, table: str, partition_by: str) -> DataFrame | None:
        """The rows of the greatest partition value, found in the catalog; None for a table without partitions."""
        if self.partitioning(layer, table) != [partition_by]:
            return None
        values = [v for v in self._partition_folders(layer, table) if v is not None]
        return self.read(layer, table).where(F.col(partition_by) == max(values)) if values else None

    def _partition_folders(self, layer: str, table: str) -> dict[str | None, str]:
        """The partitions of a table with one partition column: value as text, None for NULL, and name of the folder."""
        names = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, table)}").collect()]
        values = [n.partition("=")[2] for n in names]
        return {None if v == _NULL_PARTITION else unquote(v): n for v, n in zip(values, names)}

    def _write(self, df: DataFrame, layer: str, table: str, mode: str, partition_by: Sequence[str] | None = None) -> int:
        obs = Observation(f"rows_{layer}_{table}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").options(**_FILES).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database(layer)}.{table}")
        self._written(layer, table)
        return int(obs.get["rows"])

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` as plain files beside the layers, read back: computed once, however often it is used."""
        path = f"{self.location}/intermediate/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _written(self, layer: str, table: str) -> None:
        # A frame writes through its own session; make this warehouse's
        # session drop any file listing it cached for the table.
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] | None = None) -> int:
        """Replace the table's rows and schema; returns rows written."""
        return self._write(df, layer, table, "overwrite", partition_by)

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Append rows, creating the table on first use; no deduplication."""
        if self.exists(layer, table):
            target_cols = self.read(layer, table).columns
            obs = Observation(f"append_{layer}_{table}")
            df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
                f"{self.database(layer)}.{table}", overwrite=False
            )
            self._written(layer, table)
            return int(obs.get["rows"])
        return self._write(df, layer, table, "append")

    def truncate_reload(self, df: DataFrame, layer: str, table: str) -> int:
        """Refill a table keeping its definition; an empty input writes nothing.

        The input is aligned to the target's column order.  A missing target
        is created from the input instead, empty or not.  Returns rows written
        (0 when skipped).
        """
        if not self.exists(layer, table):
            return self._write(df, layer, table, "overwrite")
        if df.isEmpty():
            return 0
        target_cols = self.read(layer, table).columns
        obs = Observation(f"reload_{layer}_{table}")
        df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
            f"{self.database(layer)}.{table}", overwrite=True
        )
        self._written(layer, table)
        return int(obs.get["rows"])

    def replace_from(self, df: DataFrame, layer: str, table: str) -> int:
        """Overwrite a table with a frame that may read the table itself.

        The frame is first written to a staging table, which cuts its
        lineage; the target is then replaced from the staging copy and keeps
        its partitioning.
        """
        rows = self._write(df, layer, f"_staging_{table}", "overwrite", self.partitioning(layer, table))
        self._staged(layer, table, None, [])
        return rows

    def partitioning(self, layer: str, table: str) -> list[str]:
        """The columns a table is partitioned by; none for a missing table."""
        if not self.exists(layer, table):
            return []
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database(layer)}.{table}") if c.isPartition]

    def sync_schema(self, layer: str, table: str, model: T.StructType) -> None:
        """Give an existing table the columns of its model, without backfill.

        New columns alone change only the table's definition and read as NULL
        in older rows.  Dropped and retyped columns take a rewrite.
        """
        current = {f.name: f.dataType for f in self.read(layer, table).schema}
        wanted = {f.name: f.dataType for f in model}
        if any(wanted.get(name) != kind for name, kind in current.items()):
            self.replace_from(schema_sync(self.read(layer, table), model), layer, table)
        elif added := [f"{_quote(n)} {k.simpleString()}" for n, k in wanted.items() if n not in current]:
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} ADD COLUMNS ({', '.join(added)})")
            self._written(layer, table)

    def _staged(self, layer: str, table: str, partition_by: str | None, emptied: list) -> None:
        """Note how the complete staging table replaces its target, do so, and drop it."""
        staging = self.qualified(layer, f"_staging_{table}")
        pending = json.dumps([partition_by, [None if v is None else str(v) for v in emptied]]).replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{_PENDING}' = '{pending}')")
        self._finish(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {staging}")

    def _finish(self, layer: str, table: str) -> None:
        """Replace the target, or its partitions, from a complete staging table; repeating it changes nothing."""
        staging = f"_staging_{table}"
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, staging)}").collect()}
        if _PENDING not in properties:
            return
        partition_by, emptied = json.loads(properties[_PENDING])
        if partition_by is None:
            self._write(self.read(layer, staging), layer, table, "overwrite", self.partitioning(layer, staging))
        else:
            self._overwrite_partitions(layer, table, partition_by)
            self._drop_partitions(layer, table, partition_by, emptied)
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, staging)} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING}')")
        self._written(layer, table)

    @staticmethod
    def _partition_spec(partition_by: str, value: str | None) -> str:
        text = "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return f"PARTITION ({_quote(partition_by)} = {text})"

    def _overwrite_partitions(self, layer: str, table: str, partition_by: str) -> None:
        """Let the table's partitions read the staged files instead of their own."""
        staging = self.qualified(layer, f"_staging_{table}")
        folder = next(r["data_type"] for r in self.spark.sql(f"DESCRIBE EXTENDED {staging}").collect() if r["col_name"] == "Location")
        held = self._partition_folders(layer, table)
        for value, name in self._partition_folders(layer, f"_staging_{table}").items():
            spec, place = self._partition_spec(partition_by, value), f"{folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
            change = f"{spec} SET LOCATION" if value in held else f"ADD {spec} LOCATION"
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} {change} '{place}'")

    def _drop_partitions(self, layer: str, table: str, partition_by: str, values: list) -> None:
        for v in values:
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} DROP IF EXISTS {self._partition_spec(partition_by, v)}")

    def upsert(
        self,
        delta: DataFrame,
        layer: str,
        table: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> Change:
        """Merge ``delta`` on ``keys``: replace matches, insert the rest.

        Nothing is deleted; the first run creates the table.  An empty delta
        leaves the table untouched.

        With ``partition_by`` the table is laid out by that column and only
        the partitions the delta touches are rewritten: those its rows go to
        and those holding the rows it replaces (a corrected row can move to
        another partition).  A touched partition left with no rows is
        dropped.  Of untouched partitions only the keys are read, so a batch
        writes what it touches rather than the table.  ``delta`` is written as
        it is dealt out: bring its rows together by partition if it spans many.
        """
        target = self.read_if_exists(layer, table)
        if target is None:
            return self.rebuild(delta, layer, table, partition_by)
        if partition_by is None:
            delta = self.stored(delta, f"delta-{table}")
            if not delta.isEmpty():
                before = target.count()
                return Change([], self.replace_from(merge_upsert(target, delta, keys), layer, table) - before)
            return Change([], 0)
        keys, staging = list(keys), f"_staging_{table}"
        # Partition values are observed while rows are written: one for each
        # partition, never for each row.
        obs = Observation(f"delta_{layer}_{table}")
        writer = self._observed(delta.select(*target.columns), obs, partition_by).write.format("parquet").options(**_FILES)
        # With a path of its own the staging table leaves its files to the target.
        writer = writer.option("path", f"{self.location}/{layer}.partitions/{table}-{uuid.uuid4().hex}")
        writer.mode("overwrite").partitionBy(partition_by).saveAsTable(f"{self.database(layer)}.{staging}")
        arriving, rows = self._parts(obs), obs.get["rows"]
        if not rows:
            self.spark.sql(f"DROP TABLE {self.qualified(layer, staging)}")
            return Change([], 0)
        new = self.read(layer, staging).select(*keys)
        held = target.select(*keys, partition_by)
        if rows > _MANY:
            # Few rows replace stored ones as a rule: only these keys are shuffled, on both sides.
            held = self.stored(possible_matches(held, new, keys), f"possible-{table}")
            new = possible_matches(new, held, keys)
        replaced = self.stored(held.join(new, keys, "left_semi"), f"replaced-{table}")
        leaving = {r[0]: r["count"] for r in replaced.groupBy(partition_by).count().collect()}
        touched = list(arriving | leaving.keys())
        filled = set(arriving)
        if not self._partition_folders(layer, table).keys().isdisjoint(None if v is None else str(v) for v in touched):
            obs = Observation(f"kept_{layer}_{table}")
            kept = new_keys(target.where(one_of(partition_by, touched)), replaced, keys)
            self._observed(kept.select(*target.columns), obs, partition_by).write.insertInto(f"{self.database(layer)}.{staging}")
            filled |= self._parts(obs)
        self._written(layer, staging)
        self._staged(layer, table, partition_by, [v for v in touched if v not in filled])
        return Change(touched, rows - sum(leaving.values()))

    def rebuild(self, df: DataFrame, layer: str, table: str, partition_by: str | None = None) -> Change:
        """Replace a table, or create it, laid out by ``partition_by``; all of its rows count as added."""
        if partition_by is None:
            return Change([], self._write(df, layer, table, "overwrite"))
        obs = Observation(f"parts_{layer}_{table}")
        rows = self._write(self._observed(df, obs, partition_by), layer, table, "overwrite", [partition_by])
        return Change(list(self._parts(obs)), rows)

    @staticmethod
    def _observed(df: DataFrame, obs: Observation, partition_by: str) -> DataFrame:
        null = F.max(F.col(partition_by).isNull().cast("int")).alias("has_null")
        return df.observe(obs, F.collect_set(partition_by).alias("parts"), null, F.count(F.lit(1)).alias("rows"))

    @staticmethod
    def _parts(obs: Observation) -> set:
        """The partition values seen, among which None stands for NULL."""
        metrics = obs.get
        return set(metrics["parts"] or []) | ({None} if metrics["has_null"] else set())

    def file_count(self, layer: str, table: str, partition_by: str, values: Sequence) -> int:
        """Data files that hold the rows of some partitions."""
        return len(self.read(layer, table).where(one_of(partition_by, values)).inputFiles())

    def append_new_keys(self, source: DataFrame, layer: str, table: str, keys: Sequence[str], anti_join=None) -> int:
        """Append the source rows whose key the table lacks; returns rows added.

        ``anti_join(source, target, key)`` may replace the default
        ``LEFT JOIN … IS NULL`` test, for example with a null-aware
        ``NOT IN`` (single key).
        """
        target = self.read_if_exists(layer, table)
        if target is None:
            return self._write(source, layer, table, "overwrite")
        if anti_join is None:
            fresh = new_keys(source, target, keys)
        else:
            fresh = anti_join(source, target, keys[0])
        # Appending adds new files only, so the anti join may read the table
        # it appends to: its file listing is fixed when the query is planned.
        return self.append(fresh, layer, table)

    # ----------------------------------------------------------------- views
    def create_view(self, layer: str, name: str, select_sql: str) -> None:
        """``CREATE OR REPLACE VIEW``: the query runs whenever the view is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {select_sql}")

    # --------------------------------------------------------------- reports
    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count() if self.exists(layer, table) else 0
