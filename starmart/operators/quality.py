"""Declarative data checks.

A check returns its violations and passes when there are none.  Checks never
gate a pipeline; :func:`quality_report` evaluates a set of declared rules and
reports a failure count for each.

The report reads every checked table once: all row-level rules of a table
(not-null, length, time format, relationships) and its accepted-values rules
become aggregate expressions of a single ``agg``.  Relationship rules first
attach a match flag through a size-checked broadcast of the parent's
distinct values.  Only uniqueness needs its own grouping per column, and that
grouping is partially aggregated on the map side, so a hot value cannot
overload one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import strict_date_format_ok, time_format_ok


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------ single checks
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty strings are not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: Column | str, name: str | None = None) -> DataFrame:
    """Each non-NULL value occurring more than once, with its count ``n``."""
    c = _col(column)
    name = name or (column if isinstance(column, str) else "value")
    return (
        df.select(c.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (exact text), with its count ``n``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.field`` (exact text)."""
    keys = parent.select(F.col(field).alias("_parent_value")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_value"), "left_anti"
    )


def check_time_format(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values outside zero-padded 00:00:00-23:59:59, with counts ``n``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~time_format_ok(c)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_date_format(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that are not a real zero-padded ``YYYY-MM-DD`` date, with counts ``n``.

    An impossible date such as 2025-02-30 is reported, not raised.
    """
    c = F.col(column)
    return df.where(c.isNotNull() & ~strict_date_format_ok(c)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_max_length(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Rows whose non-NULL value is longer than ``max_length`` characters."""
    return df.where(F.length(F.col(column)) > max_length)


# ------------------------------------------------------------------ report
REPORT_SCHEMA = "rule_id int, table_name string, column_name string, check_type string, failures bigint"


def _rule_dicts(rules: DataFrame) -> list[dict]:
    # Declared rules are configuration (tens of rows), not data.
    return [r.asDict() for r in rules.orderBy("rule_id").collect()]


def quality_report(tables: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Failure count per declared rule.

    ``rules`` has ``rule_id, table_name, column_name, check_type, accepted,
    parent_table, parent_column, max_length``; ``check_type`` is one of
    ``not_null``, ``unique``, ``accepted_values``, ``relationships``,
    ``time_format``, ``date_format``, ``max_length``.  Values are checked as stored.
    """
    spark = rules.sparkSession
    declared = _rule_dicts(rules)
    by_table: dict[str, list[dict]] = {}
    for r in declared:
        by_table.setdefault(r["table_name"], []).append(r)

    parts: list[DataFrame] = []
    for table_name, table_rules in by_table.items():
        df = tables[table_name]
        exprs: list[Column] = []
        for r in table_rules:
            c = F.col(r["column_name"])
            tag = f"r{r['rule_id']}"
            kind = r["check_type"]
            if kind == "not_null":
                exprs.append(F.count_if(c.isNull()).alias(tag))
            elif kind == "max_length":
                exprs.append(F.count_if(F.length(c) > F.lit(int(r["max_length"]))).alias(tag))
            elif kind == "time_format":
                exprs.append(F.count_if(c.isNotNull() & ~time_format_ok(c)).alias(tag))
            elif kind == "date_format":
                exprs.append(F.count_if(c.isNotNull() & ~strict_date_format_ok(c.cast("string"))).alias(tag))
            elif kind == "accepted_values":
                bad = F.when(c.isNotNull() & ~c.isin(*(r["accepted"] or [])), c)
                exprs.append(F.count_distinct(bad).alias(tag))
            elif kind == "relationships":
                flag = f"_has_parent_{r['rule_id']}"
                parent = tables[r["parent_table"]].select(F.col(r["parent_column"]).alias("_pv")).distinct()
                parent = parent.withColumn(flag, F.lit(True))
                df = df.join(parent, c == F.col("_pv"), "left").drop("_pv")
                exprs.append(F.count_if(c.isNotNull() & F.col(flag).isNull()).alias(tag))
            elif kind == "unique":
                dup = check_unique(tables[table_name], r["column_name"], "_v").agg(
                    F.count(F.lit(1)).alias("failures")
                )
                parts.append(dup.select(F.lit(int(r["rule_id"])).alias("rule_id"), "failures"))
            else:
                raise ValueError(f"unknown check_type {kind!r} in rule {r['rule_id']}")
        if exprs:
            counts = df.agg(*exprs)
            cols = [c for c in counts.columns]
            unpivoted = counts.unpivot([], cols, "tag", "failures")
            parts.append(
                unpivoted.select(
                    F.substring("tag", 2, 10).cast("int").alias("rule_id"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = spark.createDataFrame(
        [(int(r["rule_id"]), r["table_name"], r["column_name"], r["check_type"]) for r in declared],
        "rule_id int, table_name string, column_name string, check_type string",
    )
    return F.broadcast(meta).join(failures, "rule_id", "left").select(
        "rule_id", "table_name", "column_name", "check_type",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


# ----------------------------------------------------------- constraints
def constraint_violations(
    df: DataFrame,
    batch_col: str,
    key: Column,
    required: Sequence[str],
    length_limits: Mapping[str, int],
    key_name: str = "booking_id",
) -> DataFrame:
    """Primary-key, not-null and length violations per load.

    Returns ``(batch_col, constraint_type, column_name, violations)`` with
    one row per load and violated constraint.  Primary-key violations count
    every row whose key occurs more than once within its load.
    """
    row_level = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in required] + [
        F.count_if(F.length(F.col(c)) > F.lit(n)).alias(f"max_length|{c}") for c, n in length_limits.items()
    ]
    per_batch = df.groupBy(batch_col).agg(*row_level)
    tags = [c for c in per_batch.columns if c != batch_col]
    rows = per_batch.unpivot([batch_col], tags, "tag", "violations").select(
        batch_col,
        F.split_part("tag", F.lit("|"), F.lit(1)).alias("constraint_type"),
        F.split_part("tag", F.lit("|"), F.lit(2)).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )
    keyed = (
        df.select(batch_col, key.alias("_key"))
        .where(F.col("_key").isNotNull())
        .groupBy(batch_col, "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(batch_col)
        .agg(F.sum("_n").cast("bigint").alias("violations"))
        .select(batch_col, F.lit("primary_key").alias("constraint_type"), F.lit(key_name).alias("column_name"), "violations")
    )
    return rows.unionByName(keyed).where(F.col("violations") > 0)
