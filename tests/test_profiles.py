"""Drift between batches, rules among columns and the layout for two filters, against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle_helpers import duck
from starmart.jobs import profiles
from starmart.jobs.common import scratch_warehouse
from starmart.operators.clustering import along_curve, file_index, indexed_read
from starmart.operators.dependencies import column_dependencies
from starmart.operators.drift import column_summaries, described, merged_summaries


def close_to_quantile(value, values, below, above):
    return sum(v <= value for v in values) >= below * len(values) and sum(v >= value for v in values) >= above * len(values)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_drift_report_is_within_its_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = duck(folder).execute(f"SELECT load_batch, {', '.join(profiles.WATCHED)} FROM ride_bookings").fetchall()
    batches = sorted({r[0] for r in rows})
    report = {(r.load_batch, r.span, r.column_name): r for r in profiles.batch_drift_report(spark, folder).collect()}
    assert len(report) == (2 * len(batches) - 1) * len(profiles.WATCHED)
    for (batch, span, column), found in report.items():
        place = profiles.WATCHED.index(column) + 1
        values = [r[place] for r in rows if (r[0] == batch if span == "batch" else r[0] < batch)]
        held = [v for v in values if v is not None]
        assert (found.filled, found.empty) == (len(held), len(values) - len(held))
        assert abs(found.distinct_values - len(set(held))) <= max(1, 0.05 * len(set(held)))
        if place <= 5 or not held:
            assert found.median is None and found.p95 is None
        else:
            numbers = [float(v) for v in held]
            assert close_to_quantile(found.median, numbers, 0.49, 0.49) and close_to_quantile(found.p95, numbers, 0.94, 0.04)


def test_summaries_of_any_range_merge(spark):
    rows = spark.range(60_000).select((F.col("id") % 6).alias("b"), (F.col("id") % 20_000).alias("v"), F.lit("").alias("t"))
    summaries = column_summaries(rows, "b", ["v", "t"])
    found = {r.column_name: r for r in described(merged_summaries(summaries.where("b between 2 and 4"))).collect()}
    true = rows.where("b between 2 and 4").select("v").distinct().count()
    assert found["v"].filled == 30_000 and abs(found["v"].distinct_values - true) < 0.05 * true and abs(found["v"].median - 10_000) < 200
    assert (found["t"].distinct_values, found["t"].median) == (1, None)


def plain_dependencies(rows, names):
    """Rules found by counting every determinant anew."""
    def violations(given, dependent):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[g] for g in given)][r[dependent]] += 1
        return sum(sum(c.values()) - max(c.values()) for c in groups.values())

    rules = {}
    for size in (1, 2):
        for given in combinations(sorted(names), size):
            for dependent in set(names) - set(given):
                if size == 2 and any(((g,), dependent) in rules for g in given):
                    continue
                broken = violations(given, dependent)
                if broken * 1000 <= len(rows):
                    rules[given, dependent] = broken
    return rules


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_discovered_dependencies_match_plain_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = duck(folder).execute(
        f"""SELECT {', '.join('r.' + c for c in profiles.PROFILED)}, city, zone, v.category AS vehicle_category, capacity, segment, p.category AS payment_category
        FROM ride_bookings r LEFT JOIN location_zones z ON z.location = pickup_location
        LEFT JOIN vehicle_types v ON v.vehicle_type = r.vehicle_type LEFT JOIN payment_methods p ON p.payment_method = r.payment_method"""
    )
    names = [d[0] for d in read.description]
    rows = [dict(zip(names, r)) for r in read.fetchall()]
    found = {(tuple(r.determinant), r.dependent): r.violations for r in profiles.discovered_dependencies(spark, folder).collect()}
    assert found == plain_dependencies(rows, names) and (("pickup_location",), "city") in found


def test_one_broken_row_is_counted(spark):
    rows = [(i % 7, i % 7 % 3, i % 5, 1) for i in range(2_000)] + [(0, 2, 0, 1)]
    found = {(tuple(r.determinant), r.dependent): r.violations for r in column_dependencies(spark.createDataFrame(rows, "a int, b int, c int, n long"), ["a", "b", "c"], "n").collect()}
    assert found == {(("a",), "b"): 1}
    assert column_dependencies(spark.createDataFrame([], "a int, b int, n long"), ["a", "b"], "n").isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_clustered_layout_reads_part_of_the_files(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    report = profiles.bookings_clustered_layout(spark, folder).collect()
    expected = con.execute(
        "SELECT 'date', strftime(\"date\", '%Y-%m'), count(*) FROM ride_bookings GROUP BY ALL UNION ALL SELECT 'pickup_location', pickup_location, count(*) FROM ride_bookings GROUP BY ALL"
    ).fetchall()
    assert sorted(r[:3] for r in report) == sorted(expected)
    for column in ("date", "pickup_location"):
        shares = [r.files_read / r.files for r in report if r.filter_column == column]
        assert sum(shares) / len(shares) <= 0.5 and report[0].files >= 16


def test_indexed_read_finds_every_row(spark):
    # One combination holds half of all rows; some values are missing.
    rows = spark.range(4_000).select("id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 50).alias("x"), F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 9 > 0, F.col("id").cast("string").substr(1, 1)).alias("y"))
    wh = scratch_warehouse(spark, "curve")
    wh.overwrite(along_curve(rows, "x", "y", 16), "bronze", "t")
    table = wh.read("bronze", "t")
    assert table.exceptAll(rows).isEmpty() and rows.exceptAll(table).isEmpty()
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 1_000
    index = file_index(table, x=F.col("x").cast("string"), y=F.col("y"))
    part = indexed_read(table, index, "x", "7")
    assert part.where("x = 7").count() == rows.where("x = 7").count() and len(part.inputFiles()) < len(table.inputFiles())
    assert indexed_read(table, index, "x", "none").isEmpty()
