"""Loads that stop part way, empty inputs, refused loads, and lines that are hard to split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions import split_csv_line
from starmart.jobs import csv_loads
from starmart.jobs.common import scratch_warehouse
from starmart.operators.retrieval import exact_top_k
from starmart.plans.rides import pipelines
from starmart.plans.rides.schema import LOCATION_SCHEMA
from starmart.plans.rides.star import RideSources
from starmart.plans.warehouse import Warehouse
from starmart.sources.csv import read_lookup_csv


@pytest.mark.parametrize("step", ["_finish", "_overwrite_partitions", "_drop_partitions"])
def test_upsert_stopped_at_any_step_is_finished_by_the_next_run(spark, monkeypatch, step):
    wh = scratch_warehouse(spark, "stop")
    wh.upsert(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, p string"), "gold", "t", ["k"], "p")
    delta = spark.createDataFrame([("a", 10, "y"), ("c", 3, "z")], "k string, v int, p string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.upsert(delta, "gold", "t", ["k"], "p")
    wh.create_layers()
    rows = sorted(tuple(r) for r in wh.read("gold", "t").collect())
    assert rows == [("a", 10, "y"), ("b", 2, "y"), ("c", 3, "z")]


def test_refresh_after_a_reset_is_a_full_build(spark, sf0001):
    src = RideSources.load(spark, sf0001)
    wh = scratch_warehouse(spark, "reset_refresh")
    before = pipelines.full_build(wh, src)
    wh.reset(["silver", "gold"])
    after = pipelines.medallion_refresh(wh)
    assert after == {k: n for k, n in before.items() if not k.startswith("bronze")}


def test_empty_lookup_and_repeated_batch(spark, sf0001):
    src = RideSources.load(spark, sf0001)
    wh = scratch_warehouse(spark, "empty_first")
    batch = src.bookings.where("load_batch = 1")
    lookups = {"locations": src.locations.limit(0), "payments": src.payments, "vehicles": src.vehicles}
    pipelines.apply_batch(wh, batch, lookups)
    files = sorted(wh.read("bronze", "ride_bookings").inputFiles())
    pipelines.bronze_incremental_load(wh, batch, lookups)
    assert sorted(wh.read("bronze", "ride_bookings").inputFiles()) == files
    assert wh.row_count("gold", "dim_location") == 0


def test_loads_that_break_a_constraint_are_refused_whole(spark, sf0001):
    bookings = RideSources.load(spark, sf0001).bookings
    clean = bookings.dropna(subset=["date", "time", "booking_id", "booking_status", "customer_id", "vehicle_type", "pickup_location", "drop_location"])
    clean = clean.where("length(booking_id) <= 20 and length(customer_id) <= 20 and coalesce(length(reason_for_cancelling_by_customer), 0) <= 50")
    clean = clean.where("coalesce(length(driver_cancellation_reason), 0) <= 50 and coalesce(length(incomplete_rides_reason), 0) <= 50")
    clean = clean.withColumn("load_batch", F.lit(1)).dropDuplicates(["booking_id"]).where("booking_id like '%\"%'")
    broken = clean.limit(3).withColumns({"load_batch": F.lit(2), "vehicle_type": F.lit(None).cast("string")})
    wh = scratch_warehouse(spark, "gate")
    found = pipelines.append_valid_loads(wh, clean.unionByName(broken), "bronze", "source").collect()
    assert [tuple(r) for r in found] == [(2, "not_null", "vehicle_type", 3)]
    rows = wh.row_count("bronze", "source")
    assert rows == clean.count() > 0
    with pytest.raises(pipelines.ConstraintViolation, match="vehicle_type"):
        pipelines.append_valid_loads(wh, broken, "bronze", "source", strict=True)
    assert wh.row_count("bronze", "source") == rows


def test_long_and_partly_quoted_fields(spark):
    long = "x," * 100_000
    lines = [f'1,"{long}",2', 'a "b,c" d,e', '"a"b,c', '"""Q1""",', '"' + '""' * 20_000 + '"', '"open, end']
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", split_csv_line("line").alias("f")).orderBy("i")
    assert [r.f for r in rows.collect()] == [["1", long, "2"], ['a "b,c" d', "e"], ['"a"b', "c"], ['"Q1"', ""], ['"' * 20_000], ['"open, end']]


def test_file_with_a_header_only_is_reported(spark, tmp_path):
    spark.createDataFrame([("a.csv", 1, "Date,Time\n"), ("b.csv", 1, "Date,Time\n"), ("b.csv", 2, "x,y\n")], "file_name string, line_no int, line string").write.parquet(
        str(tmp_path / "booking_csv_lines.parquet")
    )
    assert sorted(map(tuple, csv_loads.csv_batch_scan(spark, str(tmp_path)).collect())) == [("a.csv", 0, 0, 0), ("b.csv", 1, 0, 1)]


def test_malformed_lookup_fails_every_read(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text("Location,City,Zone\nA,B,C\nD,E\n")
    lookup = read_lookup_csv(spark, str(tmp_path / "lookup.csv"), LOCATION_SCHEMA)
    for read in (lookup.count, lookup.select("location").collect, lookup.collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            read()


def test_tied_neighbours_are_taken_by_id(spark):
    same = spark.range(1, 201).selectExpr("id AS entry_id", "'sql' AS kind", "array(0.1f, 0.7f, 0.3f) AS embedding")
    question = spark.createDataFrame([(1, [0.3, 0.1, 0.9])], "question_id long, embedding array<float>")
    assert [r.entry_id for r in exact_top_k(question, same).orderBy("rank").collect()] == list(range(1, 11))
