"""Jobs that keep the warehouse current, against SQL over the source tables and on built rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle_helpers import assert_same_rows, data_dir, duck
from starmart.functions import normalize_time
from starmart.jobs import upkeep
from starmart.jobs.common import scratch_warehouse
from starmart.plans.rides import pipelines, restatement
from starmart.plans.rides.star import RideSources


@pytest.mark.parametrize("name", ["booking_status_history", "guarded_source_load"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_one_pass_jobs_match_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(upkeep, name)(spark, folder).collect(), duck(folder).execute(getattr(upkeep, f"{name.upper()}_SQL")).fetchall())


@pytest.mark.parametrize("name", ["revenue_by_city_incremental", "late_booking_backfill", "revenue_restatement"])
def test_batch_jobs_match_sql(spark, sf0001, name):
    assert_same_rows(getattr(upkeep, name)(spark, sf0001).collect(), duck(sf0001).execute(getattr(upkeep, f"{name.upper()}_SQL")).fetchall())


def test_restated_batches_survive_stops_and_repeats(spark):
    # Made-up bookings: the second batch corrects one, moves it to another month and repeats another.
    schema = RideSources.load(spark, data_dir("sf0.001")).bookings.schema
    def rows(*bookings):
        return spark.createDataFrame([{"booking_id": i, "date": at.date(), "event_timestamp": at, "booking_value": Decimal(v)} for i, at, v in bookings], schema)
    may, june = datetime(2024, 5, 3, 8), datetime(2024, 6, 1, 9)
    first, second = rows(("a", may, 10), ("b", may, 20)), rows(('"a"', june, 15), ("b", may, 20), ("c", may, 1))
    wh = scratch_warehouse(spark, "restated_again")
    restatement.load_batch(wh, first, 1)
    restatement.apply_changes(wh, second, 2)  # stopped before the totals were written
    for _ in range(2):
        restatement.load_batch(wh, second, 2)
    found = {(r.load_batch, r.month.month): tuple(map(float, r[2:])) for r in restatement.monthly_restatements(wh).collect()}
    assert found == {(1, 5): (30, 0, 30), (2, 5): (1, -10, 21), (2, 6): (0, 15, 15)}


def test_upserts_by_day_rewrite_only_touched_days(spark, sf0001):
    rows = upkeep.warehouse_partitioned_upsert(spark, sf0001).collect()
    assert_same_rows([r[:4] for r in rows], duck(sf0001).execute(upkeep.WAREHOUSE_PARTITIONED_UPSERT_SQL).fetchall())
    assert all((r.files_rewritten > 0) == (r.partitions_rewritten > 0) for r in rows)


def test_fact_follows_its_model_without_backfill(spark, sf0001):
    fact = upkeep.gold_schema_change_load(spark, sf0001)
    assert dict(fact.dtypes)["booking_value"] == "decimal(10,2)" and "avg_ctat" not in fact.columns
    held = duck(sf0001).execute(
        f"""WITH {upkeep._PASSING} SELECT sha256(id), max(event_timestamp), arg_max(booking_value, event_timestamp),
        bool_or(incomplete_rides) FILTER (WHERE load_batch > 12 AND event_timestamp = latest)
        FROM (SELECT *, max(event_timestamp) OVER (PARTITION BY id) AS latest FROM passing) WHERE event_timestamp = latest GROUP BY id"""
    ).fetchall()
    got = {r.booking_key: r for r in fact.collect()}
    assert len(got) == fact.count() == len(held)
    assert all(got[key].event_timestamp == at and got[key].incomplete_ride == incomplete for key, at, _, incomplete in held)
    assert any(r.incomplete_ride for r in got.values())


def test_new_columns_alone_change_no_file(spark):
    wh = scratch_warehouse(spark, "columns")
    wh.overwrite(spark.createDataFrame([("a", "p")], "k string, part string"), "gold", "t", ["part"])
    files = wh.read("gold", "t").inputFiles()
    wider = spark.createDataFrame([("b", 2, "p")], "k string, n int, part string")
    for _ in range(2):
        wh.sync_schema("gold", "t", wider.schema)
    assert wh.read("gold", "t").inputFiles() == files
    wh.upsert(wider, "gold", "t", ["k"], "part")
    wh.sync_schema("gold", "t", wider.withColumn("n", F.col("n").cast("long")).schema)
    assert {(r.k, r.n, r.part) for r in wh.read("gold", "t").collect()} == {("a", None, "p"), ("b", 2, "p")}
    assert wh.partitioning("gold", "t") == ["part"] and dict(wh.read("gold", "t").dtypes)["n"] == "bigint"


def test_second_guarded_load_refuses_loaded_ids(spark, sf0001):
    wh = scratch_warehouse(spark, "guard_again")
    bookings = RideSources.load(spark, sf0001).bookings
    first = pipelines.guarded_load(wh, bookings, "bronze", "source").where("outcome = 'loaded'").count()
    again = pipelines.guarded_load(wh, bookings, "bronze", "source")
    assert again.where("outcome = 'loaded'").isEmpty() and wh.row_count("bronze", "source") == first > 0


def test_time_of_day_from_database_types(spark):
    row = spark.sql(
        "SELECT TIMESTAMP_NTZ '1970-01-01 07:05:09' AS a, INTERVAL '1 07:05:09' DAY TO SECOND AS b, '7:05:09' AS c, CAST(NULL AS TIMESTAMP) AS d, '1970-01-01 07:05:09' AS e"
    )
    assert tuple(row.select(*[normalize_time(c) for c in row.columns]).first()) == ("07:05:09",) * 3 + (None, None)


def test_warehouse_checks_count_defects(spark, sf0001):
    found = {(r.table_name, r.column_name, r.check_type): r.failures for r in upkeep.warehouse_quality_report(spark, sf0001).collect()}
    con = duck(sf0001)
    assert len(found) == 145
    assert found["bronze.ride_bookings", "customer_id", "not_null"] == con.execute("SELECT count(*) FROM ride_bookings WHERE customer_id IS NULL").fetchone()[0]
    orphans = "SELECT count(*) FROM ride_bookings WHERE pickup_location NOT IN (SELECT location FROM location_zones)"
    assert found["bronze.ride_bookings", "pickup_location", "relationships"] == con.execute(orphans).fetchone()[0]
    for check in (("gold.fact_ride_booking", "date_key", "relationships"), ("gold.dim_time", "time", "time_format"), ("gold.dim_date", "full_date", "date_format"), ("silver.ride_bookings", "booking_id", "unique")):
        assert found[check] == 0


def test_repair_goes_on_after_a_stop(spark, sf0001, monkeypatch):
    src = RideSources.load(spark, sf0001)
    wh = scratch_warehouse(spark, "stopped_repair")
    pipelines.full_build(wh, replace(src, bookings=src.bookings.where("load_batch < 20")))
    upsert = wh.upsert

    def stop(delta, layer, *args, **kwargs):
        if layer == "silver":
            raise InterruptedError
        return upsert(delta, layer, *args, **kwargs)

    monkeypatch.setattr(wh, "upsert", stop)
    with pytest.raises(InterruptedError):
        pipelines.backfill_late_bookings(wh, src.bookings)
    monkeypatch.undo()
    assert not pipelines.backfill_late_bookings(wh, src.bookings).isEmpty()
    bookings = wh.read("silver", "ride_bookings")
    assert bookings.count() == wh.row_count("gold", "fact_ride_booking") == duck(sf0001).execute("SELECT count(DISTINCT replace(booking_id, '\"', '')) FROM ride_bookings").fetchone()[0]
    assert pipelines.backfill_late_bookings(wh, src.bookings).isEmpty()
