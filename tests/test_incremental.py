"""Incremental operators and the warehouse pipeline, on built rows and real tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.jobs import pipelines as jobs
from starmart.jobs.common import scratch_warehouse
from starmart.operators import incremental as inc
from starmart.plans.rides import pipelines
from starmart.plans.rides.star import RideSources


def test_merge_upsert_replaces_inserts_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    delta = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    got = sorted(map(tuple, inc.merge_upsert(target, delta, ["k"]).collect()), key=repr)
    # A NULL key never matches, so both NULL-key rows stay.
    assert got == sorted([("a", 1), ("b", 20), ("c", 30), (None, 3), (None, 40)], key=repr)
    assert sorted(map(tuple, inc.merge_upsert(None, delta, ["k"]).collect()), key=repr) == sorted(
        map(tuple, delta.collect()), key=repr
    )


def test_not_in_anti_join_is_null_aware(spark):
    src = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    clean = spark.createDataFrame([("a",)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert [r.k for r in inc.not_in_anti_join(src, clean, "k").collect()] == ["b"]
    assert inc.not_in_anti_join(src, with_null, "k").count() == 0
    assert inc.not_in_anti_join(src, empty, "k").count() == 3


def test_marks_are_zone_free_and_strict(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2024-03-10 02:30:00",), ("2024-03-10 03:30:00",), (None,)], "t string"
        ).select(F.col("t").cast("timestamp_ntz").alias("ts"))
        mark = inc.high_watermark(df, "ts")
        assert mark == "2024-03-10 03:30:00"
        assert inc.above_mark(df, "ts", "2024-03-10 02:30:00").count() == 1
        assert inc.high_watermark(df.where("ts is null"), "ts") == inc.FLOOR_MARK
        assert inc.high_watermark(None, "ts") == inc.FLOOR_MARK
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_schema_sync(spark):
    from pyspark.sql import types as T

    cur = spark.createDataFrame([("x", 1, "s")], "a string, b int, c string")
    model = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()),
                          T.StructField("d", T.IntegerType())])
    out = inc.schema_sync(cur, model)
    assert out.schema == model and out.first() == ("x", 1, None)
    assert not inc.schemas_differ(out.schema, model)


def test_truncate_reload_skips_empty_input_and_keeps_columns(spark):
    wh = scratch_warehouse(spark, "t_reload")
    wh.overwrite(spark.createDataFrame([("a", 1)], "k string, v int"), "bronze", "t")
    assert wh.truncate_reload(spark.createDataFrame([(2, "b")], "v int, k string"), "bronze", "t") == 1
    assert wh.truncate_reload(spark.createDataFrame([], "v int, k string"), "bronze", "t") == 0
    assert [tuple(r) for r in wh.read("bronze", "t").collect()] == [("b", 2)]


def test_upsert_and_append_new_keys(spark):
    wh = scratch_warehouse(spark, "t_upsert")
    wh.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "silver", "t", ["k"])
    wh.upsert(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), "silver", "t", ["k"])
    wh.upsert(spark.createDataFrame([], "k string, v int"), "silver", "t", ["k"])
    assert sorted(map(tuple, wh.read("silver", "t").collect())) == [("a", 1), ("b", 3), ("c", 4)]
    src = spark.createDataFrame([("c", 9), ("d", 5)], "k string, v int")
    assert wh.append_new_keys(src, "silver", "t", ["k"]) == 1
    assert wh.append_new_keys(src, "silver", "t", ["k"]) == 0
    assert sorted(map(tuple, wh.read("silver", "t").collect())) == [("a", 1), ("b", 3), ("c", 4), ("d", 5)]


def test_layer_reset_twice_leaves_empty_layers(spark, sf0001):
    rows = {r.layer: r.rows for r in jobs.layer_reset(spark, sf0001).collect()}
    assert rows == {"bronze": 0, "silver": 0, "gold": 0}


def test_full_build_counts(spark, sf0001):
    from oracle_helpers import duck

    con = duck(sf0001)
    ids = con.execute("SELECT count(DISTINCT replace(booking_id, '\"', '')) FROM ride_bookings").fetchall()[0][0]
    counts = {r.table_name: r.row_count for r in jobs.warehouse_full_build(spark, sf0001).collect()}
    assert len(counts) == 18
    assert counts["silver.ride_bookings"] == counts["gold.fact_ride_booking"] == ids
    assert counts["bronze.ride_bookings"] == con.execute("SELECT count(*) FROM ride_bookings").fetchall()[0][0]
    rerun = {r.table_name: r.row_count for r in jobs.medallion_refresh(spark, sf0001).collect()}
    assert all(rerun[t] == counts[t] for t in rerun)


def test_batches_then_replay_change_nothing(spark, sf0001):
    src = RideSources.load(spark, sf0001)
    wh = scratch_warehouse(spark, "t_replay")
    lookups = {"locations": src.locations, "payments": src.payments, "vehicles": src.vehicles}
    batches = [r[0] for r in src.bookings.select("load_batch").distinct().orderBy("load_batch").collect()][:4]
    for b in batches:
        pipelines.apply_batch(wh, src.bookings.where(F.col("load_batch") == b), lookups)
    tables = [("bronze", "ride_bookings"), ("silver", "ride_bookings"), ("gold", "fact_ride_booking"),
              ("gold", "dim_date"), ("gold", "dim_time"), ("gold", "dim_status")]
    before = pipelines.table_counts(wh, tables)
    pipelines.apply_batch(wh, src.bookings.where(F.col("load_batch") == batches[-1]), lookups)
    assert pipelines.table_counts(wh, tables) == before
    fact = wh.read("gold", "fact_ride_booking")
    assert fact.count() == fact.select("booking_key").distinct().count()


def test_partitioned_upsert_rewrites_only_touched_partitions(spark):
    wh = scratch_warehouse(spark, "t_parts")
    rows = [("a", "m1", 1), ("b", "m1", 2), ("c", "m2", 3), ("d", None, 4), ("f", "m4", 6)]
    wh.upsert(spark.createDataFrame(rows, "k string, m string, v int"), "silver", "t", ["k"], partition_by="m")
    # c moves from m2 to m3 (m2 empties), a changes in place, e arrives without a partition value.
    delta = spark.createDataFrame([("c", "m3", 30), ("a", "m1", 10), ("e", None, 5)], "k string, m string, v int")
    wh.upsert(delta, "silver", "t", ["k"], partition_by="m")
    got = sorted(map(tuple, wh.read("silver", "t").select("k", "m", "v").collect()), key=repr)
    assert got == sorted(
        [("a", "m1", 10), ("b", "m1", 2), ("c", "m3", 30), ("d", None, 4), ("e", None, 5), ("f", "m4", 6)], key=repr
    )
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.qualified('silver', 't')}").collect()}
    assert "m=m2" not in parts and "m=m4" in parts


def test_incremental_replay_equals_batch_rules(spark, sf0001):
    from oracle_helpers import duck

    got = {(r.load_batch, r.table_name): r.row_count for r in jobs.warehouse_incremental_replay(spark, sf0001).collect()}
    con = duck(sf0001)
    passing = """(SELECT r.* FROM ride_bookings r WHERE r.event_timestamp > coalesce((SELECT max(event_timestamp)
        FROM ride_bookings e WHERE e.load_batch < r.load_batch), TIMESTAMP '1900-01-01 00:00:00'))"""
    for b, n_rows, n_ids in con.execute(f"""SELECT b.load_batch, (SELECT count(*) FROM {passing} p WHERE p.load_batch <= b.load_batch),
          (SELECT count(DISTINCT replace(booking_id, '"', '')) FROM {passing} p WHERE p.load_batch <= b.load_batch)
        FROM (SELECT DISTINCT load_batch FROM ride_bookings) b""").fetchall():
        assert got[(b, "bronze.ride_bookings")] == n_rows
        assert got[(b, "silver.ride_bookings")] == got[(b, "gold.fact_ride_booking")] == n_ids
