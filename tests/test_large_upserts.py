"""Upserts into partitions: what is written, and what a join with the stored keys shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.jobs.common import scratch_warehouse
from starmart.operators.incremental import latest_per_key, latest_per_rarely_repeated_key
from starmart.operators.joins import possible_matches
from starmart.plans.rides import pipelines
from starmart.plans.rides.schema import BOOKING_SOURCE_SCHEMA, LOOKUP_SCHEMAS


def test_possible_matches_keep_all_matches_and_little_else(spark):
    stored = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("k"), F.when(F.col("id") > 9, F.col("id")).alias("n"))
    new = spark.range(150_000, 350_000).select(F.concat(F.lit("k"), "id").alias("k"))
    found = possible_matches(stored, new, ["k"])
    assert found.columns == ["k", "n"]
    assert found.join(new, "k", "left_semi").count() == 50_000 <= found.count() < 51_000


def test_upsert_takes_over_staged_files_and_leaves_other_partitions(spark, monkeypatch):
    monkeypatch.setattr("starmart.plans.warehouse._MANY", 1)
    wh = scratch_warehouse(spark, "take_over")
    schema = "k string, v int, p string"
    wh.upsert(spark.createDataFrame([("a", 1, "it's 1/2"), ("b", 2, "y"), ("c", 3, None), (None, 4, "z")], schema), "gold", "t", ["k"], "p")
    untouched = wh.read("gold", "t").where("p = 'z'").inputFiles()
    change = wh.upsert(spark.createDataFrame([("a", 10, "y"), ("c", 30, "it's 1/2"), ("d", 5, None), (None, 6, "new")], schema), "gold", "t", ["k"], "p")
    rows = {tuple(r) for r in wh.read("gold", "t").collect()}
    assert rows == {("a", 10, "y"), ("b", 2, "y"), ("c", 30, "it's 1/2"), ("d", 5, None), (None, 4, "z"), (None, 6, "new")}
    assert set(change.partitions) == {"it's 1/2", "y", None, "new"} and change.added == 2
    assert wh.read("gold", "t").where("p = 'z'").inputFiles() == untouched
    # The files that the table reads are those first written, not copies of them.
    assert all("/gold.partitions/" in f for f in wh.read("gold", "t").where("p = 'y'").inputFiles())
    assert not any(name.startswith("_staging_") for name, _ in wh.tables("gold"))


def test_large_upsert_joins_only_keys_that_may_match(spark, monkeypatch):
    joined = []

    def counted(df, other, keys):
        found = possible_matches(df, other, keys)
        joined.append(found.count())
        return found

    monkeypatch.setattr("starmart.plans.warehouse._MANY", 1)
    monkeypatch.setattr("starmart.plans.warehouse.possible_matches", counted)
    wh = scratch_warehouse(spark, "few_matches")
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.lit("a").alias("p"))
    wh.upsert(rows.where("k < 10000"), "gold", "t", ["k"], "p")
    change = wh.upsert(rows.where("k >= 9990").withColumn("p", F.lit("b")), "gold", "t", ["k"], "p")
    assert change.added == 10_000 and wh.read("gold", "t").where("p = 'b'").count() == 10_010
    # The stored keys and the arriving ones that go into the join: ten match on each side.
    assert len(joined) == 2 and all(10 <= n < 100 for n in joined)


def test_writes_by_partition_do_not_sort(spark):
    wh = scratch_warehouse(spark, "unsorted")
    wh.overwrite(spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("p")), "gold", "t", ["p"])
    plan = spark.sql(f"EXPLAIN INSERT INTO {wh.qualified('gold', 't')} SELECT id, id % 3 FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_only_repeated_keys_are_ranked(spark, monkeypatch):
    ranked = []

    def counted(df, keys, order):
        ranked.append(df.count())
        return latest_per_key(df, keys, order)

    monkeypatch.setattr("starmart.operators.incremental.latest_per_key", counted)
    rows = spark.range(10_000).select(F.when(F.col("id") > 1, F.col("id") % 9_990).alias("k"), F.col("id").alias("v"))
    order = [F.col("v").desc()]
    found = latest_per_rarely_repeated_key(rows, ["k"], order)
    assert sorted(found.collect(), key=str) == sorted(latest_per_key(rows, ["k"], order).collect(), key=str)
    assert 10 <= ranked[0] < 200


def _bookings(spark, first: int, last: int, day: str, batch: int):
    """One booking for each number, a second apart on a day."""
    moment = f"timestamp_ntz'{day} 00:00:00' + make_dt_interval(0, 0, 0, id % 80000)"
    given = {
        "date": f"date'{day}'",
        "time": f"date_format({moment}, 'H:m:s')",
        "booking_id": "concat('\"B', id, '\"')",
        "booking_status": "'Completed'",
        "event_timestamp": moment,
        "load_batch": str(batch),
    }
    columns = [f"cast({given.get(f.name, 'null')} AS {f.dataType.simpleString()}) AS {f.name}" for f in BOOKING_SOURCE_SCHEMA]
    return spark.range(first, last).selectExpr(*columns)


def test_incremental_loads_and_repairs_rank_few_bookings(spark, monkeypatch):
    ranked = []

    def counted(df, keys, order):
        ranked.append(df.count())
        return latest_per_key(df, keys, order)

    monkeypatch.setattr("starmart.operators.incremental.latest_per_key", counted)
    monkeypatch.setattr("starmart.plans.rides.models.latest_per_key", counted)
    wh = scratch_warehouse(spark, "ranked")
    lookups = {name: spark.createDataFrame([], schema) for name, schema in LOOKUP_SCHEMAS.items()}
    january, february = _bookings(spark, 0, 3000, "2024-01-31", 1), _bookings(spark, 2990, 6000, "2024-02-01", 2)
    late = _bookings(spark, 6000, 6005, "2024-01-02", 2)
    pipelines.apply_batch(wh, january, lookups)
    pipelines.apply_batch(wh, february.unionByName(late), lookups)
    assert wh.row_count("silver", "ride_bookings") == wh.row_count("gold", "fact_ride_booking") == 6000
    whole = []

    def looked_up(bronze):
        whole.append(bronze.count())
        return silver_rows(bronze)

    silver_rows = pipelines.silver_rows
    monkeypatch.setattr(pipelines, "silver_rows", looked_up)
    changes = pipelines.backfill_late_bookings(wh, january.unionByName(february).unionByName(late))
    assert [r["change"] for r in changes.collect()] == ["added"] * 5
    assert len(whole) == 1 and 5 <= whole[0] < 20
    assert len(ranked) == 3 and max(ranked) < 100


def test_a_mark_leaves_older_months_of_bronze_unread(spark):
    wh = scratch_warehouse(spark, "months")
    for batch, day in enumerate(("2024-01-31", "2024-02-01"), 1):
        pipelines.bronze_incremental_load(wh, _bookings(spark, 0, 100, day, batch), {})
    bronze = wh.read("bronze", "ride_bookings")
    newer = pipelines.newer_than_mark(bronze, "2024-02-01 00:00:49")
    assert newer.count() == 50
    assert newer.inputFiles() and all("booking_month=2024-02-01" in f for f in newer.inputFiles())
    assert len(newer.inputFiles()) < len(bronze.inputFiles())
