"""Every job that has expected-result SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from oracle_helpers import assert_same_rows, duck
from starmart.jobs import checks, models, pipelines, relational, reports, retrieval, scalars

CASES = [
    (checks, "check_not_null"),
    (checks, "check_unique"),
    (checks, "check_accepted_values"),
    (checks, "check_relationships"),
    (checks, "check_time_format"),
    (checks, "enforce_constraints"),
    (models, "silver_ride_bookings"),
    (models, "silver_date"),
    (models, "silver_time"),
    (models, "silver_status"),
    (models, "silver_locations"),
    (models, "dim_location"),
    (models, "dim_payment"),
    (models, "dim_vehicle"),
    (models, "dim_date"),
    (models, "dim_time"),
    (models, "dim_status"),
    (models, "fact_ride_booking"),
    (models, "merge_upsert"),
    (reports, "payment_method_count"),
    (reports, "top_vehicle_types"),
    (reports, "revenue_by_city"),
    (reports, "bookings_by_status"),
    (reports, "driver_rating_by_quarter"),
    (reports, "value_by_payment_method"),
    (reports, "distance_by_time_of_day"),
    (reports, "adhoc_sql"),
    (reports, "customer_retention_cohorts"),
    (scalars, "trim_line_ending"),
    (scalars, "strip_quotes"),
    (scalars, "normalize_time"),
    (scalars, "event_timestamp"),
    (scalars, "date_parts"),
    (scalars, "time_parts"),
    (scalars, "time_of_day"),
    (scalars, "surrogate_key"),
    (relational, "project_rename"),
    (relational, "null_filter"),
    (relational, "regex_filter"),
    (relational, "lookup_left_join"),
    (relational, "role_playing_join"),
    (relational, "star_inner_join"),
    (relational, "distinct_values"),
    (relational, "group_aggregate"),
    (relational, "having_filter"),
    (relational, "sort_desc"),
    (relational, "top_k"),
    (relational, "row_count"),
    (relational, "high_watermark"),
    (relational, "watermark_filter"),
    (relational, "late_row_report"),
    (relational, "anti_join_new_keys"),
    (relational, "not_in_anti_join"),
    (pipelines, "bronze_full_load"),
    (pipelines, "write_append"),
    (pipelines, "time_partitioned_write"),
    (retrieval, "context_corpus"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, sf001, module, name):
    got = getattr(module, name)(spark, sf001).collect()
    expected = duck(sf001).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected)


ODD_CASES = [
    (checks, "check_not_null"),
    (checks, "check_unique"),
    (checks, "enforce_constraints"),
    (relational, "late_row_report"),
    (relational, "not_in_anti_join"),
    (relational, "group_aggregate"),
    (scalars, "normalize_time"),
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, module, name):
    got = getattr(module, name)(spark, odd).collect()
    expected = duck(odd).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected)


def test_sort_desc_positions_are_dense_from_one(spark, sf001):
    rows = relational.sort_desc(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_preview_limit_returns_real_rows(spark, sf001):
    rows = relational.preview_limit(spark, sf001).collect()
    every = {tuple(r) for r in duck(sf001).execute("SELECT * FROM ride_bookings").fetchall()}
    assert len(rows) == 5
    assert all(tuple(r) in every for r in rows)


def test_silver_keeps_one_latest_version_per_id_on_odd_rows(spark, odd):
    """Among versions tied on timestamp and batch any one whole row may be kept."""
    from oracle_helpers import rows_of
    from starmart.jobs import models as m

    tied_sql = m.SILVER_RIDE_BOOKINGS_SQL.replace("row_number() OVER", "rank() OVER")
    allowed = set(rows_of(duck(odd).execute(tied_sql).fetchall()))
    got = rows_of(m.silver_ride_bookings(spark, odd).collect())
    assert len({r[2] for r in got}) == len(got)
    assert set(got) <= allowed
    assert len(got) == len({r[2] for r in allowed})
