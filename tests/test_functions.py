"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from starmart import functions as fn


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_split_csv_line(spark):
    cases = {
        ",a": ["", "a"],
        "a,": ["a", ""],
        "a,,b": ["a", "", "b"],
        '""': [""],
        '"x,y",z': ["x,y", "z"],
        '"""CNR1""",a ""b""': ['"CNR1"', 'a ""b""'],
        "": [""],
        'x,"abc': ["x", '"abc'],
    }
    for line, fields in cases.items():
        assert _one(spark, fn.split_csv_line, line) == fields, line


def test_normalize_time_and_strict_format(spark):
    cases = {
        "7:05:09": "07:05:09", "07:05:09": "07:05:09", "7:5:9": "07:05:09", "23:59:59": "23:59:59",
        "24:00:00": None, "07:60:00": None, "07:05:00.5": None, "07:05:00\n": None, " 07:05:00": None, None: None,
    }
    for raw, norm in cases.items():
        assert _one(spark, fn.normalize_time, raw) == norm, raw
    assert _one(spark, fn.time_format_ok, "07:05:09") is True
    for bad in ("7:05:09", "24:00:00", "07:05:09\n", "07:05:09 "):
        assert _one(spark, fn.time_format_ok, bad) is False, bad


def test_parse_date_and_strict_format(spark):
    assert _one(spark, fn.parse_date, "2024-2-9") == datetime.date(2024, 2, 9)
    assert _one(spark, fn.parse_date, "2024-02-29") == datetime.date(2024, 2, 29)
    for bad in ("2025-02-30", "2025/02/03", "12024-01-01", "2024-1-1 ", None):
        assert _one(spark, fn.parse_date, bad) is None, bad
    assert _one(spark, fn.strict_date_format_ok, "2024-02-29") is True
    for bad in ("2024-2-09", "2025-02-30"):
        assert _one(spark, fn.strict_date_format_ok, bad) is False


def test_coercions(spark):
    def dec(c):
        return fn.coerce_decimal(c, 2, 1)

    assert str(_one(spark, dec, "4.25")) == "4.3"
    assert str(_one(spark, dec, "4.35")) == "4.4"
    assert _one(spark, lambda c: fn.coerce_decimal(c, 3, 1), "100.0") is None
    assert _one(spark, dec, "abc") is None
    assert [_one(spark, fn.coerce_flag, v) for v in ("1", "1.0", "0", "0.0", "yes")] == [True, True, False, None, None]


def test_null_spellings_and_line_endings(spark):
    assert [_one(spark, fn.empty_to_null, v) for v in ("", "NULL", "\\N", "null", " ")] == [None, None, None, "null", " "]
    assert _one(spark, fn.trim_line_ending, "\r\n a,b \r\n\n") == " a,b "


def test_clean_id_and_surrogate_key(spark):
    assert _one(spark, fn.clean_id, '"CNR"1"') == "CNR1"
    text = "Ñandú Plaza"  # non-ASCII text hashes as UTF-8
    assert _one(spark, fn.surrogate_key, text) == hashlib.sha256(text.encode()).hexdigest()
    assert _one(spark, fn.surrogate_key, "a") != _one(spark, fn.surrogate_key, "A")
    assert _one(spark, fn.surrogate_key, None) is None
    d = datetime.date(2024, 3, 7)
    assert _one(spark, fn.surrogate_key, d, "date") == hashlib.sha256(b"2024-03-07").hexdigest()


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime.date(2024, 11, 3), "17:05:09")], "d date, t string")
    row = df.select(
        *[v.alias(k) for k, v in fn.date_parts("d").items()],
        *[v.alias(k) for k, v in fn.time_parts("t").items()],
        fn.event_timestamp("d", "t").alias("ts"),
    ).first()
    assert (row.year, row.month, row.day, row.quarter) == (2024, 11, 3, 4)
    assert (row.hour, row.minute, row.second) == (17, 5, 9)
    assert row.ts == datetime.datetime(2024, 11, 3, 17, 5, 9)
    hours = spark.createDataFrame([(h,) for h in [None, 0, 4, 5, 11, 12, 16, 17, 20, 21, 23]], "h int")
    got = [r[0] for r in hours.select(fn.time_of_day("h")).collect()]
    assert got == ["Night", "Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon",
                   "Evening", "Evening", "Night", "Night"]
