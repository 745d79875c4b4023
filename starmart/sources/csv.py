"""CSV inputs: lookup files and the raw booking part files.

Lookups are small, well-formed files read with ``spark.read.csv`` under a
declared schema, positional binding and ``FAILFAST``.

Booking part files are handled as a table of physical lines ``(file_name,
line_no, line)``.  Every line is split and converted with built-in
expressions, in parallel, so a bad line is set aside with its file, line
number and reason instead of failing or silently vanishing in a reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import (
    coerce_decimal,
    coerce_flag,
    conversion_failed,
    empty_to_null,
    event_timestamp,
    first_csv_field,
    normalize_time,
    parse_date,
    split_csv_line,
    trim_line_ending,
)


def read_lookup_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a lookup CSV with a header row of display names.

    Columns bind by position to ``schema`` (the header's names are ignored),
    fields may be quoted with ``"`` and ``""`` inside a quoted field is a
    quote.  A line with the wrong number of fields fails the load.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else lines are not checked beyond the columns in use
        .csv(path)
    )


def write_lookup_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Write a lookup as one CSV file with a display-name header."""
    renamed = df.toDF(*header)
    (
        renamed.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def data_lines(lines: DataFrame, split: bool = True) -> DataFrame:
    """Data lines of part files, with their text and fields.

    ``lines`` holds ``(file_name, line_no, line)``.  Line 1 of each file is
    the header; blank lines are skipped.  CR and LF are stripped from both
    ends, so CRLF and LF files give the same rows.  Adds ``text`` and, with
    ``split``, ``fields`` (array of unquoted field texts).
    """
    text = trim_line_ending("line")
    kept = lines.select("file_name", "line_no", text.alias("text")).where(
        (F.col("line_no") > 1) & (F.col("text") != "")
    )
    if not split:
        return kept
    return kept.select("file_name", "line_no", "text", split_csv_line("text").alias("fields"))


def first_field(text: Column | str) -> Column:
    """Field 1 of a line's text, unquoted, with NULL spellings as NULL.

    Extracts only the leading field, for checks that need nothing else.
    """
    return empty_to_null(first_csv_field(text))


def field(i: int) -> Column:
    """Field ``i`` (1-based) of ``fields`` with NULL spellings turned to NULL.

    NULL when the line has fewer fields.
    """
    return empty_to_null(F.get(F.col("fields"), i - 1))


# Conversion of each booking field, by 1-based position.
_DECIMALS = {9: (3, 1), 10: (3, 1), 17: (5, 1), 18: (4, 2), 19: (2, 1), 20: (2, 1)}
_FLAGS = (11, 13, 15)


def typed_booking_lines(
    lines: DataFrame, columns: list[str], field_count: int = 21, keep_text: bool = False
) -> DataFrame:
    """Convert booking data lines to typed columns, keeping the verdict.

    Returns the typed ``columns`` (21 source fields), ``event_timestamp``,
    ``file_name``, ``line_no`` and ``reject_reason``: NULL for a line that
    loads, otherwise ``field_count`` or a comma-separated list of the fields
    that failed to convert.  Dates are ``y-M-d`` real dates, times become
    ``HH:mm:ss``, decimals round half up and overflow fails, flags are 1, 1.0
    or 0.  With ``keep_text`` the line's text is kept as ``text``.
    """
    dl = data_lines(lines)
    text = ["text"] if keep_text else []
    raw = dl.select(
        "file_name",
        "line_no",
        *text,
        F.size("fields").alias("_field_count"),
        *[field(i).alias(f"_raw_{name}") for i, name in enumerate(columns, start=1)],
    )
    converted: dict[str, Column] = {}
    for i, name in enumerate(columns, start=1):
        r = F.col(f"_raw_{name}")
        if i == 1:
            converted[name] = parse_date(r)
        elif i == 2:
            converted[name] = normalize_time(r)
        elif i in _DECIMALS:
            converted[name] = coerce_decimal(r, *_DECIMALS[i])
        elif i in _FLAGS:
            converted[name] = coerce_flag(r)
        else:
            converted[name] = r
    # Converted values are computed once; the verdict compares them with the
    # raw text in a separate projection instead of repeating the conversion.
    values = raw.select(
        "file_name",
        "line_no",
        *text,
        "_field_count",
        *[F.col(f"_raw_{name}") for name in columns if converted[name] is not None],
        *[v.alias(k) for k, v in converted.items()],
    )
    failures = [
        F.when(conversion_failed(F.col(f"_raw_{name}"), F.col(name)), F.lit(name))
        for i, name in enumerate(columns, start=1)
        if i in (1, 2) or i in _DECIMALS or i in _FLAGS
    ]
    reason = F.when(F.col("_field_count") != field_count, F.lit("field_count")).otherwise(
        F.nullif(F.concat_ws(",", *failures), F.lit(""))
    )
    typed = values.select(*columns, "file_name", "line_no", *text, reason.alias("reject_reason"))
    return typed.select(
        *columns,
        event_timestamp("date", "time").alias("event_timestamp"),
        "file_name",
        "line_no",
        "reject_reason",
        *text,
    )
