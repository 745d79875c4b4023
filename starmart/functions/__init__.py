"""Column expressions used throughout the warehouse.

All functions take and return :class:`pyspark.sql.Column` objects and are
composed only of built-in Spark SQL functions (no Python UDFs), so they are
evaluated in the JVM and fused into whole-stage generated code.
"""

from starmart.functions.cleaning import (
    NULL_SPELLINGS,
    clean_id,
    coerce_decimal,
    coerce_flag,
    conversion_failed,
    empty_to_null,
    normalize_time,
    parse_date,
    strict_date_format_ok,
    time_format_ok,
    trim_line_ending,
)
from starmart.functions.calendar import (
    date_parts,
    event_timestamp,
    time_of_day,
    time_parts,
)
from starmart.functions.csv_fields import first_csv_field, split_csv_line, unquote_field
from starmart.functions.keys import surrogate_key

__all__ = [
    "NULL_SPELLINGS",
    "clean_id",
    "coerce_decimal",
    "coerce_flag",
    "conversion_failed",
    "date_parts",
    "empty_to_null",
    "event_timestamp",
    "first_csv_field",
    "normalize_time",
    "parse_date",
    "split_csv_line",
    "strict_date_format_ok",
    "surrogate_key",
    "time_format_ok",
    "time_of_day",
    "time_parts",
    "trim_line_ending",
    "unquote_field",
]
