"""Cleaning and parsing expressions for text that arrives from files and extracts.

Patterns are anchored with ``\\A`` and ``\\z``: in Java regular expressions
``$`` also matches before a trailing line terminator, which would let
``"07:05:00\\n"`` pass as a valid time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of NULL in the booking CSV files: an empty field, the word NULL
# and the MySQL-style escape \N (matched exactly and case-sensitively).
NULL_SPELLINGS = ("", "NULL", "\\N")

# 0:0:0 to 23:59:59 with one or two digits for each of hours, minutes and seconds.
_LOOSE_TIME = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
# The clock part at the end of a timestamp or interval written as text.
_CLOCK = r"([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(?:'.*)?\z"
# Zero-padded 00:00:00 to 23:59:59 and nothing else.
_STRICT_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Four-digit year, one- or two-digit month and day.
_LOOSE_DATE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Four-digit year, two-digit month and day.
_STRICT_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction.
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: Column | str) -> Column:
    """Remove every double-quote character; no trimming or case folding."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """NULL for the empty, ``NULL`` and ``\\N`` spellings, the text otherwise."""
    c = _col(c)
    return F.when(c.isin(*NULL_SPELLINGS), F.lit(None).cast("string")).otherwise(c)


def trim_line_ending(c: Column | str) -> Column:
    """Strip every leading and trailing CR or LF character, keeping spaces."""
    return F.btrim(_col(c), F.lit("\r\n"))


def normalize_time(c: Column | str) -> Column:
    """Time of day as zero-padded ``HH:mm:ss``.

    Accepts one or two digits per field with hour 0-23 and minute and second
    0-59; any other text, or NULL, gives NULL.  The result is plain text, so
    it never passes through the session time zone.

    Databases deliver TIME columns as timestamps or intervals; of these the
    clock part counts, without the date or whole days.
    """
    stored = _col(c)
    c = stored.cast("string")
    padded = F.concat_ws(":", *[F.lpad(F.split_part(c, F.lit(":"), F.lit(n)), 2, "0") for n in (1, 2, 3)])
    # Every row of a load passes here: one match, and most texts have all their digits.
    from_text = F.when(c.rlike(_LOOSE_TIME), F.when(F.length(c) == len("HH:mm:ss"), c).otherwise(padded))
    # The type is known when the query is planned, so only one branch remains.
    return F.when(F.typeof(stored).startswith("string"), from_text).otherwise(F.nullif(F.regexp_extract(c, _CLOCK, 1), F.lit("")))


def time_format_ok(c: Column | str) -> Column:
    """True when the text is exactly a zero-padded time 00:00:00-23:59:59."""
    return _col(c).rlike(_STRICT_TIME)


def parse_date(c: Column | str) -> Column:
    """Date named by ``yyyy-M-d`` text (month and day padded or not).

    Impossible dates such as 2025-02-30 and other layouts give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_LOOSE_DATE), F.try_to_date(c, "yyyy-M-d"))


def strict_date_format_ok(c: Column | str) -> Column:
    """True when the text is a zero-padded ``yyyy-MM-dd`` naming a real date."""
    c = _col(c)
    return c.rlike(_STRICT_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def coerce_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal of the given type, rounded half up to its scale.

    Text that is not a plain number, or that overflows the precision after
    rounding, gives NULL; :func:`conversion_failed` tells it apart from a
    NULL input.
    """
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def coerce_flag(c: Column | str) -> Column:
    """Boolean flag: ``1`` or ``1.0`` is true, ``0`` is false, others NULL."""
    c = _col(c)
    return F.when(c.isin("1", "1.0"), F.lit(True)).when(c == "0", F.lit(False))


def conversion_failed(raw: Column, converted: Column) -> Column:
    """True when a non-NULL input did not convert."""
    return raw.isNotNull() & converted.isNull()
