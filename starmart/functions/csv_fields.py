"""Splitting one CSV line into fields with built-in expressions.

Fields are separated by commas outside double quotes.  A field enclosed in
double quotes loses the enclosing pair and ``""`` inside it becomes ``"``.
The split is a single ``regexp_extract_all`` followed by a ``transform`` over
the resulting array, so whole files are parsed inside the JVM in parallel,
one line per row, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted runs and characters other than commas, up to the next comma outside
# quotes.  No part is given back, so fields of any length need little stack.
_RUN = r'((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
_FIELD = r"(?<=^|,)" + _RUN
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'


def unquote_field(f: Column) -> Column:
    """A field without its enclosing quotes, ``""`` read as ``"``; others unchanged."""
    inner = F.substring(f, F.lit(2), F.length(f) - F.lit(2))
    return F.when(
        (F.length(f) >= 2) & f.rlike(_QUOTED),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(f)


def split_csv_line(line: Column | str) -> Column:
    """array<string> of the line's fields, enclosing quotes removed.

    The line must already be free of its CR/LF terminator.  An empty line has
    one empty field.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1))
    return F.transform(raw, unquote_field)


def first_csv_field(line: Column | str) -> Column:
    """Field 1 of a line, unquoted, extracted without splitting the rest."""
    line = F.col(line) if isinstance(line, str) else line
    return unquote_field(F.regexp_extract(line, r"\A" + _RUN, 1))
