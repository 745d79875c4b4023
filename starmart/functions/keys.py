"""Hash surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's text (UTF-8); NULL stays NULL.

    No trimming or case folding: ``"a"`` and ``"A"`` get different keys.
    Dates hash as ``yyyy-MM-dd`` because that is their text form.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sha2(c.cast("string"), 256)
