"""A plain-Python reading of booking CSV lines, written from the rules alone.

Used as the brute-force reference for the Spark CSV jobs.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

NULLS = {"", "NULL", "\\N"}
DECIMALS = {9: (3, 1), 10: (3, 1), 17: (5, 1), 18: (4, 2), 19: (2, 1), 20: (2, 1)}
FLAGS = (11, 13, 15)
LIMITS = {3: 20, 4: 25, 5: 20, 6: 50, 7: 30, 8: 30, 12: 50, 14: 50, 16: 50, 21: 15}


def split(text: str) -> list[str]:
    """Fields of one line: commas outside quotes separate; a field that is one quoted text loses its quotes."""
    fields, start, quoted = [], 0, False
    for i, c in enumerate(text + ","):
        if c == '"':
            quoted = not quoted
        elif c == "," and (not quoted or i == len(text)):
            fields.append(text[start:i])
            start = i + 1
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' and '"' not in f[1:-1].replace('""', "") else f for f in fields]


def real_date(s: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def time_of_day_text(s: str):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    if not m:
        return None
    h, mi, se = map(int, m.groups())
    if h > 23 or mi > 59 or se > 59:
        return None
    return f"{h:02d}:{mi:02d}:{se:02d}"


def decimal_of(s: str, p: int, sc: int):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return "bad"
    v = Decimal(s).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** (p - sc):
        return "bad"
    return v


def flag_of(s: str):
    return True if s in ("1", "1.0") else False if s == "0" else "bad"


def data_lines(lines):
    """(file, line_no, text, fields) of data lines from (file, line_no, line) tuples."""
    for f, no, line in sorted(lines):
        text = line.strip("\r\n")
        if no == 1 or text == "":
            continue
        yield f, no, text, split(text)


def convert(fields):
    """Typed values of a 21-field line, or None when any field fails."""
    if len(fields) != 21:
        return None
    out = []
    for i, x in enumerate(fields, start=1):
        if x in NULLS:
            out.append(None)
            continue
        if i == 1:
            y = real_date(x)
        elif i == 2:
            y = time_of_day_text(x)
        elif i in DECIMALS:
            y = decimal_of(x, *DECIMALS[i])
            y = None if y == "bad" else y
        elif i in FLAGS:
            y = flag_of(x)
            y = None if y == "bad" else y
        else:
            y = x
        if y is None:
            return None
        out.append(y)
    return out
