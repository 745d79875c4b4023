"""Credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to names such as ``token``, access key ids and
long hexadecimal strings.  Other long strings are tested: the inferred
encoding gives the alphabet, and a key uses it evenly (chi-squared) and
without correlation between neighbours, while it switches between letters of
either case and digits far oftener than names and words do (runs test).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import text as T

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

#: Encodings by their alphabets, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: How often names and words change between lower case, upper case, digits and signs, at most.
TEXT_SWITCHES = 0.2
#: Least probability, under randomness, of a string's evenness and of its correlation.
LEAST_CHANCE = 1e-3
#: Share of false finds that is accepted in a text.
FALSE_FINDS = 0.01


class Secret(NamedTuple):
    """A span in code points, end exclusive."""

    start: int
    kind: str
    end: int


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def evenness(symbols: list[int], size: int) -> float:
    """Chance that evenly drawn symbols are as uneven as these (chi-squared test)."""
    n, df = len(symbols), size - 1
    chi = size / n * sum(c * c for c in Counter(symbols).values()) - n
    return _upper_tail(((max(chi, 0) / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df)))


def serial_correlation(symbols: list[int]) -> float:
    """Chance that independent symbols correlate with their neighbours as much as these."""
    n = len(symbols)
    mean = sum(symbols) / n
    spread = sum((x - mean) ** 2 for x in symbols)
    if not spread:
        return 0.0
    r = sum((a - mean) * (b - mean) for a, b in zip(symbols, symbols[1:])) / spread
    return 2 * _upper_tail(abs(r + 1 / n) * math.sqrt(n))


def switching(value: str) -> float:
    """Chance that a name or word of this length changes its kind of character as often (runs test)."""
    kinds = ["d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else "s" for c in value]
    n, k = len(value) - 1, sum(a != b for a, b in zip(kinds, kinds[1:]))
    p = TEXT_SWITCHES
    return min(1.0, math.fsum(math.exp(
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)
    ) for i in range(k, n + 1)))


def key_chance(value: str) -> float | None:
    """Chance that ordinary text looks like this string; None if the string isn't random in any encoding."""
    bare = value.rstrip("=")
    part = max(re.split("[-_]", bare), key=len)  # behind a prefix such as the issuer's name
    bare = part if len(part) >= 20 else bare
    if bare.isdigit() or not any(c.isdigit() for c in bare):
        return None
    alphabet = next((a for a in ENCODINGS.values() if not set(bare) - set(a)), None)
    if alphabet is None:
        return None
    symbols = [alphabet.index(c) for c in bare]
    if evenness(symbols, len(alphabet)) < LEAST_CHANCE or serial_correlation(symbols) < LEAST_CHANCE:
        return None
    return switching(bare)


def discoveries(chances: list[float | None], lengths: list[int]) -> list[bool]:
    """Benjamini-Hochberg selection with weights in proportion to length: long strings carry more evidence."""
    mean = sum(lengths) / max(1, len(lengths))
    weighted = [1.0 if p is None else p * mean / n for p, n in zip(chances, lengths)]
    ranked = sorted(weighted)
    limit = max((p for k, p in enumerate(ranked, 1) if p <= FALSE_FINDS * k / len(ranked)), default=-1.0)
    return [p <= limit for p in weighted]


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a text by start, then kind; null holds none.

    Known forms are always reported.  Random strings are added where they
    overlap none of those.
    """
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [Secret(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    long = list(_LONG.finditer(text))
    if long:
        if "AKIA" in text:
            found += [Secret(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [Secret(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
        known = sorted((s.start, s.end) for s in found)
        free, k, reach = [], 0, 0
        for m in long:
            while k < len(known) and known[k][0] < m.end():
                reach = max(reach, known[k][1])
                k += 1
            if reach <= m.start():
                free.append(m)
        chosen = discoveries([key_chance(m[0]) for m in free], [len(m[0]) for m in free])
        found += [Secret(m.start(), "random", m.end()) for m, keep in zip(free, chosen) if keep]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``secrets``, a list of start, end and kind."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            spans = [[s._asdict() for s in find_secrets(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<start: long, end: long, kind: string>>"
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def mask_text(text: str, mask: str = "[secret]") -> str:
    """The text with ``mask`` in place of each secret; overlapping ones share a mask."""
    parts, done = [], 0
    for s in find_secrets(text):
        if s.start >= done:
            parts += [text[done : s.start], mask]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and other columns as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            column = batch.column("text")
            masked = pa.array([t and mask_text(t) for t in column.to_pylist()], column.type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", masked)

    return docs.mapInArrow(mask, docs.schema)
