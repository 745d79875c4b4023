"""Personal data in texts, found with Spark SQL functions alone.

Patterns propose spans, checksums confirm or drop them, and words nearby
raise the score of what looks alike but may be harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans that score less are dropped.
LEAST_SCORE = 0.5
#: Characters before a span that are searched for context words.
NEARBY = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is text without which there is no match, ``score`` that without context."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


#: In the order in which spans with the same start are listed.  The patterns
#: never retry from within a run that has failed, so they take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, r"mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", 0.7, r"card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|\btel|call|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", r"\b[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", 0.9, r"iban|account|konto|compte|cuenta"),
    Kind("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"[0-9]-[0-9]{2}-[0-9]", 0.3, r"\bssn\b|social security|\bid\b|tax"),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    digits = F.split(F.reverse(_digits(number)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + (d.cast("int") * 2 / 10).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN's check digits are right: letters count as 10 to 35, and the remainder by 97 is 1."""
    bare = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    values = F.transform(turned, lambda c: F.when(c.between("0", "9"), c.cast("int")).when(c != "", F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda r, v: F.when(v.isNull(), r).when(v > 9, (r * 100 + v) % 97).otherwise((r * 10 + v) % 97)) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match passes its kind's checksum and limits."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.when(F.ltrim(part, F.lit("0")) == "", 0), F.lit(999)) <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return mod_97(value)
    return F.lit(True)


def running_totals(sizes: Column) -> Column:
    """The sum of each element and all before it.

    In blocks of about the root of the length, since a list that grows by one
    element is copied each time.
    """
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(sizes))).cast("int"))
    blocks = F.transform(
        F.filter(F.sequence(F.lit(0), width), lambda k: k * width < F.size(sizes)),
        lambda k: F.slice(sizes, k * width + 1, width),
    )
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))

    def within(block: Column) -> Column:
        return F.aggregate(
            block, start, lambda acc, n: F.struct((acc["sum"] + n).alias("sum"), F.concat(acc["all"], F.array(acc["sum"] + n)).alias("all"))
        )

    joined = F.aggregate(
        F.transform(blocks, within),
        F.struct(F.lit(0).alias("sum"), F.array().cast("array<array<int>>").alias("all")),
        lambda acc, b: F.struct(
            (acc["sum"] + b["sum"]).alias("sum"),
            F.concat(acc["all"], F.array(F.transform(b["all"], lambda n: n + acc["sum"]))).alias("all"),
        ),
    )
    return F.flatten(joined["all"])


def _spans(place: int, kind: Kind) -> Column:
    """The confirmed spans of a kind, from its columns of values, ends and gaps."""

    def confirm(m: Column) -> Column:
        return F.coalesce(m["value"].isNotNull() & confirmed(kind.name, m["value"]), F.lit(False))

    def span(m: Column) -> Column:
        near = F.lower(F.right(m["before"], F.lit(NEARBY))).rlike(kind.context)
        return F.struct(
            (m["end"] - F.length(m["value"])).alias("start"),
            F.lit(place).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            m["value"].alias("value"),
            (F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)).alias("score"),
        )

    columns = {"value": kind.name, "end": f"{kind.name}_ends", "before": f"{kind.name}_gaps"}
    matches = F.arrays_zip(*(F.col(c).alias(name) for name, c in columns.items()))
    return F.filter(F.transform(F.filter(matches, confirm), span), lambda s: s["score"] >= LEAST_SCORE)


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: spans by start, then in the order of ``KINDS``.

    A span has ``start`` and ``end`` in code points, end exclusive, ``rank``
    (the place of its kind), ``kind``, ``value`` and ``score``.  Matches of one
    kind don't overlap; those that fail a check are dropped without another
    try.  Null and empty texts have no spans.  A column ``personal_data`` of
    ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "personal_data"]
    if not columns:
        return docs
    row = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("body"))
    none = F.array().cast("array<string>")
    for k in KINDS:
        row = row.withColumn(k.name, F.when(F.col("body").rlike(k.hint), F.regexp_extract_all("body", F.lit(k.pattern), 0)).otherwise(none))
    for k in KINDS:
        # What stands between the matches gives their places.
        gaps = F.when(F.size(k.name) > 0, F.split("body", k.pattern)).otherwise(none)
        row = row.withColumn(f"{k.name}_gaps", gaps)
    for k in KINDS:
        parts = F.arrays_zip(F.col(f"{k.name}_gaps").alias("gap"), F.col(k.name).alias("value"))
        sizes = F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        row = row.withColumn(f"{k.name}_sizes", F.when(F.size(k.name) > 0, sizes).otherwise(F.array().cast("array<int>")))
    for k in KINDS:
        ends = F.when(F.size(k.name) > 0, running_totals(F.col(f"{k.name}_sizes"))).otherwise(F.array().cast("array<int>"))
        row = row.withColumn(f"{k.name}_ends", ends)
    found = [_spans(place, kind) for place, kind in enumerate(KINDS)]
    return row.select("row.*", F.array_sort(F.concat(*found)).alias("personal_data"))
