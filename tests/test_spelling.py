"""Suggestions for misspelt texts against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from functools import cache

from starmart.plans.rides.orphans import orphan_locations


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    known = ["Café Nord", "ab", "", "Old Town", "Old Tower", *("".join(draw.choices("abcd", k=6)) for _ in range(30))]
    texts = [None, "", " AB ", "Café Nrd", "Old Towr", "x" * 20_000, *("".join(draw.choices("abcd", k=draw.randint(1, 8))) for _ in range(60))]
    rows = [(a, draw.choice([a, *texts])) for a in texts * 2]
    bookings = spark.createDataFrame(rows, "pickup_location string, drop_location string")
    lookup = spark.createDataFrame([(k,) for k in [*known, None, "ab"]], "location string")

    def compared(text):
        return unicodedata.normalize("NFC", text).lower().strip(" ")

    expected = set()
    for text in {t for row in rows for t in row if t is not None} - set(known):
        own = {k: distance(compared(text), compared(k)) for k in known} if len(text) < 100 else {"": 3}
        least = min(own.values())
        held = sum(text in row for row in rows)
        expected |= {(text, k, least, held) for k in own if own[k] == least} if least <= 2 else {(text, None, None, held)}
    found = [tuple(r) for r in orphan_locations(bookings, lookup).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert orphan_locations(bookings.limit(0), lookup).count() == 0
    assert orphan_locations(bookings, lookup.limit(0)).where("suggestion is not null").count() == 0


def test_bookings_are_read_once_for_all_suggestions(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    names = [("Airprot", "Old Town"), ("Old Twon", "Airport"), ("Airprot", None)]
    bookings = spark.createDataFrame(names, "pickup_location string, drop_location string")
    locations = spark.createDataFrame([("Airport",), ("Old Town",)], "location string")
    found = orphan_locations(bookings.mapInArrow(count, bookings.schema), locations).collect()
    assert sorted(map(tuple, found)) == [("Airprot", "Airport", 2, 2), ("Old Twon", "Old Town", 2, 1)]
    assert read.value == len(names)
