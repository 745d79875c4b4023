"""CSV jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import csv_reference as ref
from oracle_helpers import duck
from starmart.jobs import checks, csv_loads, scalars
from starmart.jobs.common import scratch_warehouse
from starmart.operators.selection import earliest_disjoint
from starmart.plans.rides import source_load
from starmart.sources.tables import read_source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from oracle_helpers import data_dir
    import os

    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


@pytest.fixture(scope="module")
def lines(tables):
    raw = duck(tables).execute("SELECT file_name, line_no, line FROM booking_csv_lines").fetchall()
    return list(ref.data_lines(raw))


def _s(values):
    return [None if v is None else str(v) for v in values]


def test_typed_scan(spark, tables, lines):
    expected = {(f, n): _s(c) for f, n, _, fl in lines if (c := ref.convert(fl)) is not None}
    got = {(r.file_name, r.line_no): _s(list(r)[:21]) for r in csv_loads.csv_typed_scan(spark, tables).collect()}
    assert got == expected


def test_batch_scan_accounts_for_every_line(spark, tables, lines):
    data = Counter(f for f, *_ in lines)
    ok = Counter(f for f, _, _, fl in lines if ref.convert(fl) is not None)
    got = {r.file_name: (r.data_lines, r.loaded, r.rejected) for r in csv_loads.csv_batch_scan(spark, tables).collect()}
    assert got == {f: (data[f], ok[f], data[f] - ok[f]) for f in data}


def test_date_format_check(spark, tables, lines):
    bad = Counter(
        fl[0]
        for *_, fl in lines
        if fl[0] not in ref.NULLS and not (re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fl[0]) and ref.real_date(fl[0]))
    )
    got = {r.date_text: r.n for r in checks.check_date_format(spark, tables).collect()}
    assert got == dict(bad)


def test_parse_date(spark, tables, lines):
    expected = {fl[0]: ref.real_date(fl[0]) for *_, fl in lines}
    assert {r.date_text: r.parsed for r in scalars.parse_date(spark, tables).collect()} == expected


def test_empty_to_null(spark, tables, lines):
    expected = {(f, n): [None if x in ref.NULLS else x for x in fl[8:21]] for f, n, _, fl in lines if len(fl) == 21}
    got = {(r.file_name, r.line_no): list(r)[2:] for r in scalars.empty_to_null(spark, tables).collect()}
    assert got == expected


def test_coerce_types(spark, tables, lines):
    expected = {}
    for f, n, _, fl in lines:
        if len(fl) != 21:
            continue
        out, ok = [], True
        for i in (9, 10, 11, 13, 15, 17, 18, 19, 20):
            x = fl[i - 1]
            if x in ref.NULLS:
                out.append(None)
                continue
            y = ref.decimal_of(x, *ref.DECIMALS[i]) if i in ref.DECIMALS else ref.flag_of(x)
            if y == "bad":
                ok = False
                break
            out.append(y)
        if ok:
            expected[(f, n)] = _s(out)
    got = {(r.file_name, r.line_no): _s(list(r)[2:]) for r in scalars.coerce_types(spark, tables).collect()}
    assert got == expected


def test_source_load_rejects_whole_files_in_order(spark, tables, lines):
    files: dict[str, list] = {}
    for f, _, _, fl in lines:
        files.setdefault(f, []).append(fl)
    loaded_ids: set = set()
    accepted = []
    for f in sorted(files):
        ok, ids = True, []
        for fl in files[f]:
            c = ref.convert(fl)
            if c is None or any(x is None for x in c[:8]):
                ok = False
                break
            if any(c[i - 1] is not None and len(c[i - 1]) > n for i, n in ref.LIMITS.items()):
                ok = False
                break
            ids.append(c[2])
        if ok and (len(set(ids)) != len(ids) or set(ids) & loaded_ids):
            ok = False
        if ok:
            loaded_ids |= set(ids)
            accepted.append(f)
    rows, verdicts = source_load.load_booking_files(read_source(spark, tables, "booking_csv_lines"), scratch_warehouse(spark, "files"))
    assert sorted(v.file_name for v in verdicts.where("accepted").collect()) == accepted
    assert rows.count() == sum(len(files[f]) for f in accepted)


def test_source_load_on_clean_files(spark, tmp_path):
    # Made-up part files: two clean files, one repeating an id of the first,
    # and one with an over-long status.
    header = "Date,Time,Booking ID,Booking Status,Customer ID,Vehicle Type,Pickup,Drop," + ",".join(
        f"c{i}" for i in range(9, 22)
    )
    def line(bid, status="Completed"):
        return f'2024-1-5,7:5:9,"""{bid}""",{status},C1,Sedan,A,B,4.25,,1.0,,0,,,,100.05,1.5,4.0,4.4,Cash\r\n'
    rows = [
        ("p_b01.csv", 1, header + "\r\n"), ("p_b01.csv", 2, line("B1")), ("p_b01.csv", 3, "\r\n"),
        ("p_b02.csv", 1, header + "\n"), ("p_b02.csv", 2, line("B2").replace("\r\n", "\n")),
        ("p_b03.csv", 1, header), ("p_b03.csv", 2, line("B1")),
        ("p_b04.csv", 1, header), ("p_b04.csv", 2, line("B4", "X" * 26)),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    loaded, verdicts = source_load.load_booking_files(df, scratch_warehouse(spark, "files"))
    assert sorted((v.file_name, v.accepted) for v in verdicts.collect()) == [
        ("p_b01.csv", True), ("p_b02.csv", True), ("p_b03.csv", False), ("p_b04.csv", False)
    ]
    got = {r.booking_id: r for r in loaded.collect()}
    assert set(got) == {'"B1"', '"B2"'}
    r = got['"B1"']
    assert str(r.avg_vtat) == "4.3" and str(r.booking_value) == "100.1"
    assert r.time == "07:05:09" and str(r.date) == "2024-01-05"
    assert r.cancelled_rides_by_customer is True and r.cancelled_rides_by_driver is False
    assert str(r.event_timestamp) == "2024-01-05 07:05:09"


def test_sets_are_chosen_as_in_one_ordered_pass(spark):
    draw = random.Random(4)
    sets = {i: {draw.choice(range(60)) for _ in range(draw.randint(0, 3))} for i in range(80)}
    sets |= {100 + i: {1000 + i, 1001 + i} for i in range(12)}  # a chain: every second one is taken
    taken, seen = set(), set()
    for owner, members in sorted(sets.items()):
        if not members & seen:
            taken.add(owner)
            seen |= members
    rows = [(o, m) for o, members in sets.items() for m in [*members, *members, None]]
    found = earliest_disjoint(spark.createDataFrame(rows, "owner long, member long"), scratch_warehouse(spark, "sets").stored)
    verdicts = {r.owner: r.taken for r in found.collect()}
    assert {o for o in sets if verdicts.get(o, True)} == taken
    assert earliest_disjoint(spark.createDataFrame([], "owner long, member long"), scratch_warehouse(spark, "sets").stored).isEmpty()
