"""Quality report and retrieval against brute-force computations."""

from __future__ import annotations

from functools import partial

import re

import numpy as np
import pandas as pd
import pytest

from oracle_helpers import duck
from starmart.jobs import checks, retrieval
from starmart.operators import retrieval as ret
from starmart.operators.quantised import compressed_top_k


def _brute_force_report(con):
    tables = {t: con.execute(f"SELECT * FROM {t}").df() for t in ("ride_bookings", "location_zones", "payment_methods", "vehicle_types")}
    out = {}
    for r in con.execute("SELECT * FROM check_rules").df().itertuples():
        col = tables[r.table_name][r.column_name]
        present = col[col.notna()]
        if r.check_type == "not_null":
            n = int(col.isna().sum())
        elif r.check_type == "unique":
            n = int((present.value_counts() > 1).sum())
        elif r.check_type == "accepted_values":
            accepted = [] if r.accepted is None or r.accepted is pd.NA else list(r.accepted)
            n = int(present[~present.isin(accepted)].nunique())
        elif r.check_type == "relationships":
            parent = set(tables[r.parent_table][r.parent_column].dropna())
            n = int((~present.isin(parent)).sum())
        elif r.check_type == "time_format":
            pat = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
            n = int(sum(1 for v in present if not pat.fullmatch(v)))
        else:
            n = int((present.str.len() > r.max_length).sum())
        out[int(r.rule_id)] = n
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_brute_force(spark, folder):
    from oracle_helpers import data_dir

    d = data_dir(folder)
    got = {r.rule_id: r.failures for r in checks.quality_report(spark, d).collect()}
    assert got == _brute_force_report(duck(d))


def test_quality_report_counts_planted_defects(spark):
    # Made-up tables with one planted defect of each kind.
    bookings = spark.createDataFrame(
        [("B1", "Completed", "07:05:00", "L1"), ("B1", "done", "7:05:00", "L9"), ("B2", None, None, None)],
        "booking_id string, booking_status string, time string, pickup_location string",
    )
    zones = spark.createDataFrame([("L1",)], "location string")
    rules = spark.createDataFrame(
        [
            (1, "b", "booking_status", "not_null", None, None, None, None),
            (2, "b", "booking_id", "unique", None, None, None, None),
            (3, "b", "booking_status", "accepted_values", ["Completed"], None, None, None),
            (4, "b", "pickup_location", "relationships", None, "z", "location", None),
            (5, "b", "time", "time_format", None, None, None, None),
            (6, "b", "booking_status", "max_length", None, None, None, 3),
        ],
        "rule_id int, table_name string, column_name string, check_type string, accepted array<string>, "
        "parent_table string, parent_column string, max_length int",
    )
    from starmart.operators.quality import quality_report

    got = {r.rule_id: r.failures for r in quality_report({"b": bookings, "z": zones}, rules).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2}


def _brute_force_top_k(q_ids, q, c_ids, c_kind, c, k):
    out = {}
    for i, qid in enumerate(q_ids):
        d = ((c - q[i]) ** 2).sum(axis=1)
        for kind in set(c_kind):
            idx = [j for j in range(len(c_ids)) if c_kind[j] == kind]
            best = sorted(idx, key=lambda j: (d[j], c_ids[j]))[:k]
            out[(qid, kind)] = [c_ids[j] for j in best]
    return out


def _built_vectors(spark, clustered: bool):
    # Made-up embeddings: 3 kinds, 900 candidates, 60 questions, with exact
    # copies, a NULL embedding on each side and (optionally) cluster structure.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * (6 if clustered else 0)
    cand = []
    for i in range(900):
        v = centres[i % 12] + rng.normal(size=8)
        cand.append((i + 1, ["ddl", "sql", "documentation"][i % 3], [float(x) for x in v]))
    cand.append((5000, "sql", None))
    cand.append((5001, "sql", list(cand[10][2])))
    qs = [(j + 1, [float(x) for x in centres[j % 12] + rng.normal(size=8)]) for j in range(60)]
    qs.append((999, None))
    c_df = spark.createDataFrame(cand, "entry_id bigint, kind string, embedding array<float>")
    q_df = spark.createDataFrame(qs, "question_id bigint, embedding array<float>")
    return q_df, c_df


def _truth(q_df, c_df, k):
    qr = [r for r in q_df.collect() if r.embedding is not None]
    cr = [r for r in c_df.collect() if r.embedding is not None]
    q = np.array([r.embedding for r in qr], dtype=np.float64)
    c = np.array([r.embedding for r in cr], dtype=np.float64)
    return _brute_force_top_k([r.question_id for r in qr], q, [r.entry_id for r in cr], [r.kind for r in cr], c, k)


def test_exact_top_k_matches_brute_force_across_blocks(spark):
    q_df, c_df = _built_vectors(spark, clustered=False)
    truth = _truth(q_df, c_df, 10)
    # Small blocks force several question and candidate blocks.
    rows = ret.exact_top_k(q_df, c_df, k=10, question_block=16, candidate_block=100).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault((r.question_id, r.kind), []).append(r.entry_id)
    assert got == truth


@pytest.mark.parametrize("search", [ret.approx_top_k, partial(compressed_top_k, question_block=16, candidate_block=200)])
def test_approx_top_k_recall_and_exact_distances(spark, search):
    q_df, c_df = _built_vectors(spark, clustered=True)
    truth = _truth(q_df, c_df, 10)
    rows = search(q_df, c_df, k=10).collect()
    got = {}
    for r in rows:
        got.setdefault((r.question_id, r.kind), []).append((r["rank"], r.entry_id, r.distance))
    recall = np.mean([len(set(truth[key]) & {e for _, e, _ in got.get(key, [])}) / 10 for key in truth])
    assert recall >= 0.9
    vecs = {r.entry_id: np.array(r.embedding, dtype=np.float64) for r in c_df.collect() if r.embedding is not None}
    qv = {r.question_id: np.array(r.embedding, dtype=np.float64) for r in q_df.collect() if r.embedding is not None}
    for (qid, _kind), lst in got.items():
        assert len(lst) == 10 and len({e for _, e, _ in lst}) == 10
        ranked = sorted(lst)
        assert [d for _, _, d in ranked] == sorted(d for _, _, d in ranked)
        for _, e, d in lst:
            assert d == pytest.approx(((qv[qid] - vecs[e]) ** 2).sum(), rel=1e-6)


def test_compressed_search_on_the_given_tables(spark, sf001):
    exact = {(r.question_id, r.kind, r.entry_id): r.distance for r in retrieval.context_top_k(spark, sf001).collect()}
    found = retrieval.context_top_k_approx(spark, sf001).collect()
    assert len(found) == len(exact) == len({(r.question_id, r.kind, r["rank"]) for r in found})
    near = [r for r in found if (r.question_id, r.kind, r.entry_id) in exact]
    assert len(near) >= 0.9 * len(exact)
    assert all(r.distance == pytest.approx(exact[r.question_id, r.kind, r.entry_id], rel=1e-6) for r in near)
    nothing = spark.createDataFrame([], "entry_id bigint, kind string, embedding array<float>")
    assert compressed_top_k(spark.createDataFrame([(1, [1.0])], "question_id bigint, embedding array<float>"), nothing).isEmpty()


def test_context_top_k_job_matches_sql(spark, sf001):
    expected = duck(sf001).execute(retrieval.CONTEXT_TOP_K_SQL).fetchall()
    got = retrieval.context_top_k(spark, sf001).collect()
    exp = {(r[0], r[1], r[2]): (r[3], r[4]) for r in expected}
    assert len(got) == len(exp)
    for r in got:
        eid, dist = exp[(r.question_id, r.kind, r["rank"])]
        assert dist == pytest.approx(r.distance, rel=1e-9)
