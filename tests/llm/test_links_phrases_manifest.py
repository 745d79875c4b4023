"""Similarity links, phrases and manifests against plain versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import collocations, merkle, prefix_join, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, word string, place long, tree string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(["the", "er", "ing", "Wh", "é"], k=draw.randint(2, 5))) for _ in range(n)]


def changed(words: list[str], seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**9)}"
    return words


@pytest.fixture(scope="module")
def texts():
    base, long = prose(1, 150), prose(2, 3000)
    family = [changed(base, i, i % 5) for i in range(90)]  # near copies on both sides of the limit
    longer = [changed(long, i, 40 * i) for i in range(6)]
    odd = [None, "", " \n\t ", "x", "X", "a b", "a b", "b a", "a b c", "x" * 70_000, "w " * 20_000, "a\x00b c\U0001f600 d e"]
    rows = odd + [" ".join(w) for w in [*family, *longer, base, *(prose(i, 40) for i in range(50, 70))]]
    return [*rows, rows[-1].upper().replace("É", "é"), rows[-1]]


def frame(spark, texts, langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], None, None if i % 5 == 0 else i, i, "w", i, "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def test_links_equal_a_comparison_of_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in prefix_join.linked_texts(frame(spark, texts)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_links_of_nothing_and_of_rows_without_ids(spark):
    assert prefix_join.linked_texts(frame(spark, [])).isEmpty()
    rows = frame(spark, ["a b c d e", "a b c d e", None]).selectExpr("CAST(nullif(doc_id, 0) AS long) AS doc_id", "text")
    found = prefix_join.linked_texts(rows.unionByName(rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(None, 1): 2, (1, 1): 2, (2, 2): 2}


def best_phrases(rows, least: int, best: int) -> set:
    n, found = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if frequent[p] >= f[p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)}
    return out


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(9)
    said = ["New York city", "of the", "as well as. The", "a\tb c d e f", "the", "É x", "x, y", "y\x0bz", "z\x00"]
    texts = [None, "", "...", "w " * 30_000, *(" ".join(draw.choices(said, k=60)) for _ in range(60))]
    langs = ("en", None, "und", "en")
    rows = frame(spark, texts, langs)
    expected = best_phrases([(t, langs[i % 4]) for i, t in enumerate(texts)], 20, 15)
    assert {tuple(r) for r in collocations.collocations(rows, 20, 15).collect()} == expected and len(expected) > 20
    assert collocations.collocations(frame(spark, [])).isEmpty()


def test_scores_of_counts_beyond_64_bits(spark):
    n = 10**15 + 7
    row = spark.createDataFrame([(10**13 + 1, n, 10**13 + 3, 10**14 + 9)], "a long, n long, l long, r long")
    score = row.select(collocations._score(*(row[c] for c in "anlr"))).first()[0]
    assert score == 1000 * (10**13 + 1) * n // ((10**13 + 3) * (10**14 + 9))


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(level: list[str], place: int) -> tuple[str, list[str]]:
    """The top of a tree and the siblings on the way up from one place."""
    siblings = []
    while len(level) > 1:
        siblings += [level[place ^ 1]] if place ^ 1 < len(level) else []
        level, place = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)], place // 2
    return level[0], siblings


@pytest.mark.parametrize("n_rows", [1, 2, 7, 2300])
def test_manifest_equals_a_plain_tree(spark, n_rows):
    columns = ["doc_id", "lang", "n_chars", "text"]
    langs = ["en"] * 9 + [None, "é", "z"] if n_rows > 9 else ["en", None]
    rows = frame(spark, [None if i % 11 == 3 else f"é{i}" for i in range(n_rows)], langs).repartition(5)
    leaves = defaultdict(list)
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        leaf = sha(*("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns))
        leaves[r.lang].append((r.doc_id, leaf))
    order = sorted(leaves, key=lambda v: (v is not None, (v or "").encode()))
    subroots = [climbed([leaf for _, leaf in leaves[v]], 0)[0] for v in order]
    expected = {}
    for at, lang in enumerate(order):
        root, above = climbed(subroots, at)
        for place, (doc_id, leaf) in enumerate(leaves[lang]):
            expected[doc_id] = leaf, subroots[at], root, climbed([d for _, d in leaves[lang]], place)[1] + above
    made = merkle.manifest(rows, columns, "lang", "doc_id", keep=["doc_id", "n_chars"])
    found = merkle.checked(made, "leaf").collect()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [s for s in r.siblings + r.partition_siblings if s]) for r in found}
    assert got == expected and len(found) == n_rows and all(r.verified and r.folded_root == r.root for r in found)
    wrong = merkle.checked(made.withColumn("received", merkle.leaf_digest(["doc_id"])), "received")
    assert not wrong.where("verified").count()


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    nothing = frame(spark, [])
    assert merkle.manifest(nothing, ["doc_id"], "lang", "doc_id", keep=["doc_id"]).isEmpty()
    rows = frame(spark, ["a", "b", None])
    made = merkle.checked(merkle.manifest(rows.unionByName(rows), ["doc_id", "text"], "lang", "doc_id", keep=["doc_id", "place", "tree"]), "leaf")
    assert made.count() == 6 and made.where("verified").count() == 6


def test_registered_jobs_read_whole_tables(spark, tmp_path, texts):
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_links(spark, str(tmp_path)).count() == len(texts)
    expected = best_phrases([(t, "en") for t in texts], collocations.MIN_COUNT, collocations.BEST)
    assert {tuple(r) for r in queries.language_phrases(spark, str(tmp_path)).collect()} == expected


def test_only_texts_of_possible_links_are_taken_apart_again(spark, monkeypatch):
    taken, plain = spark.sparkContext.accumulator(0), prefix_join.shingle_sets

    def counted(column):
        taken.add(len(column))
        return plain(column)

    monkeypatch.setattr(prefix_join, "shingle_sets", counted)
    base = prose(3, 100)
    rows = [" ".join(w) for w in [base, changed(base, 1, 1), *(prose(i, 30) for i in range(100, 400))]]
    found = {r.doc_id: r.component_id for r in prefix_join.linked_texts(frame(spark, rows)).collect()}
    assert found == {i: max(0, i - (i == 1)) for i in range(len(rows))}
    # Twice for all texts, then only for the two that link.
    assert 2 * len(rows) < taken.value < 2 * len(rows) + 20
