"""Groups of texts that share most of their five-word shingles.

Each text is a set of shingles weighted by frequency in the text and rarity
in the corpus (TF-IDF).  Improved consistent weighted sampling draws from each
set samples that two texts share with the probability of their weighted
Jaccard similarity; samples are joined in bands to find candidates, and the
full sets of the candidates decide.  Where a band gathers many texts, such as
those made from one template, each is first compared with two of them, then with
those that share further samples, which prefer rare shingles.  Texts of a band
that this leaves in different groups are then all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.llm.components import connected_components
from starmart.llm.storage import free_name, numbered, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Shingles are counted in so many hashed cells, whatever the size of the corpus.
CELLS = 1 << 18
_DRAWS = 1 << 14
#: Bits of the map that marks texts to compare; where it fills up, more texts are read than needed.
MARKS = 1 << 26
_TEXT_BITS = 16
#: Further samples of texts that share a bucket with more than ``FEW`` in all.
FURTHER, FEW = 48, 3
#: Large buckets are compared in blocks of about so many texts, each pair of blocks on its own.
BLOCK = 256

_random = np.random.default_rng(5)
_R = _random.gamma(2, 1, (_DRAWS, BANDS * ROWS)).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, _R.shape)).astype(np.float32)
_BETA = _random.random(_R.shape, np.float32)
_BAND = _random.integers(1, 2**63, (ROWS, BANDS), dtype=np.uint64) | np.uint64(1)
_FURTHER = _random.integers(1, 2**63, FURTHER, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: 48-bit hash, index of the text, times found."""
    data, offsets = T.text_bytes(column)
    words, first = T.word_hashes(T.lower(data), offsets)
    h, text = T.shingles(words, first, SHINGLE_WORDS)
    key = np.sort((text.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(_TEXT_BITS)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(key)))
    key = key[new]
    return key & np.uint64(2**48 - 1), (key >> np.uint64(48)).astype(np.int64), times


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """For each cell, the number of documents that have one of its shingles (once for each such shingle)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in T.slices(batches):
            h, _, _ = shingle_sets(batch.column("text"))
            cells += np.bincount((h & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_pydict({"cells": [cells.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "cells binary").rdd.map(lambda r: np.frombuffer(r.cells, np.int64))
    return parts.treeReduce(np.add) if docs.select("text").head(1) else np.zeros(CELLS, np.int64)


def shingle_weights(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of a shingle by its cell: from 1 for one document down to 1/2 for all.

    The floor keeps the shared text of a very large family of copies from
    weighing less than the few words in which they differ.
    """
    rarity = np.log1p(n_docs / np.maximum(frequencies, 1)) / np.log1p(max(n_docs, 1))
    return (0.5 + 0.5 * np.minimum(rarity, 1)).astype(np.float32)


def band_keys(h: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """A row of band keys for each text that has shingles, else zeros.

    The random numbers of a shingle come from a table that its hash points
    into; a tiny shift of its own keeps shingles with the same entry apart.
    The smallest value stands for the sample: it is the same number if, and
    hardly ever unless, shingle and weight level are the same.
    """
    smallest = np.full((n_texts, _R.shape[1]), np.inf, np.float32)
    log_w = np.log(weight).astype(np.float32)
    entry = (h & np.uint64(_DRAWS - 1)).astype(np.int64)
    shift = ((h >> np.uint64(20)) & np.uint64(0xFFFFF)).astype(np.float32) * np.float32(2**-30)
    step = 4096
    for i in range(0, len(h), step):
        e = entry[i : i + step]
        r, beta = _R[e], _BETA[e]
        level = log_w[i : i + step, None] / r
        level += beta
        np.floor(level, out=level)
        level -= beta
        level += 1
        level *= r
        value = _LOG_C[e]
        value -= level
        value += shift[i : i + step, None]
        own = text[i : i + step]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        least = np.minimum.reduceat(value, starts, axis=0)
        smallest[own[starts]] = np.minimum(smallest[own[starts]], least)
    bits = smallest.view(np.uint32).astype(np.uint64).reshape(n_texts, BANDS, ROWS)
    return T.mixed(np.einsum("tbr,rb->tb", bits, _BAND))


def signatures(docs: DataFrame, row: str, weights: np.ndarray) -> DataFrame:
    """Digest and band keys of each text: columns ``row``, ``digest``, ``bands`` (null without shingles)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            column = batch.column("text")
            data, offsets = T.text_bytes(column)
            h, text, times = shingle_sets(column)
            weight = times * shared.value[(h & np.uint64(CELLS - 1)).astype(np.int64)]
            keys = band_keys(h, text, weight, len(column)).view(np.int64)
            has = np.bincount(text, minlength=len(column)) > 0
            digests = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()), mask=pa.array(~has))
            yield pa.RecordBatch.from_arrays([batch.column(row), pa.array(digests, pa.binary()), bands], ["row", "digest", "bands"])

    return docs.select(row, "text").mapInArrow(sign, "row long, digest binary, bands array<long>")


def bucket_ends(keys: DataFrame) -> DataFrame:
    """For each text (``row``) and each of its ``keys`` that others have too: the first and last such text, and their number ``n``.

    These link most of a large bucket at little cost; :func:`links_between_groups` compares the rest.
    """
    keys = keys.select("row", F.posexplode("keys").alias("place", "key"))
    ends = keys.groupBy("place", "key").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count("*").alias("n")).where("low != high")
    return keys.join(ends, ["place", "key"]).select("row", "low", "high", "n")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs of texts to compare: each text with the first and the last one of its buckets; up to three texts are all compared."""
    pairs = members.select("row", F.explode(F.array("low", "high")).alias("other")).where("row != other")
    return pairs.select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b")).distinct()


def marked(rows: DataFrame, column: str) -> np.ndarray:
    """A map of ``MARKS`` bits, in words of 64, in which the bits of all ``rows`` are set."""
    bit = F.pmod(F.xxhash64(column), F.lit(MARKS)).alias("bit")
    words = rows.select(bit).groupBy(F.expr("shiftright(bit, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits"))
    words = words.toArrow()
    out = np.zeros(MARKS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def picked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose number in column ``bit`` is set in the map."""
    for batch in batches:
        bit = batch.column("bit").to_numpy()
        yield batch.filter(pa.array((marks[bit >> 6] >> (bit & 63)) & 1 == 1))


def rare_samples(h: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text ``FURTHER`` of its shingles, drawn by weight and alike in all texts; zeros without shingles."""
    out = np.zeros((n_texts, FURTHER), np.uint64)
    if not len(h):
        return out
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    sizes = np.diff(np.append(starts, len(h)))
    for k, factor in enumerate(_FURTHER):
        drawn = T.mixed(h * factor)
        wait = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weight
        first = np.flatnonzero(wait == np.repeat(np.minimum.reduceat(wait, starts), sizes))
        out[text[first], k] = drawn[first]
    return out


def further_keys(rows: DataFrame, docs: DataFrame, row: str, frequencies: np.ndarray) -> DataFrame:
    """Further samples of the texts in ``rows``: columns ``row`` and ``keys``.

    Texts made from one template share its shingles with thousands, and what
    makes two of them similar with few.  A shingle therefore weighs less the
    more documents have its cell; the root leaves middle-sized groups a chance.
    """
    context = docs.sparkSession.sparkContext
    marks = context.broadcast(marked(rows, "row"))
    shared = context.broadcast((1 / np.sqrt(np.maximum(frequencies, 1))).astype(np.float32))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(picked(batches, marks.value)):
            h, text, _ = shingle_sets(batch.column("text"))
            keys = rare_samples(h, text, shared.value[(h & np.uint64(CELLS - 1)).astype(np.int64)], batch.num_rows)
            has = np.bincount(text, minlength=batch.num_rows) > 0
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * FURTHER)
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()), mask=pa.array(~has))
            yield pa.RecordBatch.from_arrays([batch.column(row), lists], ["row", "keys"])

    bit = F.pmod(F.xxhash64(row), F.lit(MARKS)).alias("bit")
    drawn = docs.select(row, "text", bit).mapInArrow(draw, "row long, keys array<long>")
    return stored(drawn.join(rows.distinct(), "row", "left_semi"), "samples")


def shingles_of(rows: DataFrame, docs: DataFrame, row: str) -> DataFrame:
    """Sorted shingles of the texts in ``rows``, and of few others: columns ``row`` and ``shingles``.

    A map of bits picks the texts where they are read, so that only their
    shingles are shuffled.
    """
    marks = docs.sparkSession.sparkContext.broadcast(marked(rows, "row"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(picked(batches, marks.value)):
            h, text, times = shingle_sets(batch.column("text"))
            cut = np.searchsorted(text, np.arange(batch.num_rows + 1))
            h = h.astype(np.uint32)  # the low bits do within a pair; repeated shingles stay repeated
            found = [np.sort(np.repeat(h[i:j], times[i:j])).tobytes() for i, j in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(row), pa.array(found, pa.binary())], ["row", "shingles"])

    bit = F.pmod(F.xxhash64(row), F.lit(MARKS)).alias("bit")
    return stored(docs.select(row, "text", bit).mapInArrow(sets, "row long, shingles binary"), "shingles")


def similar_pairs(pairs: DataFrame, docs: DataFrame, row: str, weights: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity, or plain one, is high enough."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                if min(len(x), len(y)) < similarity * 0.4 * max(len(x), len(y)):
                    keep.append(False)  # weights differ by a factor of two at most
                    continue
                both, n = np.unique(np.concatenate([x, y]), return_counts=True)
                in_x = np.searchsorted(x, both, side="right") - np.searchsorted(x, both)
                common = np.minimum(in_x, n - in_x)
                w = shared.value[both & np.uint32(CELLS - 1)]
                shares = (common @ w) / ((n - common) @ w), common.sum() / (n - common).sum()
                keep.append(max(shares) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("row")), docs, row)
    left = found.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
    right = found.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def between_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that ``roots`` (``node``, ``root``) does not hold together already."""
    for end in ("a", "b"):
        own = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(own, end, "left")
    return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def similar_sets(sets: list[np.ndarray], weights: np.ndarray, similarity: float) -> np.ndarray:
    """A matrix that tells which of the sorted shingle lists are similar enough, as in :func:`similar_pairs`."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    h, text = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    # The second, third ... time that a text has a shingle count as shingles of their own.
    place = np.arange(len(h))
    first = np.concatenate([[True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])])[: len(h)]
    time = place - np.maximum.accumulate(np.where(first, place, 0))
    _, column, texts = np.unique(h.astype(np.uint64) | (time.astype(np.uint64) << np.uint64(32)), return_inverse=True, return_counts=True)
    w = weights[h & np.uint32(CELLS - 1)].astype(np.float64)
    total = np.bincount(text, w, minlength=n)
    several = np.flatnonzero(texts[column] > 1)
    several = several[np.argsort(column[several], kind="stable")]
    column = np.cumsum(np.diff(column[several], prepend=-1) != 0) - 1
    common, common_weight, step = np.zeros((n, n)), np.zeros((n, n)), 2048
    for i in range(0, column[-1] + 1 if len(column) else 0, step):
        own = slice(*np.searchsorted(column, [i, i + step]))
        has, weight = np.zeros((n, step)), np.zeros(step)
        has[text[several[own]], column[own] - i] = 1
        weight[column[own] - i] = w[several[own]]
        common += has @ has.T
        common_weight += (has * weight) @ has.T
    plain = common >= similarity * (sizes[:, None] + sizes - common)
    return (plain | (common_weight >= similarity * (total[:, None] + total - common_weight))) & (common > 0)


def links_between_groups(keys: DataFrame, roots: DataFrame, docs: DataFrame, row: str, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links that join groups of ``roots`` (``node``, ``root``) which share a bucket of more than ``FEW`` texts.

    ``keys`` holds the buckets of each text: ``row``, ``keys``.  Every text outside a
    bucket's largest group is compared with all of the bucket.  Both sides are
    dealt into blocks, so that a task holds two blocks, however large the bucket.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    placed = keys.select("row", F.posexplode("keys").alias("place", "key")).join(roots.withColumnRenamed("node", "row"), "row", "left")
    placed = stored(placed.withColumn("root", F.coalesce("root", "row")), "placed")
    parts = placed.groupBy("place", "key", "root").agg(F.count("*").alias("n"))
    parts = parts.groupBy("place", "key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    blocks = [F.ceil(F.col(c) / BLOCK).alias(name) for c, name in (("n", "all_blocks"), ("others", "other_blocks"))]
    parts = parts.where(f"n > {FEW} AND n > most").withColumn("others", F.col("n") - F.col("most")).select("place", "key", "main", *blocks)
    # Pairs of blocks: those of all texts, with this one in its own, and those of texts outside, likewise.
    meets = """transform(sequence(0, other_blocks - 1), i -> struct(i AS i, pmod(xxhash64(row), all_blocks) AS j))"""
    leads = """transform(sequence(0, all_blocks - 1), j -> struct(pmod(xxhash64(row), other_blocks) AS i, j AS j))"""
    pair = F.explode(F.expr(f"if(root = main, {meets}, array_union({meets}, {leads}))")).alias("pair")
    dealt = stored(placed.join(parts, ["place", "key"]).select("place", "key", "row", "root", pair), "blocks")

    def compare(table: pa.Table) -> pa.Table:
        rows, root = table.column("row").to_numpy(), table.column("root").to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in table.column("shingles")]
        linked = similar_sets(sets, shared.value, similarity) | (root[:, None] == root)
        least, before = np.arange(len(rows)), None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least, len(rows)).min(axis=1)
        # The texts of a group have the same least one: a link for each group is enough.
        joined = np.flatnonzero(root[least] != root)
        joined = joined[np.unique(root[joined], return_index=True)[1]]
        return pa.table({"a": rows[least[joined]], "b": rows[joined]})

    sets = shingles_of(dealt.select("row"), docs, row)
    return dealt.join(sets, "row").groupBy("place", "key", "pair").applyInArrow(compare, "a long, b long")


def grouped_rows(docs: DataFrame, row: str, similarity: float = SIMILARITY) -> DataFrame:
    """The group of each row of ``docs``: columns ``row`` and ``first``, the group's smallest row number.

    ``docs`` is a stored table with a distinct number in column ``row``.
    """
    frequencies = document_frequencies(docs)
    weights = shingle_weights(frequencies, docs.count())
    signed = stored(signatures(docs, row, weights), "signatures")
    texts = signed.groupBy("digest").agg(F.min_by(F.struct("row", "bands"), "row").alias("t")).select("digest", "t.*")
    members = stored(bucket_ends(texts.select("row", F.col("bands").alias("keys"))), "buckets")
    links = stored(similar_pairs(stored(candidate_pairs(members), "pairs"), docs, row, weights, similarity), "similar")
    roots = connected_components(links)
    crowded = members.where(F.col("n") > FEW).select("row")
    if crowded.head(1):
        further = candidate_pairs(bucket_ends(further_keys(crowded, docs, row, frequencies)))
        further = stored(between_groups(further, roots), "pairs")
        links = stored(links.unionByName(similar_pairs(further, docs, row, weights, similarity)), "similar")
        roots = connected_components(links)
        keys = texts.select("row", F.col("bands").alias("keys")).join(crowded.distinct(), "row", "left_semi")
        roots = connected_components(links.unionByName(links_between_groups(keys, roots, docs, row, weights, similarity)))
    heads = texts.join(roots, texts.row == roots.node, "left").select("digest", F.coalesce("root", "row").alias("first"))
    return signed.select("row", "digest").join(heads, "digest").select("row", "first")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``group_id``, ``is_first``.

    ``group_id`` is the ``doc_id`` of the group's first row; groups are the
    connected components of equal texts and of texts that are similar enough.
    Null and empty texts are equal to each other.  Texts of fewer than five
    words group only with equal ones.  Rows may repeat and ids may be null:
    each row counts as a document of its own.
    """
    docs = numbered(docs.select("doc_id", "text"), "documents", "row")
    groups = stored(grouped_rows(docs, "row", similarity), "groups")
    ids = docs.select("row", "doc_id")
    own = groups.join(ids, "row")
    heads = groups.where("row = first").join(ids, "row").select("first", F.col("doc_id").alias("group_id"))
    return own.join(heads, "first").select("doc_id", "group_id", (F.col("row") == F.col("first")).alias("is_first"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the first row of each group only, columns as they are."""
    row = free_name(docs, "row")
    kept = numbered(docs, "documents", row)
    later = grouped_rows(kept.select(row, "text"), row, similarity).where("row != first").select(F.col("row").alias(row))
    return kept.join(later, row, "left_anti").select(*docs.columns)
