"""Passages that occur in more than one document.

A gear hash rolls over the bytes of each text; a chunk ends where the hash is
largest among its neighbours.  Cuts depend on the nearby bytes alone, so a
shared passage falls into the same chunks wherever it stands, and an insertion
changes only the chunks that it touches.  Chunks found elsewhere by digest are
joined into stretches just long enough to count; those that another document
has too, chunk after chunk, make up the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.llm.storage import stored

#: A chunk ends where no byte within this distance has a larger hash; chunks are twice as long on average.
REACH = 16
#: Bytes of the shortest passage; a shared passage is found but for its edges, about eighty bytes in all.
MIN_BYTES = 75
_PAD = 64
_GEAR = np.random.default_rng(31).integers(1, 2**32, 256, dtype=np.uint32)
_GEAR[0] = 0


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The end of each chunk in bytes; each text ends its last chunk."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + (text + 1) * _PAD
    h = np.zeros(len(data) + len(offsets) * _PAD, np.uint32)
    h[at] = _GEAR[data]
    for step in (1, 2, 4, 8):  # sums of 2, 4, 8 and 16 bytes, each byte shifted by twice its distance
        h[step:] += h[:-step] << np.uint32(2 * step)
    top = h
    for step in (1, 2, 4, REACH - 8):
        top = np.maximum(top[:-step], top[step:])
    own = h[at]
    cut = (own > top[at - REACH]) & (own >= top[at + 1])
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    ends = np.flatnonzero(cut) + 1
    return np.union1d(ends, offsets[1:][np.diff(offsets) > 0])


def chunks(docs: DataFrame) -> DataFrame:
    """All chunks: number of the row, ``doc_id``, ``digest``, ``start`` and ``size`` in bytes, ``chars``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            data, offsets = T.text_bytes(batch.column("text"))
            if not len(data):
                continue
            ends = chunk_ends(data, offsets)
            starts = np.concatenate([[0], ends[:-1]])
            text = np.searchsorted(offsets, starts, side="right") - 1
            place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            own = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(own),
                    batch.column("doc_id").take(own),
                    pa.array(T.span_hashes(data, starts, ends).view(np.int64)),
                    pa.array((place[starts] - place[offsets[text]]).astype(np.int64)),
                    pa.array((place[ends] - place[offsets[text]]).astype(np.int64)),
                    pa.array((ends - starts).astype(np.int64)),
                ],
                ["row", "doc_id", "digest", "start", "end", "size"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "row long, doc_id long, digest long, start long, end long, size long")


def flat(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """For lists of structs, the index of the list of each struct, and the fields."""
    values = lists.flatten()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), dict(zip(values.type.names, values.flatten()))


def stretches(hits: DataFrame, min_bytes: int) -> DataFrame:
    """The shortest stretches of at least ``min_bytes`` from and up to each chunk, where all chunks of the stretch are in ``hits``.

    Columns ``row``, ``doc_id``, ``key`` (equal for equal stretches), ``since``
    and ``till`` in bytes of the row's hits, with a gap wherever a chunk is
    missing, ``start`` and ``end`` in code points.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, hit = flat(batch.column("hits"))
            start, end, size, digest = (hit[k].to_numpy(zero_copy_only=False) for k in ("start", "end", "size", "digest"))
            opens = np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] != end[:-1])])
            run = np.cumsum(opens)
            total = np.concatenate([[0], np.cumsum(size)])
            n = np.arange(len(size))
            last = np.searchsorted(total, total[:-1] + min_bytes) - 1
            first = np.searchsorted(total, total[1:] - min_bytes, side="right") - 1
            spans = np.concatenate([np.stack([n, last], axis=1)[last < len(n)], np.stack([first, n], axis=1)[first >= 0]])
            a, b = np.unique(spans[run[spans[:, 0]] == run[spans[:, 1]]], axis=0).T
            key = np.zeros(len(a), np.uint64)
            for step in range(int((b - a).max(initial=-1)) + 1):
                on = a + step <= b
                key[on] = T.mixed(key[on] * np.uint64(3) + digest[a[on] + step].view(np.uint64))
            own = pa.array(text[a])
            numbers = [key.view(np.int64), total[a] + run[a], total[b + 1] + run[a], start[a], end[b]]
            columns = [batch.column("row").take(own), batch.column("doc_id").take(own), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "key", "since", "till", "start", "end"])

    return hits.mapInArrow(join, "row long, doc_id long, key long, since long, till long, start long, end long")


def joined(found: DataFrame) -> DataFrame:
    """The passages that the shared stretches of each row make up, as ``repeated_passages`` returns them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, stretch = flat(batch.column("stretches"))
            since, till, start, end = (stretch[k].to_numpy(zero_copy_only=False) for k in ("since", "till", "start", "end"))
            is_first = stretch["is_first"].to_numpy(zero_copy_only=False)
            since, till = since + (text << 40), till + (text << 40)
            edges = np.unique(np.concatenate([since, till]))
            opened, closed = np.searchsorted(edges, since), np.searchsorted(edges, till)
            place = np.zeros(len(edges), np.int64)
            place[opened], place[closed] = start, end
            ends_here = np.bincount(closed, minlength=len(edges))
            cover = np.cumsum(np.bincount(opened, minlength=len(edges)) - ends_here)
            kept = np.cumsum(np.bincount(opened[is_first], minlength=len(edges)) - np.bincount(closed[is_first], minlength=len(edges))) > 0
            before = np.concatenate([[0], cover[:-1]])
            new = (before == ends_here) | (kept != np.concatenate([[False], kept[:-1]]))
            borders = np.flatnonzero(new)
            a = borders[cover[borders] > 0]
            b = borders[np.searchsorted(borders, a, side="right")]
            latest = np.searchsorted(since, edges[a], side="right") - 1
            own = batch.column("doc_id").take(pa.array(text[latest]))
            here = pa.array(kept[a])
            first = pc.if_else(here, own, stretch["first_doc_id"].take(pa.array(latest)))
            columns = [own, pa.array(place[a]), pa.array(place[b]), pa.array(edges[b] - edges[a]), first, here]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "n_bytes", "first_doc_id", "is_first"])

    return found.mapInArrow(join, "doc_id long, start long, end long, n_bytes long, first_doc_id long, is_first boolean")


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row for each passage of a document that other documents have too.

    Columns ``doc_id``, ``start`` and ``end`` in code points, ``n_bytes``,
    ``first_doc_id`` (where its beginning stands first) and ``is_first``:
    keep the passage there and cut it elsewhere.  Every stretch of
    ``min_bytes`` that documents share then stays whole in the first of them;
    where only a part of a passage is new, it is split, and the parts may be
    shorter.  Passages that repeat within one document only are left alone.
    Null and empty texts have none; each row counts as a document of its own,
    whatever its id.
    """
    found = stored(chunks(docs), "chunks")
    shared = found.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last")
    hits = found.drop("doc_id").join(shared.select("digest"), "digest", "left_semi")
    hits = hits.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "size", "digest"))).alias("hits"))
    hits = hits.join(found.where("start = 0").select("row", "doc_id"), "row")
    long = stored(stretches(hits, min_bytes), "stretches")
    shared = long.groupBy("key").agg(F.min(F.struct("row", "doc_id")).alias("first"), F.max("row").alias("last"))
    shared = shared.where("first.row != last").select("key", "first")
    stretch = F.struct("since", "till", "start", "end", (F.col("first.row") == F.col("row")).alias("is_first"), F.col("first.doc_id").alias("first_doc_id"))
    rows = long.join(shared, "key").groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(stretch)).alias("stretches"))
    return joined(rows)
