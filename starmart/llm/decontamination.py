"""Benchmark passages in documents, found through spaced seeds.

A seed hashes eight words out of a window of twelve; the mask fixes which
places count, so a changed word at one of the others goes unnoticed.  Where a
document and a benchmark item share a seed, both are laid side by side and the
best overlap around the hit is measured, substitutions and all.  Items too short
for a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.llm.storage import stored

#: Places of a window that count: 1 is hashed, 0 is ignored.
MASKS = ("110110010111", "101101110011", "111010011011")
SPAN = 12
#: Shortest overlap that counts, in words; at least four of five must be the same.
MIN_WORDS = 12
#: Items from this many words up to a window are found where all their words are the same.
SHORT_WORDS = 5
#: Benchmark text that is held in memory at once; a larger benchmark takes more passes over the documents.
BLOCK_BYTES = 1 << 24
_CELLS = 1 << 20
_FACTORS = np.random.default_rng(12).integers(1, 2**63, SPAN, dtype=np.uint64) | np.uint64(1)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the masked window that begins at each word."""
    n = max(0, len(words) - SPAN + 1)
    h = np.zeros(n, np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1":
            h += words[place : place + n] * _FACTORS[place]
    return T.mixed(h)


def runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of one text, and the word that it begins with."""
    h, _ = T.shingles(words, first, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return h, np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])


@dataclass
class BenchmarkBlock:
    """Some benchmark items: their ids, word hashes, and for each mask the sorted seeds with their places.

    Windows that several items share are kept once, for the first of these
    items, so that a common instruction costs no more than a single item.
    ``sharing`` tells for each word how many items have the window that begins there.
    """

    ids: list[int | None]
    words: np.ndarray
    first: np.ndarray
    sharing: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int | None, str]]) -> BenchmarkBlock:
        data, offsets = T.plain(*T.text_bytes(pa.array([text for _, text in items], pa.string())))
        words, first = T.word_hashes(data, offsets)
        item = np.repeat(np.arange(len(items)), np.diff(first))
        windows, begins = runs(words, first, SPAN)
        _, once, same = np.unique(windows, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([same, item[begins]]), axis=1)
        sharing = np.zeros(len(words), np.int64)
        sharing[begins] = np.bincount(pairs[0], minlength=len(once))[same]
        tables = []
        for mask in MASKS:
            h = seeds(words, mask)
            place = begins[once]
            place = place[np.argsort(h[place], kind="stable")]
            cells = np.zeros(_CELLS, bool)
            cells[(h[place] & np.uint64(_CELLS - 1)).astype(np.int64)] = True
            tables.append((h[place], place, cells))
        short = {}
        for size in range(SHORT_WORDS, SPAN):
            whole = np.flatnonzero(np.diff(first) == size)
            if len(whole):
                h, begins = runs(words, first, size)
                h, at, times = np.unique(h[np.searchsorted(begins, first[whole])], return_index=True, return_counts=True)
                short[size] = h, whole[at]
                sharing[first[whole[at]]] = times
        return cls([i for i, _ in items], words, first, sharing, tables, short)

    def overlaps(self, column: pa.Array) -> np.ndarray:
        """A row for each overlap: text, item, first word in the text, words, words that are equal, items that share it."""
        words, first = T.word_hashes(*T.plain(*T.text_bytes(column)))
        return np.concatenate([self._similar(words, first), *(self._whole(words, first, size) for size in self.short)])

    def _whole(self, words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
        """Short items of ``size`` words, found word for word."""
        known, items = self.short[size]
        h, begins = runs(words, first, size)
        at = np.minimum(np.searchsorted(known, h), len(known) - 1)
        hit = known[at] == h
        begins, item = begins[hit], items[at[hit]]
        text = np.searchsorted(first, begins, side="right") - 1
        number = np.full(len(text), size)
        return np.stack([text, item, begins - first[text], number, number, self.sharing[self.first[item]]], axis=1)

    def _similar(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Overlaps around the seeds that texts and items share."""
        found = []
        for mask, (known, places, cells) in zip(MASKS, self.seeds):
            h = seeds(words, mask)
            at = np.flatnonzero(cells[(h & np.uint64(_CELLS - 1)).astype(np.int64)])
            low, high = np.searchsorted(known, h[at], side="left"), np.searchsorted(known, h[at], side="right")
            n = high - low
            theirs = places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            ours = np.repeat(at, n)
            text = np.searchsorted(first, ours, side="right") - 1
            whole = ours + SPAN <= first[text + 1]
            item = np.searchsorted(self.first, theirs, side="right") - 1
            found.append(np.stack([text, item, ours - (theirs - self.first[item])], axis=1)[whole])
        aligned = np.unique(np.concatenate(found), axis=0)
        longest = max(1, int(np.diff(self.first).max(initial=0)))
        step = max(1, (1 << 22) // longest)
        parts = [self._best(words, first, aligned[i : i + step], longest) for i in range(0, len(aligned), step)]
        return np.concatenate(parts) if parts else np.zeros((0, 6), np.int64)

    def _best(self, words: np.ndarray, first: np.ndarray, aligned: np.ndarray, longest: int) -> np.ndarray:
        """For texts laid beside items, the longest stretch from an equal word to another with four of five equal."""
        text, item, start = aligned.T
        place = np.arange(longest)
        ours, theirs = start[:, None] + place, self.first[item][:, None] + place
        inside = (theirs < self.first[item + 1][:, None]) & (ours >= first[text][:, None]) & (ours < first[text + 1][:, None])
        same = inside & (words[np.where(inside, ours, 0)] == self.words[np.where(inside, theirs, 0)])
        total = np.zeros((len(aligned), longest + 1), np.int64)
        np.cumsum(np.where(same, 1, -4), axis=1, out=total[:, 1:])
        # a stretch has four of five equal where the total is no less at its end; the least total so far only falls, so the first such start can be searched
        least = np.minimum.accumulate(np.where(same, total[:, :-1], longest), axis=1)
        row = np.arange(len(aligned))
        base = row[:, None] * (longest * 6)
        begins = np.searchsorted((base - least).ravel(), (base - total[:, 1:]).ravel()).reshape(same.shape) - row[:, None] * longest
        length = np.where(same, place + 1 - begins, 0)
        end = np.argmax(length, axis=1) + 1
        begin = end - length[row, end - 1]
        count = np.concatenate([np.zeros((len(aligned), 1), np.int64), np.cumsum(same, axis=1)], axis=1)
        long = end - begin >= MIN_WORDS
        best = np.stack([text, item, start + begin - first[text], end - begin, count[row, end] - count[row, begin]], axis=1)[long]
        # the rarest window of the stretch bounds the items that have all of it
        theirs = self.first[item[long]] + begin[long]
        spans = np.stack([theirs, theirs + best[:, 3] - SPAN + 1], axis=1).ravel()
        fewest = np.minimum.reduceat(np.append(self.sharing, 0), spans)[::2] if len(spans) else spans
        return np.column_stack([best, fewest])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
    """The benchmark's distinct texts in blocks of bounded size, each under its smallest ``item_id``."""
    items, size = [], 0
    texts = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for item in texts.select("item_id", "text").toLocalIterator():
        items.append((item.item_id, item.text))
        size += len(item.text.encode())
        if size >= BLOCK_BYTES:
            yield BenchmarkBlock.of(items)
            items, size = [], 0
    if items:
        yield BenchmarkBlock.of(items)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage of a benchmark item in a document.

    Columns ``doc_id``, ``item_id``, ``first_word`` (its index among the
    document's words that have a letter or digit), ``n_words``, ``n_same`` and
    ``n_items``.  A passage that several items share is reported for one of
    them; ``n_items`` is the number that share its rarest part.  Case, layout
    and ASCII punctuation don't count.  Null texts hold nothing.  Items of five
    to eleven words are found where no word is changed, shorter ones never.
    """
    context = docs.sparkSession.sparkContext
    schema = "doc_id long, item_id long, first_word long, n_words long, n_same long, n_items long"
    results = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        shared = context.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in T.slices(batches):
                found = shared.value.overlaps(batch.column("text"))
                ids = pa.array([shared.value.ids[i] for i in found[:, 1]], pa.int64())
                own = batch.column("doc_id").take(pa.array(found[:, 0])).cast(pa.int64())
                numbers = [pa.array(np.ascontiguousarray(found[:, k])) for k in (2, 3, 4, 5)]
                yield pa.RecordBatch.from_arrays([own, ids, *numbers], ["doc_id", "item_id", "first_word", "n_words", "n_same", "n_items"])

        results = results.unionByName(stored(docs.select("doc_id", "text").mapInArrow(find, schema), "overlaps"))
        shared.destroy()
    return results


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark, columns as they are.

    Null and empty texts hold none and stay.
    """
    for k, block in enumerate(benchmark_blocks(benchmark)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in T.slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[shared.value.overlaps(batch.column("text"))[:, 0]] = False
                yield batch.filter(pa.array(keep))

        docs = (stored(docs, "documents") if k else docs).mapInArrow(clean, docs.schema)
    return docs
