"""Phrases whose words occur together more often than apart, for each language.

Phrases are counted with stripes: every prefix keys an associative counter of
the words that follow it.  Stripes of one prefix are merged element by
element, and one merged stripe gives all it takes to judge phrases: its
entries count the prefix's extensions, its total counts the prefix itself, and
its largest entry tells whether an extension stands for the prefix everywhere.

Prefixes grow by one word a round.  A phrase can only be frequent if both its
first and its last words but one are, so later rounds skip most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import marks as M
from starmart.llm import text as T
from starmart.llm.storage import stored

MAX_WORDS = 5
MIN_COUNT = 100
#: Best phrases reported for each language.
BEST = 2000
#: A prefix with more than this share of all words has its stripe dealt out in parts.
_HOT_SHARE = 1 / 2000

#: Lower case, with all marks that end a piece as line feeds.
_MARKS = T.lower(np.arange(256, dtype=np.uint8))
_MARKS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 10
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """A hash of each word with its language, whether the next word is in the same piece, and the words' spans."""
    data, offsets = T.text_bytes(batch.column("text"))
    data = _MARKS[data]
    starts, ends, first = T.word_spans(data, offsets)
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    language = batch.column("language").to_numpy().view(np.uint64)
    keys = T.mixed(T.span_hashes(data, starts, ends) + language[text])
    piece = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    joined = np.zeros(len(keys), bool)
    joined[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    return keys, joined, text, data, starts, ends


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its prefix and its last word."""
    return T.mixed(prefix * _NEXT + word)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``key``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            keys, _, text, data, starts, ends = _keys(batch)
            key, at, n = np.unique(keys, return_index=True, return_counts=True)
            lengths = ends[at] - starts[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            letters = data[np.repeat(starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])]
            words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[at])), words, pa.array(key.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    return docs.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def stripes(docs: DataFrame, size: int, frequent: np.ndarray, hot: np.ndarray, bits: int) -> DataFrame:
    """Counters of the words that follow each frequent prefix of ``size`` words, for each slice of text.

    A row packs the stripes of one bucket: ``prefixes``, the number of entries
    of each (``sizes``), and the entries' ``words`` and ``counts``.  An entry
    for word 0 counts where nothing follows that could make a frequent phrase,
    so that a stripe's total is the prefix's own count.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, np.sort(hot)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, hot = shared.value
        for batch in T.slices(batches):
            keys, joined, *_ = _keys(batch)
            phrase, whole = keys, np.ones(len(keys), bool)
            for k in range(1, size):
                whole = whole[:-1] & joined[k - 1 : len(joined) - 1] if len(keys) > k else whole[:0]
                phrase = _longer(phrase[: len(whole)], keys[k : k + len(whole)])
            usable = whole & M.is_marked(marks, phrase)
            follows = np.zeros(len(usable), bool)
            follows[:-1] = usable[1:] & joined[size - 1 : size - 2 + len(usable)]
            at = np.flatnonzero(usable)
            prefix, word = phrase[at], np.where(follows[at], keys[np.minimum(at + size, len(keys) - 1)], np.uint64(0))
            yield _packed(prefix, word, _buckets(prefix, word, hot, bits))

    return docs.mapInArrow(count, "bucket long, prefixes array<long>, sizes array<int>, words array<long>, counts array<int>")


def _buckets(prefix: np.ndarray, word: np.ndarray, hot: np.ndarray, bits: int) -> np.ndarray:
    """Where each entry is merged: stripes stay whole, but those of hot prefixes are dealt out by the next word."""
    part = np.zeros(len(prefix), np.uint64)
    if len(hot):
        spread = hot[np.minimum(np.searchsorted(hot, prefix), len(hot) - 1)] == prefix
        part[spread] = word[spread] >> np.uint64(58)
    return (T.mixed(prefix + part) >> np.uint64(64 - bits)).astype(np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows begins that are equal in all columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _packed(prefix: np.ndarray, word: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((word, prefix, bucket))
    prefix, word, bucket = prefix[order], word[order], bucket[order]
    entry = _starts(bucket, prefix, word)
    counts = np.diff(np.append(entry, len(order)))
    prefix, word, bucket = prefix[entry], word[entry], bucket[entry]
    stripe = _starts(bucket, prefix)
    row = _starts(bucket)
    by_stripe = pa.array(np.append(np.searchsorted(stripe, row), len(stripe)).astype(np.int32))
    by_entry = pa.array(np.append(row, len(word)).astype(np.int32))
    sizes = np.diff(np.append(stripe, len(word))).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, pa.array(values))
        for offsets, values in ((by_stripe, prefix[stripe].view(np.int64)), (by_stripe, sizes), (by_entry, word.view(np.int64)), (by_entry, counts.astype(np.int32)))
    ]
    return pa.RecordBatch.from_arrays([pa.array(bucket[row]), *lists], ["bucket", "prefixes", "sizes", "words", "counts"])


def merged(parts: DataFrame, min_count: int) -> DataFrame:
    """Stripes of equal prefixes added element by element.

    Columns ``prefix``, ``total``, ``longest`` (the largest entry), and
    ``words``, ``counts`` and ``keys`` (of the longer phrase) for the entries
    of at least ``min_count``.  A task holds one bucket at a time.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                number, prefixes, sizes, words, counts = (c[row] for c in batch.columns)
                if number.as_py() != bucket:
                    if held:
                        yield judged(*(np.concatenate(v) for v in zip(*held)))
                    bucket, held = number.as_py(), []
                prefixes, sizes, words, counts = (v.values.to_numpy() for v in (prefixes, sizes, words, counts))
                held.append((np.repeat(prefixes, sizes).view(np.uint64), words.view(np.uint64), counts.astype(np.int64)))
        if held:
            yield judged(*(np.concatenate(v) for v in zip(*held)))

    def judged(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((word, prefix))
        prefix, word, n = prefix[order], word[order], n[order]
        entry = _starts(prefix, word)
        prefix, word, n = prefix[entry], word[entry], np.add.reduceat(n, entry)
        stripe = _starts(prefix)
        real = np.where(word == 0, 0, n)
        keep = np.flatnonzero(real >= min_count)
        offsets = pa.array(np.append(np.searchsorted(keep, stripe), len(keep)).astype(np.int32))
        lists = [word[keep].view(np.int64), n[keep], _longer(prefix[keep], word[keep]).view(np.int64)]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in lists]
        columns = [prefix[stripe].view(np.int64), np.add.reduceat(n, stripe), np.maximum.reduceat(real, stripe)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], names)

    names = ["prefix", "total", "longest", "words", "counts", "keys"]
    together = parts.repartition("bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(merge, "prefix long, total long, longest long, words array<long>, counts array<long>, keys array<long>")


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur ``min_count`` times or more, and the words of each language.

    Phrases have ``lang``, ``words`` (their keys), ``f`` and ``longest``, the
    count of the most frequent phrase with one more word at the end.
    """
    vocabulary = stored(word_counts(docs), "words")
    totals = stored(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    everything = totals.agg(F.sum("n")).first()[0] or 0
    words = stored(vocabulary.where(F.col("n") >= min_count).select("lang", "word", "key", F.col("n").alias("f")), "vocabulary")
    found = words.select("lang", F.array("key").alias("words"), "key", "f")
    phrases = None
    for size in range(1, MAX_WORDS):
        hot = found.where(F.col("f") > everything * _HOT_SHARE).select("key").toArrow()["key"].to_numpy().view(np.uint64)
        rows = merged(stripes(docs, size, M.marks_of(found, "key"), hot, M.bucket_bits(everything)), min_count)
        rows = stored(rows.withColumnRenamed("words", "following"), "stripes")
        whole = rows.groupBy("prefix").agg(F.sum("total").alias("total"), F.max("longest").alias("longest"))
        known = found.join(whole, found.key == whole.prefix).select("lang", "words", F.col("total").alias("f"), "longest")
        phrases = known if phrases is None else phrases.unionByName(known)
        entries = rows.select("prefix", F.explode(F.arrays_zip("following", "counts", "keys")).alias("e"))
        longer = found.join(entries, found.key == entries.prefix)
        found = stored(longer.select("lang", F.array_append("words", F.col("e.following")).alias("words"), F.col("e.keys").alias("key"), F.col("e.counts").alias("f")), "phrases")
    phrases = phrases.unionByName(found.select("lang", "words", "f", F.lit(0).cast("long").alias("longest")))
    return stored(phrases, "phrases"), words.join(totals, "lang")


def _score(a: Column, n: Column, l: Column, r: Column) -> Column:
    """``floor(1000 * a * n / (l * r))`` in whole numbers of up to 38 digits."""
    wide = [c.cast("decimal(19,0)") for c in (a, n, l, r)]
    over = (wide[0] * wide[1]).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")
    under = (wide[2] * wide[3]).cast("decimal(38,0)")
    return F.floor((over - over % under) / under).cast("long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words of each language.

    A phrase scores ``floor(1000 * a * n / (l * r))`` at its weakest cut: ``a``,
    ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the
    language.  Phrases are left out where a longer one stands for them
    everywhere.  Pieces end at ``. , ; : ! ?`` and line ends; A to Z count as
    lower case; a null ``lang`` is ``und``; null texts have no words; repeated
    rows count again.  Ties rank by count, then by the phrase's UTF-8 bytes.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    phrases, words = frequent_phrases(docs, min_count)
    size = F.size("words")
    longer = phrases.where(size > 1).groupBy("lang", F.slice("words", F.lit(2), size - 1).alias("words")).agg(F.max("f").alias("before"))
    own = phrases.where(size > 1).join(longer, ["lang", "words"], "left")
    own = own.where((F.col("longest") < F.col("f")) & (F.coalesce("before", F.lit(0)) < F.col("f")))
    cuts = own.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    left = phrases.select("lang", F.col("words").alias("first"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("words").alias("rest"), F.col("f").alias("r"))
    totals = words.select("lang", "n").distinct()
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    score = _score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spelled = scored.select("*", F.posexplode("words").alias("place", "key")).join(words.select("lang", "key", "word"), ["lang", "key"])
    spelled = spelled.groupBy("lang", "words", "a", "n", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelling"))
    named = spelled.select("lang", F.array_join("spelling.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
