"""Maps of bits that tell, wherever texts are read, which hashes matter.

A map has a fixed size, whatever the size of the corpus, so that it can be sent to
every task.  It never misses a marked hash.  Where it fills up, it lets more
of the others through, which costs work but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map, as a power of two; a hash is found by its topmost bits.
BITS = 26
#: Hashes that one task should count together.
_TOGETHER = 1 << 22


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` have their bit set."""
    bit = hashes >> np.uint64(64 - BITS)
    return (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _gathered(words: DataFrame) -> np.ndarray:
    """The map with the given ``word`` numbers and their ``bits``; at most ``2 ** (BITS - 6)`` rows reach the driver."""
    found = words.groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    marks = np.zeros(1 << (BITS - 6), np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def marks_of(rows: DataFrame, column: str) -> np.ndarray:
    """The map of all hashes in ``column``, unsigned 64-bit numbers held as long."""
    bit = F.expr(f"shiftrightunsigned(`{column}`, {64 - BITS})")
    return _gathered(rows.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - BITS}) & 63 AS int))").alias("bits")))


def dealt(hashes: np.ndarray, bucket_bits: int) -> pa.RecordBatch:
    """The hashes as one row for each bucket: its number and the next 32 bits of its hashes."""
    hashes = np.sort(hashes)
    bucket = (hashes >> np.uint64(64 - bucket_bits)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    rest = ((hashes >> np.uint64(32 - bucket_bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    offsets = np.append(starts, len(hashes)).astype(np.int32) * 4
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(rest)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts], pa.int64()), packed], ["bucket", "hashes"])


def bucket_bits(n_hashes: int) -> int:
    """How finely to deal out so many hashes: as many buckets as keep each small."""
    return min(max(10, int(n_hashes // _TOGETHER).bit_length() + 1), BITS)


def marks_of_frequent(buckets: DataFrame, bits: int, at_least: int) -> np.ndarray:
    """The map of the hashes that occur ``at_least`` so often in rows made by ``dealt`` with that many ``bits``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, parts = None, []

        def marked() -> pa.RecordBatch:
            rest = np.sort(np.concatenate(parts))
            new = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
            rest = rest[new][np.diff(np.append(new, len(rest))) >= at_least]
            bit = np.unique((open_bucket << (BITS - bits)) | (rest.astype(np.int64) >> (32 - BITS + bits)))
            word = bit >> 6
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(bit) else np.zeros(0, np.int64)
            each = np.left_shift(np.uint64(1), (bit & 63).astype(np.uint64))
            merged = np.bitwise_or.reduceat(each, first) if len(bit) else each
            return pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(merged.view(np.int64))], ["word", "bits"])

        for batch in batches:
            for bucket, hashes in zip(batch.column("bucket").to_pylist(), batch.column("hashes")):
                if bucket != open_bucket:
                    if parts:
                        yield marked()
                    open_bucket, parts = bucket, []
                parts.append(np.frombuffer(hashes.as_py(), np.uint32))
        if parts:
            yield marked()

    together = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return _gathered(together.mapInArrow(count, "word long, bits long"))
