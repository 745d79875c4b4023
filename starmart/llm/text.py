"""Words, hashes and shingles of whole batches of texts, as numpy arrays.

A batch is the UTF-8 bytes of its texts laid end to end, plus the offset at
which each text begins.  Words are runs of anything but ASCII white space, so
they can be cut on bytes; their 64-bit hashes come from running sums over the
bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text handled at once, unless a single text is longer.
SLICE_BYTES = 1 << 23
#: Bytes hashed at once; longer words are hashed one by one.
_SPAN = 1 << 17

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.full(_SPAN, _FACTOR, np.uint64)
_POWERS[0] = 1
_POWERS = np.cumprod(_POWERS, dtype=np.uint64)
_INVERSES = np.full(_SPAN, pow(_FACTOR, -1, 2**64), np.uint64)
_INVERSES[0] = 1
_INVERSES = np.cumprod(_INVERSES, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that plain words keep: white space, ASCII letters and digits, and all of a non-ASCII character.
_PLAIN = _WHITE.copy()
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = _PLAIN[128:] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut, without copying, where the texts exceed ``size`` bytes."""
    for batch in batches:
        sizes = batch.column(column).fill_null("")
        _, offsets = text_bytes(sizes)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), start + 65_536, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets that part them; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, raw, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(raw, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; other bytes as they are."""
    return _LOWER[data]


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case without ASCII punctuation, so that layout and emphasis don't matter.

    Beyond ASCII, the accented capitals of Latin-1 are lowered too.
    """
    data = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[accented] += 0x20
    keep = _PLAIN[data]
    before = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], before[offsets]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text and in all."""
    inside = ~_WHITE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    words = np.flatnonzero(inside[cuts[:-1]])
    starts, ends = cuts[words], cuts[words + 1]
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of the given ones."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + _SPAN, side="left"))
        if j <= i:
            out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
            i += 1
            continue
        base = starts[i]
        part = _BYTE[data[base : ends[j - 1]]]
        part *= _POWERS[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[last] - sums[first]) * _INVERSES[first]
        i = j
    return mixed(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text and in all."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of one text, and the index of its text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n] * _PLACES[0]
    for k in range(1, size):
        h += words[k : k + n] * _PLACES[k]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:n] == text[size - 1 :]
    return mixed(h[whole]), text[:n][whole]
