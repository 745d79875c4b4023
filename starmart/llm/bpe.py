"""Byte-level BPE for whole batches of texts, and back.

Texts are split as the vocabulary's pattern splits them, but without a regular
expression: every character becomes a transition function between eight
states, and since composing functions is associative, blocks of characters
are scanned side by side.  Each distinct piece is merged once per batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from starmart.llm import text as T

VOCABULARY = "byte_bpe_50k.tiktoken"
_BLOCK = 256
#: Bytes of text encoded at once; the arrays about its pieces take many times as much.
SLICE = 1 << 21

# Kinds of character.  A space that comes last before other text belongs to what follows.
_LETTER, _NUMBER, _OTHER, _GAP, _LAST_SPACE, _LAST_GAP, _QUOTE_1, _QUOTE_2 = range(8)
# States after a character: what the next one may continue.
_NOTHING, _WORD, _DIGITS, _SIGNS, _WHITE, _SPACE, _SUFFIX_1, _SUFFIX_2 = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins, by kind and state; kinds from 8 begin a text."""
    follow = np.zeros((16, 8), np.uint8)
    begins = np.ones((16, 8), bool)
    for kind, state in ((_LETTER, _WORD), (_NUMBER, _DIGITS), (_OTHER, _SIGNS)):
        follow[kind] = state
        begins[kind, [state, _SPACE]] = False
    follow[_LETTER, _SUFFIX_2], follow[_LETTER, _SUFFIX_1] = _SUFFIX_1, _NOTHING
    begins[_LETTER, [_SUFFIX_1, _SUFFIX_2]] = False
    follow[_GAP], follow[_LAST_SPACE], follow[_LAST_GAP] = _WHITE, _SPACE, _NOTHING
    begins[_GAP, _WHITE] = False
    for kind, state in ((_QUOTE_1, _SUFFIX_1), (_QUOTE_2, _SUFFIX_2)):
        follow[kind] = state
        follow[kind, [_SIGNS, _SPACE]] = _SIGNS
        begins[kind, [_SIGNS, _SPACE]] = False
    follow[8:] = follow[:8, :1]
    return follow.ravel(), begins.ravel()


_FOLLOW, _BEGINS = _transitions()


@cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for each code point.

    Letters and numbers are those of the tiktoken library, whose Unicode tables
    are newer than Python's: what it keeps of all characters with a pattern
    for one kind.
    """
    table = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        single_bytes = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kept = bytes(single_bytes.encode_ordinary(every)).decode()
        table[np.frombuffer(kept.encode("utf-32-le"), np.uint32)] = kind
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _GAP
    return table


def _character_kinds(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The kind of each character; ``first`` has the index of each text's first character."""
    kinds = _kinds()[codes]
    opens = np.zeros(len(codes) + 1, bool)
    opens[first] = True
    opens[-1] = True
    gap = kinds == _GAP
    last = gap.copy()
    last[:-1] &= ~gap[1:]
    last &= ~opens[1:]
    quotes = np.flatnonzero(codes == 0x27)
    kinds[last] = np.where(codes[last] == 0x20, _LAST_SPACE, _LAST_GAP)
    after = np.concatenate([codes, [0, 0]])
    ended = np.concatenate([opens, [True]])
    one, two = np.where(ended[quotes + 1], 0, after[quotes + 1]), np.where(ended[quotes + 1] | ended[quotes + 2], 0, after[quotes + 2])
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = _QUOTE_1
    pairs = [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]
    kinds[quotes[(one < 128) & (two < 128) & np.isin(one.astype(np.int64) << 8 | two, pairs)]] = _QUOTE_2
    kinds[opens[:-1]] += 8
    return kinds


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The index of each piece's first character.

    Composes the characters' transition functions within blocks, then the
    blocks' functions in doubling steps; that gives the state in which each
    block begins, and a last sweep the pieces.
    """
    n = len(codes)
    blocks = -(-n // _BLOCK)
    rows = np.full(blocks * _BLOCK, _LAST_GAP, np.uint8)
    rows[:n] = _character_kinds(codes, first)
    rows = np.ascontiguousarray(rows.reshape(blocks, _BLOCK).T) * np.uint8(8)
    through = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, axis=1)
    for row in rows:
        through = _FOLLOW.take(through + row)
    step = 1
    while step < blocks:
        later = through.copy()
        later[:, step:] = np.take_along_axis(through[:, step:], through[:, :-step].astype(np.int64), axis=0)
        through, step = later, 2 * step
    state = np.concatenate([[_NOTHING], through[_NOTHING, :-1]]).astype(np.uint8)
    begins = np.empty(rows.shape, bool)
    for k, row in enumerate(rows):
        at = state + row
        begins[k] = _BEGINS.take(at)
        state = _FOLLOW.take(at)
    return np.flatnonzero(begins.T.ravel()[:n])


class BytePairCodec:
    """Encodes texts by a rank file's merges, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merge = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._sizes = np.array([len(t) for t in self.tokens])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the number of ids before each text and in all; null is empty."""
        data, offsets = T.text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        texts = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
        starts = at[piece_starts(codes, texts)]
        ends = np.append(starts[1:], len(data))
        piece, known = pd.factorize(T.span_hashes(data, starts, ends))
        example = np.empty(len(known), np.int64)
        example[piece[::-1]] = np.arange(len(piece))[::-1]
        raw = data.tobytes()
        merged = [self._merge(raw[a:b]) for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = np.fromiter(chain.from_iterable(merged), np.int32, int(sizes.sum()))
        n = sizes[piece]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[piece] - total[:-1], n) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token of a text begins."""
        sizes = self._sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file's content; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@cache
def codec(ranks: bytes) -> BytePairCodec:
    """The codec of a rank file, made once in each process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in pairs})


def encoded(docs: DataFrame, ranks: bytes, offsets: bool = False) -> DataFrame:
    """``docs`` with the ids of each text in ``token_ids``; null and empty texts have none.

    With ``offsets``, ``token_starts`` has the byte at which each token begins.
    Columns of these names are replaced.
    """
    docs = docs.drop("token_ids", "token_starts")
    added = ["token_ids", "token_starts"][: 1 + offsets]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in T.slices(batches, size=SLICE):
            ids, first = own.encode(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))]
            if offsets:
                starts = [own.offsets(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
                lists.append(pa.array(starts, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *added])

    lists = [StructField(name, ArrayType(IntegerType())) for name in added]
    return docs.mapInArrow(encode, StructType(docs.schema.fields + lists))


def decoded(docs: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the ids in ``column`` stand for; null ids give null."""
    docs = docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            texts = [None if ids.values is None else own.decode(ids.values.to_numpy(zero_copy_only=False)) for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, StructType([*docs.schema.fields, StructField("decoded", BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Fingerprints of each text's ids and of the bytes decoded from them, to compare tokenizers by.

    Columns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids,
    parted by spaces) and ``decoded_sha256``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        decimal = [b"%d" % k for k in range(len(own.tokens))]
        for batch in T.slices(batches, size=SLICE):
            ids, first = own.encode(batch.column("text"))
            parts = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
            written = [hashlib.sha256(b" ".join(map(decimal.__getitem__, x.tolist()))).hexdigest() for x in parts]
            decoded = [hashlib.sha256(own.decode(x)).hexdigest() for x in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(written), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(digest, schema)
