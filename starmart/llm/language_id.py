"""Language identification with a string kernel.

Two texts are alike if they share many character n-grams of two to four bytes,
each counted once (a blended presence kernel).  A bounded sample of labelled
texts trains one ridge regression per language on the similarities to a few
landmark texts (Nystroem's approximation); all texts are then scored by matrix
products, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starmart.llm import text as T
from starmart.llm.storage import free_name, stored

#: N-grams are told apart by hashed cells.
CELLS = 1 << 14
LANDMARKS = 96
#: Labelled texts that are sampled, about as many for each language.
SAMPLE_ROWS = 2000
RIDGE = 1e-2
UNDETERMINED = "und"
_TEXTS = 256

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(column: pa.Array) -> np.ndarray:
    """For each text, which cells have an n-gram of it: a matrix of zeros and ones."""
    data, offsets = T.text_bytes(column)
    out = np.zeros(len(column) * CELLS, np.float32)
    for a, b in zip(range(0, len(column)), range(1, len(column) + 1)):
        own, row = _LETTERS[data[offsets[a] : offsets[b]]], out[a * CELLS : b * CELLS]
        for at in range(0, len(own), 1 << 18):  # bounds the memory for long texts
            part = own[at : at + (1 << 18) + 3].astype(np.uint32)
            for n in (2, 3, 4):
                h = part[: max(0, len(part) - n + 1)] * np.uint32(n)
                for k in range(1, n):
                    h = h * np.uint32(0x9E3779B1) + part[k : k + len(h)]
                row[(h * np.uint32(0x85EBCA6B)) >> np.uint32(18)] = 1
    return out.reshape(len(column), CELLS)


def kernel(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared cells over the geometric mean of both texts' cells."""
    norms = np.sqrt(np.outer(x.sum(axis=1), landmarks.sum(axis=1)))
    return (x @ landmarks.T) / np.maximum(norms, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: list[str], seed: int = 7) -> LanguageModel:
        """One-versus-rest kernel ridge regression on the rows of ``x``."""
        languages = sorted(set(labels))
        y = np.array([[float(lang == own) for lang in languages] for own in labels], np.float64)
        chosen = np.random.default_rng(seed).permutation(len(x))[:LANDMARKS]
        landmarks = x[chosen]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64) + 1e-4 * np.eye(len(chosen)))
        root = vectors / np.sqrt(np.maximum(values, 1e-6))
        z = kernel(x, landmarks) @ root
        balance = (y / np.maximum(y.sum(axis=0), 1)).sum(axis=1)[:, None] * len(x) / len(languages)
        ridge = RIDGE * len(x) / 100 * np.eye(z.shape[1])
        return cls(languages, landmarks, (root @ np.linalg.solve(z.T @ (z * balance) + ridge, z.T @ (y * balance))).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index for each row, and its share of all positive scores."""
        scores = np.clip(kernel(x, self.landmarks) @ self.weights, 1e-6, None)
        best = scores.argmax(axis=1)
        return best, scores[np.arange(len(x)), best] / scores.sum(axis=1)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> LanguageModel | None:
    """A model from ``text`` and ``lang``; None if no row has both.

    Of each language, an even share of ``sample_rows`` is drawn by a hash of
    the text, so that the sample doesn't depend on how the rows are dealt out;
    at most twice ``sample_rows`` texts reach the driver, as bits.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = stored(labelled.groupBy("lang").count(), "languages")
    share = F.lit(sample_rows) / (F.lit(max(1, counts.count())) * F.col("count"))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) < share
    sample = labelled.join(counts, "lang").where(drawn).select("text", "lang")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                packed = [np.packbits(row > 0).tobytes() for row in presence(part.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("lang")], ["bits", "lang"])

    rows = sample.mapInArrow(bits, "bits binary, lang string").limit(2 * sample_rows).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    x = np.stack([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows]).astype(np.float32)
    return LanguageModel.fit(x, [r.lang for r in rows], seed)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there is no model.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in T.slices(batches):
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                if own is None:
                    names, scores = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                else:
                    best, scores = own.predict(presence(part.column("text")))
                    names = [own.languages[i] for i in best]
                arrays = [*part.columns, pa.array(names, pa.string()), pa.array(scores.astype(np.float64))]
                yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "lang_pred", "score"])

    flag = free_name(docs, "has_letters")
    flagged = docs.withColumn(flag, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    found = flagged.mapInArrow(predict, StructType(flagged.schema.fields + added))
    return found.select(
        *docs.columns,
        F.when(F.col(flag), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col(flag), F.col("score")).otherwise(0.0).alias("score"),
    )
