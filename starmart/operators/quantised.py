"""Nearest neighbours from compressed vectors.

Product quantisation cuts every vector into short parts and replaces each part
by the number of the nearest of 256 typical ones, learnt from a bounded sample
of the corpus.  A question's squared distances to all typical parts form a
small table, and a candidate's distance is about the sum of one entry for each
of its parts.  The candidates that look best this way are scored again with
their whole vectors, so that returned distances are exact.

Codes take one byte a part.  Candidates are dealt into blocks of bounded size
and questions into others; each pair of blocks is scored by one task, which
returns only the best few, and no vector of the corpus is joined before the
short lists are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of a vector that share one code.
PART = 2
#: Typical parts are learnt from about so many rows, and at most twice as many.
SAMPLE_ROWS = 8192
#: Candidates scored again with whole vectors, for each neighbour wanted.
AGAIN = 3


def codebooks(vectors: np.ndarray, part: int = PART, rounds: int = 6) -> np.ndarray:
    """Up to 256 typical values for each part of the vectors (k-means), as ``(parts, 256, part)``."""
    width = -(-vectors.shape[1] // part) * part
    cut = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).reshape(len(vectors), -1, part)
    draw = np.random.default_rng(3)
    books = np.empty((cut.shape[1], 256, part), np.float32)
    for book, values in zip(books, cut.transpose(1, 0, 2)):
        book[:] = values[draw.choice(len(values), 256, replace=len(values) < 256)]
        for _ in range(rounds):
            nearest = nearest_codes(values[:, None], book[None])[:, 0]
            n = np.bincount(nearest, minlength=256)
            for i in range(part):
                sums = np.bincount(nearest, values[:, i], minlength=256)
                book[:, i] = np.where(n > 0, sums / np.maximum(n, 1), book[:, i])
    return books


def nearest_codes(cut: np.ndarray, books: np.ndarray) -> np.ndarray:
    """For each part of each vector, the number of the nearest typical value."""
    out = np.empty(cut.shape[:2], np.uint8)
    for i, book in enumerate(books):
        for at in range(0, len(cut), 4096):
            values = cut[at : at + 4096, i]
            out[at : at + 4096, i] = ((book * book).sum(1) - 2 * values @ book.T).argmin(1)
    return out


def _scorer(books: np.ndarray, keep: int):
    """Scores one block of questions against one block of codes; returns each question's best ``keep`` per kind, and some more."""

    def score(questions: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(questions) and len(codes):
            parts, _, part = books.shape
            asked = np.stack(questions["embedding"].to_numpy()).astype(np.float32)
            asked = np.pad(asked, ((0, 0), (0, parts * part - asked.shape[1]))).reshape(len(asked), parts, part)
            ids = questions["question_id"].to_numpy()
            for kind, some in codes.groupby("kind", sort=False, dropna=False):
                code = np.frombuffer(b"".join(some["code"]), np.uint8).reshape(-1, parts)
                entry = some["entry_id"].to_numpy()
                n = min(keep, len(entry))
                # Rebuilt from their codes, the candidates of the block are scored by one matrix product.
                rebuilt = books[np.arange(parts), code].reshape(len(code), -1)
                # The n-th least of the groups' minima bounds the n-th least of all; no row is sorted.
                group = max(1, len(entry) // (8 * n))
                width = -(-len(entry) // group) * group
                turned = np.zeros((asked[0].size, width), np.float32)
                turned[:, : len(entry)] = rebuilt.T
                length = np.full(width, np.inf, np.float32)
                length[: len(entry)] = (rebuilt * rebuilt).sum(1)
                for at in range(0, len(asked), 128):
                    about = (-2 * asked[at : at + 128].reshape(-1, len(turned))) @ turned
                    about += length
                    least = about.reshape(len(about), -1, group).min(axis=2)
                    row, near = np.nonzero(about <= np.partition(least, n - 1, axis=1)[:, n - 1 : n])
                    out.append(pd.DataFrame({"question_id": ids[at + row], "kind": kind, "entry_id": entry[near], "about": about[row, near]}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["question_id", "kind", "entry_id", "about"])

    return score


def compressed_top_k(questions: DataFrame, candidates: DataFrame, k: int = 10, again: int = AGAIN, question_block: int = 4096, candidate_block: int = 1 << 15) -> DataFrame:
    """For each question and kind, ``k`` near candidates: ``question_id``, ``kind``, ``rank``, ``entry_id``, ``distance``.

    ``questions`` have ``question_id`` and ``embedding``, ``candidates``
    ``entry_id``, ``kind`` and ``embedding``; rows without an embedding are
    skipped.  Distances are exact squared Euclidean ones; ties rank by
    ``entry_id``.  A kind with ``k`` candidates or more always gives ``k``.
    """
    spark = candidates.sparkSession
    asked = questions.where("embedding IS NOT NULL").select("question_id", "embedding")
    known = candidates.where("embedding IS NOT NULL").select("entry_id", "kind", "embedding")
    n_asked, n_known = asked.count(), known.count()
    if not n_asked or not n_known:
        return spark.createDataFrame([], "question_id long, kind string, rank int, entry_id long, distance double")
    vectors = known.select("embedding")
    sample = (vectors.sample(SAMPLE_ROWS / n_known, 5) if n_known > 2 * SAMPLE_ROWS else vectors).limit(2 * SAMPLE_ROWS)
    books = codebooks(np.stack(sample.toPandas()["embedding"].to_numpy()).astype(np.float32))
    shared = spark.sparkContext.broadcast(books)

    @F.pandas_udf("binary")
    def encode(embedding: pd.Series) -> pd.Series:
        books = shared.value
        vectors = np.stack(embedding.to_numpy()).astype(np.float32)
        vectors = np.pad(vectors, ((0, 0), (0, books.shape[0] * books.shape[2] - vectors.shape[1])))
        return pd.Series([c.tobytes() for c in nearest_codes(vectors.reshape(len(vectors), books.shape[0], -1), books)])

    rows, columns = math.ceil(n_asked / question_block), math.ceil(n_known / candidate_block)

    def block(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select("*", block("question_id", rows).alias("row")).select("*", every(columns).alias("column"))
    right = known.select("entry_id", "kind", encode("embedding").alias("code"), block("entry_id", columns).alias("column")).select("*", every(rows).alias("row"))
    # Codes are so small that Spark would gather many blocks in one task; the number given prevents it.
    dealt = [side.repartition(2 * rows * columns, "row", "column").groupBy("row", "column") for side in (left, right)]
    pairs = dealt[0].cogroup(dealt[1])
    # The best of all are spread over the blocks; each gives a double share of them, and k at least.
    keep = max(k, math.ceil(2 * k * again / columns))
    about = pairs.applyInPandas(_scorer(books, keep), "question_id long, kind string, entry_id long, about float")
    short = Window.partitionBy("question_id", "kind").orderBy("about", "entry_id")
    listed = about.withColumn("place", F.row_number().over(short)).where(F.col("place") <= k * again)
    return ranked_exactly(listed.select("question_id", "kind", "entry_id"), asked, known, k)


def ranked_exactly(listed: DataFrame, asked: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each question's listed candidates by their whole vectors."""
    whole = listed.join(known.select("entry_id", F.col("embedding").alias("there")), "entry_id").join(asked.select("question_id", F.col("embedding").alias("here")), "question_id")

    @F.pandas_udf("double")
    def distance(here: pd.Series, there: pd.Series) -> pd.Series:
        apart = np.stack(here.to_numpy()).astype(np.float64) - np.stack(there.to_numpy())
        return pd.Series((apart * apart).sum(1))

    order = Window.partitionBy("question_id", "kind").orderBy("distance", "entry_id")
    scored = whole.select("question_id", "kind", "entry_id", distance("here", "there").alias("distance"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("question_id", "kind", "rank", "entry_id", "distance")
