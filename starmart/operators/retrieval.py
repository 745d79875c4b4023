"""Context retrieval: a deduplicated text corpus and nearest-neighbour search.

Distances are squared Euclidean over embedding vectors (``array<float>``),
accumulated in double precision.  Ties are broken by ``entry_id``.

Exact search (:func:`exact_top_k`) partitions the work into blocks: questions
are hashed into ``question_blocks`` groups and candidates into
``candidate_blocks`` groups, and each (question block, candidate block) pair
is one co-grouped task that scores its questions against its candidates with
numpy and keeps only the best ``k`` per question and kind.  No task ever
holds more than one block of each side, no pair is ever emitted as a row,
and a final ranking over at most ``k × candidate_blocks`` rows per question
and kind gives the global top ``k``.  Block counts grow with the inputs, so
the task size stays fixed as the data grows.

Approximate search (:func:`approx_top_k`) is an inverted-file index: Spark
ML k-means clusters each kind's candidates, every question probes the
clusters whose centroids are nearest (at least ``n_probe``, and enough to
hold ``k`` candidates), and the exact scoring above runs only inside the
probed clusters.  Large clusters are split into bounded blocks and so are
popular ones' question lists, so a cluster holding a third of the corpus
still spreads over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP_K_SCHEMA = "question_id bigint, kind string, entry_id bigint, distance double"
RESULT_COLUMNS = ["question_id", "kind", "rank", "entry_id", "distance"]


# ------------------------------------------------------------------ corpus
def context_corpus(items: DataFrame) -> DataFrame:
    """One item per distinct (kind, content), with a content-derived id.

    ``id`` is the hex SHA-256 of the content, a hyphen and the kind;
    ``first_entry_id`` is the smallest entry id of the copies and
    ``copies`` their number.  Content is compared as exact text.
    """
    grouped = items.groupBy("kind", "content").agg(
        F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.concat(F.sha2(F.col("content"), 256), F.lit("-"), F.col("kind")).alias("id"),
        "kind",
        "content",
        "first_entry_id",
        "copies",
    )


def retrieval_candidates(items: DataFrame) -> DataFrame:
    """Per distinct (kind, content), the row with the smallest entry id among
    those that have an embedding: ``(entry_id, kind, embedding)``."""
    with_vec = items.where(F.col("embedding").isNotNull())
    best = with_vec.groupBy("kind", "content").agg(F.min("entry_id").alias("entry_id"))
    return with_vec.join(best, ["kind", "content", "entry_id"], "left_semi").select("entry_id", "kind", "embedding")


# --------------------------------------------------------------- scoring
def block_scorer(k: int):
    """Task-side scorer of one (question block, candidate block) pair.

    Returns a function ``(questions, candidates) -> top k rows per question
    and kind``.  It is built as a closure so that Spark ships it to the
    Python workers by value, with nothing to import there but numpy and
    pandas.
    """
    import numpy as np
    import pandas as pd

    def score(questions: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or candidates.empty:
            return pd.DataFrame(
                {
                    "question_id": pd.Series([], dtype="int64"),
                    "kind": pd.Series([], dtype=object),
                    "entry_id": pd.Series([], dtype="int64"),
                    "distance": pd.Series([], dtype="float64"),
                }
            )
        q_ids = questions["question_id"].to_numpy(np.int64)
        q = np.stack(questions["embedding"].to_numpy()).astype(np.float64)
        out = []
        for kind, cand in candidates.groupby("kind", sort=False):
            c_ids = cand["entry_id"].to_numpy(np.int64)
            c = np.stack(cand["embedding"].to_numpy()).astype(np.float64)
            keep = min(k, len(c_ids))
            c2 = (c * c).sum(axis=1)
            for start in range(0, len(q_ids), 256):
                qs = q[start:start + 256]
                q2 = (qs * qs).sum(axis=1)
                approx = q2[:, None] + c2[None, :] - 2.0 * qs @ c.T
                # The expanded form is fast but rounded: all candidates as near
                # as the k-th, give or take the rounding, are scored exactly.
                limit = np.partition(approx, keep - 1, axis=1)[:, keep - 1] + 1e-12 * (q2 + c2.max())
                row, near = np.nonzero(approx <= limit[:, None])
                exact = np.empty(len(row))
                for i in range(0, len(row), 1 << 16):
                    diff = qs[row[i:i + (1 << 16)]] - c[near[i:i + (1 << 16)]]
                    exact[i:i + (1 << 16)] = (diff * diff).sum(axis=1)
                order = np.lexsort((c_ids[near], exact, row))
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = order[place < keep]
                out.append(
                    pd.DataFrame(
                        {
                            "question_id": q_ids[start:start + 256][row[best]],
                            "kind": kind,
                            "entry_id": c_ids[near[best]],
                            "distance": exact[best],
                        }
                    )
                )
        return pd.concat(out, ignore_index=True)

    return score


def _rank(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("question_id", "kind").orderBy(F.col("distance").asc(), F.col("entry_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*RESULT_COLUMNS)


def _blocks(n: int, size: int) -> int:
    return max(1, math.ceil(n / size))


def exact_top_k(
    questions: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    question_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """For each question and kind, the ``k`` nearest candidates, exactly.

    ``questions``: ``(question_id, embedding)``; ``candidates``:
    ``(entry_id, kind, embedding)``.  Questions or candidates without an
    embedding are skipped.  Returns ``(question_id, kind, rank, entry_id,
    distance)``.
    """
    q = questions.where(F.col("embedding").isNotNull()).select("question_id", "embedding")
    c = candidates.where(F.col("embedding").isNotNull()).select("entry_id", "kind", "embedding")
    qb = _blocks(q.count(), question_block)
    cb = _blocks(c.count(), candidate_block)
    # Block numbers are ints on both sides, so the co-grouped keys match.
    q_rep = q.withColumn("qb", F.pmod(F.xxhash64("question_id"), F.lit(qb)).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))
    )
    c_rep = c.withColumn("cb", F.pmod(F.xxhash64("entry_id"), F.lit(cb)).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))
    )

    scored = q_rep.groupBy("qb", "cb").cogroup(c_rep.groupBy("qb", "cb")).applyInPandas(block_scorer(k), TOP_K_SCHEMA)
    return _rank(scored, k)


# ------------------------------------------------------------ approximate
def _kmeans_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if n_clusters < 2:
        # One cluster: every question probes all of it, so its centre is moot.
        dim = vectors.select(F.size("embedding").alias("d")).first()["d"]
        return np.zeros((1, dim))
    data = vectors.select(array_to_vector("embedding").alias("features"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=20, initSteps=2).fit(data)
    return np.array([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])


def approx_top_k(
    questions: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    probe_fraction: float = 0.5,
    min_probe: int = 4,
    block: int = 16384,
    seed: int = 7,
) -> DataFrame:
    """For each question and kind, ``k`` near candidates from an IVF index.

    Each kind's ``n`` candidates are clustered into about ``sqrt(n)``
    clusters; a question searches the nearest ``probe_fraction`` of a kind's
    clusters (at least ``min_probe``), widened until they hold at least
    ``k`` candidates.  Distances of returned entries are exact.  Same output
    as :func:`exact_top_k`.
    """
    spark = candidates.sparkSession
    q = questions.where(F.col("embedding").isNotNull()).select("question_id", "embedding")
    c = candidates.where(F.col("embedding").isNotNull()).select("entry_id", "kind", "embedding")

    # Index: centroids per kind (kinds are few; centroids number about
    # sqrt-scale of the corpus, so they are small enough to ship to tasks).
    kind_sizes = {r["kind"]: r["n"] for r in c.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    centroids: dict[str, np.ndarray] = {}
    for kind, n in kind_sizes.items():
        n_clusters = max(1, min(n, round(math.sqrt(n))))
        centroids[kind] = _kmeans_centroids(c.where(F.col("kind") == kind), n_clusters, seed)

    # Clusters get one id across kinds: a kind's offset plus its local index.
    offsets, total = {}, 0
    for kind in sorted(centroids):
        offsets[kind] = total
        total += len(centroids[kind])
    cent_bc = spark.sparkContext.broadcast((centroids, offsets))

    @F.pandas_udf(T.IntegerType())
    def nearest_cluster(kind: pd.Series, emb: pd.Series) -> pd.Series:
        cents, offs = cent_bc.value
        out = np.zeros(len(kind), dtype=np.int32)
        kinds = kind.to_numpy()
        for kd in kind.unique():
            idx = np.where(kinds == kd)[0]
            v = np.stack(emb.to_numpy()[idx]).astype(np.float64)
            cc = cents[kd]
            d = (v * v).sum(1)[:, None] + (cc * cc).sum(1)[None, :] - 2 * v @ cc.T
            out[idx] = offs[kd] + d.argmin(axis=1)
        return pd.Series(out)

    assigned = c.withColumn("cluster", nearest_cluster("kind", "embedding"))
    # Cluster sizes: one row per cluster of the index.
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes_bc = spark.sparkContext.broadcast(sizes)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probes(emb: pd.Series) -> pd.Series:
        (cents, offs), counts = cent_bc.value, sizes_bc.value
        v = np.stack(emb.to_numpy()).astype(np.float64)
        lists = [[] for _ in range(len(v))]
        for kd, cc in cents.items():
            d = (v * v).sum(1)[:, None] + (cc * cc).sum(1)[None, :] - 2 * v @ cc.T
            order = np.argsort(d, axis=1)
            n_c = np.array([counts.get(offs[kd] + j, 0) for j in range(len(cc))])
            n_probe = max(min_probe, math.ceil(probe_fraction * len(cc)))
            for i in range(len(v)):
                held, taken = 0, 0
                for j in order[i]:
                    if taken >= n_probe and held >= k:
                        break
                    if n_c[j] == 0:
                        continue
                    lists[i].append(int(offs[kd] + j))
                    held += n_c[j]
                    taken += 1
        return pd.Series(lists)

    probed = q.select("question_id", "embedding", F.explode(probes("embedding")).alias("cluster"))
    # Split big clusters and popular clusters into bounded blocks.
    q_counts = probed.groupBy("cluster").agg(F.count(F.lit(1)).alias("nq"))
    stats = q_counts.join(assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("nc")), "cluster").select(
        "cluster",
        F.greatest(F.lit(1), F.ceil(F.col("nq") / F.lit(block))).cast("int").alias("qb_n"),
        F.greatest(F.lit(1), F.ceil(F.col("nc") / F.lit(block))).cast("int").alias("cb_n"),
    )
    # One row per probed cluster: bounded by the index size.
    stats = F.broadcast(stats)
    q_rep = (
        probed.join(stats, "cluster")
        .withColumn("qb", F.pmod(F.xxhash64("question_id"), F.col("qb_n")).cast("int"))
        .withColumn("cb", F.explode(F.sequence(F.lit(0), F.col("cb_n") - 1)))
        .select("cluster", "qb", "cb", "question_id", "embedding")
    )
    c_rep = (
        assigned.join(stats, "cluster")
        .withColumn("cb", F.pmod(F.xxhash64("entry_id"), F.col("cb_n")).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("qb_n") - 1)))
        .select("cluster", "qb", "cb", "entry_id", "kind", "embedding")
    )

    keys = ["cluster", "qb", "cb"]
    scored = q_rep.groupBy(*keys).cogroup(c_rep.groupBy(*keys)).applyInPandas(block_scorer(k), TOP_K_SCHEMA)
    return _rank(scored, k)
