"""Exact similarity join of texts on sets of four-word shingles.

Two sets that are similar enough must share one of their first shingles, once
all sets are ordered alike, rare shingles first.  Texts whose first shingles
and sizes are the same form one group; groups that share first shingles are
filtered by their sizes and by how many they share, and only the pairs left
are expanded to texts and verified on their whole sets.

Families of near copies share many first shingles.  Their texts are first
compared with the one that has the fewest rare shingles, which links most of
them; after that only pairs that are not linked yet need a look, and a
signature of a few hundred bits rules out nearly all that are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import marks as M
from starmart.llm import text as T
from starmart.llm.components import connected_components
from starmart.llm.storage import stored

SHINGLE_WORDS = 4
#: Least intersection over union, in hundredths.
SIMILARITY = 85
#: A shingle in so many texts comes after the rare ones.
COMMON = 50
#: Rounds of comparing with a central text, before all pairs left are looked at.
ROUNDS = 2
#: Words of 64 bits in a signature.
_WORDS = 8
_BITS = [f"bits{i}" for i in range(_WORDS)]
_HASHED = "xxhash64(text) AS source"
_SHORT = np.random.default_rng(17).integers(1, 2**63, (SHINGLE_WORDS, SHINGLE_WORDS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cuts between texts and the sorted distinct shingle hashes of each.

    A text of fewer than four words has one shingle, all of its words.
    """
    data, offsets = T.text_bytes(column)
    words, first = T.word_hashes(T.lower(data), offsets)
    h, text = T.shingles(words, first, SHINGLE_WORDS)
    sizes = np.diff(first)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        whole = sum((words[first[short] + k] * _SHORT[n, k] for k in range(n)), np.zeros(len(short), np.uint64))
        h, text = np.concatenate([h, T.mixed(whole)]), np.concatenate([text, short])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return np.searchsorted(text[new], np.arange(len(column) + 1)), h[new]


def common_shingles(docs: DataFrame) -> np.ndarray:
    """A map of the shingles that occur in ``COMMON`` texts or more."""
    n_words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4
    bits = M.bucket_bits(n_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            yield M.dealt(shingle_sets(batch.column("text"))[1], bits)

    return M.marks_of_frequent(docs.select("text").mapInArrow(deal, "bucket long, hashes binary"), bits, COMMON)


def signatures(docs: DataFrame, common: np.ndarray, similarity: int) -> DataFrame:
    """Size, digest, first shingles, number of rare shingles and bit signature of each text's set, and a hash of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            cuts, h = shingle_sets(batch.column("text"))
            late = M.is_marked(shared.value, h)
            digests, firsts, rare = [], [], []
            bits = np.zeros(batch.num_rows * _WORDS, np.uint64)
            word = np.repeat(np.arange(batch.num_rows), np.diff(cuts)) * _WORDS + ((h >> np.uint64(6)) % np.uint64(_WORDS)).astype(np.int64)
            np.bitwise_xor.at(bits, word, np.left_shift(np.uint64(1), h & np.uint64(63)))
            bits = bits.reshape(-1, _WORDS)
            for a, b in zip(cuts[:-1], cuts[1:]):
                own, order = h[a:b], late[a:b]
                n = b - a
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                firsts.append(np.concatenate([own[~order], own[order]])[: n - (similarity * n + 99) // 100 + 1].tobytes() if n else b"")
                rare.append(n - int(order.sum()))
            sizes = pa.array(np.diff(cuts), pa.int64())
            columns = [batch.column("doc_id"), batch.column("source"), sizes, pa.array(digests, pa.binary()), pa.array(firsts, pa.binary()), pa.array(rare, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(bits[:, i].view(np.int64)) for i in range(_WORDS))], names)

    names = ["doc_id", "source", "n_shingles", "digest", "firsts", "rare", *_BITS]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source long, n_shingles long, digest binary, firsts binary, rare long, " + ", ".join(f"{b} long" for b in _BITS)
    return stored(docs.selectExpr("doc_id", "text", _HASHED).mapInArrow(sign, schema), "signatures")


def shared_firsts(groups: DataFrame) -> DataFrame:
    """One row for each first shingle that several groups have, and each of these groups."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield M.dealt(np.frombuffer(b"".join(batch.column("firsts").to_pylist()), np.uint64), bits)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(v, np.uint64) for v in batch.column("firsts").to_pylist()]
            sizes = np.array([len(v) for v in lists], np.int64)
            token = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
            keep = np.flatnonzero(M.is_marked(shared.value, token))
            of = pa.array(np.repeat(np.arange(batch.num_rows), sizes)[keep])
            yield pa.RecordBatch.from_arrays([pa.array(token[keep].view(np.int64)), *(batch.column(c).take(of) for c in ("grp", "n", "rare"))], ["token", "grp", "n", "rare"])

    bits = M.bucket_bits((groups.agg(F.sum(F.octet_length("firsts"))).first()[0] or 0) // 8)
    repeated = M.marks_of_frequent(groups.select("firsts").mapInArrow(deal, "bucket long, hashes binary"), bits, 2)
    shared = groups.sparkSession.sparkContext.broadcast(repeated)
    return stored(groups.select("firsts", "grp", "n", "rare").mapInArrow(pick, "token long, grp long, n long, rare long"), "firsts")


def _sizes_fit(n: Column, m: Column, similarity: int) -> Column:
    """Whether the smaller set is large enough to make up the similarity."""
    return 100 * F.least(n, m) >= similarity * F.greatest(n, m)


def _enough_shared(shared: Column, n: Column, m: Column, similarity: int) -> Column:
    """Whether the number of shared first shingles leaves room for the similarity.

    All other shingles of one of the two sets may be shared too, but no more.
    """
    others = F.ceil(similarity * F.greatest(n, m) / 100) - 1
    return (shared + others) * (100 + similarity) >= similarity * (n + m)


def _alike(a: str, b: str, similarity: int) -> Column:
    """Whether signatures leave room for the similarity: bits that differ are shingles of one text only."""
    apart = sum(F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _BITS)
    return apart * (100 + similarity) <= (100 - similarity) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` of members whose whole sets are similar enough.

    Of all texts only those in a pair are taken apart again, one for each set.
    """
    context = docs.sparkSession.sparkContext
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(members.select("node", "digest", "source"), "node")
    needed = stored(needed, "needed")
    wanted = context.broadcast(M.marks_of(needed, "source"))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(M.is_marked(wanted.value, batch.column("source").to_numpy().view(np.uint64))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in T.slices(picked(batches)):
            cuts, h = shingle_sets(batch.column("text"))
            own = [h[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            digests = [xxhash.xxh3_128_digest(s) for s in own]
            found = [i for d, i in {d: i for i, d in enumerate(digests)}.items() if d not in given]
            given.update(digests[i] for i in found)
            yield pa.RecordBatch.from_arrays([pa.array([digests[i] for i in found], pa.binary()), pa.array([own[i] for i in found], pa.binary())], ["digest", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = docs.selectExpr("text", _HASHED).mapInArrow(sets, "digest binary, shingles binary").dropDuplicates(["digest"])
    found = stored(found.join(needed.select("node", "digest"), "digest").select("node", "shingles"), "shingles")
    left, right = found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), found.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def linked_texts(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``.

    Texts link when their sets of distinct four-word shingles (A to Z in lower
    case) have ``similarity`` hundredths of their union in common or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of
    one to three words has them all as its one shingle.  Null and blank texts
    have none and link with nothing, not even with each other.  Rows may
    repeat and ids may be null: each row counts, and null ids are no smallest.
    """
    signed = signatures(docs, common_shingles(docs), similarity)
    full = signed.where("n_shingles > 0")
    texts = full.groupBy("digest").agg(F.first(F.struct("source", "n_shingles", "firsts", "rare", *_BITS)).alias("t"))
    texts = stored(texts.select("digest", "t.*", F.monotonically_increasing_id().alias("node")), "texts")
    keyed = texts.withColumn("firsts_key", F.xxhash64("firsts", "n_shingles"))
    heads = keyed.groupBy("firsts_key", "n_shingles", "firsts").agg(F.min("node").alias("grp"), F.min("rare").alias("rare"), F.count("*").alias("members"))
    groups = stored(heads, "groups")
    own_group = groups.select("grp", "firsts_key", F.col("n_shingles").alias("size"), F.col("firsts").alias("f"))
    own_group = texts.withColumn("firsts_key", F.xxhash64("firsts", "n_shingles")).join(own_group, "firsts_key")
    members = stored(own_group.where("firsts = f AND n_shingles = size").select("grp", "node", "digest", "source", "n_shingles", "rare", *_BITS), "members")
    postings = shared_firsts(groups.withColumnRenamed("n_shingles", "n"))

    links = None
    roots = members.select("node", F.col("node").alias("root"))
    for step in range(ROUNDS + 1):
        placed = members.join(roots, "node")
        uniform = placed.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
        state = stored(uniform.select("grp", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(-F.col("grp") - 1).alias("part")), "parts")
        buckets = postings.join(state, "grp")
        lead = F.min_by(F.struct("part", "grp", "n"), F.struct("rare", "grp")).alias("lead")
        main = buckets.groupBy("token").agg(lead, F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
        open_buckets = stored(buckets.join(main.select("token", "lead"), "token"), "buckets")
        outside = open_buckets.where("part != lead.part")
        if step < ROUNDS:
            # Compare every group outside with a central one; from the second round on, with one that is outside itself.
            if step:
                outside = outside.drop("lead").join(outside.drop("lead").groupBy("token").agg(lead), "token").where("part != lead.part")
            near = outside.groupBy("grp", "n", F.col("lead.grp").alias("other"), F.col("lead.n").alias("m")).agg(F.count("*").alias("shared"))
            near = near.where(_sizes_fit(F.col("n"), F.col("m"), similarity) & _enough_shared(F.col("shared"), F.col("n"), F.col("m"), similarity))
            near = near.groupBy("grp").agg(F.max_by("other", F.struct("shared", "other")).alias("other"))
            own = members.alias("x").join(near.alias("p"), F.col("x.grp") == F.col("p.grp")).join(members.alias("y"), F.col("y.node") == F.col("p.other"))
            found = own.where(_alike("x", "y", similarity)).select(*_ordered("x.node", "y.node"))
            if not step:
                within = members.alias("x").join(members.alias("y"), (F.col("x.grp") == F.col("y.node")) & (F.col("x.node") != F.col("y.node")))
                found = found.unionByName(within.where(_alike("x", "y", similarity)).select(*_ordered("x.node", "y.node")))
            found = found.distinct()
        else:
            # All pairs that are not linked yet and share enough; one of them is always outside its bucket's main part.
            side = placed.select("grp", "node", "root", "n_shingles", *_BITS)
            x, y = outside.join(side, "grp").alias("x"), open_buckets.join(side, "grp").alias("y")
            apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.root") != F.col("y.root"))
            once = (F.col("y.part") == F.col("y.lead.part")) | (F.col("x.node") < F.col("y.node"))
            sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
            near = x.join(y, apart & once & _sizes_fit(*sizes, similarity) & _alike("x", "y", similarity))
            near = near.groupBy(*_ordered("x.node", "y.node"), F.least(*sizes).alias("n"), F.greatest(*sizes).alias("m")).agg(F.count("*").alias("shared"))
            found = near.where(_enough_shared(F.col("shared"), F.col("n"), F.col("m"), similarity)).select("a", "b")
            split = placed.join(state.where("part < 0"), "grp")
            x, y = split.alias("x"), split.alias("y")
            apart = (F.col("x.grp") == F.col("y.grp")) & (F.col("x.root") < F.col("y.root"))
            found = found.unionByName(x.join(y, apart & _alike("x", "y", similarity)).select(*_ordered("x.node", "y.node")))
        new = stored(verified(stored(found, "pairs"), members, docs, similarity), "links")
        links = new if links is None else links.unionByName(new)
        joined = stored(connected_components(links), "roots")
        roots = members.select("node").join(joined, "node", "left").select("node", F.coalesce("root", "node").alias("root"))

    parts = texts.select("node", "digest").join(roots, "node").select("digest", "root")
    ids = full.groupBy("digest").agg(F.min("doc_id").alias("least")).join(parts, "digest")
    smallest = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    components = stored(parts.join(smallest, "root").select("digest", "component_id"), "components")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(components, "digest").select("doc_id", "n_shingles", "component_id").unionByName(alone)
