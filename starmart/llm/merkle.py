"""A manifest of a dataset as hash trees, with a proof for every row.

Each row is a leaf.  The leaves of a partition, in order, form a binary tree
whose top is the partition's digest; the partitions' digests, in order, form
one more tree whose top stands for the whole dataset.  A row's proof lists the
siblings on its way up, so that the row can be checked against the top digest
alone.

Proofs come from pointer jumping: every node starts with the segment to its
parent, and each self-join doubles the distance by appending the segment of
the ancestor reached so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Columns that a manifest and its check add.
OWN_COLUMNS = ("leaf", "subroot", "root", "place", "siblings", "partition_place", "partition_siblings", "folded_root", "verified")
#: Levels built at once, from blocks of ``2 ** LEVELS`` neighbouring nodes.
LEVELS = 10


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over the values of a row: ``-`` for null, else UTF-8 length, ``:`` and the value as text."""

    def written(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` stored with ``place``, from 0 within each ``tree``, and ``places``, the tree's number of rows.

    Rows are sorted over all partitions.  A tree may span many of them: where
    it starts in each follows from one count for each partition and tree.
    """
    dealt = rows.repartitionByRange(F.col(tree).asc_nulls_first(), *order).sortWithinPartitions(F.col(tree).asc_nulls_first(), *order)
    dealt = stored(dealt.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "leaves")
    counts = dealt.groupBy("part", tree).agg(F.min("line").alias("from_line"), F.count("*").alias("n"))
    parts = stored(counts, "counts")
    before = parts.select(F.col("part").alias("earlier"), F.col(tree).alias("same"), F.col("n").alias("m"))
    starts = (
        parts.join(before, parts[tree].eqNullSafe(before.same))
        .groupBy("part", tree, "from_line")
        .agg(F.sum(F.when(F.col("earlier") < F.col("part"), F.col("m")).otherwise(0)).alias("offset"), F.sum("m").alias("places"))
    )
    starts = stored(starts, "starts").select(F.col("part").alias("in_part"), F.col(tree).alias("in_tree"), "from_line", "offset", "places")
    joined = dealt.join(starts, (dealt.part == starts.in_part) & dealt[tree].eqNullSafe(starts.in_tree))
    return joined.select(*rows.columns, (F.col("line") - F.col("from_line") + F.col("offset")).alias("place"), "places")


def _parents(level: list[bytes]) -> list[bytes]:
    return [hashlib.sha256(b"".join(level[i : i + 2])).hexdigest().encode() for i in range(0, len(level), 2)]


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``place``, ``places``, ``digest``).

    Returns ``tree``, ``height``, ``place``, ``digest`` and ``siblings``: an
    array with the digest next to this one under the same parent, null where
    there is none; the top node's array is empty.
    """

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("tree", "height", "place", "places", "digest", "siblings")}
            for tree, height, block, places, nodes in zip(*(batch.column(c).to_pylist() for c in ("tree", "height", "block", "places", "nodes"))):
                level = [node["digest"].encode() for node in nodes]
                for step in range(LEVELS + 1):
                    first = block << (LEVELS - step)
                    if step == LEVELS and places > 1:  # the next block up takes over from here
                        out["siblings"].append(None)
                    else:
                        beside = [level[i ^ 1].decode() if i ^ 1 < len(level) else None for i in range(len(level))]
                        out["siblings"] += [[] if places == 1 else [b] for b in beside]
                    out["tree"] += [tree] * len(level)
                    out["height"] += [height + step] * len(level)
                    out["place"] += range(first, first + len(level))
                    out["places"] += [places] * len(level)
                    out["digest"] += [d.decode() for d in level]
                    if places == 1:
                        break
                    level, places = _parents(level), (places + 1) // 2
            yield pa.RecordBatch.from_pydict(out, schema=shape)

    shape = pa.schema([("tree", pa.int64()), ("height", pa.int32()), ("place", pa.int64()), ("places", pa.int64()), ("digest", pa.string()), ("siblings", pa.list_(pa.string()))])
    level = leaves.select("tree", F.lit(0).alias("height"), "place", "places", "digest")
    done = None
    while True:
        blocks = level.groupBy("tree", "height", "places", F.shiftright("place", LEVELS).alias("block"))
        blocks = blocks.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        grown = stored(blocks.mapInArrow(grow, "tree long, height int, place long, places long, digest string, siblings array<string>"), "nodes")
        done = grown.where("siblings IS NOT NULL") if done is None else done.unionByName(grown.where("siblings IS NOT NULL"))
        level = grown.where("siblings IS NULL").drop("siblings")
        if level.isEmpty():
            return done.drop("places")


def leaf_proofs(nodes: DataFrame) -> DataFrame:
    """The siblings of every leaf up to the top: ``tree``, ``place``, ``siblings``.

    After the k-th self-join a node knows its siblings over ``2 ** k`` levels.
    All leaves are equally deep, so that only nodes at heights divisible by
    that number are needed further on, and the table shrinks quickly.
    """
    top = nodes.agg(F.max("height")).first()[0] or 0
    reach = 1
    while reach < top:
        ahead = nodes.select(
            F.col("tree").alias("of"), F.col("height").alias("at"), F.col("place").alias("up"), F.col("siblings").alias("further")
        ).where(F.col("at") % (2 * reach) == reach)
        near = nodes.where(F.col("height") % (2 * reach) == 0)
        above = (near.tree == ahead.of) & (near.height + reach == ahead["at"]) & (F.shiftright(near.place, reach) == ahead.up)
        joined = near.join(ahead, above, "left").withColumn("siblings", F.concat("siblings", F.coalesce("further", F.array().cast("array<string>"))))
        reach *= 2
        nodes = stored(joined.select("tree", "height", "place", "siblings"), "segments")
    return nodes.where("height = 0").select("tree", "place", "siblings")


def folded(digest: Column, place: Column, siblings: Column) -> Column:
    """The top digest that follows from a leaf, its place and its siblings."""
    start = F.struct(digest.alias("digest"), place.alias("place"))

    def up(state: Column, sibling: Column) -> Column:
        pair = F.when(state["place"] % 2 == 1, F.concat(sibling, state["digest"])).otherwise(F.concat(state["digest"], F.coalesce(sibling, F.lit(""))))
        return F.struct(F.sha2(pair.cast("binary"), 256).alias("digest"), F.shiftright(state["place"], 1).alias("place"))

    return F.aggregate(siblings, start, up, lambda state: state["digest"])


def manifest(docs: DataFrame, columns: Sequence[str], partition: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row for each row of ``docs``: the columns ``keep`` and its place in the trees.

    A leaf covers ``columns``.  Leaves of one value of ``partition`` ascend by
    ``order`` (null first, ties by leaf digest), partitions by their value
    (null first, by UTF-8 bytes).  Adds ``leaf``, ``subroot`` (the
    partition's digest), ``root``, ``place`` and ``siblings`` within the
    partition, ``partition_place`` and ``partition_siblings`` above it.
    Repeated rows are leaves of their own; an empty table has no rows.  A
    column of ``keep`` with one of these names gets an underscore in front.
    """
    own = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    leaves = docs.select(leaf_digest(columns).alias("leaf"), F.col(partition).alias("part_value"), F.col(order).alias("by"), *own)
    leaves = ranked(leaves, "part_value", ["by", "leaf"])
    parts = ranked(leaves.where("place = 0").select("part_value", F.lit(0).alias("all")), "all", ["part_value"])
    parts = stored(parts.select("part_value", F.col("place").alias("tree"), F.col("places").alias("trees")), "partitions")
    numbers = parts.select(F.col("part_value").alias("value"), "tree")
    leaves = stored(leaves.join(numbers, leaves.part_value.eqNullSafe(numbers.value)).drop("value", "part_value", "by"), "leaves")

    nodes = tree_nodes(leaves.select("tree", "place", "places", F.col("leaf").alias("digest")))
    subroots = stored(nodes.where("size(siblings) = 0").select("tree", F.col("digest").alias("subroot")), "subroots")
    above = tree_nodes(subroots.join(parts, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("places"), F.col("subroot").alias("digest")))
    root = above.where("size(siblings) = 0").select(F.col("digest").alias("root"))
    upper = leaf_proofs(above).select(F.col("place").alias("tree"), F.col("siblings").alias("partition_siblings"))
    upper = stored(subroots.join(upper, "tree").join(root), "partition-proofs").withColumn("partition_place", F.col("tree"))
    proofs = leaf_proofs(nodes)
    out = leaves.join(proofs, ["tree", "place"]).join(upper, "tree")
    return out.select(
        *[F.col(f"kept_{i}").alias(f"_{c}" if c.lower() in OWN_COLUMNS else c) for i, c in enumerate(keep)], *OWN_COLUMNS[:7]
    )


def checked(rows: DataFrame, received: str) -> DataFrame:
    """Rows of a manifest with ``folded_root``, from the leaf digests in column ``received``, and ``verified``."""
    subroot = folded(F.col(received), F.col("place"), F.col("siblings"))
    rows = rows.withColumn("folded_root", folded(subroot, F.col("partition_place"), F.col("partition_siblings")))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
