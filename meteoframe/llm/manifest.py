"""Merkle trees over a table's rows: one root vouches for all, and a short proof for each row.

Every node covers an interval of leaf ranks. A node's ancestors are the nodes whose intervals contain
its own, and its siblings cover what is left of the parent's interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.ranks import ranked
from meteoframe.sources.tables import stored

FANOUT = 3
# Levels of the tree that one bucket holds: it starts from at most 3^5 = 243 nodes.
LEVELS = 5


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, in lowercase hex.

    Each value is written as its UTF-8 length, a colon and its text, and null as ``-``, so different rows never read alike.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings, from the lowest level up."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf`` names the column of the rows' digests. The rows of each ``group`` value, null included, form a
    tree in the given order; rows that tie come in the order of their digests. Three consecutive nodes
    make one of the next level until a single one is left, the subroot. The subroots, ordered by group with
    null first, form a tree likewise, whose top is ``root``. A group of one row has that row's digest as its subroot.

    ``proof`` has one entry per level with the joined digests of the siblings to the ``left`` and
    ``right``, which are empty for a node without any. An empty table gives an empty one. Columns that ``rows`` has
    besides are kept, whatever their names.
    """
    # NULL sorts before every value, and so does the empty text before any with a mark.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(
        key.alias("tree"), F.struct(*order).alias("place"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")
    )
    leaves = ranked(packed, "tree", ["place", "digest"])
    inside, tops = _proofs(leaves.select("tree", "rank", "size", "digest", "row"), "row")
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    above, root = _proofs(ranked(subroots, "tree", ["row"]), "row")
    above = above.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("upper"))
    top = root.first()
    return inside.join(above, "tree").select(
        "row.*", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), F.concat("proof", "upper").alias("proof")
    )


def _proofs(nodes: DataFrame, carry: str) -> tuple[DataFrame, DataFrame]:
    """The proof of every node up to its tree's top, and the top of every tree.

    ``nodes`` has ``tree, rank, size, digest`` and the column ``carry``, which is kept.

    The tree is built and read in buckets of five levels. A bucket covers an interval of 243 nodes, which
    bounds what a task holds, also if one tree has most of the rows. Going up, each bucket gives one node
    to the next. Going down, each bucket is joined with the one that contains its interval
    and passes that one's proof on, so a long proof is shuffled once for 243 rows.
    """
    buckets = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        wide = FANOUT**LEVELS
        bucket = F.floor(F.col("rank") / wide)
        node = F.struct("rank", "digest", *([carry] if not buckets else []))
        grouped = nodes.groupBy("tree", "size", bucket.alias("bucket")).agg(F.array_sort(F.collect_list(node)).alias("nodes"))
        grouped = grouped.withColumn("level_0", _intervals(F.col("nodes")))
        for level in range(LEVELS):
            below = F.col(f"level_{level}")
            grouped = grouped.withColumn(f"level_{level + 1}", F.when(F.col("size") > FANOUT**level, _parents(below)).otherwise(below))
        buckets.append(stored(grouped, "manifest"))
        top = F.col(f"level_{LEVELS}")[0]["digest"]
        size = F.ceil(F.col("size") / wide)
        nodes = buckets[-1].select("tree", F.col("bucket").alias("rank"), size.alias("size"), top.alias("digest"))
        if largest <= wide:
            break
        largest = -(-largest // wide)
    # A tree that is done keeps its top on all further levels, so the last table has the tops of all.
    tops = buckets[-1].select("tree", F.col(f"level_{LEVELS}")[0]["digest"].alias("digest"))

    known = None
    for depth in reversed(range(len(buckets))):
        below = buckets[depth]
        if known is None:
            below = below.withColumn("upper", F.array().cast(_PROOF))
        else:
            below = below.join(known, ["tree", "bucket"])
        proof = F.transform("nodes", lambda n: F.struct(n.alias("node"), F.concat(_siblings(n["rank"]), F.col("upper")).alias("proof")))
        found = below.select("tree", F.inline(proof))
        if depth:
            known = found.select("tree", F.col("node.rank").alias("bucket"), F.col("proof").alias("upper"))
    return found.select("tree", "node.digest", F.col(f"node.{carry}").alias(carry), "proof"), tops


_PROOF = "array<struct<left:string,right:string>>"


def _intervals(nodes: Column) -> Column:
    """The bucket's lowest nodes as intervals of ranks, ``low`` included and ``high`` not."""
    return F.transform(nodes, lambda n: F.struct(n["rank"].alias("low"), (n["rank"] + 1).alias("high"), n["digest"].alias("digest")))


def _parents(nodes: Column) -> Column:
    """The next level: each run of three nodes becomes one that covers their intervals."""

    def parent(number: Column) -> Column:
        run = F.slice(nodes, number * FANOUT + 1, FANOUT)
        digest = F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256)
        return F.struct(run[0]["low"].alias("low"), F.element_at(run, -1)["high"].alias("high"), digest.alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")), parent)


def _siblings(rank: Column) -> Column:
    """For every level of the bucket, the nodes in the parent's interval to the left and right of ``rank``."""
    first = F.col("bucket") * FANOUT**LEVELS
    levels = []
    for level in range(LEVELS):
        start = F.floor((rank - first) / FANOUT ** (level + 1)) * FANOUT
        run = F.slice(F.col(f"level_{level}"), start.cast("int") + 1, FANOUT)
        left = F.transform(F.filter(run, lambda n: n["high"] <= rank), lambda n: n["digest"])
        right = F.transform(F.filter(run, lambda n: n["low"] > rank), lambda n: n["digest"])
        joined = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        levels.append(F.when(F.col("size") > FANOUT**level, joined))
    return F.filter(F.array(*levels), lambda s: s.isNotNull())
