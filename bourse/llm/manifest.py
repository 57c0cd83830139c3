"""A Merkle manifest: one root hash that vouches for every row of a dataset, and each row's path to it.

The rows of each part (for example a source) form a tree, and the parts' roots form
one more. Three neighbouring nodes have their hash as parent. A tree is built in
aligned blocks of 243 nodes, each of which keeps every level as one string of hex
digests: a parent is the hash of a substring of fixed width, and the substrings
beside a node are its siblings. The blocks' roots are the nodes of the next tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored
from bourse.operators.joins import bounded_broadcast
from bourse.sources.sinks import number_rows

FAN = 3
BLOCK_LEVELS = 5
BLOCK = FAN**BLOCK_LEVELS
DIGEST = 64

# A joined path holds up to some two kilobytes of siblings.
BROADCAST_PATHS = 10_000


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values in order, each as its length in bytes, a colon and its text, or "-" for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*fields), 256)


def _parents(level: Column) -> Column:
    last = F.floor((F.length(level) - 1) / (FAN * DIGEST)).cast("int")
    run = lambda i: F.sha2(F.substring(level, i * FAN * DIGEST + 1, F.lit(FAN * DIGEST)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), last), run), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of each tree, with the levels up to the block's root as strings."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    rows = nodes.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("nodes"))
    lowest = F.array_join(F.transform("nodes", lambda n: n["node"]), "")
    # A tree that is one block ends at its root; other blocks have all levels.
    levels = sum(((F.col("size") > FAN**i).cast("int") for i in range(BLOCK_LEVELS)), F.lit(0))
    upwards = F.aggregate(F.array_repeat(F.lit(0), levels), F.array(lowest), lambda done, _: F.array_append(done, _parents(F.element_at(done, -1))))
    return rows.select("tree", "size", "block", F.transform("nodes", lambda n: n["item"]).alias("items"), upwards.alias("levels"))


def _siblings(levels: Column, place: Column) -> Column:
    """The digests before and after a node's, and then after its ancestors', in their runs of three."""
    width = F.array(*(F.lit(FAN**i) for i in range(BLOCK_LEVELS)))

    def beside(level: Column, i: Column) -> Column:
        at = F.floor(place / F.get(width, i)).cast("int")
        within = at % FAN
        before = F.substring(level, (at - within) * DIGEST + 1, within * DIGEST)
        after = F.substring(level, (at + 1) * DIGEST + 1, (FAN - 1 - within) * DIGEST)
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node's item with its tree, its siblings up to the root and that root; and the root of every tree.

    ``nodes`` has columns tree, size (its number of nodes), place (from 0), node and item.
    """
    blocks = stored(_blocks(nodes), "tree-blocks").withColumn("top", F.element_at("levels", -1))
    paths = F.transform("items", lambda item, i: F.struct(item.alias("item"), _siblings(F.col("levels"), i).alias("siblings")))
    own = blocks.select("tree", "block", "top", F.inline(paths))
    whole = blocks.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("root"))
    parted = blocks.where(F.col("size") > BLOCK)
    if parted.isEmpty():
        return own.select("tree", "item", "siblings", F.col("top").alias("root")), whole
    upper, roots = _grown(
        parted.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("top").alias("node"), F.col("block").alias("item"))
    )
    upper = stored(upper.select("tree", F.col("item").alias("block"), F.col("siblings").alias("above"), "root"), "tree-paths")
    joined = own.join(bounded_broadcast(upper, upper.count(), BROADCAST_PATHS), ["tree", "block"], "left")
    siblings = F.when(F.col("above").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "above"))
    return joined.select("tree", "item", siblings.alias("siblings"), F.coalesce("root", "top").alias("root")), whole.union(roots)


def merkle_manifest(leaves: DataFrame, part: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with subroot, the root over their part; root, that over all parts; and siblings, the path to it.

    A part's leaves ascend by ``order`` (NULL first, ties by their hash), parts by
    their value (NULL first). While several nodes remain, three consecutive ones,
    or what is left of them, become the hash of their joined digests; a lone leaf is
    its own root. ``siblings`` lists for every level the digests before and after,
    from the leaf to the root. Columns of these three names are replaced. Columns
    must be of types that Spark can order.
    """
    leaves = leaves.drop("subroot", "root", "siblings")
    kept = [F.col(f"item.`{c}`") for c in leaves.columns]
    rows = leaves.select(F.col(part).alias("part"), F.col(order).alias("by"), F.col(leaf).alias("node"), F.struct("*").alias("item"))
    rows = number_rows(stored(rows, "leaves"), [F.col("part"), F.col("by"), F.col("node")], "number")
    trees = stored(rows.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "trees")
    trees_of = bounded_broadcast(trees.withColumnRenamed("part", "of"), trees.count())
    nodes = rows.join(trees_of, F.col("part").eqNullSafe(F.col("of"))).withColumn("place", F.col("number") - F.col("tree"))
    paths, roots = _grown(nodes)

    tops = number_rows(roots, [F.col("tree")], "number")
    tops = tops.select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("size"), (F.col("number") - 1).alias("place"), F.col("root").alias("node"), F.col("tree").alias("item"))
    above = stored(_grown(tops)[0].select(F.col("item").alias("tree"), F.col("siblings").alias("above"), F.col("root").alias("whole")), "part-paths")
    joined = paths.join(bounded_broadcast(above, above.count(), BROADCAST_PATHS), "tree")
    return joined.select(*kept, F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("siblings", "above").alias("siblings"))


def root_from(leaf: str | Column, siblings: str | Column = "siblings") -> Column:
    """The root that a leaf's hash and its siblings lead to; it differs from the manifest's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(siblings: str | Column = "siblings") -> Column:
    """One hash over a path's digests, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
