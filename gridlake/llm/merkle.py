"""A Merkle manifest of a dataset: one root digest, and a witness for every row.

Rows are leaves of one tree per partition value, and the trees' roots are leaves of a last tree.
Leaves are appended in order. Every open subtree carries the partial witnesses of its leaves, and
each sibling that completes later extends them. Aligned blocks of leaves are built by different
tasks; a block's root is then appended to the next level in the same way.

A witness is the list of siblings from the leaf up: ``<`` or ``>`` (where the sibling stands) and
its digest, or an empty text where a node has no sibling and is hashed alone.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from gridlake.functions.joins import dimension_join
from gridlake.llm.corpus import settle

# Levels that one task builds at once: blocks hold at most 2 ** HEIGHT nodes.
HEIGHT = 14


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Block:
    """Nodes appended one after another, with the witness of each."""

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, int, str]] = []  # height, first leaf and root of each open subtree

    def append(self, node: str) -> None:
        self.open.append((0, len(self.witnesses), node))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self.join()

    def join(self) -> None:
        """The last two subtrees become one; each extends the other's witnesses."""
        (height, first, left), (_, middle, right) = self.open[-2:]
        for witness in self.witnesses[first:middle]:
            witness.append(">" + right)
        for witness in self.witnesses[middle:]:
            witness.append("<" + left)
        self.open[-2:] = [(height + 1, first, digest(left, right))]

    def close(self, height: int) -> str:
        """The root at ``height``; the last subtrees rise alone until they meet a sibling."""
        while self.open[0][0] < height:
            level, first, node = self.open[-1]
            if len(self.open) > 1 and self.open[-2][0] == level:
                self.join()
                continue
            for witness in self.witnesses[first:]:
                witness.append("")
            self.open[-1] = (level + 1, first, digest(node))
        return self.open[0][2]


def build_block(nodes: pa.Table) -> pa.Table:
    """Adds the witness of every node and the root of the block that they form."""
    nodes = nodes.sort_by("position")
    block, size = Block(), nodes["size"][0].as_py()
    for node in nodes["node"].to_pylist():
        block.append(node)
    root = block.close(min(HEIGHT, (size - 1).bit_length()))
    return nodes.append_column("witness", pa.array(block.witnesses, pa.list_(pa.string()))) \
        .append_column("top", pa.array([root] * len(nodes), pa.string()))


def grow(nodes: DataFrame, largest: int) -> DataFrame:
    """Adds ``witness`` and ``top``, the tree's root, to nodes with ``tree``, ``position`` and the tree's ``size``.

    ``largest`` is the size of the largest tree; each level of blocks shrinks the trees by ``2 ** HEIGHT``.
    """
    block = F.shiftright("position", HEIGHT)
    schema = StructType([*nodes.schema.fields]).add("block", "long").add("witness", ArrayType(StringType())).add("top", "string")
    built = settle(nodes.withColumn("block", block).groupBy("tree", "block").applyInArrow(build_block, schema), "merkle-blocks")
    if largest <= 1 << HEIGHT:
        return built.drop("block")
    roots = built.where(F.col("position") % (1 << HEIGHT) == 0).select(
        "tree", F.col("block").alias("position"), F.shiftright(F.col("size") + ((1 << HEIGHT) - 1), HEIGHT).alias("size"),
        F.col("top").alias("node"))
    above = grow(roots, (largest - 1 >> HEIGHT) + 1).select(
        "tree", F.col("position").alias("block"), F.col("witness").alias("above"), F.col("top").alias("highest"))
    return built.join(above, ["tree", "block"]).withColumns(
        {"witness": F.concat("witness", "above"), "top": F.col("highest")}).drop("block", "above", "highest")


def placed(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Adds each node's ``position`` in its ``tree`` by ``order`` and the tree's ``size``; also returns the largest size.

    Nodes are dealt to tasks in ranges, so that a large tree is ordered by many tasks. Positions
    follow from the ranges' sizes.
    """
    row = F.monotonically_increasing_id()  # ascends within a range, and from one range to the next
    ranged = settle(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row),
                    "merkle-order")
    part = F.shiftright("row", 33)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("tree")
    starts = ranged.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n")) \
        .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("n").over(whole).alias("size"))
    starts = settle(starts, "merkle-starts")
    out = ranged.withColumn("part", part).join(starts, ["tree", "part"]) \
        .withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")
    return out, starts.agg(F.max("size")).first()[0] or 0


def leaf(*values: Column | str) -> Column:
    """The digest of a row: every value as its number of UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def build_manifest(rows: DataFrame, tree: str, key: str, values: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``rows``: ``key``, the columns of ``keep``, ``leaf``, ``witness``, ``subroot`` and ``root``.

    A leaf covers ``values``. Leaves with the same ``tree`` value form a tree, in the order of
    ``key`` (nulls first; equal keys by their leaves, so that repeated rows are leaves of their own).
    The trees, null first and then by their bytes, form the last one. Other columns of ``rows`` have
    no influence. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null comes first and stays apart from ""
    leaves, largest = placed(rows.select(
        name.alias("tree"), F.col(key).alias("key"), leaf(*values).alias("node"), F.struct(*keep, F.lit(0).alias("_")).alias("kept")),
        "key", "node")
    grown = grow(leaves, largest)
    subroots, trees = placed(grown.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node")), "name")
    roots = grow(subroots, trees).select(F.col("name").alias("tree"), F.col("witness").alias("above"), F.col("top").alias("root"))
    return dimension_join(grown, roots, "tree", "node").select(
        F.col("key").alias(key), *[F.col(f"kept.{c}") for c in keep], F.col("node").alias("leaf"),
        F.concat("witness", "above").alias("witness"), F.col("top").alias("subroot"), "root")


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    def step(node: Column, sibling: Column) -> Column:
        side, other = F.left(sibling, F.lit(1)), F.substring(sibling, 2, 64)
        return F.sha2(F.when(side == "<", F.concat(other, node)).otherwise(F.concat(node, other)).cast("binary"), 256)
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def proof(witness: Column | str) -> Column:
    """The digest of all siblings in a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), "").cast("binary"), 256)
