"""A Merkle manifest: one digest vouches for a whole table, and every row carries its proof.

Rows are the leaves of one tree for each group (say, a language), and the roots
of these trees are the leaves of a last one.  Eight neighbours at a time are
hashed into their parent until one node remains.

Trees are built by appending from left to right.  A node that joins an open run
gets a partial witness at once, the digests to its left, and every sibling that
is completed later extends it to the right; a full run closes and its parent is
appended one level up.  Blocks of leaves that fill whole subtrees are built
apart from each other, in parallel, and the roots of the blocks are again
appended in the same way, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.sources.storage import number_rows, scratch_path

WIDTH = 8
NODE = "_group long, _place long, _size long, _digest string"


class Node:
    """A digest with the siblings known so far, and the parent once its run is closed."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str, left: str):
        self.digest, self.left, self.right, self.parent = digest, left, "", None


class Tree:
    """Appends leaves from left to right; ``runs`` holds the open run of every level."""

    def __init__(self):
        self.runs: list[list[Node]] = [[]]

    def append(self, digest: str, level: int = 0) -> Node:
        run = self.runs[level]
        node = Node(digest, "".join(n.digest for n in run))
        for earlier in run:
            earlier.right += digest
        run.append(node)
        if len(run) == WIDTH:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run = self.runs[level]
        self.runs[level] = []
        if level + 1 == len(self.runs):
            self.runs.append([])
        parent = self.append(hashlib.sha256("".join(n.digest for n in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def root(self, height: int) -> Node:
        """Close the runs below ``height``, however few nodes they have, and return the node there."""
        for level in range(height):
            if self.runs[level]:
                self._close(level)
        return self.runs[height][0]


def _grow(nodes: pa.Table, most: int) -> tuple[pa.Table, list[Node], Node]:
    """The block's rows in order, their nodes, and the block's root, at most ``most`` levels up."""
    nodes = nodes.sort_by("_place")
    size, height = nodes["_size"][0].as_py(), 0
    while height < most and WIDTH**height < size:
        height += 1
    tree = Tree()
    grown = [tree.append(d) for d in nodes["_digest"].to_pylist()]
    return nodes, grown, tree.root(height)


def _block(height: int) -> Column:
    return F.expr(f"_place div {WIDTH**height}")


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _levels(leaves: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of these blocks and so on up to one for each group."""
    block = WIDTH**height

    def root(nodes: pa.Table) -> pa.Table:
        nodes, _, top = _grow(nodes, height)
        group, place, size = (nodes[c][0].as_py() for c in ("_group", "_place", "_size"))
        return pa.table({"_group": [group], "_place": [place // block], "_size": [-(-size // block)], "_digest": [top.digest]})

    levels = [leaves]
    while largest > 1 or len(levels) == 1:
        blocks = levels[-1].select("_group", "_place", "_size", "_digest").groupBy("_group", _block(height))
        levels.append(_stored(blocks.applyInArrow(root, NODE), "manifest-blocks"))
        largest = -(-largest // block)
    return levels


def _extend(nodes: DataFrame, above: DataFrame, inherited: list[str], height: int) -> DataFrame:
    """Add every node's witness: its siblings within the block, then those of the block's root."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*nodes.schema, *(above.schema[c] for c in ("_left", "_right", *inherited))])

    def attach(own: pa.Table, block: pa.Table) -> pa.Table:
        own, grown, root = _grow(own, height)
        lefts, rights = [], []
        for node in grown:
            left, right = [], []
            while node is not root:
                left.append(node.left)
                right.append(node.right)
                node = node.parent
            lefts.append(left + block["_left"][0].as_py())
            rights.append(right + block["_right"][0].as_py())
        texts = pa.list_(pa.string())
        own = own.append_column("_left", pa.array(lefts, texts)).append_column("_right", pa.array(rights, texts))
        for c in inherited:
            own = own.append_column(c, pa.array([block[c][0].as_py()] * len(own), pa.string()))
        return own

    blocks = nodes.groupBy("_group", _block(height))
    return blocks.cogroup(above.groupBy("_group", "_place")).applyInArrow(attach, schema)


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def add_witnesses(leaves: DataFrame, group: str, order: str, digest: str, height: int = 4) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` and the row's witness.

    Leaves of a group are in ascending ``order``, ties by ``digest``, nulls first; groups are in
    ascending order too, a null group first.  The witness is two arrays from the leaf's level to
    the root's, ``lefts`` and ``rights``: the digests before and after the node in its run, joined.
    No leaves give no rows.  A task builds ``height`` levels at a time, eight to the power of
    ``height`` leaves.  ``leaves`` must not have columns of these names.
    """
    keys = {"_lane": F.col(group), "_order": F.col(order), "_digest": F.col(digest)}
    ranked = leaves.withColumns(keys).repartitionByRange("_lane", "_order", "_digest").sortWithinPartitions("_lane", "_order", "_digest")
    rows = number_rows(_stored(ranked.drop("_order"), "manifest-leaves"), "_row")
    # One row for each group; the window sorts no more than these.
    groups = _stored(rows.groupBy("_lane").agg(F.min("_row").alias("_start"), F.count("*").alias("_size")).select(
        F.col("_lane").alias("_name"), "_start", "_size", (F.row_number().over(Window.orderBy("_start")) - 1).cast("long").alias("_group")), "manifest-groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("_size"), F.lit(0))).first()
    placed = rows.join(groups, F.col("_lane").eqNullSafe(F.col("_name"))).withColumn("_place", F.col("_row") - F.col("_start"))
    lower = _levels(placed.drop("_row", "_start", "_lane", "_name"), largest, height)

    subroots = lower[-1].select(F.lit(0).cast("long").alias("_group"), F.col("_group").alias("_place"), F.lit(count).cast("long").alias("_size"), "_digest")
    upper = _levels(subroots, count, height)
    nothing = F.array().cast("array<string>")
    above = upper[-1].select("_group", "_place", nothing.alias("_left"), nothing.alias("_right"), F.col("_digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _extend(nodes, above, ["root"], height)
    above = above.select(F.col("_place").alias("_group"), F.lit(0).cast("long").alias("_place"), "_left", "_right", "root", F.col("_digest").alias("subroot"))
    for nodes in reversed(lower[:-1]):
        above = _extend(nodes, above, ["subroot", "root"], height)
    return above.select(*leaves.columns, "subroot", "root", F.col("_left").alias("lefts"), F.col("_right").alias("rights"))


def folded(leaf: Column, lefts: Column, rights: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(F.arrays_zip(lefts.alias("l"), rights.alias("r")), leaf, lambda node, step: F.sha2(F.concat(step["l"], node, step["r"]), 256))


def proof_digest(lefts: Column, rights: Column) -> Column:
    """SHA-256 of all digests of a witness, level by level, from left to right."""
    return F.sha2(F.array_join(F.zip_with(lefts, rights, lambda left, right: F.concat(left, right)), ""), 256)
