"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that it is among them.

Rows are leaves of one tree for each group, in the order of a key; the groups'
roots are leaves of a last tree.  Up to eight neighbours share a parent.  A row's
witness lists, for every level up to the root, the digests before and after its
own.  Whoever holds a row, its witness and the root can tell whether the row was
changed, without any other row.

Leaves are appended in order.  A new node takes the digests of its elder siblings
with it as the first half of its witness, and adds its own digest to theirs, so
witnesses grow while their subtrees are still open.  Blocks of leaves are built
this way in parallel; their roots are then appended as the leaves of the next
trees, and each block's witnesses take on that of its root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.operators.ordering import number_rows

# Children of a node, and levels that are built in one block: 4,096 leaves.
FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
_WITNESS = "array<struct<before:string,after:string>>"
_WITNESS_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values in a form that can't be mistaken: '-' for null, else the length in bytes, ':' and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def dataset_manifest(rows: DataFrame, digest: Column, group: Column, order: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of every row with ``leaf, subroot, root`` and ``witness``.

    ``digest`` is a row's own (see :func:`row_digest`), ``subroot`` the root of its
    group and ``root`` that of the dataset.  Groups are ordered by their text,
    byte by byte, and null comes first; so do rows without an order key.  Rows
    with equal keys are ordered by digest, so equal tables have equal roots
    however their rows lie.  ``keep`` can't name the columns added here.  An empty
    table gives no rows.
    """
    # A mark before every name keeps null apart from empty text, and first.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = stored(rows.select(*keep, tree.alias("_tree"), order.alias("_order"), digest.alias("_digest")), "leaves")
    sizes = leaves.groupBy("_tree").agg(F.count("*").alias("_size"))
    placed = (number_rows(leaves, "_order", "_position", within="_tree", ties=["_digest"]).join(sizes, "_tree")
              .withColumn("_position", F.col("_position") - 1).drop("_order"))
    levels = _climb(stored(placed, "placed-leaves"))

    subroots = levels[-1]
    groups = number_rows(subroots.select(F.col("_tree").alias("_group"), "_digest"), "_group", "_position")
    top = _climb(stored(groups.select(
        "_group", F.lit("").alias("_tree"), (F.col("_position") - 1).alias("_position"), "_digest",
        F.lit(subroots.count()).cast("long").alias("_size")), "subroots"))
    above = top[-1].select("_tree", "_position", F.array().cast(_WITNESS).alias("witness"), F.col("_digest").alias("root"))
    for level in reversed(top[:-1]):
        above = _with_witnesses(level, above, ["root"])
    above = stored(above, "subroot-witnesses").select(
        F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_position"), "witness", "root",
        F.col("_digest").alias("subroot"))
    for level in reversed(levels[:-1]):
        above = _with_witnesses(level, above, ["root", "subroot"])
    return above.select(*keep, F.col("_digest").alias("leaf"), "subroot", "root", "witness")


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), "")


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to: the dataset's, if the row is as it was."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


# ---------------------------------------------------------------- blocks


class OpenTree:
    """A tree of ``levels`` levels to which leaves are appended; ``witnesses`` holds one list for each leaf."""

    def __init__(self, levels: int) -> None:
        self.witnesses: list[list[list[str]]] = []
        self.root: str | None = None
        # For every level the children of its open node: a digest, its witness there and its first leaf.
        self._open: list[list[tuple[str, list[str], int]]] = [[] for _ in range(levels)]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self._open):
            self.root = digest
            return
        children = self._open[level]
        for _, witness, _ in children:
            witness[1] += digest
        own = ["".join(sibling for sibling, _, _ in children), ""]
        for witness in self.witnesses[first:]:
            witness.append(own)
        children.append((digest, own, first))
        if len(children) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        children, self._open[level] = self._open[level], []
        parent = hashlib.sha256("".join(digest for digest, _, _ in children).encode()).hexdigest()
        self._add(level + 1, parent, children[0][2])

    def close(self) -> None:
        """Complete what is still open, from the leaves up."""
        for level in range(len(self._open)):
            if self._open[level]:
                self._complete(level)


def _levels(size: int) -> int:
    """Levels that bring ``size`` leaves to one node, as far as a block builds them."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT ** levels < size:
        levels += 1
    return levels


def _grow(block: pa.Table) -> tuple[pa.Table, OpenTree]:
    block = block.sort_by("_position")
    tree = OpenTree(_levels(block.column("_size")[0].as_py()))
    for digest in block.column("_digest").to_pylist():
        tree.append(digest)
    tree.close()
    return block, tree


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and above them the roots of their blocks, and so on up to one node for each tree."""
    def root(block: pa.Table) -> pa.Table:
        block, tree = _grow(block)
        size = -(-block.column("_size")[0].as_py() // BLOCK)
        return pa.table({"_tree": block.column("_tree")[:1], "_position": pa.array([block.column("_block")[0].as_py()], pa.int64()),
                         "_digest": pa.array([tree.root]), "_size": pa.array([size], pa.int64())})

    levels = [nodes]
    while True:
        levels.append(stored(_in_blocks(levels[-1]).groupBy("_tree", "_block").applyInArrow(
            root, "_tree string, _position long, _digest string, _size long"), "block-roots"))
        if levels[-1].where("_size > 1").isEmpty():
            return levels


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("_block", F.floor(F.col("_position") / F.lit(BLOCK)).cast("long"))


def _with_witnesses(nodes: DataFrame, above: DataFrame, roots: list[str]) -> DataFrame:
    """``nodes`` with their witnesses in their block and, behind these, that of the block's root in ``above``."""
    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block, tree = _grow(block)
        higher = root.column("witness")[0].as_py()
        witnesses = [[*({"before": a, "after": b} for a, b in own), *higher] for own in tree.witnesses]
        block = block.drop_columns(["_block"]).append_column("witness", pa.array(witnesses, _WITNESS_ARROW))
        for name in roots:
            block = block.append_column(name, pa.array([root.column(name)[0].as_py()] * len(block), pa.string()))
        return block

    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), f"witness {_WITNESS}",
                         *(f"{name} string" for name in roots)])
    return (_in_blocks(nodes).groupBy("_tree", "_block")
            .cogroup(above.withColumnRenamed("_position", "_block").select("_tree", "_block", "witness", *roots)
                     .groupBy("_tree", "_block"))
            .applyInArrow(extend, columns))
