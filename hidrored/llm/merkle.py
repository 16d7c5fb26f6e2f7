"""Manifest of a dataset as a Merkle tree, to prove single rows and notice changed ones.

Leaves are hashes of rows. Within each group, runs of ``FANOUT`` nodes become the hash of
their texts until one is left; the roots of all groups are joined in the same way. A parent
keeps a copy of its SHA-256 state before each child, so a changed child is folded in by
resuming that state with the new child and the ones to its right: nothing to its left is
hashed again.

The tree is cut into subtrees of a few levels, each built by one task. A step of a proof is
the text of the other nodes of a run, with ``*`` in the place of the proven one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidrored.llm.common import stored
from hidrored.session import ship_package

FANOUT = 2
#: Levels of a subtree that one task builds: 4,096 leaves.
HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Parent:
    """The hash of a run of nodes, with the hash state before each of them."""

    def __init__(self, children: Sequence[str]):
        self.children = children
        self.before = []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, child: str) -> str:
        """The hash with another child at ``slot``."""
        state = self.before[slot].copy()
        state.update("".join([child, *self.children[slot + 1:]]).encode())
        return state.hexdigest()

    def step(self, slot: int) -> str:
        return "".join([*self.children[:slot], "*", *self.children[slot + 1:]])


def subtree(nodes: Sequence[str], height: int | None) -> list[list[Parent]]:
    """``height`` levels of parents over a run of nodes; for the nodes of a whole group (None)
    as many as it takes until one is left."""
    levels: list[list[Parent]] = []
    while len(nodes) > 1 if height is None else len(levels) < height:
        levels.append([Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def _way_up(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents above a node of a subtree, with the slot that leads to it."""
    way = []
    for parents in levels:
        place, slot = divmod(place, FANOUT)
        way.append((parents[place], slot))
    return way


def row_hash(fields: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, or ``-`` if null."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)).cast("binary"), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place (``at``) in their ``group`` and the ``size`` of the group.

    Sorted by range over all tasks; only the run of each group in each partition is summed up.
    """
    rows = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("row", 33)
    runs = rows.groupBy("group", part.alias("part")).agg(F.min("row").alias("first"),
                                                         F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("group", "part", F.sum("n").over(group).alias("size"),
                       (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                       .alias("shift"))
    return (rows.withColumn("part", part).join(runs, ["group", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


@dataclass
class _Subtrees:
    """Work on the nodes (group, at, size, node) of one level, a subtree at a time."""

    height: int

    @property
    def width(self) -> int:
        return FANOUT ** self.height

    def of(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("chunk", F.floor(F.col("at") / self.width)).groupBy("group", "chunk")

    def levels(self, table: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
        table = table.sort_by("at")
        alone = table.column("size")[0].as_py() <= self.width
        return table, subtree(table.column("node").to_pylist(), None if alone else self.height)

    def root(self, table: pa.Table) -> pa.Table:
        table, levels = self.levels(table)
        return pa.table({
            "group": table.column("group")[:1],
            "at": [table.column("at")[0].as_py() // self.width],
            "size": [-(-table.column("size")[0].as_py() // self.width)],
            "node": [levels[-1][0].digest if levels else table.column("node")[0].as_py()]})

    def grown(self, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """``nodes`` and the roots of subtrees, level by level, and the root of each group."""
        levels = [stored(nodes, "merkle-nodes")]
        largest = levels[0].agg(F.max("size")).first()[0] or 0
        while True:
            roots = stored(self.of(levels[-1]).applyInArrow(
                lambda table: self.root(table), "group string, at long, size long, node string"), "merkle-nodes")
            if largest <= self.width:
                return levels, roots
            levels.append(roots)
            largest = -(-largest // self.width)

    def steps(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """Proof of each node, given those of the subtrees' roots (group, at, steps)."""
        def run(table: pa.Table, root: pa.Table) -> pa.Table:
            table, levels = self.levels(table)
            rest = root.column("steps")[0].as_py()
            steps = [[parent.step(slot) for parent, slot in _way_up(levels, i)] + rest
                     for i in range(len(table))]
            return pa.table({"group": table.column("group"), "at": table.column("at"),
                             "steps": pa.array(steps, pa.list_(pa.string()))})

        return self.of(nodes).cogroup(above.groupBy("group", "at")).applyInArrow(
            run, "group string, at long, steps array<string>")

    def proven(self, leaves: DataFrame, above: DataFrame) -> DataFrame:
        """Proof of each leaf, and the root that follows from its changed form and the proof."""
        def run(table: pa.Table, root: pa.Table) -> pa.Table:
            table, levels = self.levels(table)
            rest = root.column("steps")[0].as_py()
            higher = []
            for step in rest:
                left, right = step.split("*")
                higher.append((Parent([left, "", right]), 1))
            steps, folded = [], []
            for i, (leaf, changed) in enumerate(zip(table.column("node").to_pylist(),
                                                    table.column("changed").to_pylist())):
                way = _way_up(levels, i)
                steps.append([parent.step(slot) for parent, slot in way] + rest)
                node = changed or leaf
                for parent, slot in way + higher:
                    node = parent.replaced(slot, node)
                folded.append(node)
            subroot = root.column("subroot").to_pylist() * len(table)
            return pa.table({
                "doc_id": table.column("doc_id"), "leaf": table.column("node"),
                "subroot": pa.array(subroot, pa.string()),
                "proof": pa.array(steps, pa.list_(pa.string())),
                "folded_root": pa.array(folded, pa.string())})

        text = T.StringType()
        return self.of(leaves).cogroup(above.groupBy("group", "at")).applyInArrow(
            run, T.StructType([leaves.schema["doc_id"], T.StructField("leaf", text),
                               T.StructField("subroot", text),
                               T.StructField("proof", T.ArrayType(text)),
                               T.StructField("folded_root", text)]))


def manifest(documents: DataFrame, changes: Mapping[str, Column] | None = None,
             fields: Sequence[str] = FIELDS, group: str = "lang", height: int = HEIGHT
             ) -> DataFrame:
    """Leaf, proof and roots of every row of ``documents``.

    Rows are grouped by ``group`` and ordered by doc_id (null first, equal ids by their hash);
    ``fields`` are hashed. Returns doc_id, leaf, subroot (of the group), root (of everything),
    proof (a step for each level from the leaf to the root) and folded_root: the root that the
    proof gives for the row with ``changes``, new values by field. It equals ``root`` exactly
    where they change nothing. Repeated rows are leaves of their own; other columns are ignored;
    an empty table has no rows and no root.
    """
    ship_package(documents.sparkSession)
    leaf = row_hash({name: F.col(name) for name in fields})
    changed = row_hash({name: (changes or {}).get(name, F.col(name)) for name in fields})
    # Null groups come first: "-" is less than "=".
    label = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = stored(documents.select("doc_id", label.alias("group"), leaf.alias("node"),
                                   changed.alias("changed")), "merkle-leaves")
    changed = F.when(F.col("changed") != F.col("node"), F.col("changed"))
    trees = _Subtrees(height)
    levels, subroots = trees.grown(_numbered(rows.withColumn("changed", changed), "doc_id", "node"))

    named = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
    tops, roots = trees.grown(_numbered(named, "name"))
    root = roots.first()
    above = roots.select("group", "at", F.array().cast("array<string>").alias("steps"))
    for nodes in reversed(tops):
        above = trees.steps(nodes, above)
    above = stored(tops[0].select("at", "name", F.col("node").alias("subroot")).join(above, "at")
                   .select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), "steps",
                           "subroot"), "merkle-groups")
    proofs = above.select("group", "at", "steps")
    for nodes in reversed(levels[1:]):
        proofs = trees.steps(nodes, proofs)
    proofs = proofs.join(above.select("group", "subroot"), "group")
    return trees.proven(levels[0], proofs).withColumn(
        "root", F.lit(root["node"] if root else None).cast("string"))
