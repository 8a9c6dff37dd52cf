"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is part of it.

Rows are the leaves of a tree for each group, and the groups' roots are the leaves of one last
tree. Every ``ARITY`` consecutive nodes of a level get a parent, the last ones of a level too if
they are fewer, until one node is left.

Leaves are appended one after the other to a frontier that holds only the open subtrees. A new
node starts a witness with the siblings before it; each sibling completed later extends it. The
rows are cut into blocks of ``BLOCK`` aligned leaves, each appended by one task. The roots of the
blocks are further appends on a smaller tree, so no task sees more than a block at a time. On the
way back the witness of a block's root completes those of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.storage import stored

#: Children of a node, levels that one task appends, and leaves in such a block.
ARITY, LEVELS = 8, 3
BLOCK = ARITY**LEVELS

_SIBLINGS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


class Subtree:
    """A completed subtree: its digest, the siblings' digests before and after it, and its parent."""

    __slots__ = ("after", "before", "digest", "up")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.up = digest, "", "", None

    def witness(self) -> list[dict]:
        """The siblings on each level up to the root."""
        path, node = [], self
        while node.up:
            path.append({"before": node.before, "after": node.after})
            node = node.up
        return path


class Frontier:
    """The open subtrees of a tree that grows to ``levels`` levels above its leaves."""

    def __init__(self, levels: int):
        self.open: list[list[Subtree]] = [[] for _ in range(levels + 1)]

    def append(self, node: Subtree, level: int = 0) -> None:
        row = self.open[level]
        node.before = "".join(sibling.digest for sibling in row)
        for sibling in row:
            sibling.after += node.digest
        row.append(node)
        if len(row) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        row, self.open[level] = self.open[level], []
        parent = Subtree(sha256("".join(node.digest for node in row).encode()).hexdigest())
        for node in row:
            node.up = parent
        self.append(parent, level + 1)

    def root(self) -> Subtree:
        """Complete what is open from the leaves up; what is left is the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0]


def appended(digests: list[str], n: int) -> tuple[list[Subtree], Subtree]:
    """The leaves of one block and its root, in a tree of ``n`` leaves."""
    levels = 0
    while ARITY**levels < min(n, BLOCK):
        levels += 1
    frontier, leaves = Frontier(levels), [Subtree(digest) for digest in digests]
    for leaf in leaves:
        frontier.append(leaf)
    return leaves, frontier.root()


def _runs(batches: Iterator[pa.RecordBatch], starts: str) -> Iterator[pa.Table]:
    """Consecutive rows as one table each; a row with ``starts`` true begins the next one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        for cut in [i for i, start in enumerate(batch[starts].to_pylist()) if start]:
            held.append(batch.slice(at, cut - at))
            if sum(map(len, held)):
                yield pa.Table.from_batches(held)
            held, at = [], cut
        held.append(batch.slice(at))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in the order of their tree, from 0, and its number ``n`` of rows."""
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = placed.withColumn("id", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("id", 33)))
    parts = placed.groupBy(tree, "part").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    own = Window.partitionBy(tree)
    before = F.coalesce(F.sum("size").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select(F.col(tree).alias("own_tree"), F.col("part").alias("own_part"), (before - F.col("first")).alias("shift"), F.sum("size").over(own).alias("n")))
    found = placed.join(parts, (F.col("part") == F.col("own_part")) & F.col(tree).eqNullSafe(F.col("own_tree")))
    return found.select(*rows.columns, (F.col("id") + F.col("shift")).alias("at"), "n")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The tree of the blocks' roots above ``nodes(tree, at, n, digest)``, with the same columns."""

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "starts"):
            n = run["n"][0].as_py()
            root = appended(run["digest"].to_pylist(), n)[1].digest
            columns = [run["tree"][:1].combine_chunks(), [run["at"][0].as_py() // BLOCK], [-(-n // BLOCK)], [root]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "at", "n", "digest"])

    block = F.floor(F.col("at") / BLOCK)
    dealt = nodes.select("tree", "at", "n", "digest", (F.col("at") % BLOCK == 0).alias("starts"))
    return dealt.repartition("tree", block).sortWithinPartitions("tree", "at").mapInArrow(roots, nodes.select("tree", "at", "n", "digest").schema)


def _completed(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the witnesses inside their blocks, completed by those of the blocks' roots in ``above``."""
    names, found = nodes.columns, ["witness", "subroot", "root"]

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "heads"):
            head, rows = run.slice(0, 1), run.slice(1).combine_chunks()
            upper = head["witness"][0].as_py()
            leaves, _ = appended(rows["digest"].to_pylist(), rows["n"][0].as_py())
            witnesses = pa.array([leaf.witness() + upper for leaf in leaves], run.schema.field("witness").type)
            tops = [pa.array([head[name][0].as_py()] * len(rows), pa.string()) for name in found[1:]]
            columns = [rows[name].combine_chunks() for name in names]
            yield pa.RecordBatch.from_arrays([*columns, witnesses, *tops], [*names, *found])

    # The row of a block's root comes first, then the nodes of the block.
    heads = above.select("tree", F.col("at").alias("block"), F.lit(True).alias("heads"), *found)
    dealt = nodes.withColumns({"block": F.floor(F.col("at") / BLOCK), "heads": F.lit(False)})
    dealt = heads.unionByName(dealt, allowMissingColumns=True)
    dealt = dealt.repartition("tree", "block").sortWithinPartitions("tree", "block", F.desc("heads"), "at")
    return dealt.mapInArrow(complete, T.StructType([*nodes.schema, *above.select(*found).schema]))


def _witnessed(nodes: DataFrame, grouped: bool) -> DataFrame:
    """``nodes(tree, at, n, digest, ...)`` with ``witness``, ``subroot`` (if ``grouped``) and ``root``."""
    if not nodes.where("n > 1").isEmpty():
        return _completed(nodes, _witnessed(stored(_block_roots(nodes)), grouped))
    if not grouped:
        none = F.array().cast(_SIBLINGS)
        return nodes.withColumns({"witness": none, "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    # Every group has come down to its root: these are the leaves of the last tree.
    roots = nodes.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest", F.struct(*nodes.columns).alias("node"))
    found = _witnessed(_numbered(roots, "tree", "group").drop("group"), False)
    return found.select("node.*", "witness", F.col("digest").alias("subroot"), "root")


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: SHA-256 over each value's length in bytes and its text, ``-`` for null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest and the siblings in its witness give."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def dataset_manifest(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves(leaf, ...)`` with ``subroot`` (root of the row's group), ``root`` and ``witness``.

    ``leaf`` is a row's digest in hexadecimal, as ``row_digest`` makes it. Groups may be null, which
    is a group of its own and comes first; the others follow in the order of their values. Within a
    group, rows lie in the order of the columns ``order``, nulls first, and equal ones in that of
    ``leaf``. ``witness`` has for each level the digests before and after the row's own branch;
    ``folded`` recomputes the root from it. Repeated rows are leaves of their own. Input columns
    named ``subroot``, ``root`` or ``witness`` are replaced. No rows give an empty result.
    """
    kept = stored(leaves.drop("subroot", "root", "witness"))
    rows = kept.select(F.struct("*").alias("row"), F.col(group).alias("tree"), F.col("leaf").alias("digest"), *(F.col(c).alias(f"order{k}") for k, c in enumerate(order)))
    keys = [f"order{k}" for k in range(len(order))]
    nodes = _numbered(rows, "tree", *keys, "digest").drop(*keys)
    return _witnessed(nodes, True).select("row.*", "subroot", "root", "witness")
