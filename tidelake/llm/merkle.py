"""A hash tree over a dataset, with a witness for every row that proves its membership.

Rows are the leaves of their tree (one for each source, say), in a fixed order.
Every ``FAN_OUT`` consecutive nodes make one node of the next level, and the
trees' roots are in turn the leaves of a tree over all of them. Blocks of
leaves that are aligned to whole subtrees are appended independently: a leaf's
witness is the digests beside it, and grows each time a subtree it lies in is
completed. The blocks' roots are then appended in the same way, and what their
own witnesses gain belongs to all leaves beneath.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.storage import stored
from tidelake.workspace import new_run_folder

#: Nodes that make one node of the next level.
FAN_OUT = 16
#: Levels that a block of leaves spans.
BLOCK_LEVELS = 2
BLOCK = FAN_OUT**BLOCK_LEVELS

WITNESS = "array<struct<before: string, after: string>>"
WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of values that no other values share: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to. It equals the dataset's root if the leaf is the one recorded."""
    return F.aggregate(witness, digest, lambda inner, beside: F.sha2(F.concat(beside.before, inner, beside.after), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness end to end, from the leaf's level up and left to right."""
    return F.array_join(F.transform(witness, lambda beside: F.concat(beside.before, beside.after)), "")


def verified(leaves: DataFrame, found: Column) -> DataFrame:
    """Check the digest that every row has now, ``found``, against the tree.

    ``leaves`` comes from ``with_witnesses``. Columns: doc_id, leaf, subroot,
    root, proof_sha256 (of the witness's digests), folded_root (what ``found``
    leads to) and verified, false for rows changed since.
    """
    checked = leaves.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"), folded(found, F.col("witness")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def append(digests: Iterable[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append nodes one by one and close the tree ``levels`` above them: its root, and every node's witness.

    A completed run of siblings becomes a node of the next level; the digests
    on both sides of each sibling extend the witnesses of all nodes beneath it.
    The last run of a level may have fewer nodes, even one.
    """
    witnesses: list[list[tuple[str, str]]] = []
    open_runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: tuple[str, int, int]) -> None:
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FAN_OUT:
            complete(level)

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        parts = [digest for digest, _, _ in run]
        for i, (_, first, stop) in enumerate(run):
            beside = "".join(parts[:i]), "".join(parts[i + 1 :])
            for witness in witnesses[first:stop]:
                witness.append(beside)
        add(level + 1, (sha256("".join(parts).encode()).hexdigest(), run[0][1], run[-1][2]))

    for number, digest in enumerate(digests):
        witnesses.append([])
        add(0, (digest, number, number + 1))
    for level in range(levels):
        if open_runs[level]:
            complete(level)
    return open_runs[levels][0][0], witnesses


def levels_of(block: pa.Table) -> int:
    """Levels that a block adds to its tree: fewer than usual near the root."""
    size, levels = block.column("_size")[0].as_py(), 0
    while levels < BLOCK_LEVELS and FAN_OUT**levels < size:
        levels += 1
    return levels


def with_witnesses(leaves: DataFrame, digest: str = "leaf", tree: str = "source", order: str = "doc_id") -> DataFrame:
    """Adds to every leaf the root of its tree (``subroot``), that of the dataset (``root``) and its ``witness``.

    ``digest`` holds the leaves' hex digests. The leaves of a tree ascend by
    ``order``, then by digest, and the trees by ``tree``; nulls come first and
    strings compare by bytes. Repeated rows are leaves of their own. A tree of
    one leaf has that leaf as its root. Input columns named like the added ones
    are replaced; an empty table gives none.
    """
    folder = new_run_folder(leaves.sparkSession, "merkle")
    leaves = leaves.drop("subroot", "root", "witness")
    nodes = leaves.withColumns({"_tree": F.col(tree), "_order": F.col(order), "_digest": F.col(digest)})
    return _witnessed(_ranked(nodes, f"{folder}/leaves"), f"{folder}/leaves", True).select(*leaves.columns, "subroot", "root", "witness")


def _ranked(nodes: DataFrame, folder: str) -> DataFrame:
    """Adds each node's number in its tree, ``_rank``, and the tree's ``_size``.

    Ranges of the sorted nodes are counted, so a tree of any size spreads over many tasks.
    """
    keys = ["_tree", "_order", "_digest"]
    nodes = stored(nodes, f"{folder}/given")  # sampled for the ranges, then sorted
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed, f"{folder}/sorted").withColumn("_part", F.shiftright("_place", 33))
    counts = placed.groupBy("_tree", "_part").agg(F.count("*").alias("n"), F.min("_place").alias("first"))
    whole = Window.partitionBy("_tree")
    before = F.sum("n").over(whole.orderBy("_part")) - F.col("n")
    starts = counts.select(F.col("_tree").alias("t"), F.col("_part").alias("p"), (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("_size"))
    joined = placed.join(starts, placed["_tree"].eqNullSafe(starts["t"]) & (placed["_part"] == starts["p"]))
    return joined.withColumn("_rank", F.col("_place") + F.col("shift")).drop("t", "p", "shift", "_place", "_part")


def _witnessed(nodes: DataFrame, folder: str, many_trees: bool) -> DataFrame:
    """Adds subroot, root and witness to ranked nodes, from the blocks they lie in and the witnesses of these."""
    nodes = stored(nodes.withColumn("_block", F.expr(f"_rank div {BLOCK}")), f"{folder}/ranked")
    largest = nodes.agg(F.max("_size")).first()[0] or 0
    if largest <= 1 and not many_trees:
        return nodes.withColumns({"subroot": F.col("_digest"), "root": F.col("_digest"), "witness": F.array().cast(WITNESS)})
    if largest <= 1:
        roots = nodes.select(F.col("_tree").alias("_of"), F.lit(0).alias("_tree"), F.col("_tree").alias("_order"), "_digest")
        above = _witnessed(_ranked(roots, f"{folder}/trees"), f"{folder}/trees", False)
        above = above.select(F.col("_of").alias("t"), "root", "witness")
        return nodes.withColumn("subroot", F.col("_digest")).join(above, nodes["_tree"].eqNullSafe(above["t"])).drop("t")

    def close(block: pa.Table) -> pa.Table:
        block = block.sort_by("_rank")
        levels = levels_of(block)
        root, _ = append(block.column("_digest").to_pylist(), levels)
        first = block.slice(0, 1)
        size = -(-first.column("_size")[0].as_py() // FAN_OUT**levels)
        return pa.table({"_tree": first.column("_tree"), "_rank": first.column("_block"), "_size": pa.array([size]), "_digest": pa.array([root])})

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("_rank")
        _, witnesses = append(block.column("_digest").to_pylist(), levels_of(block))
        outer = [(beside["before"], beside["after"]) for beside in above.column("witness")[0].as_py()]
        block = block.append_column("subroot", pa.repeat(above.column("subroot")[0], len(block)))
        block = block.append_column("root", pa.repeat(above.column("root")[0], len(block)))
        return block.append_column("witness", pa.array([witness + outer for witness in witnesses], WITNESS_TYPE))

    kind = nodes.schema["_tree"].dataType.simpleString()
    keyed = nodes.select("_tree", "_block", "_rank", "_size", "_digest").groupBy("_tree", "_block")
    roots = keyed.applyInArrow(close, f"_tree {kind}, _rank long, _size long, _digest string")
    above = _witnessed(roots, f"{folder}/up", many_trees).select("_tree", F.col("_rank").alias("_block"), "subroot", "root", "witness")
    schema = T.StructType([*nodes.schema.fields, *[above.schema[name] for name in ("subroot", "root", "witness")]])
    return nodes.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_block")).applyInArrow(extend, schema)
