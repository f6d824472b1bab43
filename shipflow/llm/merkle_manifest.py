"""A manifest of documents as Merkle trees, to prove later that a document is unchanged.

Every document is a leaf. The leaves of a group (such as a language) form a
tree in the order of their ids, and the roots of the groups form one more
tree, whose root stands for the whole data set. A node is the SHA-256 of its
children's digests; a node without a neighbour is hashed alone.

Leaves are cut into aligned blocks. A builder takes one block and appends
each node to the block's log as soon as its subtree is complete, so a subtree
lies in front of its root. Where a node stands in such a log follows from the
sizes of the subtrees before it, so the siblings that prove a leaf are read
by position, without a search. The blocks' roots are the leaves of the next
tier, until one block is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.operators.sequencing import number_rows
from shipflow.session import materialize

BLOCK_LEVELS = 10  # a block holds 2 to this power leaves
_LOG = "tree string, block long, size int, levels int, log array<string>"
_PATH = "array<struct<left: string, right: string>>"


@dataclass
class Manifest:
    """Two stored tables: the leaves in order, and the logs of their blocks."""

    leaves: DataFrame  # doc_id, tree, index (from 0 in each tree), leaf
    blocks: DataFrame  # tree, block, size, levels, log, above (siblings over the block), subroot, root
    block_levels: int


def leaf_digest(columns: Sequence[str]) -> Column:
    """The digest of a row: each value as its UTF-8 length, `:` and text; `-` for null."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of each tree from 0, as `index`. Ranges of (tree, order) spread a large tree over many tasks."""
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    numbered = number_rows(materialize(ranged, "leaf-ranges"), order, ["range"], within=["tree"])
    return materialize(numbered.withColumn("index", F.col("seq") - 1).drop("range", "seq"), "leaves")


def _write_log(key: tuple, nodes: pa.Table, block_levels: int) -> pa.Table:
    """Hash one block upwards and list its nodes in the order in which they are complete."""
    nodes = nodes.sort_by("index")
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # complete subtrees whose right neighbour is still to come

    def joined(digest: str, level: int) -> str:
        left = waiting.pop()[1] if waiting and waiting[-1][0] == level else ""
        return sha256((left + digest).encode()).hexdigest()

    for digest in nodes["digest"].to_pylist():
        level = 0
        log.append(digest)
        while waiting and waiting[-1][0] == level:
            digest = joined(digest, level)
            level += 1
            log.append(digest)
        waiting.append((level, digest))
    # A block beside others goes up all levels; a tree's only block just until a single node is left.
    tree, block = (k.as_py() for k in key)
    levels = block_levels if block else (nodes.num_rows - 1).bit_length()
    level, digest = waiting.pop()
    while level < levels:
        digest = joined(digest, level)
        level += 1
        log.append(digest)
    row = {"tree": tree, "block": block, "size": nodes.num_rows, "levels": levels, "log": log}
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds))))


def _position(level: int, node: Column, size: Column) -> Column:
    """Where the log of a block of `size` leaves has the node-th subtree of a level.

    Before leaf e stand e leaves and the e - bit_count(e) subtrees that they
    complete. Subtrees cut short by the block's end come last, by level.
    """
    last = (node + 1) * (1 << level) - 1
    cut_short = F.length(F.regexp_extract(F.bin(size), "0*$", 0))  # levels up to this one are complete
    return F.when(last < size, 2 * last - F.bit_count(last) + level).otherwise(
        2 * size - F.bit_count(size) + level - cut_short - 1
    )


def _with_siblings(nodes: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """The nodes with `path`: the sibling at each level up to the root, on its side; none where a node is alone."""
    at, size = F.col("index") % (1 << block_levels), F.col("size")
    steps = []
    for level in range(block_levels):
        here = F.floor(at / (1 << level))
        other = here.bitwiseXOR(F.lit(1))
        digest = F.when(other * (1 << level) < size, F.get("log", _position(level, other, size).cast("int")))
        left, right = (F.coalesce(F.when(here % 2 == side, digest), F.lit("")) for side in (1, 0))
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    found = nodes.withColumn("block", F.shiftright("index", block_levels)).join(blocks, ["tree", "block"])
    return found.withColumn("path", F.concat(F.slice(F.array(*steps), F.lit(1), F.col("levels")), "above")).drop(
        "block", "size", "levels", "log", "above"
    )


def _build(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The logged blocks of trees with nodes tree, index and digest, with each tree's root and the siblings above a block."""
    grouped = nodes.withColumn("block", F.shiftright("index", block_levels)).groupBy("tree", "block")
    logs = materialize(grouped.applyInArrow(lambda key, rows: _write_log(key, rows, block_levels), _LOG), "tree-blocks")
    if logs.filter(F.col("block") > 0).isEmpty():
        return logs.withColumn("root", F.element_at("log", -1)).withColumn("above", F.array().cast(_PATH))
    tops = logs.select("tree", F.col("block").alias("index"), F.element_at("log", -1).alias("digest"))
    above = _with_siblings(tops, _build(tops, block_levels), block_levels).select(
        "tree", F.col("index").alias("block"), "root", F.col("path").alias("above")
    )
    return materialize(logs.join(above, ["tree", "block"]), "tree-blocks")


def build_manifest(docs: DataFrame, columns: Sequence[str], group: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of all documents over the given columns, with a tree for each value of `group`.

    A null group is a group of its own and comes first; the others follow in
    the byte order of their text. Leaves are in the order of doc_id, null
    first; repeated ids are leaves of their own, in the order of their
    digests. An empty table gives an empty manifest. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = _in_order(docs.select("doc_id", tree.alias("tree"), leaf_digest(columns).alias("leaf")), ["doc_id", "leaf"])
    blocks = _build(leaves.select("tree", "index", F.col("leaf").alias("digest")), block_levels).withColumnRenamed("root", "subroot")
    subroots = blocks.filter(F.col("block") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    groups = _in_order(subroots, ["group"])
    top = _with_siblings(groups, _build(groups.select("tree", "index", "digest"), block_levels), block_levels)
    top = top.select(F.col("group").alias("tree"), "root", F.col("path").alias("over"))
    blocks = blocks.join(top, "tree").withColumn("above", F.concat("above", "over")).drop("over")
    return Manifest(leaves, materialize(blocks, "manifest"), block_levels)


def proofs(manifest: Manifest) -> DataFrame:
    """For every leaf: doc_id, leaf, subroot, root, and path, the siblings from the leaf up to the root."""
    return _with_siblings(manifest.leaves, manifest.blocks, manifest.block_levels).drop("tree", "index")


def path_digest(path: str) -> Column:
    """One digest for all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: str, path: str) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, F.col(leaf), lambda low, step: F.sha2(F.concat(step["left"], low, step["right"]), 256))


def verify(docs: DataFrame, columns: Sequence[str], manifest: Manifest) -> DataFrame:
    """Check the documents as they are now: the columns of `proofs`, folded_root and verified.

    A changed document leads to another root. A document that is gone has a
    null folded_root and isn't verified; one that is new is not listed. Of
    rows that share an id, each is checked against each leaf of that id.
    """
    now = docs.select(F.col("doc_id").alias("__id"), leaf_digest(columns).alias("__now"))
    leaves = manifest.leaves.join(now, F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    found = proofs(replace(manifest, leaves=leaves)).withColumn("folded_root", fold("__now", "path")).drop("__now")
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
