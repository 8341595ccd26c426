"""A Merkle tree over a document table, to prove that rows arrived unchanged.

Every row has a digest, its leaf. Per language, leaves in order of doc_id are hashed in
pairs until one digest is left, the language's subroot; subroots become the root in the same
way. Who knows the root can check one row from the few digests beside its way up.

A parent is one SHA-256 over its children. While it is hashed, it keeps a copy of the hash
state before each child. To see which root a changed row would give, the state before
that child is taken up again with the new digest and the siblings to its right; what
stands to the left is never hashed again.

Rows are numbered in their global order and cut into blocks of ``ARITY ** depth``
neighbours. A task builds the part of the tree over one block at a time; the tops of the blocks are
the rows of the next, much smaller table. So no language has to fit in one task.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import join_lookup
from salesmart.operators.global_order import in_global_order

ARITY = 2
# Levels of the tree that one task builds over a block: 1,024 rows.
DEPTH = 10

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Slot(NamedTuple):
    """A child's place in its parent."""

    state: object  # the parent's hash state before this child
    left: str
    right: str


class MidstateTree:
    """Some levels of the tree over neighbouring digests."""

    def __init__(self, digests: list[str], levels: int) -> None:
        self.slots: list[list[Slot]] = []
        for _ in range(levels):
            slots, parents = [], []
            for first in range(0, len(digests), ARITY):
                run, state = list(digests[first : first + ARITY]), sha256()
                for child, digest in enumerate(run):
                    slots.append(Slot(state.copy(), "".join(run[:child]), "".join(run[child + 1 :])))
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.slots.append(slots)
            digests = parents
        self.top = digests[0]

    def way_up(self, node: int) -> list[Slot]:
        """The slots that lead from a node to the top."""
        return [slots[node // ARITY**level] for level, slots in enumerate(self.slots)]


def fold(digest: str, way: list[Slot]) -> str:
    """The digest at the end of ``way`` if it began with ``digest``."""
    for slot in way:
        state = slot.state.copy()
        state.update((digest + slot.right).encode())
        digest = state.hexdigest()
    return digest


def levels_over(nodes: int, depth: int) -> int:
    """Levels that a block has in a tree of this many nodes: ``depth``, or fewer if they reach the top."""
    levels = 0
    while nodes > 1 and levels < depth:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _top(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([MidstateTree(d, n).top for d, n in zip(digests, levels)])


def _ways_up(digests: pd.Series, levels: pd.Series, lefts: pd.Series, rights: pd.Series) -> pd.Series:
    """For each node of a block the siblings beside its way to the root."""
    blocks = []
    for block, n, above_left, above_right in zip(digests, levels, lefts, rights):
        tree = MidstateTree(block, n)
        ways = map(tree.way_up, range(len(block)))
        blocks.append([{"lefts": [s.left for s in w] + list(above_left), "rights": [s.right for s in w] + list(above_right)} for w in ways])
    return pd.Series(blocks)


def _proofs(digests: pd.Series, received: pd.Series, levels: pd.Series, lefts: pd.Series, rights: pd.Series) -> pd.Series:
    blocks = []
    for block, arrived, n, above_left, above_right in zip(digests, received, levels, lefts, rights):
        tree = MidstateTree(block, n)
        above = [Slot(sha256(left.encode()), left, right) for left, right in zip(above_left, above_right)]
        rows = []
        for node, digest in enumerate(arrived):
            way = tree.way_up(node) + above
            siblings = "".join([s.left + s.right for s in way])
            rows.append({"proof_sha256": sha256(siblings.encode()).hexdigest(), "folded_root": fold(digest, way)})
        blocks.append(rows)
    return pd.Series(blocks)


def _climb(nodes: DataFrame, largest: int, depth: int) -> list[DataFrame]:
    """The blocks of each table on the way up. ``nodes``: tree, n (nodes in the tree), place, digest and more.

    ``largest``: nodes in the largest tree.
    """
    size, tables = ARITY**depth, []
    levels = F.udf(lambda n: levels_over(n, depth), "int")
    while True:
        members = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "n", "place")])
        # At most ``size`` members each.
        blocks = (
            nodes.groupBy("tree", "n", F.expr(f"place div {size}").alias("block"))
            .agg(F.sort_array(F.collect_list(members)).alias("members"))
            .withColumn("levels", levels("n"))
            .withColumn("top", F.pandas_udf(_top, "string")("members.digest", "levels"))
            .checkpoint()
        )
        tables.append(blocks)
        if largest <= size:
            return tables
        largest = -(-largest // size)
        nodes = blocks.select(
            "tree", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("place"), F.col("top").alias("digest")
        )


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The way up of each node, from the way up of its block: ``above`` has tree, block, lefts, rights and more."""
    ways_up = F.pandas_udf(_ways_up, "array<struct<lefts: array<string>, rights: array<string>>>")
    more = [c for c in above.columns if c not in ("block", "lefts", "rights")]
    return (
        blocks.join(above, ["tree", "block"])
        .withColumn("way", ways_up("members.digest", "levels", "lefts", "rights"))
        .select(*more, F.explode(F.arrays_zip("members", "way")).alias("node"))
        .select(*more, "node.members.*", "node.way.*")
    )


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's ``FIELDS``, as lowercase hex; ``changed`` gives other values for some of them.

    Each field is written as its length in UTF-8 bytes, a colon and its value, or as ``-`` if it is NULL.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def prove_rows(docs: DataFrame, received: Column | None = None, depth: int = DEPTH) -> DataFrame:
    """The manifest of ``docs``, and whether each row as received still leads to its root.

    ``received`` is the digest of the row as it arrived (default: as it is). Columns: doc_id;
    ``leaf``; ``subroot`` of its language; ``root`` of the table; ``proof_sha256``, a digest
    of the siblings beside the way up; ``folded_root``, the root that the received row
    gives; ``verified``, whether the two roots are equal.

    Rows without a language form a tree of their own, before all others. Rows that share a doc_id are
    ordered by their digests, and a NULL doc_id comes first. An empty table has no rows and no root.
    """
    leaf = leaf_digest()
    leaves = docs.select(
        # NULL sorts before every language, also before the empty one.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        leaf.alias("digest"),
        (leaf if received is None else received).alias("received"),
    )
    numbered = in_global_order(leaves, ["tree", "doc_id", "digest"], row_number="number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    languages, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    nodes = join_lookup(numbered, trees, ["tree"]).withColumn("place", F.col("number") - F.col("first"))
    tables = _climb(nodes.select("tree", "n", "place", "digest", "received", "doc_id"), largest, depth)

    subroots = in_global_order(tables[-1].select(F.col("tree").alias("name"), F.col("top").alias("digest")), ["name"], row_number="number")
    place, size = F.col("number") - 1, F.lit(languages).cast("long")
    roots = _climb(
        subroots.select(F.lit("").alias("tree"), size.alias("n"), place.alias("place"), "digest", "name"), languages, depth
    )
    none = F.array().cast("array<string>")
    above = roots[-1].select("tree", "block", F.col("top").alias("root"), none.alias("lefts"), none.alias("rights"))
    for blocks in reversed(roots[1:]):
        above = _descend(blocks, above).select("tree", F.col("place").alias("block"), "root", "lefts", "rights")
    above = _descend(roots[0], above).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "root", F.col("digest").alias("subroot"), "lefts", "rights"
    )
    for blocks in reversed(tables[1:]):
        above = _descend(blocks, above).select("tree", F.col("place").alias("block"), "root", "subroot", "lefts", "rights")

    prove = F.pandas_udf(_proofs, "array<struct<proof_sha256: string, folded_root: string>>")
    return (
        tables[0]
        .join(above, ["tree", "block"])
        .withColumn("proof", prove("members.digest", "members.received", "levels", "lefts", "rights"))
        .select("root", "subroot", F.explode(F.arrays_zip("members", "proof")).alias("row"))
        .select(
            "row.members.doc_id",
            F.col("row.members.digest").alias("leaf"),
            "subroot",
            "root",
            "row.proof.proof_sha256",
            "row.proof.folded_root",
            (F.col("row.proof.folded_root") == F.col("root")).alias("verified"),
        )
    )
