"""A hash tree over all rows of a dataset, with a proof for every row.

Rows of a group (a source, say) are the leaves of the group's tree in
ascending order; the roots of all groups are the leaves of one more tree,
whose root stands for the dataset.  Whoever knows that root can check a
single row with the digests that stand beside its path.

Trees are worked on in blocks of 4,096 consecutive nodes.  First each block
is reduced to one node, and the blocks of these nodes again, until one per
group is left.  Then, from the top down, the nodes of a block are cogrouped
with the one row of digests that they need from outside, and one function
finishes the reduction within the block, joins both parts of each proof and
folds each row up to the root.  So no task holds more than one block, however
large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.llm.places import add_places
from flockstat.session import materialize

_SIDES = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of some values: each ``-`` if null, else its length in UTF-8 bytes, a colon and the value as text."""
    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


@dataclass(frozen=True)
class Blocks:
    """How many nodes are hashed together, and how many levels a block has."""

    fanout: int = 16
    levels: int = 3

    @property
    def size(self) -> int:
        return self.fanout ** self.levels

    def reduce(self, nodes: list[str], size: int) -> list[list[str]]:
        """All levels over the nodes of one block; each level holds its runs of joined digests, the last the top node."""
        levels = []
        while len(nodes) > 1 or size > self.size and len(levels) < self.levels:
            levels.append(["".join(nodes[i:i + self.fanout]) for i in range(0, len(nodes), self.fanout)])
            nodes = [_digest(run) for run in levels[-1]]
        return [*levels, nodes]

    def sides(self, levels: list[list[str]], place: int) -> list[tuple[str, str]]:
        """The digests left and right of a node's path within its block, level by level."""
        found = []
        for runs in levels[:-1]:
            place, at = divmod(place, self.fanout)
            found.append((runs[place][:64 * at], runs[place][64 * (at + 1):]))
        return found

    def top_nodes(self, nodes: DataFrame) -> DataFrame:
        """The top node of every block, as nodes of the next tree of blocks."""
        def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows, size = rows.sort_values("place"), int(rows["size"].iloc[0])
            return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // self.size)], "node": self.reduce(rows["node"].tolist(), size)[-1]})

        return (nodes.select("tree", "place", "size", "node", F.expr(f"place div {self.size}").alias("block"))
                .groupBy("tree", "block").applyInPandas(top, "tree string, place long, size long, node string"))

    def climb(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes``, the top nodes of their blocks, and so on; the last has one node per tree."""
        levels = [nodes]
        while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
            levels.append(materialize(self.top_nodes(levels[-1]), "tree-nodes"))
        return levels

    def exchange(self, nodes: DataFrame, outside: DataFrame, kept: Sequence[str], finish, fields: str) -> DataFrame:
        """Cogroup the nodes of each block with what lies outside it; ``finish`` makes a node's columns named in ``fields``."""
        schema = ", ".join([*(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in kept), fields])

        def block(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
            rows, outer = rows.sort_values("place"), outer.iloc[0]
            levels = self.reduce(rows["node"].tolist(), int(rows["size"].iloc[0]))
            above = [(side["left"], side["right"]) for side in outer["sides"]]
            made = pd.DataFrame([finish(row, self.sides(levels, i) + above, outer) for i, row in enumerate(rows.to_dict("records"))])
            return pd.concat([rows[list(kept)].reset_index(drop=True), made], axis=1)

        by_block = nodes.withColumn("block", F.expr(f"place div {self.size}")).groupBy("tree", "block")
        return by_block.cogroup(outside.groupBy("tree", "place")).applyInPandas(block, schema)

    def outside(self, levels: Sequence[DataFrame], top: DataFrame) -> DataFrame:
        """The sides above every node of the lowest of ``levels``, given those above the blocks of the highest."""
        def finish(row: dict, sides: list[tuple[str, str]], outer: pd.Series) -> dict:
            return {"sides": [{"left": a, "right": b} for a, b in sides], "subroot": outer["subroot"], "root": outer["root"]}

        for nodes in reversed(levels):
            top = self.exchange(nodes, top, ["tree", "place"], finish, f"sides {_SIDES}, subroot string, root string")
        return top


def prove_rows(rows: DataFrame, group: str, order: str, leaf: Column, received: Column | None = None,
               keep: Sequence[str] = ("doc_id",), proofs: bool = False, blocks: Blocks = Blocks()) -> DataFrame:
    """The columns ``keep`` of ``rows`` with each row's place in the hash tree and the result of its check.

    ``leaf`` is the digest of a row, such as :func:`row_digest`; ``received``
    the digest that is checked in its place, for rows that came by another
    way.  Added are ``leaf``, ``subroot`` (of the row's group), ``root``,
    ``proof_sha256`` (of the digests beside the row's path, from the leaf up
    and from left to right), ``folded_root`` (from ``received`` and these
    digests) and ``verified``: whether it equals ``root``.  With ``proofs``
    the digests themselves are added as ``sides``; see :func:`fold`.

    Leaves ascend by ``order``, nulls first, equal ones by digest; a null
    group is a group, the first.  Repeated rows are leaves of their own.  A
    table without rows gives none.  Input columns that have the name of an
    added one are not kept.
    """
    added = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "sides"]
    keep = [c for c in dict.fromkeys(keep) if c not in added]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(F.struct(*keep).alias("kept"), tree.alias("tree"), F.col(order).alias("order"), leaf.alias("node"),
                        (leaf if received is None else received).alias("received"))
    nodes = materialize(add_places(materialize(nodes, "leaves"), ["tree"], ["order", "node"]), "leaves")
    levels = blocks.climb(nodes)

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    groups = materialize(add_places(groups, ["tree"], ["group"]), "groups")
    over = blocks.climb(groups)
    top = over[-1].select("tree", "place", F.array().cast(_SIDES).alias("sides"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = blocks.outside(over[:-1], top).drop("subroot").join(groups.select("place", "group", F.col("node").alias("subroot")), "place")
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "sides", "subroot", "root")
    outside = materialize(blocks.outside(levels[1:-1], above), "outer-nodes")

    def finish(row: dict, sides: list[tuple[str, str]], outer: pd.Series) -> dict:
        folded = fold(row["received"], sides)
        found = {"leaf": row["node"], "subroot": outer["subroot"], "root": outer["root"], "proof_sha256": _digest("".join(a + b for a, b in sides)),
                 "folded_root": folded, "verified": folded == outer["root"]}
        return found | ({"sides": [{"left": a, "right": b} for a, b in sides]} if proofs else {})

    fields = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return blocks.exchange(nodes, outside, ["kept"], finish, fields + f", sides {_SIDES}" * proofs).select("kept.*", *added[:6 + proofs])


def fold(leaf: str, sides: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and the digests beside its path lead to."""
    for left, right in sides:
        leaf = _digest(left + leaf + right)
    return leaf
