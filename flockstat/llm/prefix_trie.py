"""The trie of shared beginnings of conversations, built by halving sequences.

Conversations that start with the same turns share nodes of the trie.  Each
sequence of turns is cut at half its greatest length, and the beginning that
was cut off gets a name.  The beginnings form the upper trie; what follows
them forms the lower tries, one below each name.  Both are sequences of half
the length, so the next round treats them alike, equal ones as one.  After
about log2(length) rounds every sequence is a single turn below the name of
what precedes it: a node.  The totals of each lower trie are then grafted
onto the path of the upper trie that leads to it.

A beginning's name is the exclusive-or of 128 hashed bits per turn and depth.
Two different beginnings share a name with a chance of about 2**-128.

Conversations of more than ``longest`` turns are first cut into parts of that
length, so no row holds more.  The names at these cuts form sequences of
their own, whose trie carries totals from part to part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.llm.places import add_places
from flockstat.session import materialize

_NAME = "struct<a: bigint, b: bigint>"
#: A turn in a sequence: its depth, the name of the beginning that it ends, and its length in characters.
_STEPS = f"array<struct<depth: bigint, name: {_NAME}, chars: bigint>>"


def _zero() -> Column:
    return F.lit(0).cast("long")


def _name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _halve(sequences: DataFrame, length: int) -> DataFrame:
    """Cut ``sequences`` (root, steps, cuts, member, members) in halves until each has one step.

    Rows with one step are nodes, below the node named ``root``; ``cuts`` has
    the names at the cuts above them.  Rows without steps stand for a cut
    named ``root``, and ``path`` has the names of the nodes of the upper trie
    that lead to it.
    """
    no_names = F.array().cast(f"array<{_NAME}>")

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("root", "steps", "cuts", "path").agg(F.min("member").alias("member"), F.sum("members").alias("members"))

    rows = once(sequences.withColumn("path", no_names))
    half = 1 << max(length - 1, 0).bit_length()
    while half > 1:
        half //= 2
        upper = F.slice("steps", 1, half)
        cut = F.col("steps")[half - 1]["name"]
        parts = F.array(
            F.struct("root", upper.alias("steps"), "cuts", "path"),
            F.struct(cut.alias("root"), F.slice("steps", half + 1, half).alias("steps"), F.concat("cuts", F.array(cut)).alias("cuts"), "path"),
            F.struct(cut.alias("root"), F.array().cast(_STEPS).alias("steps"), no_names.alias("cuts"), upper["name"].alias("path")))
        whole = F.array(F.struct("root", "steps", "cuts", "path"))
        part = F.explode(F.when(F.size("steps") > half, parts).otherwise(whole)).alias("part")
        rows = once(rows.select(part, "member", "members").select("part.*", "member", "members"))
    return rows


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _below_cuts(nodes: DataFrame) -> DataFrame:
    """The totals of the lower trie below each cut."""
    return _add_up(nodes.select(F.explode("cuts").alias("name"), "leaves", "saved"))


def _graft(nodes: DataFrame, totals: DataFrame, paths: DataFrame) -> DataFrame:
    """The totals of all nodes: their own values and those of the lower tries that their paths lead to."""
    grafted = totals.join(paths, "name").select(F.explode("path").alias("name"), "leaves", "saved")
    return _add_up(nodes.select("name", "leaves", "saved").union(grafted))


def _parts(turns: DataFrame, conversations: DataFrame, longest: int) -> DataFrame:
    """Each conversation as parts of up to ``longest`` steps, the first of which is the empty beginning."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    told = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), said.alias("said"), F.length(text).cast("long").alias("chars"))
    placed = add_places(materialize(told, "turns"), ["conv_id"], ["turn", "role", "said"])
    steps = placed.select("conv_id", (F.col("place") + 1).alias("depth"), "said", "chars")
    ids = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    steps = steps.union(ids.select("conv_id", _zero(), F.lit("-" * 64), _zero()))
    steps = steps.select("conv_id", "depth", "chars", F.expr(f"depth div {longest}").alias("part"),
                         F.xxhash64("depth", F.substring("said", 1, 32)).alias("a"), F.xxhash64("depth", F.substring("said", 33, 32)).alias("b"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth")
    name = _name(F.bit_xor("a").over(so_far), F.bit_xor("b").over(so_far))
    parts = steps.select("conv_id", "part", F.struct("depth", name.alias("name"), "chars").alias("step"))
    parts = parts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    # Names go on from those of earlier parts.
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = F.element_at("steps", -1)["name"]
    root = _name(*(F.coalesce(F.bit_xor(last[x]).over(before), _zero()) for x in "ab"))
    followed = F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNotNull()
    parts = parts.select("conv_id", "part", "steps", root.alias("root"), followed.alias("followed"))
    joined = F.transform("steps", lambda s: F.struct(s["depth"].alias("depth"), _name(*(s["name"][x].bitwiseXOR(F.col("root")[x]) for x in "ab")).alias("name"), s["chars"].alias("chars")))
    return parts.withColumn("steps", F.when(F.col("part") > 0, joined).otherwise(F.col("steps")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, longest: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and the node that each conversation ends at.

    A node is a beginning that at least one conversation has; the empty one
    is the root.  Nodes have ``name``, ``conv_id`` (the smallest conversation
    that starts so), ``depth`` (turns), ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children,
    in the subtree with the node itself) and ``saved_chars``: the characters
    that need not be read again in the subtree if every beginning is read
    once.  The second table has ``conv_id`` and ``name``.

    ``conversations`` may name conversations that have no turns; they end at
    the root.  Turns are ordered by ``turn``, nulls first, equal ones by role
    and a digest; repeated rows are turns of their own.  A null role or text
    is an empty one.  Rows without a ``conv_id`` are left out, and other
    columns ignored.  Without conversations there are no nodes.
    """
    parts = materialize(_parts(turns, turns if conversations is None else conversations, longest), "conversation-parts")
    most, length = parts.agg(F.max("part"), F.max(F.size("steps"))).first()
    border = F.element_at("steps", -1)["name"]
    no_cuts = F.array().cast(f"array<{_NAME}>")
    one = F.lit(1).cast("long").alias("members")
    cuts = F.when(F.col("part") > 0, F.array("root")).otherwise(no_cuts).alias("cuts")
    built = materialize(_halve(parts.select("root", "steps", cuts, F.col("conv_id").alias("member"), one), length or 0), "trie")

    nodes = built.where(F.size("steps") == 1).select(F.col("steps")[0].alias("step"), F.col("root").alias("parent"), "cuts", "member", "members")
    nodes = nodes.select("step.*", "parent", "cuts", "member", "members")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "name")
    nodes = nodes.join(children, "name", "left").fillna(0, ["n_children"])
    nodes = materialize(nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("members") - 1) * F.col("chars")}), "trie-nodes")
    paths = built.where(F.size("steps") == 0).select(F.col("root").alias("name"), "path")
    totals = _below_cuts(nodes)

    if most:
        followed = parts.where("followed")
        step = F.struct(F.col("part").alias("depth"), border.alias("name"), _zero().alias("chars"))
        borders = followed.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
        over = materialize(_halve(borders.select(_name(_zero(), _zero()).alias("root"), "steps", no_cuts.alias("cuts"), F.col("conv_id").alias("member"), one), most), "part-trie")
        over_nodes = over.where(F.size("steps") == 1).select(F.col("steps")[0]["name"].alias("name"), "cuts").join(totals, "name")
        over_paths = over.where(F.size("steps") == 0).select(F.col("root").alias("name"), "path")
        whole = materialize(_graft(over_nodes, _below_cuts(over_nodes), over_paths), "part-totals")
        totals = totals.join(whole, "name", "left_anti").union(whole)
        paths = paths.union(followed.select(border.alias("name"), F.col("steps")["name"].alias("path")).dropDuplicates(["name"]))

    totals = _graft(nodes, totals, paths)
    parents = nodes.select(F.col("name").alias("parent"), F.col("member").alias("parent_conv_id"))
    found = (nodes.drop("leaves", "saved").join(totals, "name").join(parents, "parent", "left")
             .select("name", F.col("member").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), "n_children",
                     F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars")))
    return found, parts.where("not followed").select("conv_id", border.alias("name"))


def list_digests(rows: DataFrame, key: str, value: str, run: int = 10_000) -> DataFrame:
    """``key`` and ``sha256``: the digest of the key's values in ascending order, joined by commas.

    Values of a key are joined in runs first, so a key with very many never
    is in memory as a whole.  Null keys are left out, null values too.
    """
    placed = add_places(rows.select(key, value).dropna().select(F.to_json(F.struct(key)).alias("key"), value), ["key"], [value])
    runs = placed.groupBy("key", F.expr(f"place div {run}").alias("run")).agg(F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if name == current:
                    state.update(b"," + text.encode())
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "sha256": d} for k, d in done], pa.schema([("key", pa.string()), ("sha256", pa.string())]))
        if state is not None:
            yield pa.RecordBatch.from_pydict({"key": [current], "sha256": [state.hexdigest()]})

    digests = runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, "key string, sha256 string")
    return digests.select(F.from_json("key", rows.select(key).schema)[key].alias(key), "sha256")
