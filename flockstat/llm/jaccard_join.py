"""Near-copies of documents: all links of Jaccard similarity over word shingles, as connected classes.

Two documents link when the share of common shingles among all of theirs
reaches a threshold.  Similar texts must share rare shingles, which a prefix
of each document's shingles, rarest first, is long enough to show:

1. Shingles are counted over the corpus.  A document of which too few
   shingles occur elsewhere can't link and leaves here; that is most of them.
2. The rest are ordered by document frequency.  Of two linked documents the
   first ``n - t + 1`` shingles meet, where ``t`` is the overlap needed.  A
   document whose prefix shingles are frequent has many candidates, so its
   prefix is made longer by k - 1 and k common prefix shingles are asked for
   before a pair is compared in full.
3. Documents that share a prefix shingle meet in the group of that shingle's
   best connected document, its leader.  Documents of a large group are
   compared with the leader first.  After that only pairs with a document that
   isn't linked with it are left; they are compared in blocks of bounded size,
   and only links that join two classes are returned.  So twice as many copies
   take about twice the work.

Texts with equal shingle sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.bytewords import NON_BLANK, gram_hashes, hash_spans, mix, pieces, spans
from flockstat.operators.components import connected_components
from flockstat.session import materialize

#: Words in a shingle, and the least similarity of a link in hundredths.
SHINGLE_WORDS = 5
SIMILARITY = 75
#: Shingles that one task sorts at a time while it looks for shared ones.
RUN_SHINGLES = 4_000_000
#: Documents and shingles in one block of a group; two blocks are compared at a time.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 2_000_000
#: Ids of documents that may link are broadcast up to this number; beyond it they are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    starts, ends, first = spans(data, offsets, NON_BLANK)
    words = hash_spans(data, starts, ends, lower=True)
    grams = gram_hashes(words, size)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            values = np.sort(grams[begin:end - size + 1])
            yield values[np.concatenate([[True], values[1:] != values[:-1]])]
        elif end > begin:
            yield mix(gram_hashes(words[begin:end], end - begin) + np.uint64(end - begin))
        else:
            yield words[:0]


def _shared_within(ids: np.ndarray, sets: list[np.ndarray], buckets: int) -> Iterator[dict]:
    """Rows of one run of documents for each bucket of shingle hashes.

    A shingle that several documents of the run have is known to be shared;
    it travels once, without an owner.  The others travel with theirs.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    low = np.uint64(0xFFFF)
    keys = np.concatenate(sets) & ~low
    keys |= np.repeat(np.arange(len(sets), dtype=np.uint64), sizes)
    keys.sort()
    shingles, owners = keys >> np.uint64(16), (keys & low).astype(np.int64)
    same = shingles[1:] == shingles[:-1]
    again = np.concatenate([[False], same])
    shared = again | np.concatenate([same, [False]]) if len(keys) else again[:0]
    counts = np.bincount(owners[shared], minlength=len(sets))
    edges = np.searchsorted(shingles, np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**48 // buckets + 1))
    home = int(ids[0] % buckets)
    for bucket, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
        values, own = shingles[begin:end].astype(np.uint32), owners[begin:end]
        single, once = ~shared[begin:end], shared[begin:end] & ~again[begin:end]
        order = np.argsort(own[single], kind="stable")
        present, lengths = np.unique(own[single], return_counts=True)
        row = {"bucket": bucket, "known": values[once].tobytes(), "single": values[single][order].tobytes(),
               "owners": ids[present].tobytes(), "lengths": lengths.astype(np.uint32).tobytes(),
               "ids": b"", "sizes": b"", "counts": b""}
        if bucket == home:
            row |= {"ids": ids.tobytes(), "sizes": sizes.tobytes(), "counts": counts.tobytes()}
        yield row


_RUN_TYPE = pa.schema([("bucket", pa.int32())] + [
    (c, pa.binary()) for c in ("known", "single", "owners", "lengths", "ids", "sizes", "counts")])
_RUN_DDL = "bucket int, known binary, single binary, owners binary, lengths binary, ids binary, sizes binary, counts binary"


def _runs(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        sets: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if sets:
                for row in _shared_within(np.concatenate(ids), sets, buckets):
                    yield pa.RecordBatch.from_pylist([row], schema=_RUN_TYPE)

        for batch in batches:
            keys = batch.column(0).to_numpy()
            for begin, end, data, offsets in pieces(batch.column(1)):
                found = list(shingle_sets(data, offsets, size))
                if sets and (held + sum(map(len, found)) > RUN_SHINGLES or len(sets) + len(found) > 0xFFFF):
                    yield from flush()
                    ids, sets, held = [], [], 0
                for k in range(0, len(found), 0xFFFF):
                    if k:
                        yield from flush()
                        ids, sets, held = [], [], 0
                    ids.append(keys[begin + k:min(end, begin + k + 0xFFFF)])
                    sets += found[k:k + 0xFFFF]
                held += sum(map(len, found))
        yield from flush()
    return run


def _columns(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def _shared_in_bucket(slots: int):
    """Count, for the documents of a bucket, their shingles that another document has."""
    def count(table: pa.Table) -> pa.Table:
        known, single = _columns(table, "known", np.uint32), _columns(table, "single", np.uint32)
        owners = np.repeat(_columns(table, "owners", np.int64), _columns(table, "lengths", np.uint32))
        keys = np.concatenate([single, known]).astype(np.uint64) << np.uint64(32)
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        same = (keys[1:] >> np.uint64(32)) == (keys[:-1] >> np.uint64(32))
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(keys) else np.zeros(0, bool)
        places = (keys[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found, counts = np.unique(owners[places[places < len(single)]], return_counts=True)
        ids = np.concatenate([_columns(table, "ids", np.int64), found])
        sizes = np.concatenate([_columns(table, "sizes", np.int64), np.zeros(len(found), np.int64)])
        counts = np.concatenate([_columns(table, "counts", np.int64), counts])
        order = np.argsort(ids % slots, kind="stable")
        edges = np.searchsorted((ids % slots)[order], np.arange(slots + 1))
        parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return pa.table({"slot": pa.array([s for s, _ in parts], pa.int32()),
                         **{c: pa.array([v[p].tobytes() for _, p in parts], pa.binary())
                            for c, v in (("ids", ids), ("sizes", sizes), ("counts", counts))}})
    return count


def _sum_slot(table: pa.Table) -> pa.Table:
    ids, places = np.unique(_columns(table, "ids", np.int64), return_inverse=True)
    sizes = np.zeros(len(ids), np.int64)
    np.maximum.at(sizes, places, _columns(table, "sizes", np.int64))
    counts = np.bincount(places, _columns(table, "counts", np.int64), len(ids)).astype(np.int64)
    return pa.table({"doc_id": ids, "n_shingles": sizes, "n_shared": counts})


def count_shared_shingles(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``n_shingles`` and ``n_shared``, an upper bound of how many of them other documents have.

    ``docs`` has the columns ``doc_id`` and ``text``.  Shingles cross the
    network as sorted runs of 32-bit values, one run per task and bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(_runs(size, buckets), _RUN_DDL)
            .groupBy("bucket").applyInArrow(_shared_in_bucket(buckets), "slot int, ids binary, sizes binary, counts binary")
            .groupBy("slot").applyInArrow(_sum_slot, "doc_id long, n_shingles long, n_shared long"))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                found = list(shingle_sets(data, offsets, size))
                signed = np.concatenate(found).view(np.int64)
                edges = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(edges, signed)],
                    names=["doc_id", "shingles"])
    return run


def _prefixes(sets: DataFrame, similarity: int) -> DataFrame:
    """Each document's prefix of shared shingles, rarest first, and how many must meet another's."""
    shingles = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (shingles.join(frequencies, "shingle").groupBy("doc_id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared")))
    spare = F.expr(f"n - ceil({similarity} * n / 100) + 1 - (n - size(shared))").cast("int")
    first = F.slice("shared", 1, F.col("spare"))
    cost = F.aggregate(first, F.lit(0).cast("long"), lambda total, s: total + s["df"]) / F.col("spare")
    return (ordered.withColumn("spare", spare).where("spare > 0")
            .withColumn("needed", F.least(F.greatest(F.lit(1), F.log2(cost).cast("int")),
                                          F.expr("size(shared) - spare + 1")))
            .select("doc_id", "n", "spare", "needed",
                    F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["df"]).alias("weight"),
                    F.slice("shared.shingle", 1, F.col("spare") + F.col("needed") - 1).alias("prefix")))


def _groups(prefixes: DataFrame) -> DataFrame:
    """Pairs ``(leader, doc_id)``: documents that share a prefix shingle have a leader in common."""
    lists = prefixes.select("doc_id", "weight", F.explode(F.slice("prefix", 1, F.col("spare"))).alias("shingle"))
    leaders = (lists.groupBy("shingle").agg(F.max(F.struct("weight", "doc_id")).alias("leader"), F.count("*").alias("df"))
               .where("df > 1").select("shingle", F.col("leader.doc_id").alias("leader")))
    return lists.join(leaders, "shingle").select("leader", "doc_id").distinct()


def _link_to_leaders(groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``(leader, doc_id, linked)``: which documents of large groups are linked with their leader directly."""
    held = sets.join(groups.select("doc_id").distinct(), "doc_id", "left_semi")
    leaders = held.join(groups.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
    leaders = materialize(leaders.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("of leader")), "leader-sets")
    common = F.size(F.array_intersect("shingles", "of leader"))
    linked = 100 * common >= similarity * (F.size("shingles") + F.size("of leader") - common)
    return materialize(groups.join(held, "doc_id").join(leaders, "leader").select("leader", "doc_id", linked.alias("linked")), "leader-links")


def _sizes(groups: DataFrame) -> DataFrame:
    """Per leader the blocks that its documents need, apart for those linked with it and the others."""
    def blocks(which: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(which) / BLOCK_DOCUMENTS), F.ceil(F.sum(F.when(which, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")
    return groups.groupBy("leader").agg(blocks(~F.col("linked")).alias("others"), blocks(F.col("linked")).alias("own"), F.count("*").alias("members"))


def _cells(groups: DataFrame) -> DataFrame:
    """Deal groups (leader, doc_id, n, linked) into blocks, and give each pair of blocks its documents.

    Two documents that are both linked with the leader are in one class
    already, so only pairs of blocks with other documents are needed.  A group
    of copies of one text, however large, needs none.
    """
    sizes = materialize(_sizes(groups).where("members > 1 and others > 0"), "group-sizes")
    part = F.pmod(F.xxhash64("doc_id"), F.when(F.col("linked"), F.col("own")).otherwise(F.col("others"))).cast("int")
    block = F.when(F.col("linked"), F.col("others") + part).otherwise(part)
    last = F.when(F.col("linked"), F.col("others") - 1).otherwise(F.col("others") + F.col("own") - 1)
    return (groups.join(sizes, "leader").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("leader", "doc_id", "linked", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))


def _link_cell(similarity: int):
    """Links that connect the documents of a cell as all its links of full similarity do."""
    def link(table: pa.Table) -> pa.Table:
        ids, needed = table.column("doc_id").to_numpy(), table.column("needed").to_numpy()
        leader = table.column("leader").to_numpy()
        order = np.lexsort((ids, -needed, ids != leader))
        table, ids, needed = table.take(pa.array(order)), ids[order], needed[order]

        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            column = table.column(name).combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            lengths = column.value_lengths().to_numpy()
            return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])

        shingles, first = flat("shingles")
        heads, first_head = flat("prefix")
        names, shingles = np.unique(shingles, return_inverse=True)
        heads = np.searchsorted(names, heads)
        sizes, labels, links = np.diff(first), np.arange(len(ids)), []
        linked = np.flatnonzero(table.column("linked").to_numpy())
        labels[linked] = linked[:1]
        mark = np.zeros(len(names), dtype=np.int64)
        for x in range(len(ids) - 1):
            other = labels[x + 1:] != labels[x]
            if not other.any():
                continue
            own = heads[first_head[x]:first_head[x + 1]]
            mark[own] = 1
            met = np.add.reduceat(mark[heads], first_head[x + 1:-1])
            mark[own] = 0
            close = x + 1 + np.flatnonzero(other & (met >= np.minimum(needed[x], needed[x + 1:])))
            close = close[100 * np.minimum(sizes[x], sizes[close]) >= similarity * np.maximum(sizes[x], sizes[close])]
            if not len(close):
                continue
            own = shingles[first[x]:first[x + 1]]
            mark[own] = 1
            for y in close.tolist():
                if labels[y] != labels[x]:
                    common = int(mark[shingles[first[y]:first[y + 1]]].sum())
                    if 100 * common >= similarity * (int(sizes[x]) + int(sizes[y]) - common):
                        links.append((ids[x], ids[y]))
                        labels[labels == labels[y]] = labels[x]
            mark[own] = 0
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return link


def similar_classes(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest id that links reach, the document's own if
    none does.  A null, empty or blank text has no shingles and no links.
    Rows that repeat an id count as one document, linked as any of them is,
    with the largest ``n_shingles``; rows without an id are not returned.
    Other columns are not read.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")).where("doc_id is not null")
    counted = materialize(count_shared_shingles(docs, size), "shingle-counts")
    able = counted.where(f"n_shingles > 0 and 100 * n_shared >= {similarity} * n_shingles").select("doc_id")
    if able.count() <= BROADCAST_IDS:
        able = F.broadcast(able)
    sets = (docs.join(able, "doc_id", "left_semi").mapInArrow(_sets(size), "doc_id long, shingles array<long>")
            .withColumn("digest", F.struct(F.size("shingles"), F.xxhash64("shingles"), F.hash("shingles"))))
    sets = materialize(sets, "shingle-sets")
    copies = materialize(sets.groupBy("digest").agg(F.min("doc_id").alias("same_as")), "shingle-classes")
    classes = sets.select("digest", "doc_id").join(copies, "digest").select("doc_id", "same_as")
    distinct = sets.join(copies.withColumnRenamed("same_as", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["doc_id", "digest"]).select("doc_id", "shingles")
    prefixes = materialize(_prefixes(distinct, similarity), "shingle-prefixes")
    groups = materialize(_groups(prefixes).join(prefixes.select("doc_id", "n"), "doc_id"), "shingle-groups")
    large = groups.withColumn("linked", F.lit(False))
    large = materialize(_sizes(large).where("others > 1").select("leader"), "large-groups")
    direct = _link_to_leaders(groups.join(large, "leader", "left_semi").select("leader", "doc_id"), distinct, similarity)
    cells = _cells(groups.join(direct, ["leader", "doc_id"], "left").fillna(False, ["linked"]))
    links = (cells.join(prefixes.select("doc_id", "needed", "prefix"), "doc_id").join(distinct, "doc_id")
             .groupBy("leader", "one", "two").applyInArrow(_link_cell(similarity), "a long, b long"))
    links = links.union(direct.where("linked and leader <> doc_id").select("leader", "doc_id")).union(classes.where("doc_id <> same_as"))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "doc_id")
    return (counted.join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-copies of every document, by its smallest id, and its number of shingles."""
    return similar_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
