"""Find and remove passages of benchmark items in training documents.

The items' normalised words are put into one generalised suffix automaton: a
graph in which every run of words that occurs in an item is a path from the
start.  Document words stream through it; after each word the automaton's
state and depth give the longest item passage that ends there.  Wherever that
reaches a whole window (ten words, or a whole shorter item) the words of the
window are hit.

Only runs of words that all occur in some item can hold a window, so the rest
of a text is skipped, and many runs advance through the automaton together as
numpy arrays.  Items are handled in blocks of bounded size, one after the
other; a document is compared with every block, and what is found meets again
by the number of the document's row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from flockstat.llm.bytewords import ALPHANUMERIC, hash_spans, pieces, spans, text_of_row
from flockstat.session import materialize

#: Words of an item that a document must repeat in a row.
WINDOW_WORDS = 10
#: Item words in one automaton, which every task holds.
BLOCK_WORDS = 500_000
#: A document with more than this percentage of its words in item passages is dropped as a whole.
MOST_COVERAGE = 50
#: Words of a run that are followed at a time.
STRIDE = 256


class ItemAutomaton:
    """A suffix automaton of the words of several items, as arrays.

    ``items`` are pairs of a name and an array of word hashes.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        items = [(name, words) for name, words in items if len(words)]
        every = np.concatenate([words for _, words in items]) if items else np.zeros(0, np.uint64)
        self.words = np.unique(every)
        coded = [(name, np.searchsorted(self.words, words).tolist()) for name, words in items]
        moves: list[dict[int, int]] = [{}]
        links, depths = [-1], [0]

        def copy_at(state: int, word: int, target: int) -> int:
            """Split off the part of ``target`` that ends one word after ``state``."""
            moves.append(dict(moves[target]))
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = new = len(moves) - 1
            while state >= 0 and moves[state].get(word) == target:
                moves[state][word] = new
                state = links[state]
            return new

        for _, words in coded:
            last = 0
            for word in words:
                target = moves[last].get(word)
                if target is not None:
                    last = target if depths[target] == depths[last] + 1 else copy_at(last, word, target)
                    continue
                moves.append({})
                links.append(0)
                depths.append(depths[last] + 1)
                new, state = len(moves) - 1, last
                while state >= 0 and word not in moves[state]:
                    moves[state][word] = new
                    state = links[state]
                if state >= 0:
                    target = moves[state][word]
                    links[new] = target if depths[target] == depths[state] + 1 else copy_at(state, word, target)
                last = new

        self.links, self.depths = np.array(links), np.array(depths)
        keys = np.array([s * len(self.words) + w for s, m in enumerate(moves) for w in m], dtype=np.int64)
        targets = np.array([t for m in moves for t in m.values()], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], targets[order]
        self._name_windows(coded, moves, window)

    def _name_windows(self, coded: list, moves: list[dict[int, int]], window: int) -> None:
        """For each window length, the number of the window that ends in each state; and each window's items."""
        numbers: dict[tuple[int, int], int] = {}
        self.items: list[set[str]] = []
        for name, words in coded:
            size, state = min(window, len(words)), 0
            for position, word in enumerate(words):
                state = moves[state][word]
                while self.depths[self.links[state]] >= size:
                    state = int(self.links[state])
                if position + 1 >= size:
                    number = numbers.setdefault((size, state), len(numbers))
                    if number == len(self.items):
                        self.items.append(set())
                    self.items[number].add(name)
        self.windows: dict[int, np.ndarray] = {}
        by_depth = np.argsort(self.depths, kind="stable")[1:].tolist()
        for size in sorted({s for s, _ in numbers}):
            ending = np.full(len(self.depths), -1)
            for state in by_depth:
                if self.depths[self.links[state]] >= size:
                    ending[state] = ending[self.links[state]]
                elif self.depths[state] >= size:
                    ending[state] = numbers.get((size, state), -1)
            self.windows[size] = ending

    def follow(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Stream texts through the automaton.

        ``words`` are word hashes, ``first`` each text's first.  Yields, per
        window length, the last words of the windows found and their numbers.
        """
        if not len(self.words) or not len(words):
            return
        codes = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[codes] == words
        begins, ends = known.copy(), known.copy()
        begins[1:] &= ~known[:-1]
        ends[:-1] &= ~known[1:]
        cuts = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))]
        begins[cuts], ends[cuts - 1] = known[cuts], known[cuts - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long = ends - begins >= min(self.windows)
        begins, ends = begins[long], ends[long]
        parts = (ends - begins + STRIDE - 1) // STRIDE
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(begins, parts) + step * STRIDE
        ends = np.minimum(starts + STRIDE, np.repeat(ends, parts))
        starts = np.where(step > 0, starts - max(self.windows) + 1, starts)
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]

        states, depths = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        places, reached, deep = [], [], []
        for t in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -t, side="left"))
            word, state, depth = codes[starts[:active] + t], states[:active], depths[:active]
            open_ = np.arange(active)
            while len(open_):
                key = state[open_] * len(self.words) + word[open_]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                state[open_[found]] = self.targets[at[found]]
                depth[open_[found]] += 1
                open_ = open_[~found]
                state[open_] = self.links[state[open_]]
                depth[open_] = self.depths[state[open_]]
            some = np.flatnonzero(depth >= min(self.windows))
            places.append(starts[some] + t)
            reached.append(state[some])
            deep.append(depth[some])
        if places:
            place, state, depth = np.concatenate(places), np.concatenate(reached), np.concatenate(deep)
            for size, ending in self.windows.items():
                found = (depth >= size) & (ending[state] >= 0)
                yield size, place[found], ending[state[found]]

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words of some texts: starts, ends, each text's first, which are hit; and pairs of text and window."""
        starts, ends, first = spans(data, offsets, ALPHANUMERIC)
        edges = np.zeros(len(starts) + 1, dtype=np.int64)
        texts, pairs = text_of_row(first), [np.zeros((0, 2), np.int64)]
        for size, place, number in self.follow(hash_spans(data, starts, ends, lower=True), first):
            np.add.at(edges, place - size + 1, 1)
            np.add.at(edges, place + 1, -1)
            pairs.append(np.stack([texts[place], number], axis=1))
        return starts, ends, first, np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def item_automata(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that hold all items between them, each of about ``BLOCK_WORDS`` words at most.

    Items without words are left out; an item without an id goes by the name "".
    """
    items = items.select(F.coalesce(items[item_id].cast("string"), F.lit("")).alias("name"), items[text].cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * BLOCK_WORDS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        names, found = part.column("name").to_pylist(), []
        for begin, end, data, offsets in pieces(part.column("text")):
            starts, ends, first = spans(data, offsets, ALPHANUMERIC)
            words = hash_spans(data, starts, ends, lower=True)
            found += [(names[begin + k], words[first[k]:first[k + 1]]) for k in range(end - begin)]
        yield ItemAutomaton(found, window)


_RUNS = ArrayType(StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())]))
_FOUND = [StructField("n_words", LongType()), StructField("hits", _RUNS), StructField("items", ArrayType(StringType()))]


def _find(shared) -> object:
    """Put what is found in the last column, a text, in its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            counts, hits, items = [], [], []
            for _, _, data, offsets in pieces(batch.column(batch.num_columns - 1)):
                _, _, first, hit, pairs = automaton.hits(data, offsets)
                counts.append(np.diff(first))
                hits += [None] * (len(first) - 1)
                items += [[]] * (len(first) - 1)
                for text in np.unique(pairs[:, 0]).tolist():
                    own = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[text]:first[text + 1]], [0]]).astype(np.int8)))
                    at = len(hits) - len(first) + 1 + text
                    hits[at] = [{"begin": a, "end": b} for a, b in own.reshape(-1, 2).tolist()]
                    items[at] = sorted(set().union(*(automaton.items[n] for n in pairs[pairs[:, 0] == text, 1])))
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(np.concatenate(counts)), pa.array([h or [] for h in hits], kind),
                     pa.array(items, pa.list_(pa.string()))], names=[*batch.schema.names[:-1], "n_words", "hits", "items"])
    return run


_ROW = "row of input"


def _search(texts: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """What the last column of ``texts`` has of the items, beside the other columns."""
    shared = texts.sparkSession.sparkContext.broadcast(automaton)
    return texts.mapInArrow(_find(shared), StructType(texts.schema.fields[:-1] + _FOUND))


def _search_blocks(docs: DataFrame, text: str, automata: Iterator[ItemAutomaton]) -> tuple[DataFrame, DataFrame | None, ItemAutomaton]:
    """``docs``, the hits and items of its rows in all blocks but the last, and the last block's automaton.

    With several blocks ``docs`` is stored with numbered rows, and findings
    are kept by these numbers.  One automaton at a time is made and sent to
    the tasks.
    """
    last, found = next(automata), None
    for automaton in automata:
        if found is None:
            docs = materialize(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
        one = _search(docs.select(_ROW, F.col(text).cast("string")), last).where(F.size("hits") > 0)
        one = materialize(one.select(_ROW, "hits", "items"), "item-passages")
        last, found = automaton, one if found is None else found.union(one)
    if found is not None:
        found = found.groupBy(_ROW).agg(F.flatten(F.collect_list("hits")).alias("earlier hits"), F.flatten(F.collect_list("items")).alias("earlier items"))
    return docs, found, last


def _joined_runs(runs: Column) -> Column:
    """Runs of words, those that touch or overlap as one."""
    def add(done: Column, run: Column) -> Column:
        last = done[F.size(done) - 1]
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], run["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(run)).when(last["end"] < run["begin"], F.concat(done, F.array(run)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))))
    return F.aggregate(F.array_sort(runs), F.array().cast(_RUNS), add)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its item passages.

    Returns ``doc_id``, ``n_words``, ``hits`` (runs of hit words, by word
    number) and ``items`` (sorted names of the items found).  Null and empty
    texts have no words and no hits.  Repeated rows, and rows without an id,
    have results of their own.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs, earlier, last = _search_blocks(docs, "text", item_automata(items, window=window))
    if earlier is None:
        return _search(docs, last)
    found = _search(docs.select("doc_id", _ROW, "text"), last).join(earlier, _ROW, "left")

    def every(column: str) -> Column:
        return F.when(F.col(f"earlier {column}").isNull(), F.col(column)).otherwise(F.concat(column, f"earlier {column}"))

    return found.select("doc_id", "n_words", _joined_runs(every("hits")).alias("hits"), F.array_sort(F.array_distinct(every("items"))).alias("items"))


def _cut(shared, at: int, most: int, marked: bool) -> object:
    """Cut hit words, with ``marked`` also those that the last column names, which is dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            marks = {}
            if marked:
                column = batch.column(batch.num_columns - 1)
                marks = {row: column[row].as_py() for row in np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)).tolist()}
                batch = pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            texts, kept = [], []
            for begin, end, data, offsets in pieces(batch.column(at)):
                starts, ends, first, hit, pairs = automaton.hits(data, offsets)
                earlier = [row - begin for row in marks if begin <= row < end]
                for text in earlier:
                    hit[first[text] + np.array(marks[begin + text])] = True
                changed = {}
                for text in sorted({*pairs[:, 0].tolist(), *earlier}):
                    own = slice(first[text], first[text + 1])
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[own], [0]]).astype(np.int8))).reshape(-1, 2)
                    cut = [offsets[text]]
                    for a, b in edges.tolist():
                        cut += [starts[own][a], ends[own][b - 1]]
                    cut.append(offsets[text + 1])
                    joined = b" ".join(data[a:b].tobytes() for a, b in zip(cut[::2], cut[1::2]))
                    changed[text] = (joined.decode("utf-8"), 100 * int(hit[own].sum()) <= most * (own.stop - own.start))
                base = len(kept)
                kept += [changed.get(k, (None, True))[1] for k in range(len(offsets) - 1)]
                texts += [(base + k, t) for k, (t, _) in changed.items()]
            if not kept:
                continue
            column = batch.column(at)
            if texts:
                mask = np.zeros(len(kept), bool)
                mask[[k for k, _ in texts]] = True
                column = pc.replace_with_mask(column, pa.array(mask), pa.array([t for _, t in texts], column.type))
            columns = [column if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(kept))
    return run


def remove_item_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                         most_coverage: int = MOST_COVERAGE) -> DataFrame:
    """``docs`` without the words of item passages.

    A document that is mostly item text (over ``most_coverage`` percent of its
    words) is dropped.  Texts without a hit, null texts among them, stay as they are.
    All items are looked for in the original text before anything is cut.
    """
    schema, columns = docs.schema, docs.columns
    docs, earlier, last = _search_blocks(docs, text, item_automata(items, window=window))
    if earlier is not None:
        words = F.flatten(F.transform("earlier hits", lambda run: F.sequence(run["begin"], run["end"] - 1)))
        docs = docs.join(earlier, _ROW, "left").select(*columns, words.alias("hit words"))
    shared = docs.sparkSession.sparkContext.broadcast(last)
    return docs.mapInArrow(_cut(shared, columns.index(text), most_coverage, earlier is not None), schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and of which items."""
    found = find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["begin"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
