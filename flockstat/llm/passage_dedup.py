"""Remove passages that earlier documents already have.

Texts are cut into lines, and lines at the ends of sentences, because shared
passages are often pasted into the middle of a line.  Each such unit is
normalised (words only, in lower case) and hashed.  A unit of under five words
says little on its own, so it is compared together with the units after it,
and with those before it, up to five words.  The document with the smallest id
keeps what is compared and every other copy is a repeat.  Repeats without a
word between them form a passage, and a passage of enough words is removed
from the text.  A stray sentence that two texts share by chance is left alone.

Scripts without blanks between words are compared by character, and their
characters count as parts of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from flockstat.llm.bytewords import ALPHANUMERIC, BLANKS, hash_runs, hash_spans, mix, pieces, spans, text_of_row
from flockstat.session import materialize

#: Fewest words that are compared.
UNIT_WORDS = 5
#: Fewest words of a passage that is removed.
PASSAGE_WORDS = 20

SPANS = ArrayType(StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())]))

STOPS = np.zeros(256, dtype=bool)
STOPS[[ord(c) for c in ".!?"]] = True
#: Stops at the end of a passage, in UTF-8: . ! ? and their wide forms.
FINAL_STOPS = re.compile("(?:[.!?]|\u3002|\uff01|\uff0e|\uff1f|\uff61)*".encode())
#: Wide blanks and punctuation: first and last character.
WIDE_MARKS = [("\u3000", "\u3004"), ("\u3008", "\u303f"), ("\uff01", "\uff0f"), ("\uff1a", "\uff20"), ("\uff61", "\uff65")]
#: Wide marks that end a sentence, and the narrow ones that stand for them.
WIDE_STOPS = {"\u3002": ".", "\uff01": "!", "\uff0e": ".", "\uff1f": "?", "\uff61": "."}

#: Lengths are counted in parts of a word.
WORD = 4
#: Scripts without blanks: first and last character, and the parts of a word that one character counts.
UNSPACED = [
    ("\u0e00", "\u0eff", 1),  # Thai, Lao
    ("\u1000", "\u109f", 1),  # Burmese
    ("\u1780", "\u17ff", 1),  # Khmer
    ("\u3005", "\u3007", 2),  # signs of repetition and zero
    ("\u3040", "\u30ff", 2),  # Japanese syllables
    ("\u3400", "\u4dbf", 2),  # Chinese characters, as the rest
    ("\u4e00", "\u9fff", 2),
    ("\uf900", "\ufaff", 2),
    ("\U00020000", "\U0003ffff", 2),
]


def _code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """The characters of three or four bytes that start at ``leads``."""
    parts = [data[np.minimum(leads + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)]
    three = (parts[0] & 0x0F) << 12 | parts[1] << 6 | parts[2]
    return np.where(data[leads] < 0xF0, three, (parts[0] & 0x07) << 18 | parts[1] << 12 | parts[2] << 6 | parts[3])


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of some texts: the bytes to compare, starts, ends, each text's first, and lengths in parts of a word.

    A character of a script without blanks is a word of its own; wide punctuation is read as narrow.
    """
    leads = np.flatnonzero(data >= 0xE0)
    points = _code_points(data, leads)
    marks = np.zeros(len(points), bool)
    for low, high in WIDE_MARKS:
        marks |= (points >= ord(low)) & (points <= ord(high))
    if marks.any():
        data = data.copy()
        for k in range(3):
            data[leads[marks] + k] = 0x20
        for wide, narrow in WIDE_STOPS.items():
            data[leads[points == ord(wide)]] = ord(narrow)
    starts, ends, first = spans(data, offsets, ALPHANUMERIC)
    parts = np.zeros(len(points), np.int64)
    for low, high, count in UNSPACED:
        parts[(points >= ord(low)) & (points <= ord(high))] = count
    single = leads[parts > 0]
    if not len(single):
        return data, starts, ends, first, np.full(len(starts), WORD)
    after = single + np.where(data[single] < 0xF0, 3, 4)
    begun, ended = np.setdiff1d(after, ends), np.setdiff1d(single, starts)
    starts, ends = np.union1d(starts, np.union1d(single, begun)), np.union1d(ends, np.union1d(after, ended))
    lengths = np.full(len(starts), WORD)
    lengths[np.searchsorted(starts, single)] = parts[parts > 0]
    return data, starts, ends, np.searchsorted(starts, offsets), lengths


def text_units(data: np.ndarray, offsets: np.ndarray, least: int = UNIT_WORDS) -> dict[str, np.ndarray]:
    """Lines and sentences, short ones with their neighbours up to ``least`` words.

    Gives each one's text, byte span, span in parts of a word, hash, and whether the text had it before.
    """
    data, starts, ends, first, lengths = text_words(data, offsets)
    if not len(starts):
        return {c: np.zeros(0, np.int64) for c in ("text", "begin", "end", "from", "to", "digest", "again")}
    breaks = data == 0x0A
    breaks[:-1] |= STOPS[data[:-1]] & BLANKS[data[1:]]
    texts = text_of_row(first)
    units = np.cumsum(breaks)[starts] + texts
    heads = np.flatnonzero(np.concatenate([[True], units[1:] != units[:-1]]))
    tails = np.concatenate([heads[1:], [len(starts)]])
    texts = texts[heads]
    places = np.concatenate([[0], np.cumsum(lengths)])
    every = np.arange(len(heads))
    following = np.searchsorted(places[tails], places[heads] + least * WORD)
    preceding = np.searchsorted(places[heads], places[tails] - least * WORD, side="right") - 1
    one, other = np.concatenate([every, preceding]), np.concatenate([following, every])
    inside = (one >= 0) & (other < len(heads))
    inside[inside] = texts[one[inside]] == texts[other[inside]]
    one, other = np.divmod(np.unique(one[inside] * len(heads) + other[inside]), len(heads))
    heads, tails, texts = heads[one], tails[other], texts[one]
    digests = hash_runs(hash_spans(data, starts, ends, lower=True), heads, tails)
    order = np.argsort(digests ^ mix(texts.astype(np.uint64) + np.uint64(1)), kind="stable")
    again = np.zeros(len(heads), bool)
    again[order[1:]] = (digests[order[1:]] == digests[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    base = places[first[texts]]
    return {"text": texts, "begin": starts[heads] - offsets[texts], "end": ends[tails - 1] - offsets[texts],
            "from": places[heads] - base, "to": places[tails] - base, "digest": digests.view(np.int64), "again": again}


def _units(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                found = text_units(data, offsets, least)
                owners = batch.column(0).slice(begin, end - begin).take(pa.array(found.pop("text").astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [owners, *(pa.array(found[c]).cast(pa.int32()) for c in ("begin", "end", "from", "to")),
                     pa.array(found["digest"]), pa.array(found["again"].astype(bool))],
                    names=["doc_id", "begin", "end", "from", "to", "digest", "again"])
    return run


def _passages(repeats: list[dict], least: int, data: bytes) -> list[tuple[int, int]]:
    """Byte spans of runs of repeated units with ``least`` words or more, with the full stop that ends them."""
    found: list[dict] = []
    for unit in sorted(repeats, key=lambda u: (u["from"], u["to"])):
        if not found or unit["from"] > found[-1]["to"]:
            found.append(dict(unit))
        elif unit["to"] > found[-1]["to"]:
            found[-1].update(end=unit["end"], to=unit["to"])
    spans_ = []
    for passage in found:
        begin, end = passage["begin"], passage["end"]
        if passage["to"] - passage["from"] >= least * WORD:
            spans_.append((begin, FINAL_STOPS.match(data, end).end()))
    return spans_


def _without(at: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            removed: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            texts, repeats = batch.column(at), batch.column(batch.num_columns - 1)
            changed = {}
            for row in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)).tolist():
                data = (texts[row].as_py() or "").encode("utf-8")
                cuts = _passages(repeats[row].as_py(), least, data)
                if cuts:
                    edges = [0, *(e for cut in cuts for e in cut), len(data)]
                    parts = [data[a:b].decode("utf-8") for a, b in zip(edges[:-1], edges[1:])]
                    places = np.cumsum([len(p) for p in parts]).tolist()
                    removed[row] = [{"begin": a, "end": b} for a, b in zip(places[::2], places[1::2])]
                    changed[row] = "".join(parts[::2])
            if changed:
                values = texts.to_pylist()
                for row, text in changed.items():
                    values[row] = text
                texts = pa.array(values, texts.type)
            columns = [texts if k == at else c for k, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(removed, kind)], names=batch.schema.names[:-1] + ["removed"])
    return run


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit_words: int = UNIT_WORDS,
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts.

    Adds ``removed``: the character spans that were cut, in the original text
    (an input column of that name is replaced).  Every row stays, also one
    whose text becomes empty.  Rows without an id neither lose passages nor
    count as an earlier copy, except that a text's own repeats go; rows that
    repeat an id don't take passages from each other.
    """
    docs = docs.drop("removed")
    units = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text")).where("doc_id is not null and text is not null")
    key = units.schema["doc_id"].dataType.simpleString()
    units = materialize(units.mapInArrow(
        _units(unit_words), f"doc_id {key}, begin int, end int, `from` int, `to` int, digest long, again boolean"), "text-units")
    shared = (units.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
              .where("last > keeper").select("digest", "keeper"))
    unit = F.struct("begin", "end", "from", "to")
    repeats = (units.join(shared, "digest", "left").where("again or doc_id > keeper")
               .groupBy(F.col("doc_id").alias("repeats of")).agg(F.collect_set(unit).alias("repeated units")))
    joined = docs.join(repeats, docs[doc_id] == F.col("repeats of"), "left").drop("repeats of")
    schema = StructType(list(docs.schema)).add("removed", SPANS)
    return joined.mapInArrow(_without(docs.columns.index(text), passage_words), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of earlier documents, what was cut, and whether anything was."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn("changed", F.size("removed") > 0)
