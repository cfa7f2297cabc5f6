"""Quality rules for training text: length, symbols, and how much of a text repeats itself.

Words are runs of non-blank characters.  For several lengths n, every run of
n words is hashed and the characters inside runs that occur twice or more in
the same text are counted; characters of lines equal to an earlier line are
counted too.  A text whose repeated share exceeds a rule's limit is rejected,
so looping output, boilerplate and keyword lists go while prose that reuses
an odd phrase stays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField

from flockstat.llm.bytewords import NON_BLANK, gram_hashes, hash_spans, mix, spans, text_of_row, whole_runs
from flockstat.llm.texts import measure_texts, totals

#: Words in a row, and the largest percentage of a text's characters that repeated runs of them may hold.
REPEATED_RUNS = {5: 30, 10: 20}
#: Largest percentage of characters in lines equal to an earlier line.
REPEATED_LINES = 30
#: Most symbols of ``#*$%&|<>`` per hundred words.
SYMBOLS = 25
#: Fewest words of a text.
LEAST_WORDS = 50
#: Largest percentage of words within three-word runs that occur again.
REPEATED_WORDS = 50

NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[0x0A] = False
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
FIRST_BYTE = np.ones(256, dtype=bool)
FIRST_BYTE[0x80:0xC0] = False

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray, with_first: bool) -> np.ndarray:
    """Which items have a key that another item has; without the first if so asked."""
    found = np.zeros(len(keys), dtype=bool)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        found[order[1:][same]] = True
        if with_first:
            found[order[:-1][same]] = True
    return found


def covered_words(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that occurs twice or more in their text."""
    runs = np.flatnonzero(whole_runs(first, size))
    texts = text_of_row(first)[runs].astype(np.uint64)
    again = runs[_repeats(gram_hashes(hashes, size)[runs] ^ mix(texts + np.uint64(1)), True)]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[again] += 1
    edges[again + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The statistics of each text, then whether a base rule rejects it, then whether it is kept."""
    starts, ends, first = spans(data, offsets, NON_BLANK)
    chars = np.concatenate([[0], np.cumsum(FIRST_BYTE[data])])
    hashes, lengths = hash_spans(data, starts, ends), chars[ends] - chars[starts]
    n_words, word_chars = np.diff(first), totals(lengths, first)
    n_symbols = totals(SYMBOL[data], offsets)

    line_starts, line_ends, first_line = spans(data, offsets, NOT_NEWLINE)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_texts = text_of_row(first_line).astype(np.uint64)
    lines = hash_spans(data, line_starts, line_ends) ^ mix(line_texts + np.uint64(1))
    again = np.zeros(len(lines), dtype=bool)
    again[filled] = _repeats(lines[filled], False)
    n_dup_lines = totals(again, first_line)
    line_chars = totals(again * (chars[line_ends] - chars[line_starts]), first_line)

    n_repeat_words = totals(covered_words(hashes, first, 3), first)
    base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat_words > REPEATED_WORDS * n_words)
    kept = ~base_failed & (100 * n_symbols <= SYMBOLS * n_words)
    kept &= 100 * line_chars <= REPEATED_LINES * (chars[offsets[1:]] - chars[offsets[:-1]])
    for size, most in REPEATED_RUNS.items():
        kept &= 100 * totals(covered_words(hashes, first, size) * lengths, first) <= most * word_chars
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept]


def apply_quality_rules(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                        only_kept: bool = False) -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to ``docs``.

    ``keep`` names the input columns to return (all by default).  With
    ``only_kept`` the rejected rows are left out.  A null or empty text has no
    words and is rejected; repeated rows are judged alike; an input column
    named as a statistic is replaced.
    """
    fields = [StructField(c, LongType()) for c in STATISTICS]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    return measure_texts(docs, text, fields, measure, docs.columns if keep is None else keep,
                         "kept" if only_kept else None)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition statistics of every document, and whether the quality rules keep it."""
    return apply_quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
