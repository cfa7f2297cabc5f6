"""Words and lines of whole text columns as numpy arrays.

An Arrow string column already holds all its texts as one run of UTF-8 bytes.
The functions here find words in that run and hash them without making a
Python object per word, so a pass over a corpus costs a few nanoseconds a
byte.  Word classes are given as byte tables; that is exact for every class
that treats all non-ASCII characters alike, because each byte of such a
character is 0x80 or more.

Hashes are 64 bits of a polynomial over a random value per byte, mixed at the
end, so two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; keeps the working arrays small.  A longer text is still one piece.
PIECE_BYTES = 1 << 20

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Byte classes: True for bytes that belong to words.
NON_BLANK = ~BLANKS
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_GRAM_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 8 * PIECE_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pieces(column: pa.Array | pa.ChunkedArray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes.

    Yields ``(first_row, end_row, data, offsets)``: the bytes of those rows
    and the start of each text in them, with the end added.  Null texts are
    empty.  A text is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes with ``inside[byte]``, never across two texts.

    Returns their starts and ends in ``data`` and, per text, the index of its
    first run (with the number of all runs added).
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    member = inside[data]
    starts, ends = member.copy(), member.copy()
    starts[1:] &= ~member[:-1]
    ends[:-1] &= ~member[1:]
    filled = offsets[:-1] < offsets[1:]
    begin, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[begin] = member[begin]
    ends[last] = member[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; ``lower`` reads A-Z as a-z.  Spans are in order; long data is read part by part."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(data) > 2 * PIECE_BYTES and len(starts) > 1:
        cuts = np.unique([0, *np.searchsorted(starts, np.arange(PIECE_BYTES, len(data), PIECE_BYTES)), len(starts)]).tolist()
        if len(cuts) > 2:
            return np.concatenate([hash_spans(data[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a], lower)
                                   for a, b in zip(cuts[:-1], cuts[1:])])
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    terms = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    terms *= _power_table(_BASE, len(data) + 1)[:len(data)]
    np.cumsum(terms, out=sums[1:])
    values = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(values + (ends - starts).astype(np.uint64))


def hash_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run ``words[start:end]`` of word hashes."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words) + 1)[:len(words)], out=sums[1:])
    values = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(words) + 1)[starts]
    return mix(values + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes.

    Runs across two texts are included; :func:`whole_runs` tells them apart.
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count] * _GRAM_FACTORS[0]
    for k in range(1, size):
        total += words[k:k + count] * _GRAM_FACTORS[k]
    return mix(total)


def whole_runs(first_words: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one text, given each text's first word."""
    count = int(first_words[-1]) - size + 1
    if count <= 0:
        return np.zeros(0, bool)
    return np.repeat(first_words[1:], np.diff(first_words))[:count] >= np.arange(count) + size


def text_of_row(first: np.ndarray) -> np.ndarray:
    """The text number of every item, given each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
