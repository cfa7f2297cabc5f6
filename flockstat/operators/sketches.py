"""HyperLogLog sketches of many nodes at once, as rows of registers.

A sketch holds, per register, the greatest rank of the hashes that fall into
it.  Merging takes the greater of two registers, so registers that did not
change since a sketch was last handed on can be left out (0) the next time.
Sketches travel compressed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

SCHEMA = "node long, reached binary, news binary, size long"
# Nodes whose sketches are unpacked together.
_AT_ONCE = 2_000


def _pack(registers: np.ndarray) -> bytes:
    # Registers don't repeat in longer patterns, only in runs of 0, so looking for runs is faster and packs tighter.
    packer = zlib.compressobj(1, zlib.DEFLATED, 12, 5, zlib.Z_RLE)
    return packer.compress(registers.tobytes()) + packer.flush()


def _unpack(sketch: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sketch), np.uint8)


def estimates(registers: np.ndarray) -> np.ndarray:
    """How many different hashes each row of ``registers`` has met, by Ertl's estimator, which needs no correction for small or large numbers."""
    m = registers.shape[1]
    most = 64 - int(math.log2(m))
    counts = np.stack([np.bincount(row, minlength=most + 1) for row in registers]).astype(float)
    total = np.zeros(len(registers))
    for rank in range(most, 0, -1):
        total = (total + counts[:, rank]) / 2
    empty, weight = counts[:, 0] / m, 1.0
    part = empty.copy()
    while True:
        empty = empty * empty
        more = part + empty * weight
        if np.array_equal(more, part):
            return m * m / (2 * math.log(2)) / (total + m * part)
        part, weight = more, weight * 2


def single(precision: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sketches that hold nothing but their own node, from rows (node, hash)."""
    m = 1 << precision

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = []
            for value in batch["hash"].tolist():
                registers = np.zeros(m, np.uint8)
                rest = (value & (1 << 64) - 1) >> precision
                registers[value & m - 1] = min(64 - precision, 65 - precision - rest.bit_length())
                sketches.append(_pack(registers))
            yield pd.DataFrame({"node": batch["node"], "reached": sketches, "news": sketches, "size": 1})

    return start


def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node's sketch with all that it was sent, from rows (nodes, sketch, size).

    A row of size 0 brings ``sketch`` to all of ``nodes``; any other is the one
    node's own.  ``news`` has the registers that grew, null if none did.
    """
    own: dict[int, tuple[bytes, int]] = {}
    sent: dict[int, np.ndarray] = {}
    for batch in batches:
        for nodes, sketch, size in zip(batch["nodes"], batch["sketch"], batch["size"].tolist()):
            if size:
                own[int(nodes[0])] = sketch, size
                continue
            registers = _unpack(sketch)
            for node in nodes.tolist():
                if node in sent:
                    np.maximum(sent[node], registers, out=sent[node])
                else:
                    sent[node] = registers.copy()
    quiet = [(node, sketch, None, size) for node, (sketch, size) in own.items() if node not in sent]
    for i in range(0, len(quiet), _AT_ONCE):
        yield pd.DataFrame(quiet[i:i + _AT_ONCE], columns=["node", "reached", "news", "size"])
    nodes = list(sent)
    for i in range(0, len(nodes), _AT_ONCE):
        some = nodes[i:i + _AT_ONCE]
        before = np.stack([_unpack(own[node][0]) for node in some])
        more = np.stack([sent.pop(node) for node in some])
        news = np.where(more > before, more, 0).astype(np.uint8)
        after = np.maximum(before, more)
        grew = news.any(axis=1)
        sizes = np.maximum([own[node][1] for node in some], np.rint(estimates(after)).astype(np.int64))
        yield pd.DataFrame({"node": some, "reached": [_pack(row) if g else own[node][0] for node, row, g in zip(some, after, grew)],
                            "news": [_pack(row) if g else None for row, g in zip(news, grew)], "size": sizes})
