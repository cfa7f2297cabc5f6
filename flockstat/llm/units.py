"""Token ids of whole texts through their distinct pieces.

A tokenizer that never merges across certain boundaries gives a text the ids
of its pieces between them, one after the other.  Most pieces of a corpus
repeat, so each distinct piece is encoded once and the ids are gathered with
numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from flockstat.llm.bytewords import hash_spans

#: White space as the patterns of tokenizer files understand it, inside a character class.
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The code point of the printable letter that stands for each byte in a vocabulary: its own, or the next free one from 256.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: b for b in _PLAIN} | {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PLAIN)}

#: Pieces that one process remembers.
REMEMBERED = 400_000


class PieceEncoder:
    """Encodes pieces with ``encode(list of bytes) -> list of id arrays`` and remembers the results."""

    def __init__(self, encode: Callable[[Sequence[bytes]], Sequence[np.ndarray]]):
        self.encode = encode
        self.known: dict[bytes, np.ndarray] = {}

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts in one array, and where each text's ids start (with the end).

        Pieces are the spans ``starts`` to ``ends`` of ``data``; ``first`` gives each text's first piece.
        """
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
        _, where, piece = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = distinct
        self.known.update(zip(new, self.encode(new)))
        ids = [self.known[p] for p in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = np.cumsum(lengths) - lengths
        edges = np.concatenate([[0], np.cumsum(lengths[piece])])
        places = np.arange(edges[-1]) + np.repeat(begins[piece] - edges[:-1], lengths[piece])
        return np.concatenate(ids)[places], edges[first]
