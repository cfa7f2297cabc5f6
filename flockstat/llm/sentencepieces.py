"""SentencePiece byte-pair encoding in vectorised merge rounds, and decoding.

A model of this kind joins, again and again, the two neighbouring symbols
whose joint piece has the best score, leftmost first.  Here all words of a
batch lie behind each other in one numpy array.  A round finds the best pair
of every word at once, joins all its occurrences from left to right, and
closes the gaps; words without a pair leave the array.  Distinct words are
encoded once and their ids are gathered.

Joining all occurrences of a pair in one round gives the sequential result
unless one of the new pairs is at least as good as the joined ones.  Such
words, and the few that need very many rounds, are encoded pair by pair.

Models must be of the byte-pair kind with byte fallback, identity
normalisation and a blank put before each text.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flockstat.llm.bytewords import pieces
from flockstat.llm.units import PieceEncoder

PIECE_MODEL = "piece_bpe_32k.model"

#: The letter that stands for a blank in pieces.
BLANK = "▁"
_NONE = np.iinfo(np.int32).max
#: Rounds after which the words that remain are encoded pair by pair.
ROUNDS = 256

codecs.register_error("each invalid byte", lambda error: ("�", error.start + 1))


class MergeRounds:
    """Encodes and decodes with the vocabulary of a model, given as the bytes of its file.

    A symbol is the id of a piece or, for a character that is no piece, its
    code point above all ids.
    """

    def __init__(self, model: bytes):
        self.model = model
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        spoken = [library.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.first_byte = next(i for i in range(self.size) if library.is_byte(i))
        numbers = {spoken[i]: i for i in plain}
        letters = {c for piece in numbers for c in piece}

        self.symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for letter in letters & numbers.keys():
            self.symbol_of[ord(letter)] = numbers[letter]

        # Letters that stand next to each other in some piece; no merge joins any others.
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in sorted(letters)]] = np.arange(1, len(letters) + 1)
        self.adjoin = np.zeros((len(letters) + 1, len(letters) + 1), bool)

        scores = {s: k for k, s in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        pairs = {}
        for piece, number in numbers.items():
            places = self.letter[[ord(c) for c in piece]]
            self.adjoin[places[:-1], places[1:]] = True
            for cut in range(1, len(piece)):
                left, right = (numbers.get(x, int(self.symbol_of[ord(x)]) if len(x) == 1 else None) for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (scores[library.get_score(number)], number)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks, self.pair_made = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32).reshape(-1, 2).T.copy()

        said = {i: spoken[i].replace(BLANK, " ").encode("utf-8") for i in plain} | {self.first_byte + b: bytes([b]) for b in range(256)}
        said |= {i: " ⁇ ".encode("utf-8") for i in range(self.size) if library.is_unknown(i)}
        said = [said.get(i, b"") for i in range(self.size)]
        self.said = np.frombuffer(b"".join(said), np.uint8)
        self.said_ends = np.cumsum([len(s) for s in said])
        self.said_lengths = np.array([len(s) for s in said])
        self.opens = np.array([spoken[i].startswith(BLANK) for i in range(self.size)])
        self.encoder = PieceEncoder(self.encode_words)

    def __reduce__(self):
        return MergeRounds, (self.model,)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair and the piece that it makes."""
        keys = left.astype(np.int64) << 32 | right
        places = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[places] == keys
        return np.where(known, self.pair_ranks[places], _NONE), self.pair_made[places]

    def merge(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words, and the word of each; ``first`` are the words' first symbols."""
        whole, edges = symbols, np.append(first, len(symbols))
        word = np.repeat(np.arange(len(first)), np.diff(edges))
        ranks, made = np.full(len(symbols), _NONE, np.int32), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner], made[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        done, one_by_one = [], []
        for number in range(ROUNDS + 1):
            if not len(symbols):
                break
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(ranks, starts)
            if number == ROUNDS:
                one_by_one.append(word[starts])
                break
            over = np.repeat(best == _NONE, lengths)
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, ranks, made = symbols[~over], word[~over], ranks[~over], made[~over]
                lengths, best = lengths[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            best = np.repeat(best, lengths)
            joined = np.flatnonzero(ranks == best)
            # Of overlapping pairs every other one is joined, from the left.
            run = np.flatnonzero(np.diff(joined, prepend=-2) != 1)
            joined = joined[(joined - np.repeat(joined[run], np.diff(run, append=len(joined)))) % 2 == 0]
            symbols[joined] = made[joined]
            stay = np.ones(len(symbols), bool)
            stay[joined + 1] = False
            places = (np.cumsum(stay) - 1)[joined]
            symbols, word, ranks, made, best = symbols[stay], word[stay], ranks[stay], made[stay], best[stay]
            near = np.zeros(len(symbols), bool)
            near[places] = near[places[places > 0] - 1] = True
            changed = np.flatnonzero(near)
            ranks[changed] = _NONE
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed], made[changed] = self._look_up(symbols[changed], symbols[changed + 1])
            # Several joins in a word, and a new pair at least as good: their order would matter.
            early = changed[ranks[changed] <= best[changed]]
            if len(early):
                early = np.intersect1d(word[early], word[places[1:][word[places[1:]] == word[places[:-1]]]])
            if len(early):
                one_by_one.append(early)
                stay = ~np.isin(word, early)
                symbols, word, ranks, made = symbols[stay], word[stay], ranks[stay], made[stay]
        for w in np.concatenate(one_by_one).tolist() if one_by_one else []:
            found = self.merge_one_by_one(whole[edges[w]:edges[w + 1]].tolist())
            done.append((np.array(found, np.int32), np.full(len(found), w)))
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_one_by_one(self, symbols: list[int]) -> list[int]:
        """The final symbols of one word: always the best pair, the leftmost of equals."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: Sequence[int]) -> None:
            rights = [after[i] for i in lefts]
            a, b = [symbols[i] for i in lefts], [symbols[i] for i in rights]
            for rank, piece, i, x, y in zip(*(v.tolist() for v in self._look_up(np.array(a), np.array(b))), lefts, a, b):
                if rank != _NONE:
                    heapq.heappush(waiting, (rank, i, piece, x, y))

        if len(symbols) > 1:
            offer(range(len(symbols) - 1))
        while waiting:
            _, i, piece, x, y = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or symbols[i] != x or symbols[j] != y:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            if near := [k for k in (before[i], i) if k >= 0 and after[k] >= 0]:
                offer(near)
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of words, each with the blanks before it."""
        if not words:
            return []
        texts = [w.decode("utf-8") for w in words]
        letters = np.frombuffer("".join(texts).replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        word_first = np.cumsum([0, *map(len, texts)])
        known = self.letter[letters]
        border = np.ones(len(letters), bool)
        border[1:] = ~self.adjoin[known[:-1], known[1:]]
        border[word_first[:-1]] = True
        first = np.flatnonzero(border)
        symbols, unit = self.merge(self.symbol_of[letters], first)
        # Characters that are no piece become the ids of their bytes.
        strange = symbols >= self.size
        lengths = np.ones(len(symbols), np.int64)
        points = symbols[strange] - self.size
        lengths[strange] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(strange, lengths)] = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode("utf-8"), np.uint8) + np.int32(self.first_byte)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(unit, np.searchsorted(first, word_first))]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that start with the added blank, and where each text's ids start."""
        blank = data == 0x20
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(starts)
        return self.encoder(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts that runs of ids stand for; bytes that are no text become U+FFFD."""
        lengths = self.said_lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.said[np.arange(ends[-1]) + np.repeat(self.said_ends[ids] - ends[1:], lengths)].tobytes()
        begins, edges = ends[first[:-1]], ends[first[1:]]
        # The added blank belongs to the first piece that says anything.
        some = begins < edges
        begins[some] += self.opens[ids[np.searchsorted(ends, begins[some], side="right") - 1]]
        return [data[a:b].decode("utf-8", "each invalid byte") for a, b in zip(begins.tolist(), edges.tolist())]


def _shared_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(MergeRounds(file.read()))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: Sequence[str] = ("doc_id",), decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``ids``, the piece ids of the whole text.

    With ``decoded`` the text that the ids stand for is added.  Null and
    empty texts have no ids.  Each row has a result of its own, so ids may be
    missing or repeat.  Columns of the input named ``ids`` or ``decoded``
    are not kept.
    """
    shared = _shared_model(docs.sparkSession, model_file)
    kept = [c for c in keep if c not in ("ids", "decoded")]
    whole = docs[text].cast("string")
    source = docs.select(*[docs[c] for c in kept], F.when(whole != "", F.concat(F.lit(" "), F.replace(whole, F.lit(BLANK), F.lit(" ")))).alias("text to encode"))
    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())][:1 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = shared.value
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(len(kept))):
                ids, first = rounds.encode(data, offsets)
                columns = [c.slice(begin, end - begin) for c in batch.columns[:len(kept)]]
                columns.append(pa.ListArray.from_arrays(first.astype(np.int32), ids))
                if decoded:
                    columns.append(pa.array(rounds.decode(ids, first), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=kept + ["ids", "decoded"][:1 + decoded])

    return source.mapInArrow(run, StructType([source.schema[c] for c in kept] + fields))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that the piece ids in ``ids`` stand for; null ids give an empty text."""
    shared = _shared_model(encoded.sparkSession, model_file)

    @F.pandas_udf("string")
    def decode(column):
        import pandas as pd
        lists = [np.asarray(x if x is not None else [], np.int64) for x in column]
        return pd.Series(shared.value.decode(np.concatenate([np.zeros(0, np.int64), *lists]), np.cumsum([0, *map(len, lists)])))

    return encoded.withColumn("decoded", decode(F.col(ids).cast("array<int>")))


def piece_encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece counts of every document, and digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
