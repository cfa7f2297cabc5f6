"""Byte-pair encoding by the last token of every prefix, and decoding.

Byte-pair encoding is defined by merges in order of rank, but its result can
be built from left to right: the encoding of a prefix ends in exactly one
token that may follow the encoding of the shorter prefix before it.  An
automaton of the vocabulary finds the tokens that end at each position, a
test of two neighbouring tokens tells whether a merge would have crossed
their border, and the last token of each prefix is stored.  Following these
back from the end gives the ids that the merges give.

The tokenizer file is the JSON format of the ``tokenizers`` library with
word-end markers: texts are normalised to NFC and lower case, white space is
dropped, and special tokens in a text are kept as such.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flockstat.llm.bytewords import NON_BLANK, pieces, spans
from flockstat.llm.units import BYTE_LETTERS, REMEMBERED, WHITE_SPACE, PieceEncoder

WORD_TOKENIZER = "word_bpe_49k.json"

_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
#: Added to the last byte of a word.
_END = 256


class PrefixEncoder:
    """Encodes words of a byte-pair vocabulary; made from the text of a tokenizer file."""

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        model = parsed["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}

        def symbols(token: str) -> str:
            """A token as one letter per byte; the last of a word is marked."""
            last = bool(self.suffix) and token.endswith(self.suffix)
            values = [letters[c] for c in (token[:-len(self.suffix)] if last else token)]
            if last:
                values[-1] += _END
            return "".join(map(chr, values))

        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        merged = set()
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (self.vocabulary[left], self.vocabulary[right]), self.vocabulary[left + right]
            self.merges[pair] = rank
            merged.add(token)
            if token not in self.parts:
                self.parts[token], self.made[token] = pair, rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.endings = ahocorasick.Automaton()
        for token, number in self.vocabulary.items():
            if token in self.special:
                continue
            if number not in merged and len(token.removesuffix(self.suffix)) != 1:
                continue
            if number in merged and self._crossed(*self.parts[number], self.made[number]):
                continue
            self.endings.add_word(symbols(token), (number, len(symbols(token))))
        self.endings.make_automaton()
        self.encoder = PieceEncoder(self.encode_pieces)

    def __reduce__(self):
        return PrefixEncoder, (self.definition,)

    def _crossed(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merges of a rank below ``before`` join the end of ``left`` to the start of ``right``.

        Both tokens are taken apart in the reverse order of their making, so
        that each step shows the two pieces that met at the border then.
        """
        left_until = right_until = before
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank < before:
                return True
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made < 0 and right_made < 0:
                return False
            if left_made > right_made:
                left, left_until = self.parts[left][1], left_made
            else:
                right, right_until = self.parts[right][0], right_made

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        text = word.decode("latin-1")
        if self.suffix:
            text = text[:-1] + chr(word[-1] + _END)
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, (token, length) in self.endings.iter(text):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - length]
            if before is None:
                if end == length:
                    last[end] = (token, length)
                continue
            pair = (before[0], token)
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = not self._crossed(*pair)
            if fits:
                last[end] = (token, length)
        ids, end = [], len(text)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def encode_pieces(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of texts that have no blank at a border."""
        found = []
        for text in texts:
            ids: list[int] = []
            parts = [text.decode("utf-8")]
            if self._special is not None and b"<" in text:
                parts = self._special.split(parts[0])
            for part in parts:
                if part in self.special:
                    ids.append(self.special[part])
                    continue
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                for word in _WORDS.findall(part.lower()):
                    ids += self.encode_word(word.encode("utf-8"))
            found.append(np.array(ids, dtype=np.int32))
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        return found


def _encode(shared, kept: int, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        names = np.array([encoder.names.get(i, "") for i in range(max(encoder.names) + 1)], dtype=object)
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(kept)):
                ids, first = encoder.encoder(data, *spans(data, offsets, NON_BLANK))
                columns = [c.slice(begin, end - begin) for c in batch.columns[:kept]]
                columns.append(pa.ListArray.from_arrays(first.astype(np.int32), ids))
                if decoded:
                    tokens = names[ids].tolist()
                    columns.append(pa.array([" ".join(tokens[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:kept] + ["ids", "decoded"][:1 + decoded])
    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: Sequence[str] = ("doc_id",), decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``ids``, the token ids of the whole text.

    With ``decoded`` the text that the ids stand for is added: the tokens,
    joined by a space.  Null, empty and blank texts have no ids.  Columns of
    the input named ``ids`` or ``decoded`` are not kept.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(PrefixEncoder(file.read()))
    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())][:1 + decoded]
    kept = [c for c in keep if c not in ("ids", "decoded")]
    source = docs.select(*[docs[c] for c in kept], docs[text].cast("string").alias("text to encode"))
    return source.mapInArrow(_encode(shared, len(kept), decoded), StructType([source.schema[c] for c in kept] + fields))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
