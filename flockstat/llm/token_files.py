"""Token ids of a corpus as flat files that training reads through memory maps.

A data set is a folder of shards.  Each shard has ``.tokens``, the ids of its
documents one after the other as little-endian unsigned integers of 2 or 4
bytes, ``.offsets``, where each document starts (64 bits, with the end
added), and ``.documents``, the documents' ids.  Shards follow each other in
order of document id; ``shards.parquet`` names them with the number of tokens
before each, a running sum of their sizes, so any document of the whole data
set is found from its shard's base and its own offset.

Tasks write files under names of their own and only those of tasks that ended
well are listed, so a task that is run again leaves no double documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flockstat.llm.bytewords import BLANKS, pieces
from flockstat.llm.units import BYTE_LETTERS, WHITE_SPACE, PieceEncoder
from flockstat.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: The id that ends every document.
END_ID = 0
#: Stands for a missing document id in ``.documents``.
NO_ID = -2**63

#: The split pattern of byte-level vocabularies.
_SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

_LETTER, _DIGIT, _ASCII = np.zeros(256, bool), np.zeros(256, bool), np.arange(256) < 128
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _DIGIT[0x30:0x3A] = True
_MARK = _ASCII & ~BLANKS & ~_LETTER & ~_DIGIT
_NO_APOSTROPHE = _MARK.copy()
_NO_APOSTROPHE[0x27] = False
#: Bytes that surely don't end a white space character.
_SOLID = ~BLANKS
_SOLID[[0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]] = False


def text_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where the split pattern surely has a border: starts, ends, and each text's first piece.

    These are the changes between words, digits, marks and white space that
    ASCII characters show; a piece may still hold several parts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before, after = data[:-1], data[1:]
    solid = _ASCII[after] & ~BLANKS[after]
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (_SOLID[before] & BLANKS[after]) | (_LETTER[before] & solid & ~_LETTER[after])
    cuts[1:] |= (_DIGIT[before] & solid & ~_DIGIT[after]) | (_NO_APOSTROPHE[before] & solid & ~_MARK[after])
    cuts[2:] |= _SOLID[data[:-2]] & BLANKS[data[1:-1]] & (data[1:-1] != 0x20) & solid[1:]
    cuts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cuts)
    return starts, np.concatenate([starts[1:], [len(data)]]), np.searchsorted(starts, offsets)


class ByteEncoder:
    """Ids of whole texts by a byte-level vocabulary of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode("utf-8") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.encoder = PieceEncoder(self.encode_pieces)

    def __reduce__(self):
        return ByteEncoder, (self.definition,)

    def encode_pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        tokenize = self.tokenizer.model.tokenize
        return [np.array([token.id for part in _SPLIT.findall(text.decode("utf-8"))
                          for token in tokenize(part.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS))], dtype=np.int32)
                for text in texts]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts and where each starts.  Texts with a special token's name go through the library whole."""
        raw = data.tobytes()
        if not any(name in raw for name in self.special):
            return self.encoder(data, *text_pieces(data, offsets))
        ids = [np.array(self.tokenizer.encode(raw[a:b].decode("utf-8"), add_special_tokens=False).ids, np.int32)
               for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])])


def _write(shared, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = shared.value, f"shard-{uuid.uuid4().hex}"
        kind = np.dtype("<u2" if max(encoder.size, end_id + 1) <= 2**16 else "<u4")
        files, root = fs.FileSystem.from_uri(folder)
        owners: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        tokens = None
        for batch in batches:
            ids = batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for begin, end, data, offsets in pieces(batch.column(1)):
                tokens = tokens or files.open_output_stream(f"{root}/{name}.tokens")
                found, first = encoder(data, offsets)
                tokens.write(np.insert(found, first[1:], end_id).astype(kind).tobytes())
                owners.append(ids[begin:end])
                lengths.append(np.diff(first) + 1)
        if tokens is None:
            return
        tokens.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<u8")
        for suffix, values in (("offsets", offsets), ("documents", np.concatenate(owners).astype("<i8"))):
            with files.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [name], "width": pa.array([kind.itemsize], pa.int32()),
                                          "first": [int(owners[0][0])], "tokens": [int(offsets[-1])]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them below ``folder``, which must be new, in ascending order of ``doc_id``.

    Returns the list of shards.  A null or empty text is a document of the
    end id alone; rows that repeat an id stay next to each other; rows
    without an id come first.  Only one row per shard passes the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(ByteEncoder(file.read()))
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    ordered = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(_write(shared, folder, end_id), "shard string, width int, first long, tokens long").collect()
    shards.sort(key=lambda s: s["first"])
    bases = np.cumsum([0, *(s["tokens"] for s in shards)]).tolist()
    listed = spark.createDataFrame([(s["shard"], s["width"], base, s["tokens"]) for s, base in zip(shards, bases)],
                                   "shard string, width int, base long, tokens long")
    listed.coalesce(1).write.parquet(f"{folder}/shards.parquet")
    return spark.read.parquet(f"{folder}/shards.parquet")


def open_shard(folder: str, shard: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's ids, offsets and document ids; mapped into memory where the folder is a local or mounted one."""
    files, root = fs.FileSystem.from_uri(folder)
    found = []
    for suffix, kind in (("tokens", f"<u{width}"), ("offsets", "<u8"), ("documents", "<i8")):
        path = f"{root}/{shard}.{suffix}"
        if isinstance(files, fs.LocalFileSystem):
            found.append(np.memmap(path, dtype=kind, mode="r"))
        else:
            with files.open_input_file(path) as file:
                found.append(np.frombuffer(file.read(), dtype=kind))
    return tuple(found)


def _digests(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, documents = open_shard(folder, row["shard"], row["width"])
                edges = offsets.tolist()
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(edges[:-1], edges[1:])]
                ids = pa.array(np.asarray(documents), mask=np.asarray(documents) == NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(offsets[:-1].astype(np.int64) + row["base"]), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_digests(shards: DataFrame, folder: str) -> DataFrame:
    """Per document its place in the whole data set, its number of ids and their checksum, read from the files."""
    dealt = shards.repartitionByRange(max(1, shards.count()), "base")
    return dealt.mapInArrow(_digests(folder), "doc_id long, start long, n_tokens long, ids_crc32 long").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files below the checkpoint folder, and read their places and checksums back."""
    folder = scratch_path(spark, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    shards = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, path)
    return read_token_digests(shards.select("shard", "width", "base"), folder)
