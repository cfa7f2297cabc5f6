"""Piece ids and decoded texts against the sentencepiece library.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from flockstat.llm import sentencepieces
from flockstat.llm.sentencepieces import MergeRounds, decode_pieces, encode_pieces

LETTERS = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "\x00", "é", "x́", "ß", "日", "本", "한", "ي", "🙂", "▁", "==", "00", "ﬁ", "\U0010ffff"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def texts():
    made = random.Random(5)
    odd = [None, "", " ", "   ", "a", " a", "long" * 20000, "a" * 1001, " " * 70 + "x", "<s> </s> <unk>", "a\r\nb c　d"]
    return odd + ["".join(made.choices(LETTERS, k=made.randrange(1, 60))) for _ in range(3000)] + ["a", None]


def test_ids_and_decoded_texts_equal_the_librarys(spark, texts, library, model_file):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_pieces(docs, model_file, keep=["doc_id", "ids"], decoded=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i].ids == ids and found[i].decoded == library.decode(ids)
    assert encode_pieces(docs.limit(0), model_file).collect() == []


def test_any_ids_can_be_decoded(spark, library, model_file):
    made = random.Random(6)
    lists = [[], *([made.randrange(library.get_piece_size() if made.random() < 0.6 else 259) for _ in range(made.randrange(1, 9))] for _ in range(2000))]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([None, *lists])], "n int, ids array<int>")
    found = dict(decode_pieces(rows, model_file).select("n", "decoded").collect())
    assert found == {0: "", **{i: library.decode(x) if x else "" for i, x in enumerate(lists, 1)}}


def test_words_encoded_pair_by_pair_are_equal(library, model_file, monkeypatch):
    with open(model_file, "rb") as file:
        rounds = MergeRounds(file.read())
    words = [b" " + w.encode() for w in ("international", "aaaaaaa", "日本語", "x" * 300, "Straßenbahn")]
    whole = [ids.tolist() for ids in rounds.encode_words(words)]
    monkeypatch.setattr(sentencepieces, "ROUNDS", 1)
    assert [ids.tolist() for ids in rounds.encode_words(words)] == whole == library.encode([w[1:].decode() for w in words])
    assert rounds.decode(np.zeros(0, np.int64), np.zeros(1, np.int64)) == []
