"""Toxicity of texts by a small recurrent network, trained and run in numpy.

A text is read in overlapping windows of words.  Each word enters as how
strongly the word itself, and the character sequences in it, go with toxic
texts; so new forms of a known insult are seen too.  A gated recurrent unit
reads the window in each direction, attention weighs its states, and a
logistic output scores the window.  A text is as toxic as its worst window.

Labels are known for whole texts only.  Training starts from the most
suspect window of each text and then takes the windows that the network
itself scores highest, so that clean texts supply their hardest windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from flockstat.llm.bytewords import ALPHANUMERIC, hash_spans, pieces, spans
from flockstat.llm.labels import fold, labelled_sample
from flockstat.llm.texts import measure_texts

#: Labelled documents that the network learns from, at most.
SAMPLE_ROWS = 4000
#: Words in a window and from one window to the next.
WINDOW, STRIDE = 32, 24
#: Characters (bytes, with one blank around the word) in a sequence, and size of the tables of words and of sequences.
GRAM, TABLE_BITS = 5, 18
STATES, INPUTS, BATCH = 8, 4, 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the character sequences of each word, in lower case, and where each word's begin."""
    lengths = ends - starts + 2
    first = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(first[-1]) - np.repeat(first[:-1] - starts + 1, lengths)
    text = data[np.clip(places, 0, len(data) - 1)].astype(np.uint64)
    text |= np.where((text >= 0x41) & (text <= 0x5A), np.uint64(0x20), np.uint64(0))
    text[first[:-1]] = text[first[1:] - 1] = 0x20
    padded = np.concatenate([text, np.zeros(GRAM, np.uint64)])
    value = np.zeros(len(text), np.uint64)
    for k in range(GRAM):
        value = value << np.uint64(8) | padded[k:k + len(text)]
    left = np.repeat(first[1:], lengths) - np.arange(first[-1])
    whole = (left >= GRAM) | (np.arange(first[-1]) == np.repeat(first[:-1], lengths))
    sums = np.concatenate([[0], np.cumsum(whole)])
    return ((value[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), sums[first]


class ToxicityNetwork:
    """The tables of words and character sequences, and the network's weights."""

    def __init__(self):
        rng = np.random.default_rng(11)
        self.words = np.zeros(2**TABLE_BITS, np.float32)
        self.grams = np.zeros(2**TABLE_BITS, np.float32)
        shapes = {"inputs": (INPUTS, 6 * STATES), "bias": (6 * STATES,), "forward": (STATES, 3 * STATES),
                  "backward": (STATES, 3 * STATES), "attention": (2 * STATES,), "output": (2 * STATES,), "offset": (1,)}
        self.weights = {k: (rng.normal(0, 0.3, s) * (k not in ("bias", "offset"))).astype(np.float32) for k, s in shapes.items()}

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of the distinct words of some texts, the number of each word among them, and each text's first word."""
        starts, ends, first = spans(data, offsets, ALPHANUMERIC)
        hashes, where, word = np.unique(hash_spans(data, starts, ends, lower=True), return_index=True, return_inverse=True)
        values = np.zeros((len(where), INPUTS), np.float32)
        if len(where):
            grams, begin = word_grams(data, starts[where], ends[where])
            found = self.grams[grams]
            values[:, 0] = self.words[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
            values[:, 1] = np.add.reduceat(found, begin[:-1]) / np.diff(begin)
            values[:, 2] = np.maximum.reduceat(found, begin[:-1])
            values[:, 3] = np.log(ends[where] - starts[where]) / 4
        return values, word, first

    def _direction(self, given: np.ndarray, weights: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one recurrent unit after each word; ``given`` is (steps, windows, 3 * states)."""
        h, out = np.zeros((given.shape[1], STATES), np.float32), np.empty((*given.shape[:2], STATES), np.float32)
        for t in range(len(given)):
            back = h @ weights
            gates = _sigmoid(given[t, :, :2 * STATES] + back[:, :2 * STATES])
            update, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(given[t, :, 2 * STATES:] + reset * back[:, 2 * STATES:])
            if keep is not None:
                keep.append((h, update, reset, new, back[:, 2 * STATES:]))
            h = h + mask[t] * (1 - update) * (new - h)
            out[t] = h
        return out

    def logits(self, values: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores of ``windows``, rows of word numbers with -1 after the last word."""
        w = self.weights
        steps = windows.T
        mask = (steps >= 0).astype(np.float32)[:, :, None]
        given = (values @ w["inputs"] + w["bias"])[steps]
        saved = ([], []) if keep is not None else (None, None)
        ahead = self._direction(given[:, :, :3 * STATES], w["forward"], mask, saved[0])
        behind = self._direction(given[::-1, :, 3 * STATES:], w["backward"], mask[::-1], saved[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = np.exp(np.clip(states @ w["attention"], -30, 30)) * mask[:, :, 0]
        share = scores / scores.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep.update(steps=steps, mask=mask, saved=saved, states=states, share=share, pooled=pooled)
        return pooled @ w["output"] + w["offset"]

    def gradients(self, values: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss by back-propagation through time."""
        k: dict = {}
        w, error = self.weights, _sigmoid(self.logits(values, windows, k)) - labels
        error = (error / len(labels)).astype(np.float32)
        pooled = error[:, None] * w["output"]
        by_share = np.einsum("bh,tbh->tb", pooled, k["states"])
        by_score = k["share"] * (by_share - (k["share"] * by_share).sum(axis=0))
        by_state = k["share"][:, :, None] * pooled + by_score[:, :, None] * w["attention"]
        found = {"output": k["pooled"].T @ error, "offset": error.sum(keepdims=True),
                 "attention": np.einsum("tb,tbh->h", by_score, k["states"])}
        by_given = np.zeros((*k["steps"].shape, 6 * STATES), np.float32)
        for side, name in enumerate(("forward", "backward")):
            turn = slice(None, None, -1 if side else 1)
            outer, mask = by_state[turn, :, side * STATES:(side + 1) * STATES], k["mask"][turn]
            by_weights, carried = np.zeros_like(w[name]), np.zeros((len(labels), STATES), np.float32)
            given = by_given[turn, :, side * 3 * STATES:(side + 1) * 3 * STATES]
            for t in range(len(outer) - 1, -1, -1):
                h, update, reset, new, back = k["saved"][side][t]
                carried = carried + outer[t]
                moved = carried * mask[t]
                by_new = moved * (1 - update) * (1 - new**2)
                by_update = moved * (h - new) * update * (1 - update)
                by_reset = by_new * back * reset * (1 - reset)
                given[t] = np.concatenate([by_update, by_reset, by_new], axis=1)
                inner = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                by_weights += h.T @ inner
                carried = carried - moved * (1 - update) + inner @ w[name].T
            found[name] = by_weights
        flat = by_given.reshape(-1, 6 * STATES)
        found["bias"] = flat.sum(axis=0)
        found["inputs"] = values[k["steps"].ravel()].T @ flat
        return found

    def score_windows(self, values: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.logits(values, windows[a:a + BATCH]) for a in range(0, len(windows), BATCH)] or [np.zeros(0)])

    def measure(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The score of each text, from 0 to 1."""
        values, word, first = self.read(data, offsets)
        windows, edges = cut_windows(word, first)
        scores = np.zeros(len(offsets) - 1)
        filled = np.diff(edges) > 0
        if filled.any():
            scores[filled] = _sigmoid(np.maximum.reduceat(self.score_windows(values, windows), edges[:-1][filled]).astype(float))
        return [scores]


def cut_windows(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that cover all words of each text, and where each text's begin."""
    lengths = np.diff(first)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(first[:-1], counts) + (np.arange(edges[-1]) - np.repeat(edges[:-1], counts)) * STRIDE
    places = begin[:, None] + np.arange(WINDOW)
    inside = places < np.repeat(first[1:], counts)[:, None]
    return np.where(inside, word[np.minimum(places, len(word) - 1)] if len(word) else -1, -1), edges


def _log_odds(places: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How much more often each table place occurs in toxic texts; few occurrences count little.

    ``times`` has, for clean and for toxic texts, how often each of ``places`` occurs.
    """
    good, bad = (np.bincount(places, t, 2**TABLE_BITS) for t in times)
    return (np.log((bad + 2) / (good * max(bad.sum(), 1) / max(good.sum(), 1) + 2)) / 2).astype(np.float32)


def train_toxicity(texts: pa.ChunkedArray, labels: np.ndarray, rounds: int = 4, steps: int = 120) -> ToxicityNetwork:
    """Fit a network to texts and their labels (0 or 1).  Memory is some twenty times the length of the texts.

    Without examples of both labels the network stays as it began and its output is near the one label given.
    """
    network, rng = ToxicityNetwork(), np.random.default_rng(5)
    (_, _, data, offsets), = pieces(texts, most=2**62) if len(texts) else [(0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    if not len(labels) or labels.min() == labels.max():
        network.weights["output"][:] = 0
        network.weights["offset"][:] = 4 if len(labels) and labels[0] else -4
        return network
    starts, ends, first = spans(data, offsets, ALPHANUMERIC)
    hashes, where, word = np.unique(hash_spans(data, starts, ends, lower=True), return_index=True, return_inverse=True)
    grams, begin = word_grams(data, starts[where], ends[where])
    owner, part = np.repeat(labels, np.diff(first)), np.repeat(np.arange(len(labels)) % 2, np.diff(first))

    def count(use: np.ndarray) -> None:
        times = np.stack([np.bincount(word[use & (owner == label)], minlength=len(where)) for label in (0, 1)])
        network.words = _log_odds((hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), times)
        network.grams = _log_odds(grams, np.repeat(times, np.diff(begin), axis=1))

    # The network learns from texts that the tables don't know, as it will be used on such texts.
    windows, edges = cut_windows(word, first)
    text = np.repeat(np.arange(len(labels)), np.diff(edges))
    values = np.zeros((2 * len(where), INPUTS), np.float32)
    for half in (0, 1):
        count(part != half)
        values[half * len(where):(half + 1) * len(where)] = network.read(data, offsets)[0]
    windows = np.where(windows >= 0, windows + (text % 2 * len(where))[:, None], -1)
    count(part >= 0)
    suspicion = np.where(windows >= 0, values[windows, 2], -9).max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    for turn in range(rounds):
        order = np.lexsort((-suspicion, text))
        worst = order[np.concatenate([[True], text[order][1:] != text[order][:-1]])]
        clean = np.flatnonzero(labels[text] == 0)
        chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst) // 2), replace=False)])
        for _ in range(steps):
            batch = rng.choice(chosen, min(256, len(chosen)), replace=False)
            step += 1
            for k, g in network.gradients(values, windows[batch], labels[text[batch]].astype(np.float32)).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.weights[k] -= (0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        if turn + 1 < rounds:
            suspicion = network.score_windows(values, windows)
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text or one without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return measure_texts(docs, text, [StructField("score", DoubleType())], lambda data, offsets: shared.value.measure(data, offsets), [doc_id])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, fold("doc_id", 5) != 0).toArrow()
    network = train_toxicity(sample.column("text"), sample.column("label").to_numpy())
    return score_toxicity(docs, network).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
