"""Toxic texts, by averaged subword embeddings under a linear softmax.

A span of a few words is the mean of the embeddings of its character n-grams;
a softmax layer over it tells toxic from clean.  Embeddings and layer are
trained together.  Misspelt and inflected words share n-grams with the words
seen in training and so share their vectors.  A text is as toxic as its worst
spans are on average, so harmless words around them do not dilute them, and one
unlucky word does not condemn a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import append_columns, as_bytes
from ledgerline.llm.training import held_out, labelled_sample

TOXIC_FROM = 0.3
SPAN_WORDS = 2
#: Spans in a window, the toxicity in it that makes it fully toxic, and the toxicity from which a span counts.
WINDOW_SPANS, FULLY_TOXIC, SPAN_FROM = 50, 3.4, 0.05
SIZES = (4, 5, 6, 8)
BUCKET_BITS = 22
#: N-grams seen in fewer texts of the sample are left out; they would only be learnt by heart.
MIN_TEXTS = 5
DIMENSIONS = 6
#: Rounds of training, passes over the spans in each, spans per step, step size and labelled texts per class.
ROUNDS, EPOCHS, BATCH_SPANS, RATE = 2, 3, 4096, 0.3
ROWS_PER_CLASS = 800
#: Spans of a toxic text that are at least this share as toxic as its worst span stand for it too.
CLEARLY = 0.6
PIECE_BYTES = 1 << 19
#: A-Z in lower case, white space as a plain space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def pieces(texts: list[bytes]) -> Iterator[tuple[list[int], bytes]]:
    """Texts joined into runs of bounded size, cut at spaces where one is longer: owners and bytes of each word run."""
    owners, parts, held = [], [], 0
    for owner, text in enumerate(texts):
        text = text.translate(FOLDED)
        at = 0
        while at < len(text):
            end = len(text) if len(text) - at <= PIECE_BYTES else text.rfind(b" ", at + 1, at + PIECE_BYTES)
            end = end if end > at else min(at + PIECE_BYTES, len(text))
            owners.append(owner)
            parts.append(text[at:end])
            held += end - at
            at = end
            if held >= PIECE_BYTES:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def spans_of(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined bytes, the start of each span of up to SPAN_WORDS words, and the part that each span is from."""
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    part_starts = np.concatenate([[0], np.cumsum([len(part) + 1 for part in parts])[:-1]])
    part = np.searchsorted(part_starts, starts, side="right") - 1
    first = np.searchsorted(starts, part_starts)
    heads = (np.arange(len(starts)) - first[part]) % SPAN_WORDS == 0
    return data, starts[heads], part[heads]


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every position and whether an n-gram within a word starts there.

    The spaces around a word belong to it, so that its beginning and end differ from its middle.
    """
    blank = data == 32
    wide = data.astype(np.uint32)
    code, broken = wide[:-1] * np.uint32(0x01000193) ^ wide[1:], np.zeros(len(data) - 1, bool)
    for size in range(3, SIZES[-1] + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ wide[size - 1:]
        broken = broken[:-1] | blank[size - 2:-1]
        if size in SIZES:
            yield (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), ~broken


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


class SubwordClassifier:
    """N-gram embeddings and a softmax layer, trained together by AdaGrad on spans."""

    def __init__(self, features: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (features, DIMENSIONS)).astype(np.float32)
        self.layer = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.array([1.0, -1.0], np.float32)
        self.squares = np.full_like(self.vectors, 1e-6), np.full_like(self.layer, 1e-3), np.full(2, 1e-3)
        self.draw = draw

    def weights(self) -> np.ndarray:
        """What each n-gram adds to the toxic over the clean logit of a span; the last entry is the bias."""
        return np.append(self.vectors @ (self.layer[:, 1] - self.layer[:, 0]),
                         self.bias[1] - self.bias[0]).astype(np.float32)

    def probabilities(self, buckets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        weights = self.weights()
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        begins = np.concatenate([[0], ends[:-1]])
        mean = (sums[ends] - sums[begins]) / np.maximum(ends - begins, 1)
        return 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))

    def train(self, buckets: np.ndarray, ends: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> None:
        begins = np.concatenate([[0], ends[:-1]])
        spans = np.flatnonzero(used & (ends > begins))
        for _ in range(EPOCHS):
            order = self.draw.permutation(spans)
            for at in range(0, len(order), BATCH_SPANS):
                self._step(buckets, begins, ends, toxic, order[at:at + BATCH_SPANS])

    def _step(self, buckets, begins, ends, toxic, chosen) -> None:
        counts = (ends - begins)[chosen]
        heads = np.cumsum(counts) - counts
        used = buckets[np.arange(counts.sum()) + np.repeat(begins[chosen] - heads, counts)]
        mean = np.add.reduceat(self.vectors[used], heads, axis=0) / counts[:, None]
        wrong = _softmax(mean @ self.layer + self.bias)
        wrong[np.arange(len(chosen)), toxic[chosen]] -= 1
        for_span = np.repeat((wrong @ self.layer.T) / counts[:, None], counts, axis=0)
        for_vectors = np.stack([np.bincount(used, for_span[:, k], len(self.vectors)) for k in range(DIMENSIONS)], axis=1)
        changes = for_vectors, mean.T @ wrong, wrong.sum(axis=0)
        for values, change, squares in zip((self.vectors, self.layer, self.bias), changes, self.squares, strict=True):
            squares += change ** 2
            values -= RATE * change / np.sqrt(squares)


def _flat_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all spans one after the other, the end of each span among them, and its text."""
    buckets, counts, owner_of = [], [], []
    for owners, parts in pieces(texts):
        data, heads, part = spans_of(parts)
        if not len(heads):
            continue
        span_at = np.searchsorted(heads, np.arange(len(data)), side="right") - 1
        found = [(span_at[:len(code)][inside], code[inside]) for code, inside in subwords(data)]
        spans, codes = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(spans, kind="stable")
        keep = spans[order] >= 0
        buckets.append(codes[order][keep])
        counts.append(np.bincount(spans[spans >= 0], minlength=len(heads)))
        owner_of.append(np.array(owners)[part])
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.cumsum(np.concatenate(counts)), np.concatenate(owner_of)


def fit_toxicity(sample: pd.DataFrame) -> np.ndarray:
    """Toxic weight of every n-gram bucket, its trained vector times the softmax layer, and the bias.

    Only the most toxic span of a toxic text stands for it, and its other spans
    are left out.  In the first round that is the span with the n-gram that leans
    most to toxic texts, later the one that the model picks.
    """
    buckets, ends, owner = _flat_spans([text.encode() for text in sample["text"]])
    label = sample["label"].to_numpy()
    weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    weights[-1] = -30
    texts = _texts_with(buckets, ends, owner, label)
    known = np.flatnonzero(texts.sum(axis=0) >= MIN_TEXTS)
    if len(known) and 0 < label.sum() < len(label):
        number = np.full(1 << BUCKET_BITS, -1, np.int32)
        number[known] = np.arange(len(known))
        kept = number[buckets] >= 0
        buckets, ends = number[buckets[kept]], np.concatenate([[0], np.cumsum(kept)])[ends]
        clean, bad = texts[:, known] + 1.0
        leaning = np.log(bad / clean) - 1.5 * np.sqrt(1 / bad + 1 / clean)  # a cautious estimate of the log odds
        seen = np.maximum.reduceat(np.append(leaning[buckets], 0), np.concatenate([[0], ends[:-1]]))
        model = SubwordClassifier(len(known))
        for _ in range(ROUNDS):
            top = np.full(len(label), -np.inf)
            np.maximum.at(top, owner, seen)
            model.train(buckets, ends, label[owner], (label[owner] == 0) | (seen >= CLEARLY * top[owner]))
            seen = model.probabilities(buckets, ends)
        learnt = model.weights()
        weights[known], weights[-1] = learnt[:-1], learnt[-1]
    return weights


def _texts_with(buckets: np.ndarray, ends: np.ndarray, owner: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Number of clean (row 0) and toxic (row 1) texts that have each bucket."""
    texts, begin = np.zeros((2, 1 << BUCKET_BITS), np.int32), 0
    for last in np.flatnonzero(np.diff(owner, append=-1)):
        texts[label[owner[last]], np.unique(buckets[begin:ends[last]])] += 1
        begin = ends[last]
    return texts


def toxic_share(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Toxicity of the worst window of each text, from 0 to 1; 0 for a text without spans."""
    found, owner_of = [np.zeros(0)], [np.zeros(0, np.int64)]
    for owners, parts in pieces(texts):
        data, heads, part = spans_of(parts)
        if not len(heads):
            continue
        total, count = np.zeros(len(data), np.float32), np.zeros(len(data), np.int32)
        for code, inside in subwords(data):
            value = weights[code] * inside
            total[:len(code)] += value
            count[:len(code)] += value != 0
        logit = np.add.reduceat(total, heads, dtype=np.float64) / np.maximum(np.add.reduceat(count, heads), 1)
        found.append(1 / (1 + np.exp(-np.clip(logit + weights[-1], -30, 30))))
        owner_of.append(np.array(owners)[part])
    toxic, owner = np.concatenate(found), np.concatenate(owner_of)
    total = np.append(0, np.cumsum(np.where(toxic < SPAN_FROM, 0, toxic)))
    begin, last = np.arange(len(toxic)), np.cumsum(np.bincount(owner, minlength=len(texts)))
    windows = total[np.minimum(begin + WINDOW_SPANS, last[owner])] - total[begin]
    worst = np.zeros(len(texts))
    np.maximum.at(worst, owner, np.minimum(windows / FULLY_TOXIC, 1))
    return worst


def add_toxicity(docs: DataFrame, labels: DataFrame, name: str = "score", id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` with the toxicity of each text between 0 and 1 in column ``name``.

    Fitted on a bounded sample of the labelled rows that are not held out.  Null
    and empty texts get 0.  Without labels of both classes every text is clean.
    """
    weights = docs.sparkSession.sparkContext.broadcast(
        fit_toxicity(labelled_sample(docs, labels, "toxic", ROWS_PER_CLASS, id_column, text)[0]))

    def start():
        return lambda values: [toxic_share(as_bytes(values), weights.value).tolist()]

    return append_columns(docs, text, f"`{name}` double", start)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every row of ``docs``: the id, ``held_out``, ``score`` and ``predicted`` (1: toxic)."""
    scored = add_toxicity(docs.select(id_column, text), labels, "score", id_column, text)
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with their columns."""
    name = "__toxicity"
    return add_toxicity(docs, labels, name, id_column, text).where(F.col(name) < TOXIC_FROM).select(*docs.columns)
