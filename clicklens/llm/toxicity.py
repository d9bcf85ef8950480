"""Toxicity scores from a convolutional text classifier over hashed words.

Every word has two places in a table of learned vectors, so that two words
share both only by a rare accident, and a fixed value: how much more often
than expected the documents that hold it are labelled toxic, counted over all
labelled documents. Filters of one, two and three words slide over the text,
each keeps its largest response, and a logistic layer turns those into a
score. Training is plain numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
VECTOR = 5
WIDTHS = (1, 2, 3)
FILTERS = 6
MEMO_WORDS = 1_000_000
WORD = re.compile(r"\w+")


class WordHashes(dict):
    """Memo from word to its 32-bit hash; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = code = crc32(word.encode())
        return code

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, WORD.findall((text or "").lower())), np.uint32)


HASHES = WordHashes()


def places(hashes: np.ndarray) -> np.ndarray:
    """The two table rows of each word, from two mixes of its hash."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([(mixed >> np.uint64(47)).astype(np.int64),
                     ((mixed >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS])


@dataclass
class Model:
    """``evidence`` and ``vectors`` by table row; ``filters[w]`` of shape
    (w, 1 + VECTOR, FILTERS); ``bias`` of each filter; ``weights`` and
    ``offset`` of the logistic layer; decision thresholds by language."""
    evidence: np.ndarray
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str | None, float]

    def embed(self, words: np.ndarray) -> np.ndarray:
        rows = places(words)
        return np.column_stack([self.evidence[rows].min(axis=0), self.vectors[rows[0]] + self.vectors[rows[1]]])

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter, where it lies, and the vectors.
        Two empty words follow each text, so short ones fit every filter."""
        x = np.vstack([self.embed(words), np.zeros((WIDTHS[-1], 1 + VECTOR), np.float32)])
        n = len(words) + 1
        best, at = [], []
        for width in WIDTHS:
            y = sum(x[i:i + n] @ self.filters[width][i] for i in range(width))
            at.append(y.argmax(axis=0))
            best.append(y[at[-1], np.arange(FILTERS)])
        return np.concatenate(best) + self.bias, np.concatenate(at), x

    def score(self, words: np.ndarray) -> float:
        z = np.maximum(self.pooled(words)[0], 0) @ self.weights + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _hashed(labelled: DataFrame) -> DataFrame:
    """``words`` (packed 32-bit hashes), ``toxic`` and ``lang`` of each row."""
    def run(batches):
        for batch in batches:
            words = [HASHES.of(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]],
                                             ["words", "toxic", "lang"])

    return labelled.select("text", F.col("toxic").cast("int"), "lang").mapInArrow(
        run, "words binary, toxic int, lang string")


def _evidence(labelled: DataFrame) -> np.ndarray:
    """Standardised surplus of toxic documents among those that hold a word
    of each table row, over all labelled documents. At most one row per table
    row reaches the driver."""
    def run(batches):
        held, toxic = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
        documents = positives = 0
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                rows = np.unique(places(HASHES.of(text.as_py())))
                held[rows] += 1
                toxic[rows] += label
                documents, positives = documents + 1, positives + label
        rows = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*rows.tolist(), -1]), pa.array([*held[rows].tolist(), documents]),
             pa.array([*toxic[rows].tolist(), positives])], ["row", "held", "toxic"])

    counts = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(
        run, "row long, held long, toxic long").groupBy("row").agg(F.sum("held").alias("held"),
                                                                  F.sum("toxic").alias("toxic")).toPandas()
    whole = counts["row"] == -1
    rate = float(counts["toxic"][whole].sum() / max(1, counts["held"][whole].sum()))
    table = np.zeros(2 * BUCKETS, np.float32)
    expected = counts["held"] * rate
    surplus = (counts["toxic"] - expected) / np.sqrt(expected * (1 - rate) + 1)
    table[counts["row"][~whole]] = np.clip(surplus[~whole] / 8, -2, 2)
    return table


def _fit(model: Model, texts: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float, seed: int) -> None:
    """Stochastic gradient steps, one document at a time; the gradient of a
    pooled response reaches only the words under its largest position."""
    draw = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in draw.permutation(len(texts)):
            pooled, at, x = model.pooled(texts[i])
            active = np.maximum(pooled, 0)
            z = np.clip(active @ model.weights + model.offset, -30, 30)
            error = 1 / (1 + np.exp(-z)) - labels[i]
            back = error * model.weights * (pooled > 0)
            model.weights -= step * (error * active + 1e-4 * model.weights)
            model.offset -= step * error
            model.bias -= step * back
            for w, width in enumerate(WIDTHS):
                for f in range(w * FILTERS, (w + 1) * FILTERS):
                    if back[f]:
                        here, taps = at[f], model.filters[width][:, :, f - w * FILTERS]
                        inputs = x[here:here + width]
                        words = places(texts[i][here:here + width])
                        if words.shape[1]:
                            np.subtract.at(model.vectors, words, step * back[f] * taps[:words.shape[1], 1:])
                        taps -= step * back[f] * inputs


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on rejecting is most accurate, precision counting
    more than recall (F-measure with beta 0.5), between 0.5 and 0.9."""
    def measure(t):
        found = scores >= t
        right = (found & (labels == 1)).sum()
        return 1.25 * right / max(1.0, found.sum() + 0.25 * labels.sum())
    return float(max(np.arange(0.5, 0.91, 0.05), key=measure))


def train(labelled: DataFrame, max_documents: int = 6000, epochs: int = 4, rate: float = 0.05, seed: int = 0) -> Model:
    """Fit the classifier on rows of ``text, toxic, lang, doc_id``.

    Word evidence comes from all rows; the filters are fitted on a sample of
    about ``max_documents`` of them, chosen by a hash of ``doc_id``. A fifth
    of the sample is held back to set a threshold per language; a language
    with fewer than 50 toxic documents there gets the threshold of all. Rows
    without a label are ignored. Without labelled rows every score is 0.5.
    """
    labelled = labelled.where(F.col("toxic").isNotNull())
    evidence = _evidence(labelled)
    share = min(1.0, max_documents / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = _hashed(labelled.where(chosen)).toPandas()
    texts = [np.frombuffer(w, np.uint32) for w in rows["words"]]
    labels = rows["toxic"].to_numpy(np.float32)
    draw = np.random.default_rng(seed)
    filters = {w: draw.normal(0, 0.3, (w, 1 + VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS}
    for taps in filters.values():
        taps[:, 0, :FILTERS // 2] = 1.0
    model = Model(evidence, draw.normal(0, 0.05, (2 * BUCKETS, VECTOR)).astype(np.float32), filters,
                  np.full(FILTERS * len(WIDTHS), -0.3, np.float32),
                  np.full(FILTERS * len(WIDTHS), 0.1 if len(texts) else 0.0, np.float32), -1.0 if len(texts) else 0.0, {})
    held = np.arange(len(texts)) % 5 == 4
    _fit(model, [t for t, h in zip(texts, held) if not h], labels[~held], epochs, rate, seed)
    scores = np.array([model.score(t) for t, h in zip(texts, held) if h])
    known, langs = labels[held], rows["lang"][held]
    model.thresholds[None] = _threshold(scores, known)
    for lang in langs.dropna().unique():
        own = (langs == lang).to_numpy()
        if known[own].sum() >= 50:
            model.thresholds[lang] = _threshold(scores[own], known[own])
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, toxic`` for the whole text of every row of ``docs``.

    ``score`` (0 to 1) depends on the text alone; ``toxic`` compares it with
    the threshold of the row's ``lang``. A null or empty text is scored as a
    text without words. Repeated rows are scored each; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        for batch in batches:
            scores = [known.score(HASHES.of(t.as_py())) for t in batch.column(1)]
            limits = [known.thresholds.get(lang, known.thresholds[None]) for lang in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([s >= t for s, t in zip(scores, limits)], pa.bool_())],
                ["doc_id", "score", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(
        run, "doc_id long, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text stays below
    the threshold of their ``lang``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches):
        known = shared.value
        for batch in batches:
            limits = [known.thresholds.get(x, known.thresholds[None]) for x in batch.column(lang).to_pylist()]
            yield batch.filter(pa.array([known.score(HASHES.of(t.as_py())) < limit
                                         for t, limit in zip(batch.column(text), limits)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
