"""Document quality by co-training two classifiers on separate views.

One sees only the text's content (its shape and its hashed words), the other
only the page's metadata (source, language, stored length). Both start from
the labelled documents. In each round either names the unlabelled documents
it is surest of, and the other learns from them as if they were labelled.
Afterwards each view is calibrated on labelled documents held back from
training, and the calibrated log-odds add up to the final score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_FEATURES = 512
METADATA_FEATURES = 256
MARKS = re.compile(r"[^\w\s]{2,}|[|<>{}#$%&*=_]")


def content_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, runs of marks, repeated words and
    repeated lines, followed by the spread of words over hashed places."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, w = max(1, len(text)), max(1, len(words))
    letters = re.sub(r"[\W\d_]+", "", text)
    capitals = sum(1 for x in words if len(x) > 1 and x.isupper())
    distinct = set(words)
    shape = [len(letters) / n, capitals / w, 10 * len(MARKS.findall(text)) / n, len(distinct) / w,
             len(set(lines)) / len(lines), min(1.0, len(words) / 50), np.log1p(n / w) / 3, float(not words)]
    spread = np.zeros(WORD_FEATURES)
    for word in distinct:
        spread[crc32(word.encode()) % WORD_FEATURES] += 1
    return np.concatenate([shape, spread / max(1.0, np.linalg.norm(spread))])


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """One-hot hashed source, language and size class."""
    out = np.zeros(METADATA_FEATURES)
    size = None if n_chars is None else int(max(0, n_chars)).bit_length()
    for name in (f"source={source}", f"lang={lang}", f"size={size}"):
        out[crc32(name.encode()) % METADATA_FEATURES] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the last one constant, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x))])
    coef = ahead = np.zeros(x.shape[1])
    if not len(x):
        return coef
    weight = weight / weight.sum()
    rate = 4 / max(1e-9, (weight * (x ** 2).sum(axis=1)).sum())
    for step in range(steps):
        slope = x.T @ (weight * (sigmoid(x @ ahead) - y)) + penalty * ahead
        last, coef = coef, ahead - rate * slope
        ahead = coef + step / (step + 3) * (coef - last)
    return coef


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def log_odds(x: np.ndarray, coef: np.ndarray) -> np.ndarray:
    return x @ coef[:-1] + coef[-1]


@dataclass
class Model:
    """Weights of both views and of the calibrated sum of their log-odds."""
    views: list[np.ndarray]
    joined: np.ndarray

    def scores(self, views: list[np.ndarray]) -> np.ndarray:
        both = np.column_stack([log_odds(x, c) for x, c in zip(views, self.views)])
        return sigmoid(log_odds(np.clip(both, -15, 15), self.joined))


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int, share: float) -> Model:
    """``labels`` are 0, 1, or -1 where unknown. Every fifth labelled row
    serves calibration only."""
    known = np.flatnonzero(labels >= 0)
    held = known[4::5]
    train = np.setdiff1d(known, held)
    rate = labels[train].mean() if len(train) else 0.5
    # What each view learns from: rows, labels; pseudo-labels weigh half.
    taught = [np.where(np.isin(np.arange(len(labels)), train), labels, -1).astype(float) for _ in views]
    fit = lambda v: fit_logistic(views[v][taught[v] >= 0], taught[v][taught[v] >= 0],
                                 np.where(labels[taught[v] >= 0] >= 0, 1.0, 0.5))
    coefs = [fit(v) for v in range(2)]
    for _ in range(rounds):
        for teacher, pupil in ((0, 1), (1, 0)):
            free = np.flatnonzero((labels < 0) & (taught[pupil] < 0))
            sure = log_odds(views[teacher][free], coefs[teacher])
            order = np.argsort(sure)
            n_low, n_high = int(share * (1 - rate) * len(free)), int(share * rate * len(free))
            low, high = order[:n_low], order[len(order) - n_high:]
            # Only what the teacher itself puts beyond nine to one is passed on.
            taught[pupil][free[low[sure[low] < -2.2]]] = 0
            taught[pupil][free[high[sure[high] > 2.2]]] = 1
        coefs = [fit(v) for v in range(2)]
    both = np.column_stack([log_odds(x[held], c) for x, c in zip(views, coefs)]) if len(held) else np.zeros((0, 2))
    joined = fit_logistic(np.clip(both, -15, 15), labels[held].astype(float), np.ones(len(held)), steps=2000)
    return Model(coefs, joined)


def _features(batch_columns) -> list[np.ndarray]:
    texts, sources, langs, sizes = batch_columns
    content = [content_features(t.as_py()) for t in texts]
    metadata = [metadata_features(*m) for m in zip(sources.to_pylist(), langs.to_pylist(), sizes.to_pylist())]
    return [np.array(content), np.array(metadata)]


def _views(docs: DataFrame) -> list:
    return [F.col("text").cast("string"), F.col("source").cast("string"), F.col("lang").cast("string"),
            F.col("n_chars").cast("long")]


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 8000, rounds: int = 4, share: float = 0.1) -> Model:
    """Fit on a sample of about ``max_documents`` rows of ``docs`` (``doc_id,
    text, source, lang, n_chars``), chosen by a hash of ``doc_id``; ``labels``
    gives ``doc_id, quality`` for some of them. In each round a view passes
    on the surest ``share`` of what is unlabelled."""
    part = min(1.0, max_documents / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    rows = docs.where(chosen).select("doc_id", "text", "source", "lang", "n_chars").join(labels.where(chosen).select("doc_id", F.col("quality").cast("int")), "doc_id", "left")

    def run(batches):
        for batch in batches:
            content, metadata = _features(batch.columns[1:]) if batch.num_rows else ([], [])
            packed = [np.concatenate(f).astype("<f4").tobytes() for f in zip(content, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["quality", "features"])

    sample = rows.select(F.coalesce("quality", F.lit(-1)).alias("quality"), *_views(docs)).mapInArrow(
        run, "quality int, features binary").toPandas()
    width = len(content_features("")) + METADATA_FEATURES
    table = np.frombuffer(b"".join(sample["features"]), "<f4").reshape(-1, width).astype(np.float64)
    split = width - METADATA_FEATURES
    return co_train([table[:, :split], table[:, split:]], sample["quality"].to_numpy(), rounds, share)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, content_score, metadata_score, keep`` for every row.

    Scores lie between 0 and 1, higher for better documents; ``keep`` holds
    from 0.5 on. Null texts are empty texts, null metadata is a value of its
    own, repeated rows are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                views = _features(batch.columns[1:])
                own = [sigmoid(log_odds(x, c)) for x, c in zip(views, known.views)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known.scores(views)), *map(pa.array, own)],
                                                 ["doc_id", "score", "content_score", "metadata_score"])

    scored = docs.select(F.col("doc_id").cast("long"), *_views(docs)).mapInArrow(
        run, "doc_id long, score double, content_score double, metadata_score double")
    return scored.withColumn("keep", F.col("score") >= 0.5)
