"""Text quality by positive-unlabelled learning.

The classifier learns from trusted good texts and from web text whose labels it
does not look at, in which good and bad are mixed at an estimated rate. It
minimises the non-negative unbiased risk: what the web texts say against the
positive class, less the share that good texts among them explain, never below
zero.

A first model comes from a bounded sample. From there every task goes on
learning from all the documents that it holds, and the models of all tasks are
averaged by the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of each kind to a step over all documents.
BATCH = 500
#: Words to a stretch in which repetition is measured; long texts count all their stretches.
STRETCH = 40


def _byte_classes() -> np.ndarray:
    """Lower case, capitals, digits, space, line ends and other controls, each ASCII sign by itself, non-ASCII."""
    classes = np.full(256, 4, np.int64)
    classes[128:], classes[32] = 5, 3
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[signs] = np.arange(6, 6 + len(signs))
    for kind, span in enumerate(("az", "AZ", "09")):
        classes[ord(span[0]) : ord(span[1]) + 1] = kind
    return classes


_CLASS = _byte_classes()
_CLASSES = int(_CLASS.max()) + 1
FEATURES = _CLASSES**2 + 4


def features(text: str) -> np.ndarray:
    """How a text is put together: the frequencies of neighbouring byte classes, and how words and lines repeat."""
    out = np.zeros(FEATURES, np.float32)
    raw = text.encode()
    if not raw:
        return out
    classes = _CLASS[np.frombuffer(raw, np.uint8)]
    out[:-4] = np.sqrt(np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=_CLASSES**2) / len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    distinct = sum(len(set(words[i : i + STRETCH])) for i in range(0, len(words), STRETCH))
    out[-4:] = 1, distinct / max(1, len(words)), min(len(raw) / max(1, len(words)), 50) / 10, len(set(lines)) / len(lines)
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(((x - self.mean) / self.scale) @ self.weights + self.bias)

    def standardised(self, x: np.ndarray) -> np.ndarray:
        """The features as the model weighs them, and a constant one for its bias."""
        out = np.ones((len(x), FEATURES + 1), np.float32)
        np.subtract(x, self.mean, out=out[:, :-1], casting="same_kind")
        np.divide(out[:, :-1], self.scale, out=out[:, :-1], casting="same_kind")
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Descent:
    """Gradient descent (Adam) on the non-negative unbiased risk with the logistic loss."""

    def __init__(self, weights: np.ndarray, prior: float, rate: float, decay: float = 1e-3):
        self.w, self.prior, self.rate, self.decay = weights.copy(), prior, rate, decay
        self.first, self.second, self.steps = np.zeros_like(weights), np.zeros_like(weights), 0

    def step(self, p: np.ndarray, u: np.ndarray) -> None:
        """Learn from good texts `p` and mixed ones `u`, both standardised."""
        w = self.w.astype(np.float32)  # like the texts, or each product would copy them in double precision
        at_p, at_u = sigmoid((p @ w).astype(float)), sigmoid((u @ w).astype(float))
        slope = lambda x, s: (s.astype(np.float32) @ x).astype(float) / len(x)
        # As negatives, the mixed texts cost log(1 + e^z); the good ones among them are taken out again.
        excess = -np.log1p(-at_u + 1e-12).mean() + self.prior * np.log1p(-at_p + 1e-12).mean()
        negative = slope(u, at_u) - self.prior * slope(p, at_p)
        gradient = self.prior * slope(p, at_p - 1) + negative if excess >= 0 else -negative
        gradient[:-1] += self.decay * self.w[:-1]
        self.steps += 1
        self.first, self.second = 0.9 * self.first + 0.1 * gradient, 0.999 * self.second + 0.001 * gradient**2
        self.w -= self.rate * (self.first / (1 - 0.9**self.steps)) / (np.sqrt(self.second / (1 - 0.999**self.steps)) + 1e-8)


def minimise_risk(positive: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600) -> QualityModel:
    """Fit to texts that are all here."""
    mean, squares = (sum(part(x) for x in (positive, mixed)) / (len(positive) + len(mixed)) for part in (
        lambda x: x.sum(0, dtype=float), lambda x: np.einsum("ij,ij->j", x, x, dtype=float, casting="same_kind")))
    start = QualityModel(mean, np.sqrt(np.maximum(squares - mean**2, 0)) + 0.02, np.zeros(FEATURES), 0.0, prior)
    p, u = start.standardised(positive), start.standardised(mixed)
    descent = Descent(np.zeros(FEATURES + 1), prior, rate=0.02)
    for _ in range(steps):
        descent.step(p, u)
    return replace(start, weights=descent.w[:-1], bias=float(descent.w[-1]))


def _sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most `rows` ids, the same ones at every run."""
    return ids.distinct().orderBy(F.xxhash64("__id"), "__id").limit(rows)


def _features_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or "").tobytes() for t in texts], pa.binary())

    chosen = docs.join(F.broadcast(ids), docs[id_col] == ids["__id"]).select(packed(F.col(text_col)).alias("x"))
    rows = [np.frombuffer(r["x"], np.float32) for r in chosen.collect()]
    return np.stack(rows) if rows else np.zeros((0, FEATURES), np.float32)


def learn_on(docs: DataFrame, text_col: str, model: QualityModel, positive: np.ndarray) -> QualityModel:
    """The model after every text of `docs` has taken part, BATCH at a time."""
    good, start = model.standardised(positive).astype(np.float16), np.append(model.weights, model.bias)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        descent, seen, rng = Descent(start, model.prior, rate=1e-3), 0, np.random.default_rng(0)
        for batch in batches:
            texts = batch.column(0)
            for first in range(0, len(texts), BATCH):
                mixed = model.standardised(np.stack([features(t.as_py() or "") for t in texts[first : first + BATCH]]))
                descent.step(good[rng.integers(0, len(good), BATCH)].astype(np.float32), mixed)
                seen += len(mixed)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 2)), pa.array(np.append(descent.w, 1) * seen)], ["at", "value"])

    rows = docs.select(text_col).mapInArrow(learn, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(FEATURES + 2)
    sums[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return replace(model, weights=sums[:-2] / sums[-1], bias=float(sums[-2] / sums[-1]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_rows: int = 4000, prior: float | None = None,
) -> QualityModel:
    """Learn from `labels` (id, label 1 for trusted good texts) and from the texts of all documents, listed there or not.

    At most `sample_rows` trusted texts are used, and as many of all documents
    for the first model; the bound keeps what is sent to the driver under 70
    MB. Every document takes part in what follows. `prior`, the share of good
    texts in web text, is estimated from all labelled rows unless given. Rows with a null id or label are ignored, repeated rows of documents
    count again. Without any good text, or any document, the model scores every
    text at the prior (0.5 if there are no labels at all).
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("label")).where(F.col("__id").isNotNull() & F.col("label").isNotNull())
    if prior is None:
        prior = known.agg(F.avg(F.col("label").cast("double"))).head()[0]
        prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    web = docs.select(F.col(id_col).alias("__id")).where(F.col("__id").isNotNull())
    positive = _features_of(docs, _sample(known.where("label = 1").select("__id"), sample_rows), id_col, text_col)
    sample = _features_of(docs, _sample(web, sample_rows), id_col, text_col)
    if not len(positive) or not len(sample):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(prior / (1 - prior))), prior)
    return learn_on(docs, text_col, minimise_risk(positive, sample, prior), positive)


def quality_score(text: Column, model: QualityModel) -> Column:
    """double: how likely each text is good, 0 to 1; null counts as the empty text, which gets a score too."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for start in range(0, len(texts), 500):
            out.append(model.score(np.stack([features(t.as_py() or "") for t in texts[start : start + 500]])))
        return pa.array(np.concatenate(out))

    return scores(text)
