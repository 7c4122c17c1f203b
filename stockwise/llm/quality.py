"""Document quality by a generalised additive model with pairwise interactions.

The score of a document is a sum of table look-ups: one table per feature, and one
per chosen pair of features. The tables are learned by cyclic boosting: in turn,
each feature (later each pair) gets a shallow tree fitted to what the model still
gets wrong, and the tree is added to the feature's table at a small rate. Scoring
is then one vectorised addition per table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.tables import held_out, read_table

FEATURES = (
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_neighbours", "upper_share", "digit_share",
    "space_share", "symbol_share", "stop_share", "wide_share", "line_length", "bare_symbol_words", "longest_repeat",
)
# Byte classes: 0 lower-case letter, 1 upper case, 2 digit, 3 white space, 4 sentence mark, 5 other symbol, 6 non-ASCII.
BYTE_CLASS = np.full(256, 5, np.uint8)
BYTE_CLASS[97:123], BYTE_CLASS[65:91], BYTE_CLASS[48:58], BYTE_CLASS[128:] = 0, 1, 2, 6
BYTE_CLASS[list(b"\t\n\r\x0b\x0c ")] = 3
BYTE_CLASS[list(b".,;:?'\"-()")] = 4

# Upper bound on the labelled rows that a model is fitted on; their features are all the driver gets.
FIT_ROWS = 20_000
BINS = 48
PAIR_BINS = 8
PAIRS = 6
ROUNDS, PAIR_ROUNDS = 120, 40
RATE = 0.15
RIDGE = 2.0


def features_of(text: bytes | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``; an empty text is all zeros."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, count = len(text), len(words)
    lower, upper, digit, space, stop, symbol, wide = np.bincount(
        BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=7
    ).tolist()
    letters = max(1, lower + upper + wide)
    same, run, longest, before = 0, 1, 1, b""
    for word in words:
        if word == before:
            same, run = same + 1, run + 1
            longest = max(longest, run)
        else:
            run, before = 1, word
    return [
        np.log1p(size), np.log1p(count), size / count, len(set(words)) / count**0.8, same / count, upper / letters, digit / size,
        space / size, symbol / count, stop / count, wide / letters, np.log1p(size / (1 + text.count(b"\n"))),
        sum(len(w) == 1 and not w.isalnum() and w < b"\x80" for w in words) / count, np.log(longest),
    ]


def features(text: str) -> Column:
    """Array column of the features of a text column."""

    @F.arrow_udf("array<float>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(t.as_py()) for t in texts], pa.list_(pa.float32()))

    return of(F.col(text).cast("binary"))


@dataclass
class AdditiveModel:
    """Cut points and score tables; ``pairs`` holds (feature, feature, table over their coarse bins)."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a feature matrix."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], x[:, j])]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]).astype(np.float32))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value of each bin under a tree of the given depth on one ordered feature's bins."""
    g, w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + RIDGE) + (g - left_g) ** 2 / (w - left_w + RIDGE)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g * g / (w + RIDGE) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), g / (w + RIDGE))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of a two-feature grid cut once along each feature, and the gain of the best such cut."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight)]
    best, values = -1.0, np.zeros_like(gradient)
    for a in range(1, gradient.shape[0]):
        for b in range(1, gradient.shape[1]):
            quarter = [
                np.array([[s[a, b], s[a, -1] - s[a, b]], [s[-1, b] - s[a, b], s[-1, -1] - s[a, -1] - s[-1, b] + s[a, b]]])
                for s in sums
            ]
            gain = float((quarter[0] ** 2 / (quarter[1] + RIDGE)).sum())
            if gain > best:
                best, leaf = gain, quarter[0] / (quarter[1] + RIDGE)
                values = leaf[
                    (np.arange(gradient.shape[0]) >= a).astype(int)[:, None], (np.arange(gradient.shape[1]) >= b).astype(int)[None, :]
                ]
    return values, best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from a feature matrix and 0/1 labels. Without rows every score is 0.5."""
    if not len(x):
        none = [np.zeros(0, np.float32)] * len(FEATURES)
        return AdditiveModel(0.0, none, [np.zeros(1)] * len(FEATURES), none, [])
    share = (y.sum() + 1) / (len(y) + 2)
    total = np.full(len(y), np.log(share / (1 - share)))
    model = AdditiveModel(float(total[0]), [_cuts(c, BINS) for c in x.T], [], [_cuts(c, PAIR_BINS) for c in x.T], [])
    fine = [np.searchsorted(c, v) for c, v in zip(model.cuts, x.T, strict=True)]
    coarse = [np.searchsorted(c, v) for c, v in zip(model.coarse, x.T, strict=True)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for bins, table in zip(fine, model.tables, strict=True):
            g, w = residual()
            step = RATE * _tree(np.bincount(bins, g, len(table)), np.bincount(bins, w, len(table)), 2)
            table += step
            total += step[bins]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        g, w = residual()
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, w))

    pairs = [(i, j) for i in range(x.shape[1]) for j in range(i) if len(model.coarse[i]) and len(model.coarse[j])]
    pairs = sorted(pairs, key=lambda p: -_pair_tree(*grid(*p))[1])[:PAIRS]
    model.pairs = [(i, j, np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1))) for i, j in pairs]
    for _ in range(PAIR_ROUNDS):
        for i, j, table in model.pairs:
            step = RATE * _pair_tree(*grid(i, j))[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are left out). The
    bound keeps the joined label side and the collected features small at any size.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("x"), "label")
    rows = rows.toPandas()
    return fit(np.array(rows["x"].tolist(), np.float32).reshape(len(rows), len(FEATURES)), rows["label"].to_numpy(float))


def quality_score(text: str, model: AdditiveModel) -> Column:
    """Probability that a text is of good quality, read from its whole length."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        x = np.array([features_of(t.as_py()) for t in texts], np.float32).reshape(len(texts), len(FEATURES))
        return pa.array(model.score(x))

    return of(F.col(text).cast("binary"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels open to training; every third id by hash is held out."""
    return labels.filter(~held_out("doc_id", 3, 1))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    Null and empty texts are scored like any other, from all-zero features.
    """
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(docs, training_labels(read_table(spark, source_dir, "labels")))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model, fitted on ``labels``, doesn't reject."""
    model = fit_quality(docs, training_labels(labels))
    return docs.filter(quality_score("text", model) >= 0.5)
