"""Toxicity by a subsequence string kernel, a support vector machine and Nyström landmarks.

Two phrases are alike as far as the same four letters occur in both in the same order, also
with other characters between them; each character between counts less. So an insult keeps
most of its likeness to others when characters are inserted or its ending changes. Phrases of
labelled sentences serve as landmarks: similarity to them (a Nyström approximation of the
whole kernel) feeds a linear support vector machine. As the kernel is a product of feature
counts, landmarks and machine fold into one weight per four letters, and a text of any length
is scored in one pass over its bytes. A text is as toxic as its worst phrase.

Labels belong to documents, so which sentence of a toxic document earned its label is learned
too: each round picks the phrases that are worse than clean texts have, and fits a new machine to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.tables import byte_spans, held_out, read_table

# Bounds on what a model is fitted on: labelled texts of each label, and the bytes of such a text.
FIT_PER_LABEL = 2500
FIT_BYTES = 12_000
LANDMARKS = 600
FIT_ROUNDS = 3
# Phrases per clean text in the fit: its worst ones and some at random. A toxic text gives its worst one, and
# up to WORST that score above the worst ones of this share of the clean texts.
HARD, RANDOM, WORST = 3, 3, 12
CLEAN_SHARE = 0.98
PENALTY = 30.0

# Letters are compared without case. Digits and marks often written for a letter count as that letter, white
# space and the edges of a text are 0, and 28 to 31 stand for letters beyond ASCII. Bytes in class DROPPED are
# left out: other marks, and UTF-8 lead bytes, as the byte after them tells most letters apart.
LETTERS, DROPPED = 32, 255
CLASS = np.full(256, DROPPED, np.uint8)
CLASS[[9, 10, 11, 12, 13, 32]] = 0
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
for mark, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    CLASS[ord(mark)] = CLASS[ord(letter)]
CLASS[128:192] = 28 + np.arange(64) % 4

# Characters skipped after the first, second and third letter of a subsequence; each skipped one halves its weight.
GAPS = [(a, b, c) for a in range(2) for b in range(2) for c in range(2)] + [(2, 0, 0), (0, 2, 0), (0, 0, 2)]
DECAY = 0.5
# A phrase is what starts within this many characters; its subsequences end within EDGE more.
PHRASE, EDGE = 8, 6
BLOCK = 1 << 20


def classes(data: np.ndarray) -> np.ndarray:
    """Letter classes of a text's bytes, with white space around them."""
    kept = CLASS[data]
    return np.concatenate([[0], kept[kept != DROPPED], np.zeros(PHRASE + EDGE, np.uint8)]).astype(np.int32)


def subsequences(code: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each gap pattern, its weight and the key of the four letters that start at each place of the last axis."""
    n = code.shape[-1] - EDGE
    pairs = [code[..., : -1 - gap] * LETTERS + code[..., 1 + gap :] for gap in range(3)]
    for a, b, c in GAPS:
        yield DECAY ** (a + b + c), pairs[a][..., :n] * LETTERS**2 + pairs[c][..., a + b + 2 : a + b + 2 + n]


def phrase_scores(code: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of the phrase that starts at each letter: the sum over its subsequences."""
    value = np.zeros(len(code) - EDGE, np.float32)
    for share, key in subsequences(code):
        value += np.float32(share) * weights[key]
    total = np.concatenate([[0.0], np.cumsum(value, dtype=float)])
    return total[PHRASE:] - total[:-PHRASE]


def worst_phrase(text: np.ndarray, weights: np.ndarray) -> float:
    """Highest phrase score of a text's bytes, read in blocks that overlap by more than a phrase."""
    starts = range(0, max(1, len(text)), BLOCK)
    return float(max(phrase_scores(classes(text[s : s + BLOCK + 64]), weights).max() for s in starts))


def kernel_rows(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse kernel features of phrases (rows of letter classes) as flat arrays: row, key, value."""
    found = list(subsequences(phrases))
    key = np.stack([k for _, k in found], axis=1)
    value = np.broadcast_to(np.array([s for s, _ in found])[:, None], key.shape)
    row = np.broadcast_to(np.arange(len(phrases))[:, None, None], key.shape)
    return row.ravel(), key.ravel(), value.ravel()


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights, then the bias, of the machine with squared hinge loss, by Newton steps on the rows within the margin."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(30):
        part = x[inside] * np.sqrt(cost[inside, None]).astype(np.float32)
        w = np.linalg.solve(keep + part.T @ part, part.T @ (np.sqrt(cost) * y)[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


@dataclass
class ToxicityModel:
    """``weights`` has one value per four letters; a text's worst phrase is turned into a probability by a line."""

    weights: np.ndarray
    slope: float
    middle: float

    def score(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text, given all their bytes and boundaries."""
        worst = np.array([worst_phrase(data[a:b], self.weights) for a, b in zip(starts[:-1], starts[1:], strict=True)])
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -30, 30)))


def document_odds(codes: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """First weights: how much more often toxic texts hold the four letters than clean ones, as log odds."""
    held = np.ones((2, LETTERS**4), np.float32)
    for code, label in zip(codes, y, strict=True):
        held[int(label), np.unique(next(subsequences(code))[1])] += 1
    total = np.array([(y == 0).sum(), (y == 1).sum()]) + 2
    # Letters that few texts hold say little, so their odds are drawn to zero.
    odds = np.log(held[1] / total[1]) - np.log(held[0] / total[0])
    return (odds * (1 - 1 / np.sqrt(held.sum(axis=0) - 1))).astype(np.float32)


def fit(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Learn from texts and their labels. Without texts of both labels every score is the share of toxic ones."""
    y = np.array(labels, int)
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(LETTERS**4, np.float32), 1.0, float(np.log(1 / share - 1)))
    codes = [classes(np.frombuffer(t, np.uint8)) for t in texts]
    rng = np.random.default_rng(0)
    weights = document_odds(codes, y)
    for _ in range(FIT_ROUNDS):
        worst = [worst_places(c, weights) for c in codes]
        usual = np.quantile([score[0] for (_, score), label in zip(worst, y, strict=True) if not label], CLEAN_SHARE)
        phrases, marks = [], []
        for code, label, (at, score) in zip(codes, y, worst, strict=True):
            if label:
                at = at[: max(1, int((score > usual).sum()))]
            else:
                at = np.concatenate([at[:HARD], rng.integers(0, len(code) - PHRASE - EDGE, RANDOM)])
            phrases += [code[a : a + PHRASE + EDGE] for a in at]
            marks += [2 * label - 1] * len(at)
        weights = machine(np.array(phrases), np.array(marks, float), rng)
    return ToxicityModel(weights, *calibrated(np.array([phrase_scores(c, weights).max() for c in codes]), y))


def worst_places(code: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the worst phrases of a text start, at most one per phrase length, and their scores, highest first."""
    scores = phrase_scores(code, weights)
    scores = np.pad(scores, (0, -len(scores) % PHRASE), constant_values=-np.inf).reshape(-1, PHRASE)
    top = scores.max(axis=1)
    order = np.argsort(-top)[:WORST]
    return order * PHRASE + scores[order].argmax(axis=1), top[order]


def machine(phrases: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the support vector machine on Nyström features and fold it into one weight per four letters."""
    marks = np.concatenate([rng.permutation(np.flatnonzero(y == s))[: LANDMARKS // 2] for s in (1, -1)])
    mark, held_key, held = kernel_rows(phrases[marks])
    order = np.argsort(held_key, kind="stable")
    mark, held_key, held = mark[order], held_key[order], held[order]

    def similarity(part: np.ndarray) -> np.ndarray:
        """Each feature of a phrase meets the landmarks that share it."""
        row, key, value = kernel_rows(part)
        first, last = (np.searchsorted(held_key, key, side) for side in ("left", "right"))
        meets = last - first
        each = np.repeat(np.arange(len(key)), meets)
        at = np.arange(len(each)) - np.repeat(np.cumsum(meets) - meets, meets) + first[each]
        near = np.bincount(row[each] * len(marks) + mark[at], value[each] * held[at], len(part) * len(marks))
        return near.reshape(len(part), len(marks))

    size, vector = np.linalg.eigh(similarity(phrases[marks]))
    kept = size > 1e-4 * size[-1]
    basis = vector[:, kept] / np.sqrt(size[kept])
    x = np.concatenate([(similarity(phrases[i : i + 512]) @ basis).astype(np.float32) for i in range(0, len(phrases), 512)])
    share = basis @ support_vectors(x, y, PENALTY / np.where(y > 0, (y > 0).sum(), (y < 0).sum()))[:-1]
    return np.bincount(held_key, held * share[mark], LETTERS**4).astype(np.float32)


def calibrated(worst: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve: the cut that errs least, in the middle of the gap around it."""
    order = np.argsort(worst)
    value, label = worst[order], y[order]
    wrong = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    cut = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[value[0] - 1], value, [value[-1] + 1]])
    best = cut[np.argmax(edges[cut + 1] - edges[cut])]
    spread = max(1e-6, float(worst[y == 1].mean() - worst[y == 0].mean()))
    return 8 / spread, float((edges[best] + edges[best + 1]) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = FIT_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out). Texts above ``FIT_BYTES``
    aren't used, as they say little about which of their sentences earned the label; so the texts that
    are collected have a fixed bound. Of documents that share an id, the smallest text counts.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = [marked.filter(F.col("label") == label).orderBy(*order).limit(per_label) for label in (0, 1)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.filter(F.length("text") <= FIT_BYTES).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy(*order).toPandas()
    return fit([bytes(t) for t in rows["text"]], rows["label"].tolist())


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, read from its whole length; null counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(*byte_spans(texts)), pa.float64())

    return of(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Every fifth id by hash is held out of the fit. Null and empty texts are scored like
    any other; they hold no insult, so their score is low.
    """
    docs = read_table(spark, source_dir, "documents")
    out = held_out("doc_id", 5, 0)
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels").filter(~out))
    scored = docs.select("doc_id", out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
