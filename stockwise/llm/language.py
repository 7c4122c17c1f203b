"""Language identification by a string kernel over character n-grams.

Two texts are alike as far as the same n-grams of one to three bytes occur in both,
however often: a blended-spectrum presence kernel. A few texts per language serve as
landmarks. Similarity to them (a Nyström approximation of the whole kernel) feeds one
ridge regression per language, and the language with the highest value wins. Scoring
a batch is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.tables import held_out, read_table

# Bounds on the texts a model is fitted on, and on those among them that serve as landmarks, per language.
FIT_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
# Longer texts aren't learned from, so that what is collected has a fixed bound per language. All texts are scored whole.
FIT_BYTES = 50_000
RIDGE = 0.01
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Bytes are compared in 64 classes: letters without case, one for digits, one for white space, one for
# other ASCII marks, and UTF-8 lead and continuation bytes, the latter by their low bits.
CODE = np.full(256, 1, np.int64)
CODE[[9, 10, 11, 12, 13, 32]] = 0
CODE[48:58] = 2
CODE[65:91] = CODE[97:123] = np.arange(3, 29)
CODE[128:192] = 29 + np.arange(64) % 32
CODE[192:] = 61 + np.arange(64) % 3
CODES = 64


def grams_of(text: bytes) -> np.ndarray:
    """Sorted distinct codes of the n-grams of one to three bytes that occur in a text."""
    code = CODE[np.frombuffer(text, np.uint8)]
    seen = np.zeros(CODES + CODES**2 + CODES**3, bool)
    seen[code] = True
    two = code[:-1] * CODES + code[1:]
    seen[CODES + two] = True
    seen[CODES + CODES**2 + two[:-1] * CODES + code[2:]] = True
    return np.flatnonzero(seen)


@dataclass
class LanguageModel:
    """``place`` maps an n-gram code to its column or -1; ``landmarks`` holds their presence by column."""

    languages: list[str]
    place: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """Rows of unit length that mark the n-grams of each text that any landmark has."""
        rows = np.zeros((len(texts), self.landmarks.shape[1]), np.float32)
        for row, text in zip(rows, texts, strict=True):
            found = self.place[grams_of(text)]
            row[found[found >= 0]] = 1
        return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))

    def similarity(self, texts: list[bytes]) -> np.ndarray:
        return np.concatenate([self.presence(texts[i : i + 512]) @ self.landmarks.T for i in range(0, len(texts), 512)])


def fit(texts: list[bytes], languages: list[str], landmarks: list[int]) -> LanguageModel | None:
    """Fit from texts, their languages, and the positions of the landmarks; None without any text."""
    if not texts:
        return None
    names = sorted(set(languages))
    grams = [grams_of(texts[i]) for i in landmarks]
    known = np.unique(np.concatenate(grams))
    place = np.full(CODES + CODES**2 + CODES**3, -1, np.int32)
    place[known] = np.arange(len(known))
    model = LanguageModel(names, place, np.zeros((len(landmarks), len(known)), np.float32), np.zeros(0))
    model.landmarks = model.presence([texts[i] for i in landmarks])
    # Nyström features: similarity to the landmarks times the inverse root of their own similarity matrix.
    value, vector = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(float))
    root = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
    x = model.similarity(texts) @ root
    y = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language's rows count as much in total as any other's.
    share = 1 / np.array([languages.count(n) for n in names])[[names.index(n) for n in languages]]
    solved = np.linalg.solve((x * share[:, None]).T @ x + RIDGE * np.eye(x.shape[1]), (x * share[:, None]).T @ y)
    model.weights = (root @ solved).astype(np.float32)
    return model


def fit_languages(
    docs: DataFrame, per_language: int = FIT_PER_LANGUAGE, landmarks: int = LANDMARKS_PER_LANGUAGE
) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language in ``docs`` (``doc_id, text, lang``), chosen by hash of id.

    Rows without an id, language or letter, and texts above ``FIT_BYTES``, are left out. Of rows that
    share an id and a language the least text counts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    docs = docs.filter((F.octet_length("text") <= FIT_BYTES) & F.col("text").rlike(r"\p{L}"))
    chosen = docs.filter("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
    chosen = chosen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = rows.groupBy("lang", "rank").agg(F.min("text").cast("binary").alias("text")).orderBy("lang", "rank").toPandas()
    texts, languages = [bytes(t) for t in rows["text"]], rows["lang"].tolist()
    marks = rows.groupby("lang").head(landmarks).index.tolist()
    return fit(texts, languages, marks)


def predicted_language(text: str, model: LanguageModel | None) -> Column:
    """Struct ``lang_pred, score`` for a text column, read from whole texts.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there was nothing to learn from. The score is the margin of the winner, from 0 to 1.
    """

    @F.arrow_udf("lang_pred string, score double")
    def of(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model else []
        if known:
            values = model.similarity([texts[i].encode("utf-8", "surrogatepass") for i in known]) @ model.weights
            scores[known] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
            for i, best in zip(known, values.argmax(axis=1), strict=True):
                names[i] = model.languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return of(F.col(text))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    Every fourth id by hash is held out of the fit. A text that is null or has no letter is ``und``.
    """
    docs = read_table(spark, source_dir, "documents")
    out = held_out("doc_id", 4, 2)
    model = fit_languages(docs.filter(~out))
    return docs.select("doc_id", out.alias("held_out"), predicted_language("text", model).alias("p")).select("doc_id", "held_out", "p.*")
