"""Importance resampling: draw documents that look like a target collection.

Every run of one to three words falls into a bucket by its hash. A bucket gains weight as far
as the target texts use it more than the documents do, and a document's weight is the sum of
the gains over its runs. That sum is taken on bits: the document's bucket counts are written as
planes of one bit per bucket (the ones, the twos, the fours ...), the gains as planes for
positive and for negative values, and every pair of planes adds the number of buckets set in
both, times a power of two. All of it is whole numbers, so weights are exact.

Documents are then drawn without replacement in proportion to their weight, by adding noise
that depends only on the seed and the id, and keeping the highest sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.tables import read_table, stored
from stockwise.operators.ordering import with_position

BUCKETS = 10_000
SEED = 42
MIN_WORDS = 20
DRAWN_PERCENT = 5
# Words are runs of digits, letters without case and bytes beyond ASCII; all else separates them.
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_runs(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of one to three words."""
    words = text.translate(SEPARATED).split()
    if not words:
        return 0, np.zeros(0, np.int64)
    # The hash of a run continues that of the run without its last word.
    spaced = b" " + b"\0 ".join(words)
    spaced = spaced.split(b"\0")
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = map(crc32, spaced[2:], two)
    return len(words), np.array([*one, *two, *three], np.int64) % BUCKETS


def text_column(df: DataFrame, text: str) -> F.Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def bucket_totals(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Each task sends one row per bucket, at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(word_runs(value.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    parts = df.select(text_column(df, text).alias("text")).mapInArrow(count, "bucket long, runs long")
    rows = parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy(int)] = rows["runs"]
    return total


def bucket_gains(target: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, rounded down."""
    above = (target + 1).astype(object) * int(own.sum() + BUCKETS)
    below = (own + 1).astype(object) * int(target.sum() + BUCKETS)
    return np.floor(1000 * np.log((above / below).astype(float))).astype(np.int64)


def planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of every value, packed into words of 64 buckets."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    flat = (values[None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    return np.packbits(np.pad(flat, ((0, 0), (0, -len(values) % 64))), axis=1).view(np.uint64)


class GainPlanes:
    """Bit planes of the positive and the negative gains, ready to weigh documents."""

    def __init__(self, gains: np.ndarray):
        up, down = planes(np.maximum(gains, 0)), planes(np.maximum(-gains, 0))
        self.bits = np.concatenate([up, down])
        self.worth = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))])

    def weight(self, buckets: np.ndarray) -> int:
        """Sum of the gains of a document's runs."""
        total = 0
        for k, plane in enumerate(planes(np.bincount(buckets, minlength=BUCKETS))):
            total += int(np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) @ self.worth) << k
        return total


def weighed(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; a text without words weighs 0."""
    model = GainPlanes(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, weights = [], [], []
            for value in batch.column(1):
                n, buckets = word_runs(value.as_py())
                words.append(n)
                runs.append(len(buckets))
                weights.append(model.weight(buckets) if n else 0)
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (words, runs, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_column(docs, text).alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
              seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: every document, with the drawn ones numbered from the highest score.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Of the documents with at
    least ``min_words`` words, ``percent`` percent are drawn; ties go to the smaller id, and
    a null id comes last. All others have a null rank. Rows that share an id are weighed and
    drawn on their own, with equal noise. Null texts count as empty, and an empty target
    favours what the documents hold least.
    """
    # Sorting reads its input twice, so the weights are stored first.
    rows = stored(weighed(docs, bucket_gains(bucket_totals(target), bucket_totals(docs))), "weighed")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn.cast("double") + 0.5) / 4294967296.0)))
    rows = rows.withColumn("score", F.col("weight") + noise.cast("long")).withColumn("open", F.col("n_words") >= min_words)
    placed = with_position(rows, [F.desc("open"), F.desc("score"), F.asc_nulls_last("doc_id")])
    # Open documents come first, so a position up to the number to draw is a rank.
    most = placed.agg(F.floor(F.count_if("open") * percent / 100).alias("most"))
    rank = F.when(F.col("open") & (F.col("position") <= F.col("most")), F.col("position"))
    return placed.join(F.broadcast(most)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a folder, with those drawn to resemble its benchmark texts ranked."""
    return resampled(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
