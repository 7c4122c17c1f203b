"""Near-duplicate embeddings by product quantisation.

Vectors are dealt into coarse cells, and the residual from the cell's centre is coded in
subspaces. A vector is compared with the codes in every cell that can hold a neighbour,
by adding table look-ups, and what the codes cannot rule out is measured exactly. Two
bounds make this lossless: a neighbour across a cell border lies within the link distance
of that border, and a coded distance is wrong by no more than the vector's coding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.tables import read_table, stored

# Bound on the vectors that cell centres and code words are fitted on. All vectors are coded and compared.
FIT_ROWS = 20_000
MAX_CELLS = 1024
SUBSPACE = 8
WORDS = 64
# Coded vectors held in memory at once; a larger cell is split into blocks of about this size.
BLOCK = 4096
QUERY_ROWS = 512
ENTRY = "label int, cell int, block int, query boolean, vec_id long, copies long, embedding array<float>"


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters at most, by k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(x, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def unit(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Quantizer:
    """Cell centres, and for each subspace the code words of residuals."""

    centres: np.ndarray
    words: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, range(SUBSPACE, x.shape[1], SUBSPACE), axis=1)

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Own cell of each unit vector, and which cells can hold a vector within ``reach`` of it."""
        squared = (x**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * x @ self.centres.T
        own = np.argmin(squared, axis=1)
        between = np.sqrt(np.maximum(0, ((self.centres[:, None] - self.centres) ** 2).sum(2)))[own]
        to_border = squared - squared[np.arange(len(x)), own][:, None]
        return own, to_border <= 2 * between * reach + 1e-9

    def encode(self, x: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors in a cell, and the distance of each vector from what its codes stand for."""
        parts = self.parts(x - self.centres[cell])
        codes = np.stack([_nearest(p, w) for p, w in zip(parts, self.words, strict=True)], axis=1)
        wrong = sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(parts, self.words, codes.T, strict=True))
        return codes, np.sqrt(wrong)

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each row of ``x`` from each coded vector of a cell, by table look-up."""
        total = np.zeros((len(x), len(codes)), np.float32)
        for p, w, c in zip(self.parts(x - self.centres[cell]), self.words, codes.T, strict=True):
            table = (p**2).sum(1)[:, None] + (w**2).sum(1) - 2 * p @ w.T
            total += table.astype(np.float32)[:, c]
        return np.sqrt(np.maximum(total, 0))


def fit_quantizer(sample: np.ndarray, rows: int) -> Quantizer:
    """Fit on a sample of unit vectors; the number of cells follows the root of the number of all rows."""
    centres = _centres(sample, min(MAX_CELLS, max(1, len(sample) // 20), max(1, round(math.sqrt(rows) / 8))))
    quantizer = Quantizer(centres, [])
    quantizer.words = [_centres(p, WORDS) for p in quantizer.parts(sample - centres[_nearest(sample, centres)])]
    return quantizer


def _local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a[i]-b[i]`` and the smallest node that each reaches over them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return nodes, nodes[least]


def _links(quantizer: Quantizer, threshold: float, reach: float):
    """Function that compares the queries of each block with its coded vectors."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []  # the coded vectors of a block come before its queries
        block = None
        for batch in batches:
            for now, rows in batch.groupby(["label", "cell", "block", "query"], sort=False):
                if now[:3] != key:
                    key, held, block = now[:3], [], None
                if not now[3]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if block is None:
                    known = pd.concat(held)
                    x = unit(known["embedding"])
                    block = known["vec_id"].to_numpy(), known["copies"].to_numpy(), x, *quantizer.encode(x, key[1])
                ids, copies, x, codes, wrong = block
                for start in range(0, len(rows), QUERY_ROWS):
                    part = rows.iloc[start : start + QUERY_ROWS]
                    query, q = part["vec_id"].to_numpy(), unit(part["embedding"])
                    i, j = np.nonzero(quantizer.distances(q, key[1], codes) <= reach + wrong + 1e-3)
                    cosine = np.concatenate([np.einsum("ij,ij->i", q[a], x[b]) for a, b in _slices(i, j)] or [np.zeros(0)])
                    linked = (cosine >= threshold) & (query[i] != ids[j])
                    if not linked.any():
                        continue
                    i, j = i[linked], j[linked]
                    count = np.bincount(i, copies[j], len(query)).astype(np.int64)
                    node, least = _local_components(query[i], ids[j])
                    yield pd.DataFrame({"vec_id": query, "links": count, "least": query})[count > 0]
                    yield pd.DataFrame({"vec_id": node, "links": 0, "least": least})[node != least]

    return compare


def _slices(i: np.ndarray, j: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(i), size):
        yield i[start : start + size], j[start : start + size]


def linked_classes(distinct: DataFrame, width: int, threshold: float) -> DataFrame:
    """``kind, embedding, n_links, component_id`` of different vectors (``kind, embedding, first_id, copies``) of up to ``width`` components."""
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), F.lit(width) - F.size("embedding")))
    padded = distinct.select(F.col("kind").alias("label"), F.col("first_id").alias("vec_id"), "copies", filled.alias("embedding"))
    sample = padded.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("embedding").toPandas()
    quantizer = fit_quantizer(unit(sample["embedding"]), distinct.count())
    reach = math.sqrt(2 - 2 * threshold)

    def own_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                own, near = quantizer.probes(unit(b["embedding"]), reach)
                yield b.assign(cell=own, probes=[np.flatnonzero(n) for n in near])

    dealt = stored(padded.mapInPandas(own_cell, "label long, vec_id long, copies long, embedding array<float>, cell int, probes array<int>"), "cells")
    blocks = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    entries = dealt.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    entries = entries.select("label", "cell", "block", F.lit(False).alias("query"), "vec_id", "copies", "embedding")
    asked = dealt.drop("cell").withColumn("cell", F.explode("probes")).join(blocks, ["label", "cell"])
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.select("label", "cell", "block", F.lit(True).alias("query"), "vec_id", "copies", "embedding")
    keys = ["label", "cell", "block"]
    found = entries.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "query")

    found = stored(found.mapInPandas(_links(quantizer, threshold, reach), "vec_id long, links long, least long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    return (
        distinct.join(links, F.col("first_id") == F.col("vec_id"), "left")
        .join(component, F.col("first_id") == F.col("node"), "left")
        .select("kind", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )


def near_duplicate_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links of cosine ``threshold`` or more between vectors of the same label and length.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per vector:
    ``vec_id, n_links, component_id, kept``. Equal vectors are compared once, and links are
    counted, not listed. Rows that share an id count as vectors of their own. Vectors with a null
    label, and those that are null, empty, zero, or hold a null or non-finite component, link
    with nothing.
    """
    plain = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # Label and length in one number: only vectors that share both are compared.
    kind = F.when(sound, F.shiftleft(F.col("label").cast("long"), 32) + F.size("embedding"))
    plain = plain.withColumn("kind", kind).drop("label")
    distinct = plain.filter("kind is not null").groupBy("kind", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Lengths up to the same power of two share a quantiser, so there are few, whatever lengths occur.
    width = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("embedding").cast("double")))).cast("int")
    distinct = stored(distinct.withColumn("width", width), "vectors")
    widths = [r.width for r in distinct.select("width").distinct().collect()]
    if not widths:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = reduce(DataFrame.unionByName, [linked_classes(distinct.filter(F.col("width") == w), w, threshold) for w in widths])
    rows = plain.join(classes, ["kind", "embedding"], "left")
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label, at a cosine of 0.98."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), 0.98)
