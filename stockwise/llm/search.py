"""Exact top-k search by BM25 with block-max pruning.

All documents are indexed once, in small parts that are stored and serve every pass over the
queries. A task searches several parts together, as a shard. Scores use statistics of the
whole collection, so the best of all shards merge to the exact answer. Within a shard, a query adds up the postings of its rare terms. For
frequent terms it first takes the most that they give in each block of documents. Blocks
where no sum of both can reach the query's k-th best score so far are skipped; the rest are
scored, many queries at a time, and only the documents that can be among the best are
scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from stockwise.llm.tables import LOWEST_ID, read_table, stored

K1, B = 1.2, 0.75
# Parts are stored as single rows, so they are small; a shard takes parts until it holds so many documents or postings.
PART_DOCS, PART_CHARS = 1024, 1 << 22
SHARD_DOCS, SHARD_POSTINGS, SMALL_REST = 8192, 1 << 22, 0.25
BLOCK = 16
# A term is frequent in a shard if it occurs in one of so many documents.
FREQUENT = 24
# Bound on the query terms sent to all tasks at once; more queries run in several passes.
PASS_TERMS = 4_000_000
# Searching one in so many documents first gives each query a score that its k-th best can't fall below.
FIRST_LOOK = 8
# Queries run together on a shard, and the error that their rough scores may have.
TOGETHER, SLACK = 64, 1e-2
# Blocks are only skipped if fewer than this share of them is left.
MOSTLY = 0.6
SEPARATORS = bytes(32 if i < 128 and not chr(i).isalnum() and chr(i) != "_" else i for i in range(256))
HITS = "query_id long, doc_id long, score double"
# A part: its documents and their lengths; its words joined, and for each the length in bytes and in how many documents
# it occurs (int32); for every posting, in the order of words, the document's place (uint16) and the count (int32).
INDEX = "docs array<long>, lengths array<long>, words binary, widths binary, sizes binary, places binary, counts binary"
# Rows of an index are large, so a writer looks at what it holds after each of them.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1", "parquet.block.size": str(1 << 25)}


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in lower case: runs of characters other than ASCII marks and white space."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


@dataclass
class Queries:
    """Queries as ranges of ``terms``, which are places in ``vocabulary``; ``floor`` bounds each k-th best score from below."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array
    weight: np.ndarray
    floor: np.ndarray
    mean_length: float = 1.0


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if len(ids) >= PART_DOCS or chars >= PART_CHARS:
                yield np.array(ids), texts
                ids, texts, chars = [], [], 0
    if ids:
        yield np.array(ids), texts


def _indexed(docs: DataFrame) -> DataFrame:
    """Inverted indexes of the documents, one row per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _parts(batches):
            terms: defaultdict[bytes, int] = defaultdict()
            terms.default_factory = terms.__len__
            found, lengths = [], np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts):
                words = words_of(text)
                lengths[i] = len(words)
                found.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)) * len(texts) + i)
            both, count = np.unique(np.concatenate(found), return_counts=True)
            widths = np.fromiter(map(len, terms), np.int32, len(terms))
            sizes = np.bincount(both // len(texts), minlength=len(terms)).astype(np.int32)
            packed = [widths, sizes, (both % len(texts)).astype(np.uint16), count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([column], pa.list_(pa.int64())) for column in (ids, lengths)), *(pa.array([column]) for column in (b"".join(terms), *(p.tobytes() for p in packed)))],
                ["docs", "lengths", "words", "widths", "sizes", "places", "counts"],
            )

    return docs.mapInArrow(run, INDEX)


Part = dict[str, pa.Scalar]


def _numbers(part: Part, name: str, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(part[name].as_buffer(), kind)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Part]]:
    """Parts of an index in groups that are searched together; a small rest joins the group before it."""
    parts, shares = [], []
    for batch in batches:
        for row in range(batch.num_rows):
            parts.append({name: batch[name][row] for name in batch.schema.names})
            shares.append(max(len(parts[-1]["docs"]) / SHARD_DOCS, _numbers(parts[-1], "sizes").sum() / SHARD_POSTINGS))
            if sum(shares) >= 1 + SMALL_REST:
                full = int(np.searchsorted(np.cumsum(shares), 1)) + 1
                yield parts[:full]
                parts, shares = parts[full:], shares[full:]
    if parts:
        yield parts


def _places_in(vocabulary: pa.Array, parts: list[Part]) -> list[np.ndarray]:
    """The place in ``vocabulary`` of each word of each part, -1 for words that it lacks."""
    widths = [_numbers(part, "widths") for part in parts]
    ends = np.cumsum(np.concatenate([[0], *widths]), dtype=np.int32)
    joined = b"".join(part["words"].as_buffer() for part in parts)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(joined)])
    found = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    return np.split(found, np.cumsum([len(w) for w in widths])[:-1])


class Shard:
    """An inverted index of some documents, with the scores that each query term gives them."""

    def __init__(self, parts: list[Part], queries: Queries) -> None:
        self.ids = np.concatenate([part["docs"].values.to_numpy() for part in parts])
        size, terms = len(self.ids), len(queries.weight)
        places = _places_in(queries.vocabulary, parts)
        self.size = np.zeros(terms, np.int32)
        for part, term in zip(parts, places, strict=True):
            self.size[term[term >= 0]] += _numbers(part, "sizes")[term >= 0]
        self.begin = np.cumsum(self.size, dtype=np.int32) - self.size
        common = np.flatnonzero(self.size * FREQUENT >= max(1, size))
        self.column = np.full(terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.doc, self.score = np.zeros(self.size.sum(), np.uint16), np.zeros(self.size.sum())
        self.full = np.zeros((-(-size // BLOCK) * BLOCK, len(common)))
        free, first = self.begin.copy(), 0
        for part, term in zip(parts, places, strict=True):
            asked, sizes = term >= 0, _numbers(part, "sizes")
            kept, term, sizes = np.repeat(asked, sizes), term[asked], sizes[asked]
            doc, count = _numbers(part, "places", np.uint16)[kept], _numbers(part, "counts")[kept]
            lengths = part["lengths"].values.to_numpy()
            norm = K1 * (1 - B + B * lengths / queries.mean_length)
            score = np.repeat(queries.weight[term], sizes) * count * (K1 + 1) / (count + norm[doc])
            at = np.repeat(free[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(doc))
            self.doc[at], self.score[at] = doc + first, score
            column = np.repeat(self.column[term], sizes)
            dense = column >= 0
            self.full[doc[dense] + first, column[dense]] = score[dense]
            free[term] += sizes
            first += len(lengths)
        self.rough = self.full.astype(np.float32)
        self.most = self.rough.reshape(-1, BLOCK, len(common)).max(axis=1)

    def _rare(self, terms: np.ndarray) -> np.ndarray:
        """What rare terms give each document."""
        begin, sizes = self.begin[terms], self.size[terms]
        at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.doc[at], self.score[at], len(self.full))

    def best(self, queries: list[np.ndarray], floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the k best documents that reach its floor, and their scores; the smaller id comes first on a tie."""
        columns = [self.column[terms] for terms in queries]
        partial = np.stack([self._rare(terms[c < 0]) for terms, c in zip(queries, columns, strict=True)])
        columns = [c[c >= 0] for c in columns]
        asked = np.zeros((self.full.shape[1], len(queries)), np.float32)
        for i, column in enumerate(columns):
            asked[column, i] = 1
        most = partial.reshape(len(queries), -1, BLOCK).max(axis=2) + (self.most @ asked).T + SLACK
        blocks = (most >= floors[:, None]).any(axis=0)
        if blocks.mean() < MOSTLY:
            docs = np.flatnonzero(np.repeat(blocks, BLOCK))
            rough = partial[:, docs] + asked.T @ self.rough[docs].T
        else:  # copying the blocks would take longer than scoring all
            docs = np.arange(len(self.full))
            rough = partial + asked.T @ self.rough.T
        for column, exact, bound, floor in zip(columns, partial, rough, floors, strict=True):
            reached = np.flatnonzero(bound >= max(floor - SLACK, 1e-9))
            if len(reached) > k:
                bound = bound[reached]
                reached = reached[bound >= np.partition(bound, -k)[-k] - 2 * SLACK]
            found = docs[reached]
            score = np.round(exact[found] + self.full[found[:, None], column].sum(axis=1), 9)
            keep = np.lexsort((self.ids[found], -score))[:k]
            keep = keep[score[keep] > 0]
            yield self.ids[found[keep]], score[keep]


def _search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents of every shard for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _shards(batches):
            shard = Shard(parts, queries)
            found = []
            for i in range(0, len(queries.ids), TOGETHER):
                bounds = queries.bounds[i : i + TOGETHER + 1]
                found += shard.best(np.split(queries.terms[bounds[0] : bounds[-1]], bounds[1:-1] - bounds[0]), queries.floor[i : i + TOGETHER], k)
            query = np.repeat(queries.ids, [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate([f[i] for f in found])) for i in range(2))], ["query_id", "doc_id", "score"])

    return index.mapInArrow(run, HITS)


def _frequencies(index: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """In how many documents each word of ``vocabulary`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary), np.int64)
        for parts in _shards(batches):
            for part, term in zip(parts, _places_in(vocabulary, parts), strict=True):
                n[term[term >= 0]] += _numbers(part, "sizes")[term >= 0]
        term = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n[term])], ["term", "n"])

    known = index.select("docs", "words", "widths", "sizes").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(vocabulary))
    found[known["term"].to_numpy()] = known["n"].to_numpy()
    return found


def _collected(rows: DataFrame) -> Queries | None:
    table = rows.select("query_id", "terms").toArrow()
    if not table.num_rows:
        return None
    terms = table["terms"].combine_chunks()
    words = terms.flatten().dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
    size = len(words.dictionary)
    return Queries(
        table["query_id"].to_numpy(), bounds, words.indices.to_numpy(), words.dictionary,
        np.zeros(size), np.zeros(table.num_rows),
    )


@F.arrow_udf(ArrayType(BinaryType()))
def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(words_of(t.as_py()))) for t in texts], pa.list_(pa.binary()))


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id, text``) for each of ``queries`` (``query_id, text``).

    Returns ``query_id, rank, doc_id, score``. A query is the set of all words of its text. A
    query without words, or without a match, has no rows; null texts are empty. Ties go to the
    smaller id. Rows repeating a query id count as one query, the one with the smallest text;
    queries without an id are left out. Rows repeating a document are documents of their own.
    """
    asked = queries.filter("query_id is not null").groupBy(F.col("query_id").cast("long").alias("query_id")).agg(F.min("text").alias("text"))
    # Words are stored before they are looked at: a filter on them would split each text twice, in Python processes of its own.
    asked = stored(asked.select("query_id", _terms("text").alias("terms")), "queries").filter("size(terms) > 0")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    hits = docs.sparkSession.range(0).selectExpr("id as query_id", "id as doc_id", "double(id) as score")
    if passes:
        texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("doc"), "text")
        early = F.pmod(F.xxhash64("doc"), F.lit(FIRST_LOOK)) == 0
        sample = texts.filter(early).repartition(max(1, docs.count() // FIRST_LOOK // SHARD_DOCS))
        index = stored(_indexed(sample).withColumn("early", F.lit(True)).unionByName(_indexed(texts.filter(~early)).withColumn("early", F.lit(False))), "index", LARGE_ROWS)
        size, length = index.agg(F.sum(F.size("docs")), F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)"))).first()
    for i in range(passes):
        rows = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i)
        block = _collected(rows)
        if block is None:
            continue
        found = _frequencies(index, block.vocabulary)
        block.weight = np.log(1 + ((size or 0) - found + 0.5) / (found + 0.5))
        block.mean_length = max(1, length or 0) / max(1, size or 0)
        look = stored(_search(index.filter("early").drop("early"), block, k), "hits")
        kth = _best(look, k).filter(F.col("rank") == k).select("query_id", "score").toPandas()
        floors = dict(zip(kth["query_id"], kth["score"], strict=True))
        block.floor = np.array([floors.get(q, 0.0) for q in block.ids.tolist()])
        hits = hits.unionByName(look).unionByName(stored(_search(index.filter("not early").drop("early"), block, k), "hits"))
    return _best(hits, k).select("query_id", "rank", F.when(F.col("doc_id") != LOWEST_ID, F.col("doc_id")).alias("doc_id"), "score")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every fiftieth document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return top_documents(docs, docs.filter("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"), k=10)
