"""Alignment of two tokenizers over the same texts: which tokens of one stand for which of the other.

Where a token of both vocabularies ends at the same byte, the text can be cut. Cuts are found by
divide and conquer: in each open interval, look up ends of the first tokenizer near the middle
among those of the second by bisection, cut at the first one found there, and go on in both
halves. An interval without a cut is a group of tokens that belong together. Tokens that end
together are linked, and links are counted over all texts, so that the most usual partner of
each token is known.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockwise.llm.tables import read_table, stored

# Texts are encoded in batches of this many bytes, and links are numbered within blocks of this many.
BATCH_BYTES = 1 << 19
BLOCK_BYTES = 2 << 20
KNOWN_LETTERS = 1 << 20
WORD = re.compile(" *[^ ]+| +")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in a byte-level vocabulary: printable bytes for themselves, others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in a JSON file whose ids follow the order of its merges."""

    def __init__(self, content: bytes):
        model, letters = json.loads(content), byte_letters()
        special = {t["id"] for t in model.get("added_tokens", [])}
        vocabulary = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items() if i not in special}
        self.token_bytes = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        ranks = {t: i for i, t in vocabulary.items()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text.

    If no piece has a space after another character, words never share a piece. Each different
    word is then encoded once and remembered until ``KNOWN_LETTERS`` are reached.
    """

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known, self.letters = {}, KNOWN_LETTERS

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.by_word:
            return self.model.encode(texts, num_threads=1)
        if self.letters >= KNOWN_LETTERS:
            self.known, self.letters = {" ": [self.model.piece_to_id("▁")]}, 0
        words = [WORD.findall(" " + t) for t in texts]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        self.letters += sum(map(len, new))
        self.known.update(zip(new, self.model.encode([w[1:] for w in new], num_threads=1), strict=True))
        return [list(chain.from_iterable(map(self.known.__getitem__, w))) for w in words]


def shared_ends(a: np.ndarray, b: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold, found within intervals of ``a``.

    ``a`` and ``b`` are strictly increasing. ``lows`` and ``highs`` bound the open intervals, which
    are all halved at once, so that a batch of texts takes as many steps as its longest one.
    """
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(lows):
        middle = (lows + highs) // 2
        cut, partner = np.full(len(lows), -1), np.full(len(lows), -1)
        looking, step = np.flatnonzero(lows < highs), 0
        while len(looking):
            # The middle first, then one to its right, one to its left, two to its right, and so on.
            at = middle[looking] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (at >= lows[looking]) & (at < highs[looking])
            value = a[np.where(inside, at, 0)]
            place = np.minimum(np.searchsorted(b, value), len(b) - 1)
            hit = inside & (b[place] == value)
            cut[looking[hit]], partner[looking[hit]] = at[hit], place[hit]
            step += 1
            looking = looking[~hit & (step // 2 <= (highs - lows)[looking] // 2 + 1)]
        halved = cut >= 0
        found_a.append(cut[halved])
        found_b.append(partner[halved])
        lows, highs = np.concatenate([lows[halved], cut[halved] + 1]), np.concatenate([cut[halved], highs[halved]])
        lows, highs = lows[lows < highs], highs[lows < highs]
    order = np.argsort(found := np.concatenate(found_a))
    return found[order], np.concatenate(found_b)[order]


@dataclass
class Aligned:
    """Texts of a batch: token numbers, groups and links of each. ``pairs`` names a link by both ids in one number."""

    counts: np.ndarray
    digests: list[str]
    pairs: np.ndarray


class Aligner:
    """Aligns batches of texts under two tokenizers given as file contents."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.sides = [ByteTokenizer(byte_file), PieceTokenizer(piece_file)]
        self.lengths = [np.array([len(t) for t in s.token_bytes]) for s in self.sides]
        # Written ids: those of the first side before a comma or bar, of the second before a comma or semicolon.
        self.first = len(self.lengths[0])
        self.written = [b"%d%s" % (i, mark) for n, marks in zip(map(len, self.lengths), (b",|", b",;"), strict=True)
                        for mark in (marks[:1], marks[1:]) for i in range(n)]

    def tokens(self, side: int, texts: list[str]) -> list[list[int]]:
        """Ids of each text; none for a text that the tokens don't spell byte by byte."""
        if not texts:
            return []
        spelled = self.sides[side].token_bytes
        return [ids if b"".join([spelled[i] for i in ids]) == b" " + text.encode() else []
                for ids, text in zip(self.sides[side].encode(texts), texts, strict=True)]

    def align(self, texts: list[str | None]) -> Aligned:
        counts, digests = np.zeros((len(texts), 3), np.int64), [""] * len(texts)
        given = [i for i, t in enumerate(texts) if t]
        both = [self.tokens(side, [texts[i] for i in given]) for side in (0, 1)]
        kept = [k for k in range(len(given)) if both[0][k] and both[1][k]]
        if not kept:
            return Aligned(counts, digests, np.zeros(0, np.int64))
        sizes = [np.array([len(side[k]) for k in kept]) for side in both]
        a, b = (np.concatenate([np.array(side[k], np.int64) for k in kept]) for side in both)
        ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a, last_b = np.cumsum(sizes[0]), np.cumsum(sizes[1])
        # All texts lie one after the other, and each one's last tokens end together.
        inner = shared_ends(*ends, last_a - sizes[0], last_a - 1)
        cut_a, cut_b = np.sort(np.concatenate([inner[0], last_a - 1])), np.sort(np.concatenate([inner[1], last_b - 1]))
        groups = np.diff(np.searchsorted(cut_a, last_a), prepend=0)

        # Each group is written as its tokens of the first side, then those of the second.
        closing_a, closing_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closing_a[cut_a], closing_b[cut_b] = True, True
        of_a, of_b = np.cumsum(closing_a) - closing_a, np.cumsum(closing_b) - closing_b
        text = np.zeros(len(a) + len(b), np.int64)
        before_b = np.concatenate([[0], cut_b + 1])[of_a]
        text[np.arange(len(a)) + before_b] = a + closing_a * self.first
        text[np.arange(len(b)) + cut_a[of_b] + 1] = 2 * self.first + b + closing_b * len(self.lengths[1])
        edges = np.concatenate([[0], last_a + last_b]).tolist()
        for i, k in enumerate(kept):
            line = b"".join([self.written[t] for t in text[edges[i] : edges[i + 1]].tolist()])
            digests[given[k]] = sha256(line[:-1]).hexdigest()
        counts[[given[k] for k in kept]] = np.column_stack([sizes[0], sizes[1], groups])
        return Aligned(counts, digests, a[cut_a] << 32 | b[cut_b])


# One row per document. ``links`` holds the place of each link among the different pairs of its block; the
# first document of a block also has those ``pairs`` and how often each occurs.
COLUMNS = {"block": pa.int64()} | dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups"], pa.int64())
COLUMNS |= {"digest": pa.string(), "links": pa.binary()} | dict.fromkeys(["pairs", "times"], pa.list_(pa.int64()))
RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@dataclass
class Block:
    """Documents whose links are numbered together, so that each different pair is looked up once for all of them."""

    doc_ids: list[int | None] = field(default_factory=list)
    parts: list[Aligned] = field(default_factory=list)
    size: int = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None], size: int, aligner: Aligner) -> None:
        self.doc_ids += doc_ids
        self.parts.append(aligner.align(texts))
        self.size += size

    def rows(self, number: int) -> pa.RecordBatch:
        pairs, links, times = np.unique(np.concatenate([p.pairs for p in self.parts]), return_inverse=True, return_counts=True)
        counts = np.concatenate([p.counts for p in self.parts])
        digests = [d for p in self.parts for d in p.digests]
        links = [part.tobytes() for part in np.split(links.astype(np.int32), np.cumsum(counts[:-1, 2]))]
        others = [None] * (len(counts) - 1)
        values = [[number] * len(counts), self.doc_ids, *counts.T, digests, links, [pairs, *others], [times, *others]]
        columns = [pa.array(v, t) for v, t in zip(values, COLUMNS.values(), strict=True)]
        return pa.RecordBatch.from_arrays(columns, list(COLUMNS))


def aligned_documents(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Align all texts; one row per document, with the columns of ``COLUMNS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(byte_file, piece_file), Block()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_BYTES:
                    block.add(ids, texts, size, aligner)
                    ids, texts, size = [], [], 0
                if block.size >= BLOCK_BYTES:
                    yield block.rows(number)
                    block, number = Block(), number + 1
            if ids:
                block.add(ids, texts, size, aligner)
        if block.parts:
            yield block.rows(number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(pa.schema(COLUMNS)))


def alignment(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """How the tokens of two tokenizers align in each document (``doc_id, text``).

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens under
    each tokenizer, groups and links; links to the partner that the second tokenizer's token has most
    often over all documents (ties included); the sum of all links' counts; and a digest of
    the groups' ids. Texts that are null, empty or not spelled exactly by the tokens have zeros and
    an empty digest. Rows that share an id stay apart.
    """
    aligned = stored(aligned_documents(docs, byte_file, piece_file), "aligned")
    pairs = aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p"))
    pairs = pairs.select("block", "place", "p.*")
    counts = pairs.groupBy("pairs").agg(F.sum("times").alias("total"))
    counts = stored(counts.withColumn("b", F.col("pairs").bitwiseAND((1 << 32) - 1)), "links")
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    counts = counts.join(most, "b").select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    known = pairs.join(counts, "pairs").select(F.col("block").alias("of"), "place", "total", "best")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        """The results of one block's documents, given the counts of its pairs."""
        links = np.frombuffer(b"".join(rows["links"].to_pylist()), np.int32)
        ends = np.concatenate([[0], np.cumsum(rows["n_groups"].to_numpy())])
        sums = []
        for name in ("best", "total"):
            values = np.zeros(len(known), np.int64)
            values[known["place"].to_numpy()] = known[name].to_numpy()
            sums.append(np.diff(np.concatenate([[0], np.cumsum(values[links])])[ends]))
        columns = [rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
        return pa.table([*columns, *map(pa.array, sums), rows["digest"]], RESULT)

    schema = ", ".join(f"{c} {'string' if c == RESULT[-1] else 'long'}" for c in RESULT)
    return aligned.drop("pairs", "times").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over the documents of a folder.

    The vocabulary files are read once, from ``tokenizer_dir`` or the folder that the environment
    variable ``TOKENIZER_DIR`` names, and sent to the tasks. They have a fixed size of about 2 MB.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return alignment(read_table(spark, source_dir, "documents"), *files)
