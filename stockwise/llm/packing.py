"""Best-fit packing of documents into sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open bin that it
fills best. If none has room, a new bin opens, of the length that costs least for each
unit that the piece and the shorter ones still to come can fill. At the end every bin
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.tables import read_table

# Lengths are in UTF-8 bytes unless the caller counts tokens and gives sizes to match.
SIZES = (2048, 4096, 8192, 16384, 32768)
# A unit in the longest sequence costs this share more than one in a very short sequence, for attention.
LENGTH_COST = 0.1
# Pieces packed together; this bounds a task's memory, and more would fill bins hardly better.
POOL = 200_000
PIECES = "doc_id long, piece int, start long, length int, bin_id long, bin_offset int, bin_size int"


def pack(lengths: np.ndarray, sizes: Sequence[int] = SIZES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset in the bin, and final bin size of each piece. No length may exceed the largest size."""
    sizes = np.array(sorted(sizes))
    price = sizes * (1 + LENGTH_COST * sizes / sizes[-1])
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    # Content of the pieces from each place of the order on, and the first place whose piece fits a given room.
    after = np.append(np.cumsum(falling[::-1])[::-1], 0)
    first_fit = len(lengths) - np.searchsorted(falling[::-1], np.arange(sizes[-1] + 1), side="right")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened: list[int] = []
    open_bins: dict[int, list[int]] = defaultdict(list)  # by free room
    rooms = 0  # bit r is set while a bin has room r
    for place, (i, length) in enumerate(zip(order.tolist(), falling.tolist(), strict=True)):
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            rest = sizes - length
            can_fill = np.minimum(rest, after[np.maximum(place + 1, first_fit[np.maximum(rest, 0)])])
            cost = np.where(rest >= 0, price / np.maximum(1, length + can_fill), np.inf)
            chosen, room = len(opened), int(sizes[np.argmin(cost)])
            opened.append(room)
        bins[i], offsets[i] = chosen, opened[chosen] - room
        if room := room - length:
            if not open_bins[room]:
                rooms |= 1 << room
            open_bins[room].append(chosen)
    used = np.bincount(bins, lengths, len(opened))
    return bins, offsets, sizes[np.searchsorted(sizes, used)][bins] if len(opened) else bins


def packed(lengths: DataFrame, sizes: Sequence[int] = SIZES) -> DataFrame:
    """Place every document of ``lengths`` (``doc_id`` and ``length``) in bins.

    Returns one row per piece: ``doc_id, piece, start, length`` (where the piece lies in
    its document), and ``bin_id, bin_offset, bin_size``. A document longer than the largest
    size is cut into pieces of that size and a rest. A document without content takes no
    room in a bin, but has its row. Repeated rows are packed once each. Bins are numbered
    within a run; they are made by one task each, from pieces of its own.
    """
    largest = max(sizes)
    length = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long")
    count = F.greatest(F.lit(1), F.ceil(length / largest)).cast("int")
    pieces = lengths.select("doc_id", length.alias("total"), F.explode(F.sequence(F.lit(0), count - 1)).alias("piece"))
    start = F.col("piece").cast("long") * largest
    pieces = pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(largest), F.col("total") - start).cast("int").alias("length"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 40
        for pool in _pools(batches):
            bins, offsets, size = pack(pool["length"].to_numpy(np.int64), sizes)
            yield pool.assign(bin_id=bins + next_bin, bin_offset=offsets, bin_size=size)
            next_bin += len(pool)

    # Even partitions of Spark's own choice; without them a small input file would make a poor pool.
    return pieces.hint("rebalance").mapInPandas(place, PIECES)


def _pools(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= POOL:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def packed_documents(docs: DataFrame, length: Column | None = None) -> DataFrame:
    """Bins for the texts of ``docs``; ``length`` counts their tokens, by default one for each byte."""
    return packed(docs.select("doc_id", (F.octet_length("text") if length is None else length).alias("length")))


def document_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document goes."""
    return packed_documents(read_table(spark, source_dir, "documents"))
