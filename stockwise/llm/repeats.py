"""Removal of repeated passages by distributed suffix sorting.

A byte goes if it lies in a string of a given length that also starts earlier, in the same
document or in one with a smaller id. Suffixes are sorted with a difference cover: two of
every three positions are sampled and sorted by triples of words, then by triples of the
names these got; the remaining third is merged in, and neighbours in the order that share
a long enough prefix are repeats.

To sort only where something can repeat, and in many independent parts, every start is
first assigned to an anchor: the short string with the least hash within the long one. Equal strings
have equal anchors at the same place. So a start can only repeat one with the same
anchor, anchors that occur once drop out, and so do anchors whose surroundings are all
equal: there, everything but the first occurrence is a repeat. An anchor with very many
different surroundings is split further, by the long string at each start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.tables import DOC_KEY, LOWEST_ID, TEXT_KEY, byte_spans, read_table, stored, with_keys

LENGTH = 100
ANCHOR = 48
# Bytes worked on at once in a task: texts in which anchors are looked for, and surroundings that are sorted.
SLICE, SORTED = 1 << 19, 1 << 17
# An anchor with more different surroundings is split by start, and equal starts over so many groups of documents.
CROWDED, GROUPS = 1024, 64
# The place of a run of starts in a document: its first start, and in the low bits the number of further
# starts. The last number marks a run known to be repeated.
WIDTH_BITS, SETTLED = 8, 255
# A document is named by its id and, as ids may repeat, the whole hash of its text.
RUNS = "anchor long, context long, doc long, part long, place long"
SPANS = "doc long, part long, start long, end long"
# Spans of starts from split anchors have the anchor and the hash of their string; the earliest of these is no repeat.
FOUND = f"{SPANS}, anchor long, own long"
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(count: int, base: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class RunFinder:
    """Finds the anchors of a slice of text, with the starts that belong to each."""

    def __init__(self, length: int) -> None:
        self.length, self.window = length, length - ANCHOR + 1
        values = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), np.uint64)
        self.value, self.other = values
        size = 2 * SLICE + 4 * length
        self.up = _powers(size, MULTIPLIERS[0])
        self.down = _powers(size, pow(MULTIPLIERS[0], -1, 1 << 64))

    def anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the anchor-sized string at each place, and for each start the place of its anchor."""
        base, size, hashed = MULTIPLIERS[1], 1, self.value[data]
        sums = {1: hashed}
        while size * 2 <= ANCHOR:
            hashed = hashed[:-size] * np.uint64(pow(base, size, 1 << 64)) + hashed[size:]
            size *= 2
            sums[size] = hashed
        rest = ANCHOR - size
        if rest:
            hashed = hashed[: len(data) - ANCHOR + 1] * np.uint64(pow(base, rest, 1 << 64)) + sums[rest][size : size + len(data) - ANCHOR + 1]
        hashed = _mixed(hashed)
        # The low bits hold the place, so the least value of a window names its first least hash.
        bits = np.uint64((1 << int(len(data)).bit_length()) - 1)
        least, size = (hashed & ~bits) | np.arange(len(hashed), dtype=np.uint64), 1
        while size * 2 <= self.window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        starts = len(data) - self.length + 1
        least = np.minimum(least[:starts], least[self.window - size : self.window - size + starts])
        return hashed, (least & bits).astype(np.int64)

    def runs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor hash, context hash, row, first start in the row and number of starts of every run."""
        hashed, anchor = self.anchors(data)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
        inside = np.arange(len(anchor)) + self.length <= bounds[1:][row]
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new)
        count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
        # The hash of the bytes from the first start to the end of the last string, whatever their place.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.other[data] * self.up[: len(data)])])
        end = first + count - 1 + self.length
        context = _mixed((sums[end] - sums[first]) * self.down[first] + count.astype(np.uint64))
        return hashed[anchor[first]], context, row[first], first - bounds[row[first]], count


def _pieces(doc: np.ndarray, key: np.ndarray, column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Slices of the texts in the order of their keys: document, key, place of each piece in its text, bytes, bounds.

    A text longer than a slice is cut into pieces that overlap by one start less than ``length``.
    """
    data, bounds = byte_spans(column)
    held, size = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        rows, at, parts = zip(*held, strict=True)
        rows = np.array(rows)
        return doc[rows], key[rows], np.array(at), np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    for i in np.lexsort((key, doc)).tolist():
        for at in range(0, bounds[i + 1] - bounds[i] - length + 1, SLICE):
            part = data[bounds[i] + at : min(bounds[i + 1], bounds[i] + at + SLICE + length - 1)]
            if held and size + len(part) > SLICE + length:
                yield joined()
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield joined()


def find_runs(length: int):
    """Function from documents to runs of starts; repeats within a slice are settled at once and joined."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(length)
        for batch in batches:
            doc, key = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "part"))
            for docs, keys, at, data, bounds in _pieces(doc, key, batch["text"], length):
                anchor, context, row, start, count = finder.runs(data, bounds)
                start += at[row]
                place = (start << WIDTH_BITS) | (count - 1)
                owner, text = docs[row], keys[row]
                both = _mixed(anchor + context * np.uint64(3))
                order = np.argsort(both, kind="stable")
                later = np.concatenate([[False], both[order][1:] == both[order][:-1]])
                first = order[np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))]
                repeat, same = np.zeros(len(order), bool), np.zeros(len(order), bool)
                repeat[order] = later
                same[order] = (owner[order] == owner[first]) & (text[order] == text[first]) & (place[order] == place[first])
                settled = repeat & ~same
                yield _batch(*(x[~repeat] for x in (anchor, context, owner, text, place)))
                row, start, end = row[settled], start[settled], (start + count - 1 + length)[settled]
                if len(row):
                    new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])
                    head = np.flatnonzero(new)
                    place = (start[head] << WIDTH_BITS) | SETTLED
                    owner, text = docs[row[head]], keys[row[head]]
                    # Their anchor only spreads them; the context holds where the run ends.
                    spread = _mixed((owner + text + place).view(np.uint64))
                    yield _batch(spread, end[np.append(head[1:], len(row)) - 1], owner, text, place)

    return find


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], [c.split()[0] for c in RUNS.split(", ")])


def _refined(names: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Names that also tell apart what differs by ``key``; a name is one more than the number of smaller rows.

    ``key`` orders by the old names first.
    """
    order = np.argsort(key)
    key, old = key[order], names[order]
    head = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
    new = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), np.arange(len(key)), 0))
    refined = np.empty_like(names)
    refined[order] = old + new - np.repeat(head, np.diff(np.append(head, len(key))))
    return refined


def _by_triple(names: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Names refined by two more columns of names."""
    if max(c.max() for c in (names, second, third)) < 1 << 21:
        return _refined(names, (names << 42) | (second << 21) | third)
    names = _refined(names, (names << 31) | second)
    return _refined(names, (names << 31) | third)


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """All places of ``data`` in the order of the bytes from there on, by a difference cover of three."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    words = np.zeros(n, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : n + i]
    # Sampled places are those that leave 1 or 2 when divided by three. They are sorted by triples of words, then
    # by triples of the names these got, each of which stands for all the bytes covered so far. Place n is the end.
    word = np.zeros(n + 1, np.int64)
    word[:n] = _refined(np.ones(n, np.int64), words)
    sample = np.flatnonzero(np.arange(n) % 3)
    names, rank, covered, tied = _refined(np.ones(len(sample), np.int64), words[sample]), word, 8, np.arange(len(sample))
    while len(tied):
        places = sample[tied]
        second, third = (rank[np.minimum(places + covered * i, n)] for i in (1, 2))
        names[tied] = _by_triple(names[tied], second, third)
        rank, covered = np.zeros(n + 3, np.int64), 3 * covered
        rank[sample] = names
        tied = np.flatnonzero(np.bincount(names)[names] > 1)
    order = np.empty(len(sample), np.int64)
    order[names - 1] = np.arange(len(sample))
    # A remaining suffix is a byte and a sampled suffix. It is merged with those of either kind of sampled
    # place by comparing as many bytes as lead both to a sampled place.
    bytes_ = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    one = lambda at: (bytes_[at] << 40) | rank[at + 1]
    two = lambda at: (bytes_[at] << 48) | (bytes_[at + 1] << 40) | rank[at + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one(rest))]
    sampled = sample[order]
    kind = sampled % 3
    before = np.arange(len(rest)) + np.searchsorted(one(sampled[kind == 1]), one(rest)) + np.searchsorted(two(sampled[kind == 2]), two(rest))
    merged = np.full(n, -1)
    merged[before] = rest
    merged[merged < 0] = sampled
    return merged


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """The valid places whose ``length`` bytes also start at an earlier valid place, in order."""
    order = sort_suffixes(data)
    order = order[valid[order]]
    if len(order) < 2:
        return order[:0]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1))
    a, b = order[:-1], order[1:]
    equal = np.ones(len(a), bool)
    for at in sorted({*range(0, length - 7, 8), length - 8}):
        left = np.flatnonzero(equal)
        x, y = (np.ascontiguousarray(words[p[left] + at]).view(np.uint64)[:, 0] for p in (a, b))
        equal[left] = x == y
    head = np.flatnonzero(np.concatenate([[True], ~equal]))
    first = np.repeat(np.minimum.reduceat(order, head), np.diff(np.append(head, len(order))))
    return np.sort(order[order != first])


def compare_contexts(length: int):
    """Function from the surroundings of shared anchors, in order, to the spans that repeat among them.

    Starts of split anchors come one by one. Later ones with the same string are repeats; the first of each group may be.
    """
    schema = pa.schema([("doc", pa.int64()), ("part", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("anchor", pa.int64()), ("own", pa.int64())])

    def spans(held: list[tuple]) -> pa.RecordBatch | None:
        sizes = np.array([len(text) for *_, text in held])
        begin = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(text for *_, text in held), np.uint8)
        valid = np.zeros(len(data) + 1, np.int64)
        np.add.at(valid, begin[:-1], 1)
        np.add.at(valid, begin[1:] - length + 1, -1)
        starts = repeated_starts(data, np.cumsum(valid[:-1]) > 0, length)
        if not len(starts):
            return None
        row = np.searchsorted(begin, starts, side="right") - 1
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (starts[1:] - starts[:-1] > length)])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(starts)) - 1
        doc, part, place = (np.array([h[i] for h in held])[row[head]] for i in (1, 2, 3))
        shift = (place >> WIDTH_BITS) - begin[row[head]]
        none = pa.nulls(len(head), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(part), pa.array(starts[head] + shift), pa.array(starts[tail] + shift + length), none, none], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, None
        for batch in batches:
            single = []
            for *entry, own, group in zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "part", "place", "context", "own", "group")), strict=True):
                if own is not None:
                    anchor, doc, part, place, text = entry
                    again = first is not None and first[:4] == (anchor, own, group, text)
                    if again and first[4:] == (doc, part, place):
                        continue
                    if not again:
                        first = anchor, own, group, text, doc, part, place
                    start = place >> WIDTH_BITS
                    single.append((doc, part, start, start + length, *((None, None) if again else (anchor, own))))
                    continue
                if held and held[-1][:4] == entry[:4]:
                    continue
                if size > SORTED and held[-1][0] != entry[0]:
                    if (found := spans(held)) is not None:
                        yield found
                    held, size = [], 0
                held.append(entry)
                size += len(entry[4])
            if single:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*single, strict=True), schema, strict=True)], schema=schema)
        if held and (found := spans(held)) is not None:
            yield found

    return compare


def split_crowded(contexts: DataFrame, length: int) -> DataFrame:
    """Deal ``contexts`` (``anchor, doc, part, place, context, crowded``) into parts that can be compared by themselves.

    Adds ``own, group``, null unless the anchor is crowded. There, each start gets a row with its own
    string: equal strings have equal hashes ``own``, and documents are dealt into groups.
    """
    width = F.col("place").bitwiseAND(SETTLED)
    step = F.lit(1 << WIDTH_BITS)
    each = F.transform(
        F.sequence(F.lit(0), width.cast("int")),
        lambda i: F.struct((F.col("place") - width + i * step).alias("place"), F.substring("context", i + 1, F.lit(length)).alias("context")),
    )
    parts = contexts.select("anchor", "doc", "part", "crowded", F.explode(F.when(F.col("crowded"), each).otherwise(F.array(F.struct("place", "context")))).alias("at"))
    return parts.select(
        "anchor", "doc", "part", "at.place", "at.context",
        F.when(F.col("crowded"), F.xxhash64("at.context")).alias("own"), F.when(F.col("crowded"), F.pmod(F.xxhash64("doc", "part"), F.lit(GROUPS))).alias("group"),
    )


def repeated_spans(texts: DataFrame, by_document: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, part, start, end`` of repeated bytes; spans of one document may overlap.

    ``texts`` has ``doc`` and ``part``, which order and name the documents, and ``text`` in
    bytes. ``by_document`` is the same table, partitioned by document.
    """
    runs = texts.mapInArrow(find_runs(length), RUNS).repartition("anchor")
    shared, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    width = F.col("place").bitwiseAND(SETTLED)
    here = F.struct("doc", "part", "place")
    runs = runs.select(
        "*", (F.min(here).over(alike) != here).alias("repeat"), (F.min("context").over(shared) != F.max("context").over(shared)).alias("differ"),
    ).filter(F.col("repeat") | F.col("differ") | (width == SETTLED))
    start = F.shiftright("place", WIDTH_BITS)
    end = F.when(width == SETTLED, F.col("context")).otherwise(start + width + length)
    runs = runs.withColumn("repeat", F.col("repeat") | (width == SETTLED))
    crowded = F.count_if(~F.col("repeat")).over(shared) > CROWDED
    runs = runs.select("anchor", "doc", "part", "place", start.alias("start"), end.alias("end"), "repeat", crowded.alias("crowded"))
    runs = stored(runs, "runs")
    open_runs = by_document.join(runs.filter("not repeat"), ["doc", "part"])
    context = F.substring("text", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int"))
    contexts = split_crowded(open_runs.select("anchor", "doc", "part", "place", context.alias("context"), "crowded"), length)
    parts = ["anchor", "own", "group"]
    found = contexts.repartition(*parts).sortWithinPartitions(*parts, "doc", "part", "place").mapInArrow(compare_contexts(length), FOUND)
    # Of the first starts of all groups with one string, the earliest stays. Other rows are only spread.
    here = F.struct("doc", "part", "start")
    alone = F.when(F.col("own").isNull(), F.xxhash64("doc", "start"))
    found = found.withColumn("first", F.min(here).over(Window.partitionBy("anchor", "own", alone)))
    found = found.filter(F.col("own").isNull() | (here != F.col("first"))).select("doc", "part", "start", "end")
    return found.unionByName(runs.filter("repeat").select("doc", "part", "start", "end"))


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """A text without its repeated spans, and the number of stretches removed."""
    kept, count, end = [], 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > end or not count:
            kept.append(text[end : span["start"]])
            count += 1
        end = max(end, span["end"])
    return b"".join(kept) + text[end:], count


def _cut(text: str, spans: str, whole_characters: bool) -> Column:
    """Struct ``kept, n_spans``; with ``whole_characters``, what is left of a cut character goes too."""

    @F.arrow_udf("kept binary, n_spans long")
    def of(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        kept, counts = [], []
        for value, found in zip(texts, all_spans, strict=True):
            left, count = _without(value.as_py(), found.as_py()) if found.is_valid else (value.as_py(), 0)
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and count else left)
            counts.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])

    return of(text, spans)


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """The columns of ``docs``, and ``kept_bytes``, ``n_bytes`` and ``n_spans`` (stretches removed).

    Texts are compared as UTF-8; null counts as empty. Rows that repeat both id and text are
    one document and are treated alike; rows with one id and different texts are ordered by a
    hash of the text. Null ids come first. Cuts may split a character, unless ``whole_characters``
    is set.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = with_keys(docs).select(F.col(DOC_KEY).alias("doc"), F.col(TEXT_KEY).alias("part"), text.alias("text"), *([F.struct(*others).alias("others")] if others else []))
    # Without further columns, one shuffle of the texts serves both the comparison and the removal.
    by_document = rows.repartition("doc", "part")
    spans = repeated_spans(rows.select("doc", "part", "text"), by_document.select("doc", "part", "text"), length)
    spans = spans.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = by_document.join(spans, ["doc", "part"], "left").withColumn("cut", _cut("text", "spans", whole_characters))
    values = {"doc_id": F.when(F.col("doc") != LOWEST_ID, F.col("doc")), "text": F.col("text").cast("string")}
    return cut.select(
        *(values.get(c, F.col(f"others.{c}") if c in others else None).alias(c) for c in docs.columns),
        F.col("cut.kept").alias("kept_bytes"), F.octet_length("text").cast("long").alias("n_bytes"), F.col("cut.n_spans").alias("n_spans"),
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    done = without_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept_bytes")
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def first_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``, and ``n_chars`` to match; null texts become empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Further columns travel as one, as they may have the names of columns that are added here.
    held = docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    done = without_repeats(held, whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    now = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return done.select(*(now.get(c, F.col(f"others.{c}") if c in others else None).alias(c) for c in docs.columns))
