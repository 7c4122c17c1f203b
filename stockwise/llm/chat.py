r"""Chat formatting by columnar byte assembly.

A turn is written as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Whatever
in a role or text could be read as a control string gets a backslash after its first
character (one more if it has some already), which reading takes away again.

A batch of turns is assembled at once: the lengths of all segments give their places
in one buffer, and each kind of segment is copied there by index.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import byte_spans

TRAINED_ROLE = "assistant"
# Control strings of this template and of other common ones, without their first character.
CONTROL = r"/?s>|/?INST\]|\||>"
ESCAPE = re.compile(rf"([<\[|]\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[|]\\*)\\(?={CONTROL})")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
PARTS = "conv_id long, part long, n_turns long, text string, loss array<struct<start: long, end: long>>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
# Bytes copied at once; an index takes eight bytes for each.
COPY_BYTES = 1 << 22


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def _escaped(column: pa.Array) -> pa.Array:
    """The column as bytes, nulls empty; only values that hold a control string are rewritten."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    risky = pc.match_substring_regex(column, r"[<\[|]\\*(?:" + CONTROL + ")")
    if pc.any(risky).as_py():
        column = pc.replace_with_mask(column, risky, pa.array([escape(t) for t in column.filter(risky).to_pylist()], pa.large_string()))
    return column.cast(pa.large_binary())


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
    """Copy each row of ``data``, cut at ``bounds``, to its place in ``out``."""
    lengths, row = np.diff(bounds), 0
    while row < len(lengths):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + COPY_BYTES, side="right")) - 1)
        if end == row + 1:
            out[to[row] : to[row] + lengths[row]] = data[bounds[row] : bounds[end]]
        else:
            shift = np.repeat(to[row:end] - bounds[row:end], lengths[row:end])
            source = np.arange(bounds[row], bounds[end])
            out[source + shift] = data[source]
        row = end


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of a batch of turns, where each turn starts (and the last ends), and where its text lies."""
    segments = [byte_spans(c) for c in (_escaped(roles), _escaped(texts))]
    fixed = [np.frombuffer(s, np.uint8) for s in (b"<|", b"|>\n", b"</s>\n")]
    role_size, text_size = (np.diff(bounds) for _, bounds in segments)
    turns = np.concatenate([[0], np.cumsum(role_size + text_size + sum(map(len, fixed)))])
    role_at = turns[:-1] + len(fixed[0])
    text_at = role_at + role_size + len(fixed[1])
    out = np.empty(turns[-1], np.uint8)
    for mark, at in zip(fixed, (turns[:-1], role_at + role_size, text_at + text_size), strict=True):
        out[at[:, None] + np.arange(len(mark))] = mark
    for at, (data, bounds) in zip((role_at, text_at), segments, strict=True):
        _copy(out, at, data, bounds)
    return out, turns, text_at, text_at + text_size


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``) as ``conv_id, part, n_turns, text, loss``.

    ``loss`` has the byte ranges in ``text`` of what the assistant says, which a model is
    trained on. A conversation is one row; one too long for a task is several rows, to be
    joined in the order of ``part``. Turns with the same number are ordered by role and
    text, and repeated ones are kept. Null texts and roles count as empty; turns without a
    conversation id form one conversation.
    """

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch["conv_id"]
            named = pc.fill_null(conv, 0).to_numpy(zero_copy_only=False)
            missing = conv.is_null().to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (missing[1:] != missing[:-1])]))
            out, at, text_from, text_to = assemble(batch["role"], batch["text"])
            ends = np.append(first[1:], batch.num_rows)
            cuts = np.append(at[first], at[-1])
            texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out))
            trained = pc.fill_null(pc.equal(batch["role"], TRAINED_ROLE), False).to_numpy(zero_copy_only=False)
            base = np.repeat(cuts[:-1], ends - first)
            spans = pa.StructArray.from_arrays([pa.array((x - base)[trained]) for x in (text_from, text_to)], ["start", "end"])
            counts = np.concatenate([[0], np.cumsum(trained)])[np.append(first, batch.num_rows)]
            loss = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(first)), pa.array(part + np.arange(len(first))), pa.array(ends - first), texts.cast(pa.string()), loss],
                ["conv_id", "part", "n_turns", "text", "loss"],
            )
            part += len(first)

    # Ranges of conversation and turn split a conversation that would be too long for one task.
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(assembled, PARTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted conversations back and return what they hold, as counts and hashes.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and ``loss_sha256``
    the text under the loss ranges. Parts are read one after the other, so a conversation
    of any length takes the memory of one part.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        done: list[tuple] = []
        conv, state = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state:
                        done.append((conv, *state.result()))
                    conv, state = row["conv_id"], _Digest()
                state.read(row["text"], row["loss"])
            if len(done) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
                done = []
        if state:
            done.append((conv, *state.result()))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

    parts = format_conversations(turns)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digests, DIGESTS)


class _Digest:
    """Running counts and hashes of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def read(self, text: str, loss: list[dict]) -> None:
        for role, said in TURN.findall(text):
            self.n_turns += 1
            self.turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
        data = text.encode()
        for span in loss:
            said = unescape(data[span["start"] : span["end"]].decode())
            self.loss_chars += len(said)
            self.loss.update(said.encode())
        self.formatted_chars += len(text)

    def result(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
