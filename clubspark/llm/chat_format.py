"""Conversations as training text, with the assistant's words marked for the loss.

A turn reads `[INST]role[/INST]text</s>`.  The marks are escaped inside roles and
texts, so the output can be read back exactly.  Whole Arrow columns are laid out
at once: numpy computes where each header and text goes in one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.llm.text import add_column
from clubspark.session import python_workers_can_import

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"
#: The role whose texts are learned.
LEARNED = "assistant"
_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
_FORMATTED = "conv_id bigint, formatted string, loss_spans array<bigint>"


def escape(texts: pa.Array) -> pa.Array:
    """A backslash after the first character of each mark; backslashes are doubled."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for mark in (ROLE, TEXT, END):
        texts = pc.replace_substring(texts, mark, f"{mark[0]}\\{mark[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start and data of each value in the column's buffer."""
    column = pa.concat_arrays([column.cast(pa.large_binary())])
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return starts, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one byte buffer, where each turn starts, and where its text starts."""
    marks = pa.array([ROLE, TEXT, END])
    columns = [pc.take(marks, pa.array(np.full(len(roles), k))) if isinstance(k, int) else k for k in (0, roles, 1, texts, 2)]
    parts = [_bytes_of(c) for c in columns]
    lengths = np.stack([np.diff(starts) for starts, _ in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    places = ends - lengths
    buffer = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for k, (starts, data) in enumerate(parts):
        shift = np.repeat(places[:, k] - starts[:-1], lengths[:, k])
        source = np.arange(starts[0], starts[-1])
        buffer[source + shift] = data[starts[0]:starts[-1]]
    return buffer, np.append(places[:, 0], len(buffer)), places[:, 3]


def _layout(table: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of the sorted turns; no conversation goes on after the table."""
    table = table.combine_chunks()
    conv, role, text = (table.column(c).combine_chunks() for c in ("conv_id", "role", "text"))
    conv, role, text = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (conv, role, text))
    learned = pc.equal(role, LEARNED).to_numpy(zero_copy_only=False)
    buffer, turns, texts = assemble(escape(role), escape(text))
    ids = conv.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    starts = np.append(turns[first], len(buffer))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(buffer))
    # Places in code points: bytes that continue a character do not count.
    points = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
    spans = np.stack([points[texts], points[turns[1:] - len(END)]], axis=1) - points[starts[own]][:, None]
    counts = np.bincount(own[learned], minlength=len(first))
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], 2 * np.cumsum(counts)]), pa.int32()), pa.array(spans[learned].ravel(), pa.int64())
    )
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), formatted.cast(pa.string()), lists], names=["conv_id", "formatted", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (start, end, start, ... in characters) of every conversation.

    Turns are ordered by `turn`, nulls first, equal ones by role and text.  Null
    roles and texts are empty; rows without a conv_id are left out.
    """
    python_workers_can_import(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut or (held and held[-1].column("conv_id")[-1].as_py() != ids[0]):
                whole = [*held, batch.slice(0, cut)]
                yield _layout(pa.Table.from_batches([b for b in whole if b.num_rows]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _layout(pa.Table.from_batches(held))

    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, _FORMATTED)


def format_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text."""

    def digest(batch: pa.RecordBatch) -> list[dict]:
        out = []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns = read_turns(text)
            learned = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(text),
            })
        return out

    kind = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"
    return add_column(format_conversations(turns), "read", kind, digest).select("conv_id", "read.*")
