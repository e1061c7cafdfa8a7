"""Fill-in-the-middle examples from documents kept as seekable compressed frames.

A text is stored as independent Zstandard frames of whole units, each with the
units, characters and bytes before it.  To cut a document at two units, only the
frames that hold the cuts are decompressed; the reordered text is then streamed
frame by frame.  The frames can be stored once and cut anew for every epoch.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from clubspark.llm.text import add_column, byte_texts, free_name
from clubspark.session import python_workers_can_import

#: Size at which a frame ends, before compression; a longer unit has a frame of its own.
FRAME_BYTES = 32_768
SEED = 42
#: Percent of the documents that are reordered, and of these the percent that start with the suffix.
REORDERED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: A unit is a word with the white space before it, or white space at the end of the text.
_UNIT = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_UNIT_END = re.compile(rb"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
_MARK = re.compile(b"|".join((PREFIX, SUFFIX, MIDDLE)))
_FRAMES = "array<struct<units:bigint,chars:bigint,marked:boolean,data:binary>>"
_REPORT = (
    "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output_sha256:string,restored_sha256:string>"
)


def _chars(part: bytes) -> int:
    return len(part.decode("utf-8", "replace"))


def _units(part: bytes) -> int:
    """Words, and one more for white space after the last."""
    return len(part.split()) + part[-1:].isspace()


def compress_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """The frames of a text, none for an empty one; `units` and `chars` count what comes before each."""
    packer, frames = zstandard.ZstdCompressor(), []
    start = units = chars = 0
    last_word = len(text.rstrip())
    while start < len(text):
        found = _UNIT_END.search(text, start + frame_bytes - 1)
        end = found.end() if found and found.end() < last_word else len(text)
        part = text[start:end]
        frames.append({"units": units, "chars": chars, "marked": bool(_MARK.search(part)), "data": packer.compress(part)})
        start, units, chars = end, units + _units(part), chars + _chars(part)
    return frames


@dataclass(frozen=True)
class Cut:
    """A place between two units: the frame it lies in, the byte there, and the characters before it."""

    frame: int
    at: int
    chars: int


class FramedText:
    """A text read through its frames; at most one of them is decompressed at a time."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.first_units = [f["units"] for f in frames]
        self.n_units = frames[-1]["units"] + _units(self.part(len(frames) - 1)) if frames else 0

    def part(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.frames[number]["data"])

    def cut(self, units: int) -> Cut:
        """The place after so many units."""
        if not units:
            return Cut(0, 0, 0)
        number = bisect_right(self.first_units, units - 1) - 1
        part = self.part(number)
        at = next(islice(_UNIT.finditer(part), units - self.first_units[number] - 1, None)).end()
        return Cut(number, at, self.frames[number]["chars"] + _chars(part[:at]))

    def between(self, start: Cut, end: Cut | None = None) -> Iterator[bytes]:
        """The text from one place to another, or to its end."""
        last = end.frame if end else len(self.frames) - 1
        for number in range(start.frame, last + 1):
            yield self.part(number)[start.at if number == start.frame else 0:end.at if end and number == last else None]


@dataclass(frozen=True)
class Infilling:
    """How a document is turned into an example: in its own order, or cut in two places."""

    form: str
    first: Cut | None = None
    second: Cut | None = None

    def stream(self, text: FramedText) -> Iterator[bytes]:
        if self.form == "plain":
            yield from text.between(Cut(0, 0, 0))
            return
        prefix = (PREFIX, text.between(Cut(0, 0, 0), self.first))
        suffix = (SUFFIX, text.between(self.second))
        for mark, part in (prefix, suffix) if self.form == "psm" else (suffix, prefix):
            yield mark
            yield from part
        yield MIDDLE
        yield from text.between(self.first, self.second)


def choose(text: FramedText, doc_id: int | None, seed: int = SEED) -> Infilling:
    """The form and the cuts, from a hash of the seed and the document's id (nothing for a null id)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text.n_units or h3 % 100 >= REORDERED or any(f["marked"] for f in text.frames):
        return Infilling("plain")
    first, second = sorted((h1 % (text.n_units + 1), h2 % (text.n_units + 1)))
    return Infilling("spm" if h4 % 100 < SUFFIX_FIRST else "psm", text.cut(first), text.cut(second))


def restore(output: bytes, form: str) -> bytes:
    """The text that an example was made from."""
    if form == "plain":
        return output
    _, first, second, middle = _MARK.split(output)
    prefix, suffix = (first, second) if form == "psm" else (second, first)
    return prefix + middle + suffix


def frame_texts(docs: DataFrame, name: str = "frames", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """`docs` with the compressed frames of `text` in place of it; null and empty texts have none."""
    python_workers_can_import(docs.sparkSession)

    def compress(batch: pa.RecordBatch) -> list:
        return [compress_frames(text or b"", frame_bytes) for text in byte_texts(batch.column("text"))]

    return add_column(docs, name, _FRAMES, compress).drop("text")


def _framed(batch: pa.RecordBatch, name: str) -> Iterator[tuple[FramedText, int | None]]:
    for frames, doc in zip(batch.column(name), batch.column("doc_id").to_pylist()):
        yield FramedText(frames.as_py()), doc


def infill_texts(framed: DataFrame, name: str = "frames", seed: int = SEED) -> DataFrame:
    """The rows of `frame_texts` with `text` again, now as training examples.

    A document keeps its text when it is empty, holds one of the marks, or is not
    chosen.  Otherwise it becomes prefix, suffix and middle, each behind its mark, or
    suffix, prefix and middle.  Rows that share an id get the same draws.
    """
    python_workers_can_import(framed.sparkSession)

    def examples(batch: pa.RecordBatch) -> pa.Array:
        texts = [b"".join(choose(text, doc, seed).stream(text)) for text, doc in _framed(batch, name)]
        return pa.array(texts, pa.large_binary()).cast(pa.string())

    return add_column(framed, "text", "string", examples).drop(name)


def infill_report(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document: its units, the form, the characters of prefix and middle, and SHA-256 digests.

    `output_sha256` is that of the example, `restored_sha256` that of the text rebuilt
    from the example alone.  Null texts count as empty.
    """
    name = free_name(docs, "frames")
    framed = frame_texts(docs.select("doc_id", "text"), name)

    def report(batch: pa.RecordBatch) -> list[dict]:
        rows = []
        for text, doc in _framed(batch, name):
            chosen = choose(text, doc, seed)
            output, parts = hashlib.sha256(), []
            for part in chosen.stream(text):
                output.update(part)
                parts.append(part)
            cut = chosen.form != "plain"
            rows.append({
                "n": text.n_units, "form": chosen.form,
                "prefix_chars": chosen.first.chars if cut else None,
                "middle_chars": chosen.second.chars - chosen.first.chars if cut else None,
                "output_sha256": output.hexdigest(),
                "restored_sha256": hashlib.sha256(restore(b"".join(parts), chosen.form)).hexdigest(),
            })
        return rows

    return add_column(framed, "report", _REPORT, report).select("doc_id", "report.*")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document becomes a fill-in-the-middle example, over the whole table."""
    return infill_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
