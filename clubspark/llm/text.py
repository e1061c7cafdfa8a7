"""Word splitting, hashing and Arrow helpers shared by the corpus operators.

Texts are handled as UTF-8 bytes: splitting, lower-casing A-Z and hashing then
run in C, and offsets are byte offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

_LETTERS_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns every other ASCII character except letters and digits into a space.
_PLAIN = bytes(
    c if c >= 128 or c in _LETTERS_DIGITS else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
_STEP = 0x9E3779B97F4A7C15
_IS_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
#: Keeps the first n bytes of a little-endian number of eight.
_FIRST_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one at a time.
_LONG_WORD = 32


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; every non-ASCII character counts as a letter."""
    return text.translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words that `bytes.split` finds start and end."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads every bit over all; different numbers stay different."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def placed_word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of a text, eight bytes of all words at a time; the same on every machine."""
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = _mixed(eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)])
    for at in range(8, _LONG_WORD, 8):
        more = np.flatnonzero(sizes > at)
        part = eights[starts[more] + at] & _FIRST_BYTES[np.minimum(sizes[more] - at, 8)]
        hashes[more] = _mixed(hashes[more] * np.uint64(_STEP) + part)
    hashes += sizes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)  # a word may end in zero bytes
    for k in np.flatnonzero(sizes > _LONG_WORD).tolist():
        hashes[k] = xxh3_64_intdigest(text[starts[k]:ends[k]])
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power = np.zeros(n, np.uint64), 0, hashes
    width, step = 1, _STEP
    left = size
    while left:
        if left & 1:
            out = out * np.uint64(step) + power[done:done + n]
            done += width
        left >>= 1
        if left:
            power = power[:-width] * np.uint64(step) + power[width:]
            width, step = width * 2, step * step % 2**64
    return out ^ (out >> np.uint64(31))


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of the frame has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def add_column(
    df: DataFrame, name: str, kind: str, values: Callable[[pa.RecordBatch], pa.Array | list]
) -> DataFrame:
    """The frame with one more column, computed in Python from each Arrow batch; nothing is shuffled."""
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.DataType.fromDDL(kind))])
    arrow = to_arrow_type(schema.fields[-1].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = values(batch)
                new = new if isinstance(new, pa.Array) else pa.array(new, arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, name])

    return df.mapInArrow(run, schema)
