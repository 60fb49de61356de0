"""Arrow and numpy helpers shared by the text operators.

Everything here works on one bounded slice of an Arrow batch inside a Spark task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
ASCII_SPACE = b" \t\n\x0b\x0c\r"
# Sums of powers collide for certain pairs of long words whatever the base is, so longer words
# get a cryptographic hash.
SURE_BYTES = 64


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a slice holds about ``limit`` bytes
    of ``column`` (or a single longer value)."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def built_once(shared: Broadcast, build: Callable):
    """What ``build`` makes of the value of ``shared``, made once in each worker and kept
    there, with all it remembers, for later tasks.  The broadcast value is a list that holds
    plain data, so that workers need no package to read it."""
    held = shared.value
    if len(held) == 1:
        held.append(build(held[0]))
    return held[1]


def append_from_text(
    df: DataFrame, column: str, fields: str, prepare: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    replace: bool = False,
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL list) computed from the text ``column``.

    ``prepare`` runs once per task and returns the function from a slice of texts to one
    Arrow array per field.  A column of ``df`` that has a new field's name gives way to
    it; only with ``replace`` may that be the text column itself, which then keeps its
    place in the row.
    """
    new = StructType.fromDDL(fields)
    names = [f.name for f in new]
    if replace:
        if names != [column]:
            raise ValueError("replace needs exactly the text column as its field")
        kept, schema = df, df.schema
    else:
        if column.lower() in (n.lower() for n in names):
            raise ValueError(f"column {column} is the input and can't be an output")
        kept = df.drop(*names)
        schema = StructType(kept.schema.fields + new.fields)
    out_names = schema.names
    place = kept.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in slices(batches, column):
            made = list(compute(part.column(column)))
            columns = list(part.columns)
            if replace:
                columns[place] = made[0]
            else:
                columns += made
            yield pa.RecordBatch.from_arrays(columns, names=out_names)

    return kept.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts behind one another, and the offsets of the texts in them.
    Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, separators: bytes = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all words in order, offsets of the texts' words in them).

    Words are the maximal runs of bytes other than ``separators``; equal words have equal
    hashes in every task and run.
    """
    data, at = text_bytes(texts)
    n = len(data)
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    inside = ~is_separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[(at > 0) & (at < n)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    ends = np.flatnonzero(last) + 1
    # sum of value(byte) * base**position over the word, shifted back to position 0
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, n), out=sums[1:])
    back = powers(pow(_BASE, -1, 2**64), n + 1)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    for k in np.flatnonzero(ends - starts > SURE_BYTES):
        hashes[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest())
    return hashes, np.searchsorted(starts, at)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """Hash of each ``width`` consecutive entries; entry i covers i .. i+width-1."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    base = np.uint64((_BASE * (2 * seed + 1)) & (2**64 - 1))
    for k in range(width):
        out = out * base + hashes[k : k + len(out)]
    return mix(out)
