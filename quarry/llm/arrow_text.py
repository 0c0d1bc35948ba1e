"""Vectorized work on text columns: Arrow batches in, word spans and word hashes out.

A batch is cut into runs of whole documents of about a megabyte, so memory stays bounded
whatever the batch holds; a single longer document is a run of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

RUN_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table of the bytes within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _byte_values() -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[0x41:0x5B] = values[0x61:0x7B]  # A-Z hash like a-z
    return values


_VALUES = _byte_values()
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, RUN_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Run:
    """Consecutive documents ``first .. first + len(starts)`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Words:
    """Word spans (byte offsets in the run) and hashes; document i owns ``bounds[i]:bounds[i+1]``."""

    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def runs(texts: pa.Array) -> Iterator[Run]:
    """Cut a text array into runs of whole documents; null reads as the empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        cut = offsets[first:last + 1] - offsets[first]
        yield Run(first, data[offsets[first]:offsets[last]], cut[:-1], cut[1:])
        first = last


def words(run: Run, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    """Maximal runs of ``word_bytes`` within each document, hashed with A-Z read as a-z."""
    n = len(run.data)
    inside = word_bytes[run.data]
    opens, closes = inside.copy(), inside.copy()
    if n:
        filled = run.ends > run.starts
        breaks = np.zeros(n + 1, bool)
        breaks[run.starts[filled]] = True
        breaks[run.ends[filled]] = True
        opens[1:] &= ~inside[:-1] | breaks[1:-1]
        closes[:-1] &= ~inside[1:] | breaks[1:-1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[run.data] * _power(_MULTIPLIER, n), out=sums[1:])
    hashes = mix64((sums[end] - sums[begin]) * _power(_INVERSE, n)[begin])
    bounds = np.append(np.searchsorted(begin, run.starts), len(begin))
    return Words(begin, end, hashes, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The set of a document's word n-grams as sorted hashes; a shorter text is one n-gram."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes[:0]
    grams = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        grams = mix64(grams * np.uint64(_MULTIPLIER) + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(grams)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one per word or byte) between consecutive ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def add_columns(df: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], dict],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its text column, Arrow batch by Arrow batch.

    ``fields`` is the DDL of the new columns and ``compute`` turns the batch's texts into
    their values by name. ``keep`` names the input columns to return (default: all); one
    with the name of a new column is replaced by it.
    """
    new = StructType.fromDDL(fields)
    names = set(new.names)
    kept = [f for f in df.schema.fields
            if f.name not in names and (keep is None or f.name in keep)]
    schema = StructType([StructField(f.name, f.dataType, True) for f in [*kept, *new.fields]])
    inputs = list(dict.fromkeys([*(f.name for f in kept), text]))
    kept_names = [f.name for f in kept]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = {f.name: f.type for f in to_arrow_schema(new)}
        for batch in batches:
            made = compute(batch.column(inputs.index(text)))
            columns = [batch.column(inputs.index(name)) for name in kept_names]
            columns += [pa.array(made[name], types[name]) for name in new.names]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_names, *new.names])

    return df.select(*[df[f"`{name}`"] for name in inputs]).mapInArrow(apply, schema)
