"""Removal of passages that occur more than once anywhere in a corpus, exact to the byte.

A byte goes if a string of ``WINDOW`` bytes that covers it also starts elsewhere, in the same
text or another. Strings are compared through anchors: the anchor of a string is its k-gram of
smallest hash, so equal strings have equal anchors at equal places. Work narrows in steps:

1. Few, short anchors (``SPARSE``) find the stretches whose anchor occurs twice at all.
2. Within those, long anchors (``DENSE``) leave just ``WINDOW - DENSE`` bytes around each to
   compare. Equal contexts are counted before anything else, so a passage copied a million
   times is one context.
3. Different contexts of one anchor are joined to a text in which the anchor is one symbol, and
   sorted by suffix (``quarry.llm.suffix_groups``). Strings are equal where neighbours in that
   order agree for ``WINDOW - DENSE + 1`` symbols. An anchor with very many contexts is sorted in
   parts, and the different strings of its parts are then compared by hash.

Texts that are null or shorter than ``WINDOW`` bytes are kept whole; repeated rows remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.arrow_text import mix64, runs
from quarry.llm.suffix_groups import suffix_array
from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables

WINDOW = 200
SPARSE = 64
DENSE = 160
#: Symbols in which neighbouring suffixes must agree: the anchor and the bytes around it.
AGREE = WINDOW - DENSE + 1
#: String starts looked at together, which bounds memory for texts of any length.
STRETCH = 1 << 20
#: Contexts of one anchor that are sorted together; more are split into parts.
CONTEXTS = 2000
#: Contexts that one task sorts, some seconds' work.
CONTEXTS_PER_TASK = 20_000
#: Symbols sorted together, if they belong to several anchors.
SORTED = 200_000

_M = 0x9E3779B97F4A7C15
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_M))
_PLACE_BITS = np.uint64((1 << 28) - 1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(STRETCH + WINDOW, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_M)[:n], out=sums[1:])
    return mix64((sums[size:] - sums[:-size]) * _power(pow(_M, -1, 1 << 64))[:n - size + 1])


def _anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a whole string in ``data``, its anchor's place; and the hash of every k-gram."""
    hashes = window_hashes(_BYTES[data], size)
    least = (hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = WINDOW - size + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & _PLACE_BITS).astype(np.int64), hashes


def _ranges(data: np.ndarray, ends: np.ndarray, size: int, wanted: np.ndarray | None = None):
    """Stretches of string starts that share an anchor: first, last (inclusive), anchor's place and hash.

    ``ends`` are the ends of the texts in ``data``: no string crosses one. ``wanted`` marks the
    starts to look at (default: all). Yields bounded parts.
    """
    for cut in range(0, max(len(data) - WINDOW + 1, 0), STRETCH - WINDOW):
        part = data[cut:cut + STRETCH - 1]
        at, hashes = _anchors(part, size)
        starts = np.arange(len(at))
        inside = ends[np.searchsorted(ends, starts + cut, "right")] >= starts + cut + WINDOW
        if wanted is not None:
            inside &= wanted[cut:cut + len(at)]
        starts = np.flatnonzero(inside)
        if len(starts):
            new = (np.diff(starts) != 1) | (np.diff(at[starts]) != 0)
            first = starts[np.append(True, new)]
            last = starts[np.append(new, True)]
            yield first + cut, last + cut, at[first] + cut, hashes[at[first]].view(np.int64)


def _sparse_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to (anchor, key, first, starts)."""
    for batch in batches:
        keys = batch.column(0)
        for run in runs(batch.column(1)):
            for first, last, _, anchor in _ranges(run.data, run.ends, SPARSE):
                doc = np.searchsorted(run.ends, first, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), keys.take(pa.array(doc + run.first)),
                     pa.array((first - run.starts[doc]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                    ["anchor", "key", "first", "starts"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, copies, places) to (anchor, before, context, key, first, n): the bytes around each long anchor.

    ``context`` lacks the anchor itself, which follows its first ``before`` bytes.
    """
    for batch in batches:
        for key, text, copies, places in zip(*(batch.column(i) for i in range(4))):
            raw = text.as_buffer()
            data = np.frombuffer(raw, np.uint8)
            spans = places.values.flatten()
            firsts, counts = (s.to_numpy() for s in spans)
            marks = np.zeros(len(data) + 1, np.int32)
            np.add.at(marks, firsts, 1)
            np.add.at(marks, firsts + counts, -1)
            wanted = np.cumsum(marks) > 0
            raw = raw.to_pybytes()
            for first, last, at, anchor in _ranges(data, np.array([len(data), len(data) + 1]), DENSE, wanted):
                cuts = zip(first.tolist(), (last + WINDOW).tolist(), at.tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array((at - first).astype(np.int32)),
                     pa.array([raw[a:m] + raw[m + DENSE:b] for a, b, m in cuts], pa.binary()),
                     pa.repeat(key, len(first)), pa.array(first.astype(np.int32)), pa.repeat(copies, len(first))],
                    ["anchor", "before", "context", "key", "first", "n"])


def _repeated_starts(anchors: np.ndarray, befores: np.ndarray, contexts: list[bytes],
                     split: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which string starts of each context occur in another one, as bits; with ``split`` also the strings' hashes.

    Of equal strings just the first in suffix order has its hash, the others have 0.
    """
    sizes = np.array([len(c) for c in contexts]) + 2  # a separator before and the anchor's symbol within
    begin = np.cumsum(sizes) - sizes
    _, names = np.unique(anchors, return_inverse=True)
    symbols = np.zeros(sizes.sum(), np.int64)
    other = np.ones(len(symbols), bool)
    other[begin] = other[begin + 1 + befores] = False
    raw = np.frombuffer(b"".join(contexts), np.uint8)
    symbols[other] = raw + np.int64(1)
    symbols[begin + 1 + befores] = names + 257
    order = suffix_array(symbols)
    owner = np.repeat(np.arange(len(contexts)), sizes)
    left = (begin + sizes)[owner] - np.arange(len(symbols))
    order = order[(left[order] >= AGREE) & (symbols[order] > 0)]  # the others begin no whole string
    near = np.arange(len(order) - 1)
    for step in range(AGREE):
        near = near[symbols[order[near] + step] == symbols[order[near + 1] + step]]
    repeated = np.zeros(len(symbols), bool)
    repeated[order[near]] = repeated[order[near + 1]] = True
    follows = np.zeros(len(symbols), bool)
    follows[order[near + 1]] = True
    place = np.arange(len(symbols)) - begin[owner] - 1
    bits = np.zeros(len(contexts), np.int64)
    found = np.flatnonzero(repeated)
    np.bitwise_or.at(bits, owner[found], np.int64(1) << place[found])
    strings = [np.zeros(0, np.int64)] * len(contexts)
    if split.any():
        values = np.zeros(len(symbols), np.uint64)
        values[other] = _BYTES[raw]
        values[begin + 1 + befores] = mix64(anchors.view(np.uint64))
        for i in np.flatnonzero(split):
            hashes = window_hashes(values[begin[i] + 1:begin[i] + sizes[i]], AGREE).view(np.int64)
            strings[i] = np.where(follows[begin[i] + 1:begin[i] + 1 + len(hashes)], 0, hashes)
    return bits, strings


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (anchor, part, before, context, split) to (anchor, before, context, repeated, strings)."""
    held: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table):
            anchors, befores = table["anchor"].to_numpy(), table["before"].to_numpy()
            contexts, split = table["context"].to_pylist(), table["split"].to_numpy()
            bits, strings = _repeated_starts(anchors, befores, contexts, split)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(befores), pa.array(contexts, pa.binary()), pa.array(bits),
                 pa.array(strings, pa.list_(pa.int64()))], ["anchor", "before", "context", "repeated", "strings"])

    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        names = table["anchor"].to_numpy(), table["part"].to_numpy()
        edges = np.flatnonzero((np.diff(names[0]) != 0) | (np.diff(names[1]) != 0)) + 1
        sizes = np.cumsum([len(c) for b in held for c in b.column(3).to_pylist()])
        done = 0
        while len(edges) and edges[-1] > done and sizes[-1] - (sizes[done - 1] if done else 0) >= SORTED:
            limit = (sizes[done - 1] if done else 0) + SORTED
            cut = edges[min(np.searchsorted(edges, np.searchsorted(sizes, limit)), len(edges) - 1)]
            if cut <= done:
                break
            yield from compared(table.slice(done, cut - done))
            done = cut
        held = table.slice(done).to_batches()
    if held:
        yield from compared(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text's field number, found) to (row, spans, kept): removed spans in bytes, and what is left."""
    for batch in batches:
        spans, kept = [], []
        texts = batch.column("_row").field(batch.column("_field")[0].as_py()) if len(batch) else []
        for text, found in zip(pc.cast(texts, pa.binary()), batch.column("_found")):
            raw = text.as_py() or b""
            if not found.is_valid or not len(found):
                spans.append([])
                kept.append(raw)
                continue
            first, bits = (part.to_numpy() for part in found.values.flatten())
            row, bit = np.nonzero((bits[:, None] >> np.arange(WINDOW - DENSE + 1)) & 1)
            starts = np.unique(first[row] + bit)
            apart = np.diff(starts) > WINDOW
            begin, end = starts[np.append(True, apart)], starts[np.append(apart, True)] + WINDOW
            spans.append([{"start": a, "length": b - a} for a, b in zip(begin.tolist(), end.tolist())])
            edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
             pa.array(kept, pa.binary())], ["_row", "removed", "kept"])


def repeated_starts(texts: DataFrame, tables: WorkTables) -> DataFrame:
    """For (key, text) with the text as bytes: ``key`` and ``found``, an array of (first, repeated).

    Bit i of ``repeated`` says that the string starting at byte ``first + i`` also starts elsewhere.
    Equal texts must have equal keys; each row counts as an occurrence of its strings.
    """
    long_enough = texts.filter(F.octet_length("text") >= WINDOW)
    places = tables.keep(
        long_enough.select("key", "text")
        .mapInArrow(_sparse_places, "anchor long, key binary, first int, starts int")
        .groupBy("anchor", "key", "first", "starts").agg(F.count(F.lit(1)).alias("n")))
    # counts are stored before they are joined, so that Spark can split a hot anchor's rows in the join
    recurring = tables.keep(places.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select("anchor"))
    stretches = tables.keep(places.join(recurring, "anchor")
                            .groupBy("key").agg(F.collect_list(F.struct("first", "starts")).alias("places")))
    tables.drop(places, recurring)
    contexts = tables.keep(
        long_enough.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .join(stretches, "key").select("key", "text", "copies", "places")
        .mapInArrow(_contexts, "anchor long, before int, context binary, key binary, first int, n long"))
    tables.drop(stretches)
    different = tables.keep(contexts.groupBy("anchor", "before", "context").agg(F.sum("n").alias("n")))
    several = tables.keep(different.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1"))
    to_sort = several.agg(F.coalesce(F.sum("contexts"), F.lit(0))).first()[0]
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, to_sort // CONTEXTS_PER_TASK)
    parts = F.ceil(F.col("contexts") / CONTEXTS)
    compared = tables.keep(
        different.join(several, "anchor")
        .select("anchor", F.pmod(F.xxhash64("before", "context"), parts).alias("part"), "before", "context",
                (parts > 1).alias("split"))
        .repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part")
        .mapInArrow(_compare_contexts, "anchor long, before int, context binary, repeated long, strings array<long>"))
    tables.drop(several)
    apart = compared.filter(F.size("strings") > 0).select(
        "anchor", "before", "context", F.posexplode("strings").alias("place", "string")).filter("string != 0")
    again = apart.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    every = F.expr("shiftleft(1L, octet_length(context) - {} + 1) - 1".format(WINDOW - DENSE))
    verdicts = tables.keep(
        compared.select("anchor", "before", "context", "repeated")
        .unionByName(apart.join(again, "string").select(
            "anchor", "before", "context", F.expr("shiftleft(1L, place)").alias("repeated")))
        .unionByName(different.filter("n > 1").select("anchor", "before", "context", every.alias("repeated")))
        .groupBy("anchor", "before", "context").agg(F.bit_or("repeated").alias("repeated"))
        .filter("repeated != 0"))
    found = tables.keep(contexts.join(verdicts, ["anchor", "before", "context"])
                        .groupBy("key").agg(F.collect_list(F.struct("first", "repeated")).alias("found")))
    tables.drop(contexts, different, compared, verdicts)
    return found


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``removed`` (spans of bytes: start, length) and ``kept`` (the bytes left).

    Input columns of these names are replaced. ``kept`` is empty for a null text.
    """
    tables = WorkTables(docs.sparkSession, "repeated-text")
    value = F.col(f"`{text}`").cast("binary")
    key = F.unhex(F.md5(value))
    found = repeated_starts(docs.select(key.alias("key"), value.alias("text")), tables)
    names = [c for c in docs.columns if c not in ("removed", "kept")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), key.alias("key"))
    schema = StructType([rows.schema["_row"], *StructType.fromDDL(
        "removed array<struct<start:int,length:int>>, kept binary")])
    return (rows.join(found.withColumnRenamed("found", "_found"), "key", "left")
            .select("_row", F.lit(names.index(text)).alias("_field"), "_found")
            .mapInArrow(_cut, schema).select("_row.*", "removed", "kept"))


def repeated_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as sizes and a checksum."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(docs)
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
