"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word n-grams. Each of 32 hash permutations gives two
signature values, its minimum and its maximum over the set, so 64 values cost 32 hash
evaluations, and the pairs' lower variance sharpens the banding. Documents that agree on
all three values of any of 21 bands share a bucket.

Documents with equal sets form one class and are compared once. Links are confirmed on the full
sets, and no pair is compared twice. Members of a bucket are first compared with its most central
classes, those that share buckets with the most others (the original of a group of edited copies
is one), and in a large bucket then with other centres until a round finds no further link. This
joins most of a large group cheaply.
What is left in different components of one bucket is compared in full: counts of each set's
shingles in a few hundred cells give an upper bound of what two sets can have in common, so
only pairs that can be linked go on to the comparison of their texts. A large bucket is cut into
blocks for that, which many tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import add_columns, mix64, runs, shingles, words
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table, spread_for_parsing
from quarry.sources.work import WorkTables

PERMUTATIONS = 32
BAND_ROWS = 3
#: Centres per bucket in the first round; later rounds, which find little, take one.
CENTRES = 4
#: Signature values in which a pair may differ, judged by four bits of each. At similarity
#: 0.8 these differ in 12 of 64 on average, and in more than this once in a million pairs.
MAX_DIFFERENT = 28
#: Cells in which a set's shingles are counted, and the largest count of one.
CELLS, FULL_CELL = 512, 65_535
#: Members of a bucket that are compared in one block; only larger buckets are worth several rounds.
BLOCK = 200
#: Up to so many candidate keys (16 bytes each) are broadcast to find their texts; more are
#: joined by a shuffle.
BROADCAST_KEYS = 1_000_000

_ODD = mix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_ADD = mix64(np.arange(101, PERMUTATIONS + 101, dtype=np.uint64))[:, None]


def _signature(grams: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(grams), 2048):
        values = grams[i:i + 2048] * _ODD + _ADD
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sketch(texts: pa.Array, size: int) -> dict:
    import hashlib

    made = {"n_shingles": [], "set_id": [], "bits": [], "bands": []}
    for run in runs(texts):
        found = words(run)
        signatures = np.zeros((len(run.starts), 2 * PERMUTATIONS), np.uint64)
        for i in range(len(run.starts)):
            grams = shingles(found.hash[found.bounds[i]:found.bounds[i + 1]], size)
            made["n_shingles"].append(len(grams))
            made["set_id"].append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            if len(grams):
                signatures[i] = _signature(grams)
        mixed = mix64(signatures)
        planes = np.stack([mixed >> np.uint64(i) & np.uint64(1) for i in range(4)], axis=1)
        made["bits"] += list(np.packbits(planes.astype(np.uint8), axis=2).view(np.int64)[:, :, 0])
        bands = np.empty((len(run.starts), 2 * PERMUTATIONS // BAND_ROWS), np.uint64)
        for band in range(bands.shape[1]):
            key = np.full(len(mixed), band + 1, np.uint64)
            for row in range(BAND_ROWS):
                key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + mixed[:, band * BAND_ROWS + row])
            bands[:, band] = key
        made["bands"] += list(bands.view(np.int64))
    return made


def _confirmed(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> list[np.ndarray]:
            out = []
            for run in runs(column):
                found = words(run)
                out += [shingles(found.hash[found.bounds[i]:found.bounds[i + 1]], size)
                        for i in range(len(run.starts))]
            return out

        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                right = part.column("text_b").dictionary_encode()  # a centre's text repeats
                centres = sets(right.dictionary)
                linked = []
                for a, b in zip(sets(part.column("text_a")), right.indices.to_pylist()):
                    both = len(np.intersect1d(a, centres[b], assume_unique=True))
                    linked.append(100 * both >= percent * (len(a) + len(centres[b]) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a BINARY, b BINARY")


def _candidates(members: DataFrame, round_no: int, percent: int) -> DataFrame:
    """Pairs of each bucket's members with the bucket's centres of this round.

    A bucket's centres stand in one row, and a member's centres are put together over all
    its buckets, so a pair that shares many buckets is made once.
    """
    parts = 1 if round_no else CENTRES
    centre = F.struct("weight", "node", "n", "bits", "component")
    part = F.pmod(F.xxhash64("node"), F.lit(parts))
    centres = (members.groupBy("key").agg(*[F.max(F.when(part == i, centre)).alias(f"c{i}") for i in range(parts)])
               .select("key", F.array_compact(F.array(*[f"c{i}" for i in range(parts)])).alias("centres")))

    def close(c: Column) -> Column:
        planes = [F.col("bits")[i].bitwiseXOR(c["bits"][i]) for i in range(4)]
        different = planes[0].bitwiseOR(planes[1]).bitwiseOR(planes[2]).bitwiseOR(planes[3])
        return ((F.col("component") != c["component"]) & (F.bit_count(different) <= MAX_DIFFERENT)
                & (100 * F.least("n", c["n"]) >= percent * F.greatest("n", c["n"])))

    found = F.transform(F.filter("centres", close), lambda c: c["node"])
    return (members.join(centres, "key").select("node", found.alias("found")).filter(F.size("found") > 0)
            .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
            .select("node", F.explode("found").alias("other"))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _cells(texts: pa.Array, size: int) -> dict:
    counts = []
    for run in runs(texts):
        found = words(run)
        for i in range(len(run.starts)):
            grams = shingles(found.hash[found.bounds[i]:found.bounds[i + 1]], size)
            cells = np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
            counts.append(np.minimum(cells, FULL_CELL).astype(np.uint16).tobytes())
    return {"cells": counts}


def _possible_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Sorted (key, low, high, block, node, component, n, cells) to the pairs of each block pair that may be linked."""
    def pairs(part: pa.Table) -> Iterator[pa.RecordBatch]:
        places = np.stack([part[c].to_numpy() for c in ("key", "low", "high")])
        edges = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1).tolist(), len(part)]
        nodes = np.array(part["node"].to_pylist() + [None], object)
        component = np.unique(np.array(part["component"].to_pylist()), return_inverse=True)[1]
        n, block, high = part["n"].to_numpy(), part["block"].to_numpy(), places[2]
        cells = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint16).reshape(len(part), CELLS)
        found_a, found_b = [], []
        for first, end in zip(edges, edges[1:]):
            for i in range(first, end):
                if block[i] != places[1][i]:
                    break  # from here on the rows of the higher block, which the lower one's were compared with
                others = np.arange(i + 1, end)
                others = others[(component[others] != component[i]) & (block[others] == high[i])
                                & (100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i]))]
                if len(others):
                    both = np.minimum(cells[others], cells[i]).sum(axis=1, dtype=np.int64)
                    may = (100 * both >= percent * (n[others] + n[i] - both)) | (n[others] >= FULL_CELL)
                    for j in others[may].tolist():
                        found_a.append(min(nodes[i], nodes[j]))
                        found_b.append(max(nodes[i], nodes[j]))
        yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.binary()), pa.array(found_b, pa.binary())], ["a", "b"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = [held[c].to_numpy() for c in ("key", "low", "high")]
        whole = np.flatnonzero(np.any([c != c[-1] for c in last], axis=0))
        if len(whole):
            yield from pairs(held.slice(0, whole[-1] + 1))
            held = held.slice(whole[-1] + 1)
    if held is not None and len(held):
        yield from pairs(held)


def _left_over(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All pairs of classes that share a bucket, are in different components and may be linked."""
    nodes = members.select("node").distinct()
    cells = add_columns(texts.join(nodes, "node"), "text", "cells BINARY", lambda t: _cells(t, shingle_words), ["node"])
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.select("key", "node", "component", "n", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(cells, "node").select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component",
        "n", "cells")
    return (met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "block")
            .mapInArrow(partial(_possible_links, percent=percent), "a BINARY, b BINARY").distinct())


def _unsettled(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Key and size of the buckets that may hold further links: of several components, and not just two compared classes."""
    buckets = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("a"), F.max("node").alias("b"),
        F.count(F.lit(1)).alias("size")).filter("low < high")
    return buckets.join(compared.withColumn("size", F.lit(2)), ["a", "b", "size"], "left_anti").select("key", "size")


def _merged(labels: DataFrame, links: DataFrame, tables: WorkTables) -> DataFrame:
    """``labels`` (node, component) with the components joined that new links (a, b) connect."""
    of_a, of_b = (labels.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
    between = links.join(of_a, "a").join(of_b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(between.distinct(), tables)
    merged = tables.keep(
        labels.join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
        .select("node", F.coalesce("whole", "component").alias("component")))
    tables.drop(joined)
    return merged


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int,
             tables: WorkTables) -> tuple[DataFrame, DataFrame]:
    """A sketch row per document, and a row ``set_id, group`` per class of equal sets.

    Rows are told apart by hashes of their id and text (``doc_key``, ``text_id``), which a
    null id has as well.
    """
    source = _with_keys(docs, doc_id, text).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), "doc_key", "text_id")
    sketches = tables.keep(add_columns(
        spread_for_parsing(source), "text",
        "n_shingles BIGINT, set_id BINARY, bits ARRAY<BIGINT>, bands ARRAY<BIGINT>",
        lambda texts: _sketch(texts, shingle_words), keep=["doc_id", "doc_key", "text_id"]))
    classes = tables.keep(
        sketches.filter("n_shingles > 0").groupBy(F.col("set_id").alias("node"))
        .agg(F.min(F.struct("doc_key", "text_id")).alias("row"), F.first("n_shingles").alias("n"),
             F.first("bits").alias("bits"), F.first("bands").alias("bands")))

    spots = classes.select(F.explode("bands").alias("key"), "node")
    crowded = tables.keep(spots.groupBy("key").agg(F.count("node").alias("size")).filter("size > 1"))
    shared = tables.keep(spots.join(crowded, "key"))
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    members = tables.keep(shared.join(central, "node").join(classes.select("node", "n", "bits"), "node")
                          .select("key", "node", "n", "bits", "weight", F.col("node").alias("component")))
    wanted = tables.keep(members.select("node").distinct().join(classes, "node")
                         .select("node", "row.doc_key", "row.text_id"))
    few = wanted.count() <= BROADCAST_KEYS
    texts = tables.keep(source.join(F.broadcast(wanted) if few else wanted, ["doc_key", "text_id"])
                        .groupBy("node").agg(F.first("text").alias("text")))
    tables.drop(crowded, shared, wanted)

    labels, round_no = tables.keep(texts.select("node", F.col("node").alias("component"))), 0
    compared: list[DataFrame] = []

    def linked(candidates: DataFrame) -> DataFrame:
        """The links among the candidates that no earlier round has compared."""
        if compared:
            candidates = candidates.join(reduce(DataFrame.unionByName, compared), ["a", "b"], "left_anti")
        pairs, needed = tables.keep(candidates), texts
        if compared:  # the first round needs most texts, the others few
            ends = tables.keep(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
            needed = tables.keep(texts.join(ends, "node", "left_semi"))
            tables.drop(ends)
        compared.append(pairs)
        found = tables.keep(_confirmed(
            pairs.join(needed.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(needed.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"),
            shingle_words, percent))
        if needed is not texts:
            tables.drop(needed)
        return found

    while True:
        found = linked(_candidates(members.filter(F.col("size") > BLOCK) if round_no else members, round_no, percent))
        if round_no and found.isEmpty():
            break
        round_no += 1
        merged = _merged(labels, found, tables)
        now = members.drop("component", "size").join(merged, "node")
        unsettled = tables.keep(_unsettled(now, compared[-1]))
        remaining = tables.keep(now.join(unsettled, "key").withColumn("weight", F.xxhash64("node", F.lit(round_no))))
        tables.drop(labels, found, members, unsettled)
        labels, members = merged, remaining
    if not members.isEmpty():
        found = linked(_left_over(members, texts, shingle_words, percent))
        if not found.isEmpty():
            labels = _merged(labels, found, tables)
    groups = tables.keep(classes.select(F.col("node").alias("set_id"))
                         .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
                         .select("set_id", F.coalesce("component", "set_id").alias("group")))
    tables.drop(texts, classes, members, labels, *compared)
    return sketches, groups


def _with_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select("*", F.xxhash64(F.col(doc_id)).alias("doc_key"), F.xxhash64(F.col(text)).alias("text_id"))


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its component of near-duplicates.

    Documents are linked if their shingle sets' Jaccard similarity is at least ``percent``
    hundredths. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    component, itself included) and ``kept`` (the document has that id). Words are split at
    ASCII white space, A-Z lower-cased; a text of fewer words than a shingle is one shingle.
    A null or blank text has an empty set and is a component of its own. Rows that repeat
    an id all count; a null id is never the smallest while another is there.
    """
    sketches, groups = _grouped(docs, doc_id, text, shingle_words, percent,
                                WorkTables(docs.sparkSession, "near-duplicates"))
    lowest = (sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
              .join(groups, "set_id").groupBy("group").agg(F.min("lowest").alias("lowest")))
    of_set = groups.join(lowest, "group").select("set_id", "lowest")
    return (sketches.join(of_set, "set_id", "left")
            .withColumn("component_id", F.coalesce("lowest", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), shingle_words=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate component: that with the smallest id.

    Documents without words are linked with nothing and stay; of rows equal in id and text
    one stays.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    sketches, groups = _grouped(rows, "doc_id", "text", 5, 80, WorkTables(spark, "near-duplicates"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key", "text_id")
    first = (sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min(order).alias("first"))
             .join(groups, "set_id").groupBy("group").agg(F.min("first").alias("first"))
             .select("first.doc_key", "first.text_id"))
    blank = sketches.filter("n_shingles = 0").select("doc_key", "text_id")
    return (_with_keys(rows, "doc_id", "text").select("row", "doc_key", "text_id")
            .join(first.unionByName(blank), ["doc_key", "text_id"], "left_semi")
            .dropDuplicates(["doc_key", "text_id"]).select("row.*"))
