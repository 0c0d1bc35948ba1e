"""The tree of shared beginnings of conversations: how many go the same way, and where they part.

A conversation is a path of turns, each named by a digest of its role and text. Paths are sorted
over the whole cluster, and neighbours are joined by edges as deep as their common beginning.
A union-find takes the edges of one chunk of paths from the deepest up; every union makes one
node of two, where their conversations part. Nodes on the way to a chunk's first or last path may
go on in the next chunk. They are contracted to those that carry anything, and the chunks'
contracted forests are merged by the same procedure until one chunk is left.

Equal conversations are counted before that, so a very common one is a single path. The digests
of one conversation's turns must fit into a task's memory; texts need not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.sources.work import WorkTables

#: Paths whose forest is built at once.
CHUNK = 50_000
#: Bytes of a path per turn: a digest of 16, and the length of the turn's text in 4.
STEP = 20
#: Bits of a conversation's id that are joined to one piece of text when members are listed.
LISTED_BITS = 16

_NODE = ("is_open boolean, path binary, depth long, n long, first long, children long, leaves long, saved long, "
         "ends string, parent_first long, parent_key binary, node_key binary")


def _common_depth(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * STEP:middle * STEP] == b[low * STEP:middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


class _Forest:
    """The nodes above a sorted chunk of paths, with what they and their subtrees carry."""

    def __init__(self, items: list[dict], last_level: bool):
        self.paths = [item["path"] for item in items]
        self.owner = list(range(len(items)))  # an item that runs through the node
        self.depth = [len(path) // STEP for path in self.paths]
        self.carried = [[item["n"], item["first"], item["children"], item["leaves"], item["saved"], item["ends"]]
                        for item in items]
        self.parent: list[int | None] = [None] * len(items)
        self.merged: list[int] = list(range(len(items)))
        self.open = [not last_level and i in (0, len(items) - 1) for i in range(len(items))]
        top = self._join(len(items))
        self._raise(top, 0)

    def _join(self, count: int) -> int:
        """Unite all paths along their neighbours' edges, deepest first; the node that is left on top."""
        edges = sorted(((_common_depth(self.paths[i], self.paths[i + 1]), i) for i in range(count - 1)),
                       key=lambda edge: -edge[0])
        group, top = list(range(count)), list(range(count))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for depth, i in edges:
            left, right = find(i), find(i + 1)
            top[left] = self._unite(self._raise(top[left], depth), self._raise(top[right], depth))
            group[right] = left
        return top[find(0)]

    def _raise(self, node: int, depth: int) -> int:
        """The node above ``node`` at ``depth``, made with those between them."""
        while self.depth[node] > depth:
            above = len(self.depth)
            carried = [0, None, 0, 0, 0, None]
            if not self.open[node]:
                own = self.carried[node]
                end = self.depth[node] * STEP
                own[3] = own[3] if own[2] else 1
                own[4] += (own[0] - 1) * int.from_bytes(self.paths[self.owner[node]][end - 4:end], "big")
                carried = [own[0], own[1], 1, own[3], own[4], None]
            self.parent[node] = above
            self.owner.append(self.owner[node])
            self.depth.append(self.depth[node] - 1)
            self.carried.append(carried)
            self.parent.append(None)
            self.merged.append(above)
            self.open.append(self.open[node])
            node = above
        return node

    def _unite(self, a: int, b: int) -> int:
        mine, other = self.carried[a], self.carried[b]
        firsts = [first for first in (mine[1], other[1]) if first is not None]
        self.carried[a] = [mine[0] + other[0], min(firsts, default=None), mine[2] + other[2], mine[3] + other[3],
                           mine[4] + other[4], mine[5] or other[5]]
        self.merged[b] = a
        self.open[a] = self.open[a] or self.open[b]
        return a

    def _path(self, node: int) -> bytes:
        return self.paths[self.owner[node]][:self.depth[node] * STEP]

    def rows(self, first_level: bool) -> Iterator[tuple]:
        """Finished nodes, and open ones that carry anything, as rows of ``_NODE``.

        Only nodes that were open in an earlier level can be the parent of a finished node elsewhere.
        """
        for node, (n, first, children, leaves, saved, ends) in enumerate(self.carried):
            if self.merged[node] != node:
                continue
            if self.open[node]:
                if n:
                    yield True, self._path(node), self.depth[node], n, first, children, leaves, saved, ends, None, None, None
                continue
            above, parent_first, parent_key = self.parent[node], None, None
            if above is None:
                leaves = leaves if children else 1  # the root, which nothing raised
            else:
                while self.merged[above] != above:
                    above = self.merged[above]
                if self.open[above]:
                    parent_key = hashlib.md5(self._path(above)).digest()
                else:
                    parent_first = self.carried[above][1]
            own_key = None if first_level else hashlib.md5(self._path(node)).digest()
            yield False, None, self.depth[node], n, first, children, leaves, saved, ends, parent_first, parent_key, own_key


def _build(batches: Iterator[pa.RecordBatch], schema: pa.Schema, chunk: int, first_level: bool,
           last_level: bool) -> Iterator[pa.RecordBatch]:
    """Forests of the partition's sorted paths, chunk by chunk; the last level is one chunk."""

    def built(items: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = list(_Forest(items, last_level).rows(first_level))
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i:i + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    held: list[dict] = []
    for batch in batches:
        held += batch.to_pylist()
        if len(held) >= chunk and not last_level:
            yield from built(held)
            held = []
    if held:
        yield from built(held)


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path_key, piece, ids) to (path_key, ends): the digest of a path's joined pieces."""
    key, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["path_key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["path_key", "ends"])


def conversation_turns(rows: DataFrame) -> DataFrame:
    """Stored turns (conv_id, turn, role, text) to ``conv_id`` and ``turns``, an array of (role, text).

    Turns come in order of ``turn``, null first, then of role and text; null role or text becomes ''.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns), from the root, which has no turn.

    Columns: ``conv_id`` (the smallest member), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (bytes of text that the
    subtree shares: each node's last text once for every member but one) and ``ends_sha256`` (digest of the
    members that end here: ids ascending, joined by commas). Null turns read as none. Every row is a member,
    repeated ones too; rows without an id are left out. Without members there is no root.
    """
    tables = WorkTables(conversations.sparkSession, "prefix-trie")
    named = F.transform("turns", lambda t: F.concat(
        F.md5(F.concat_ws("\0", F.length(t["role"]).cast("string"), t["role"], t["text"]).cast("binary")),
        F.lpad(F.hex(F.octet_length(t["text"])), 8, "0")))
    paths = tables.keep(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(named, "")), F.lit(b"")).alias("path")))
    ends = (paths.groupBy(F.unhex(F.md5("path")).alias("path_key"), F.shiftright("conv_id", LISTED_BITS).alias("piece"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("path_key").sortWithinPartitions("path_key", "piece")
            .mapInArrow(_digest_members, "path_key binary, ends string"))
    nothing = F.lit(0).cast("long")
    counted = (paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
               .withColumn("path_key", F.unhex(F.md5("path"))).join(ends, "path_key"))
    items = tables.keep(counted.select("path", "n", "first", nothing.alias("children"), nothing.alias("leaves"),
                                       nothing.alias("saved"), "ends"))
    tables.drop(paths)
    schema = to_arrow_schema(StructType.fromDDL(_NODE))
    levels: list[DataFrame] = []
    while True:
        count = items.count()
        last = count <= CHUNK
        if last:
            placed = items.coalesce(1)
        elif not levels:
            placed = items.repartitionByRange("path")
        else:  # full chunks only, so that each level leaves far fewer nodes open
            placed = items.repartitionByRange(count // CHUNK, "path")
        built = tables.keep(placed.sortWithinPartitions("path").mapInArrow(
            partial(_build, schema=schema, chunk=CHUNK, first_level=not levels, last_level=last), _NODE))
        levels.append(built.filter("NOT is_open"))
        if last:
            break
        items = built.filter("is_open").select("path", "n", "first", "children", "leaves", "saved", "ends")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    if len(levels) > 1:
        keyed = levels[1]
        for level in levels[2:]:
            keyed = keyed.unionByName(level)
        above = keyed.select(F.col("node_key").alias("parent_key"), F.col("first").alias("above_first"))
        nodes = nodes.join(above, "parent_key", "left")
    else:
        nodes = nodes.withColumn("above_first", F.lit(None).cast("long"))
    return nodes.select(
        F.col("first").alias("conv_id"), "depth", F.coalesce("parent_first", "above_first").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
