"""Benchmark decontamination: find benchmark passages in documents by multi-pattern search.

Patterns are windows of 13 consecutive words of the benchmark items (a shorter item is one
window). The search is Wu and Manber's over words instead of characters: the last three
words under the current position select a shift, which skips every position where no
window can end; where the shift is zero, the same three words select the few windows that
end so, and these are compared word by word. Many stretches of text advance at once, as
numpy arrays.

Benchmark items are searched in blocks of bounded size, one pass over the documents each,
so a benchmark of any size works; an ordinary benchmark is a single block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import ALNUM, add_columns, mix64, runs, words
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table, spread_for_parsing

WINDOW = 13
BLOCK_WORDS = 3
#: Benchmark text held by one search pass, in characters.
PASS_CHARS = 16_000_000
_TABLE_BITS = 18
_STRETCH = 64


def _block(ids: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words ending at each position of ``last``."""
    out = ids[last]
    for back in range(1, size):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + ids[last - back])
    return out


class WindowSearch:
    """Shift table, suffix buckets and windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.uint8)
        flat = windows.reshape(-1)
        row = np.arange(len(windows)) * self.length
        for end in range(self.block - 1, self.length):
            slots = _block(flat, row + end, self.block) >> np.uint64(64 - _TABLE_BITS)
            np.minimum.at(self.shift, slots.astype(np.int64), np.uint8(self.length - 1 - end))
        suffix = _block(flat, row + self.length - 1, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.windows, self.items = suffix[order], windows[order], items[order]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and item indexes of every occurrence in a word sequence."""
        position = np.arange(self.length - 1, len(ids), _STRETCH)
        limit = np.minimum(position + _STRETCH, len(ids))
        found = []
        while len(position):
            suffix = _block(ids, position, self.block)
            step = self.shift[(suffix >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
            stop = step == 0
            if stop.any():
                found.append((position[stop], suffix[stop]))
            position = position + np.maximum(step, 1)
            on = position < limit
            position, limit = position[on], limit[on]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, suffixes = (np.concatenate(x) for x in zip(*found))
        low = np.searchsorted(self.suffix, suffixes, "left")
        many = np.searchsorted(self.suffix, suffixes, "right") - low
        first = np.repeat(ends - self.length + 1, many)
        window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        same = np.ones(len(first), bool)
        for i in range(self.length):
            kept = np.flatnonzero(same)
            same[kept] = ids[first[kept] + i] == self.windows[window[kept], i]
        return first[same], self.items[window[same]]


def _searches(texts: pa.Array) -> list[WindowSearch]:
    """One search per window length over the texts of a benchmark block."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for run in runs(texts):
        found = words(run, ALNUM)
        for i in range(len(run.starts)):
            ids = found.hash[found.bounds[i]:found.bounds[i + 1]]
            if len(ids):
                length = min(WINDOW, len(ids))
                windows = np.unique(np.lib.stride_tricks.sliding_window_view(ids, length), axis=0)
                by_length.setdefault(length, []).append(
                    (windows, np.full(len(windows), run.first + i)))
    return [WindowSearch(*(np.concatenate(x) for x in zip(*parts))) for parts in by_length.values()]


def _mark(texts: pa.Array, searches: list[WindowSearch], names: np.ndarray,
          earlier: pa.Array | None) -> dict:
    """Word count, hit word ranges and names of found items per text."""
    counts, ranges, items = [], [], []
    for run in runs(texts):
        found = words(run, ALNUM)
        counts.append(np.diff(found.bounds))
        hits = [(s.length, *s.find(found.hash)) for s in searches]
        first = np.concatenate([h[1] for h in hits] or [np.zeros(0, np.int64)])
        last = np.concatenate([h[1] + h[0] for h in hits] or [np.zeros(0, np.int64)])
        item = np.concatenate([h[2] for h in hits] or [np.zeros(0, np.int64)])
        owner = np.searchsorted(found.bounds, first, "right") - 1
        whole = last <= found.bounds[owner + 1]  # drops what runs over a document's end
        first, last, item, owner = first[whole], last[whole], item[whole], owner[whole]
        edges = np.bincount(first, minlength=len(found.hash) + 1) - np.bincount(
            last, minlength=len(found.hash) + 1)
        covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
        for i in np.unique(owner):
            low, high = found.bounds[i], found.bounds[i + 1]
            inside = np.concatenate([[False], covered[low + 1:high + 1], [False]])
            turns = np.flatnonzero(inside[1:] != inside[:-1])
            ranges.append((run.first + i, turns.tolist()))
            items.append((run.first + i, {x for x in names[item[owner == i]] if x is not None}))
    n = len(texts)
    hit_ranges, hit_items = [[] for _ in range(n)], [set() for _ in range(n)]
    if earlier is not None:
        for i, value in enumerate(earlier.to_pylist()):
            hit_ranges[i], hit_items[i] = list(value["ranges"]), set(value["items"])
    for i, turns in ranges:
        hit_ranges[i] += turns
    for i, found_items in items:
        hit_items[i] |= found_items
    return {"n_words": np.concatenate(counts) if counts else [],
            "item_ids": [{"ranges": r, "items": sorted(s)} for r, s in zip(hit_ranges, hit_items)]}


def _covered(ranges: list[int]) -> int:
    """Words in the union of ``[start, end, start, end, ...]`` ranges."""
    total, reached = 0, 0
    for start, end in sorted(zip(ranges[::2], ranges[1::2])):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       keep: list[str] | None = None, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with what each holds of the benchmark.

    New columns: ``n_words``; ``n_hit``, the words inside any benchmark window;
    ``item_ids``, the found items as strings in string order; ``contaminated``, true if
    the hits are at least a twentieth of the words. Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. A null or empty text has no words and is never
    contaminated; items without words match nothing; an item without an id hits words but
    is not listed. Input columns named like new ones are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_chars
    wanted = [c for c in (docs.columns if keep is None else keep)
              if c not in ("n_words", "n_hit", "item_ids", "contaminated")]
    result = docs
    for number in range(passes):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toArrow()
        searches = spark.sparkContext.broadcast((
            _searches(block.column("text").combine_chunks()),
            np.array(block.column("id").to_pylist() + [None], object)[:-1]))
        result = _one_pass(result, text, searches, wanted, number, passes)
        if number + 1 < passes:
            checkpoint_root(spark)
            result = result.checkpoint()
    hit = F.col("item_ids.n_hit")
    return result.select(
        *[F.col(f"`{c}`") for c in wanted], "n_words", hit.alias("n_hit"), F.col("item_ids.items").alias("item_ids"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def _one_pass(docs: DataFrame, text: str, searches, wanted: list[str], number: int,
              passes: int) -> DataFrame:
    """Search one block of items; what earlier blocks found comes in ``item_ids``."""
    chained = number > 0
    source = docs
    if chained:
        source = docs.withColumn("n_hit", F.struct(F.col(f"`{text}`").alias("text"), "item_ids"))

    def compute(column: pa.Array) -> dict:
        texts, earlier = (column.field("text"), column.field("item_ids")) if chained else (column, None)
        made = _mark(texts, *searches.value, earlier)
        for value in made["item_ids"]:
            value["n_hit"] = _covered(value["ranges"])
        return made

    last = number + 1 == passes
    return add_columns(source, "n_hit" if chained else text,
                       "n_words BIGINT, item_ids STRUCT<ranges: ARRAY<BIGINT>, items: ARRAY<STRING>,"
                       " n_hit: BIGINT>",
                       compute, wanted if last else list(dict.fromkeys([*wanted, text])))


def benchmark_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the item ids found."""
    docs = spread_for_parsing(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not contaminated by the stored benchmark."""
    rows = docs.select(F.col("text"), F.struct("*").alias("row"))
    marked = mark_contamination(rows, read_table(spark, tables_dir, "benchmark"), keep=["row"])
    return marked.filter(~F.col("contaminated")).select("row.*")
