"""Stretches of a text in which the same words come round again and again, and texts without them.

A run is a stretch of consecutive words with smallest period q (words q apart are identical)
that no neighbouring word extends, at least ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods long.

Runs come from the suffix automaton of a text's words. Its suffix links form a tree, in which
each appended word recolours the path from its prefix to the root with its own position (the
access step of a link-cut tree, on paths fixed beforehand). A path segment that had one colour
before tells the last earlier end p of its strings: where the new end i is no further from p than
the segment's longest string is long, the text repeats itself with period i - p. Appending word
after word to the same run gives the same start and period, so the last one gives the run's end.

Every three words in a run occur three times in it. Only stretches of such words can hold a run,
and only they go into an automaton; it takes about half a kilobyte of memory per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import Run, add_columns, mix64, runs, words

LEAST_WORDS = 6
LEAST_ROUNDS = 4


def _automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state of the suffix automaton, and each prefix's state."""
    length, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for symbol in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        moves.append({})
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        prefixes.append(new)
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The topmost state of each state's path; any way to the root crosses few paths."""
    order = np.argsort(length, kind="stable")[1:].tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order):
        size[link[state]] += size[state]
    for state in order:
        parent = link[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(length)))
    for state in order:
        parent = link[state]
        if parent and heavy[parent] == state:
            top[state] = top[parent]
    return top


def repetitions(symbols: list[int]) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start, then period."""
    length, link, prefixes = _automaton(symbols)
    top = _heavy_paths(length, link)
    segments: list[list[tuple[int, int]]] = [[] for _ in length]  # by path: (longest string, last end), nearest the root last
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        deeper = -1  # the colour at which the path below began: its segment goes on here
        while state:
            head, reach = top[state], length[state]
            colours = segments[head]
            nearest = colours[-1][1] if colours else -1
            while colours:
                longest, before = colours[-1]
                period, shared = end - before, min(longest, reach)
                if shared >= 2 * period and before != deeper:  # three periods at least; the smallest period, as ``before`` is the last end
                    found[end - shared - period + 1, period] = end
                if longest > reach:
                    break
                colours.pop()
                if longest == reach:
                    break
            colours.append((reach, end))
            state, deeper = link[head], nearest
    return sorted((start, end - start + 1, period) for (start, period), end in found.items()
                  if end - start + 1 >= max(LEAST_WORDS, LEAST_ROUNDS * period))


def _suspicious(run: Run) -> dict[int, list[tuple[int, int]]]:
    """By document of ``run``: stretches of words (first, end) in which every three words occur three times."""
    found = words(run)
    n = len(found.hash) - 2
    if n < 1:
        return {}
    doc = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    grams = mix64(mix64(mix64(found.hash[:n] + doc[:n].astype(np.uint64)) + found.hash[1:n + 1]) + found.hash[2:])
    _, names, counts = np.unique(grams, return_inverse=True, return_counts=True)
    often = (counts[names] >= 3) & (doc[:n] == doc[2:])
    edges = np.diff(np.concatenate([[0], often.astype(np.int8), [0]]))
    stretches: dict[int, list[tuple[int, int]]] = {}
    for first, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        if end - first + 2 >= LEAST_WORDS:
            start = int(found.bounds[doc[first]])
            stretches.setdefault(int(doc[first]), []).append((first - start, end + 2 - start))
    return stretches


def _document_runs(text: list[bytes], stretches: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    for first, end in stretches:
        names: dict[bytes, int] = {}
        symbols = [names.setdefault(word, len(names)) for word in text[first:end]]
        for start, length, period in repetitions(symbols):
            yield first + start, length, period


def _columns(texts: pa.Array) -> dict:
    every, collapsed = [], []
    for run in runs(texts):
        suspicious = _suspicious(run)
        for i, (start, end) in enumerate(zip(run.starts.tolist(), run.ends.tolist())):
            text = run.data[start:end].tobytes().split()
            found = sorted(_document_runs(text, suspicious[i])) if i in suspicious else []
            if found:
                dropped = np.zeros(len(text) + 1, np.int64)
                for first, length, period in found:
                    dropped[first + period] += 1
                    dropped[first + length] -= 1
                text = [text[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
            every.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join(text).decode())
    return {"runs": every, "collapsed": collapsed}


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs`` (word number, words and period of each) and ``collapsed``.

    Words are what white space (ASCII's) separates, compared exactly. ``collapsed`` is the text with
    just the first period of every run, words joined by one space. A null text has no words.
    ``keep`` names the input columns to return (default: all, but those with these names).
    """
    return add_columns(docs, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", _columns, keep)


def strongest_run(found: str | Column) -> Column:
    """The run of most periods; ties go to the smallest start, then period. NULL if there is none."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    ordered = F.array_sort(found, lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    return F.get(ordered, 0)
