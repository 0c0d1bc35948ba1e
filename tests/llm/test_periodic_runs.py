"""Runs against a search through all periods, on short random and periodic texts."""

import random

from quarry.llm.periodic_runs import collapse_runs, repetitions, strongest_run


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, keeping the smallest period of each stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def invented_words(draw: random.Random) -> list[str]:
    words = [draw.choice("abAé") for _ in range(draw.randint(0, 12))]
    for _ in range(draw.randint(0, 4)):
        words += [draw.choice("abcd") for _ in range(draw.randint(1, 7))] * draw.randint(1, 7)
        words = words[:len(words) - draw.randint(0, 3)] + draw.choices("abx", k=draw.randint(0, 3))
    return words


def test_repetitions_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(3000):
        words = invented_words(draw)
        assert repetitions([ord(w) for w in words]) == plain_runs(words), words


def test_columns(spark):
    draw = random.Random(6)
    texts = [draw.choice([" ", "\t\n", "\x0b"]).join(invented_words(draw)) for _ in range(300)]
    texts += [None, "", "  ", "a a " * 9, " a b" * 40000, "x y z " + "no end " * 3 + "no", "the same " * 4, texts[0]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).select("doc_id", "runs", "collapsed", strongest_run("runs").alias("best")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        expected = plain_runs(words) if len(words) < 10000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.best and tuple(row.best)) == best


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
