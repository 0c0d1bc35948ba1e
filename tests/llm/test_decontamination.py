"""Benchmark search against a plain scan of every window."""

import random
import re

import pytest

from quarry.llm.decontamination import drop_contaminated, mark_contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_marks(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture()
def rows():
    rng = random.Random(7)
    vocabulary = ["the", "of", "été", "3", "river", "stone", "and"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([14, 40, 13, 5, 2, 25, 13])]
    items += [(7, None), (8, ""), (9, "!!"), (None, text(20)), (1, items[2][1]), (20, items[0][1])]
    docs = [text(rng.choice([1, 5, 12, 13, 30, 400])) for _ in range(40)]
    docs += [text(50) + ", " + items[1][1].upper() + " " + text(700), items[0][1] + "\n" + items[5][1],
             " ".join(items[1][1].split()[3:17]), None, "", "...", items[10][1]]
    return docs, items


@pytest.mark.parametrize("pass_chars", [16_000_000, 200])
def test_marks_equal_a_plain_scan(spark, rows, pass_chars):
    docs, items = rows
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(docs)], "doc_id INT, text STRING, n_hit INT")
    benchmark = spark.createDataFrame(items, "item_id INT, text STRING")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids), r.contaminated)
           for r in mark_contamination(table, benchmark, pass_chars=pass_chars, keep=["doc_id"]).collect()}
    assert got == {i: plain_marks(t, items) for i, t in enumerate(docs)}


def test_stage_keeps_clean_rows_and_columns(spark, rows, scratch):
    docs, items = rows
    spark.createDataFrame(items[:2], "item_id INT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id INT, text STRING, found STRING")
    kept = drop_contaminated(spark, table, scratch)
    assert kept.columns == table.columns
    want = {i for i, t in enumerate(docs) if not plain_marks(t, items[:2])[3]}
    assert {r.doc_id for r in kept.collect()} == want
    assert drop_contaminated(spark, table.limit(0), scratch).count() == 0


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id INT, text STRING")
    benchmark = spark.createDataFrame([], "item_id INT, text STRING")
    row = mark_contamination(docs, benchmark).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


@pytest.mark.parametrize("pass_chars", [16_000_000, 200])
def test_columns_named_like_inner_ones_are_kept(spark, rows, pass_chars):
    docs, items = rows
    table = spark.createDataFrame([(i, t, "f", "i") for i, t in enumerate(docs)], "doc_id INT, text STRING, found STRING, _in STRING")
    marked = mark_contamination(table, spark.createDataFrame(items, "item_id INT, text STRING"), pass_chars=pass_chars)
    assert marked.columns == [*table.columns, "n_words", "n_hit", "item_ids", "contaminated"]
    assert {(r["found"], r["_in"]) for r in marked.collect()} == {("f", "i")}
