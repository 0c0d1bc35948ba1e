"""Text statistics against a plain count, and the outlier verdict on made-up groups."""

import random
import re

from quarry.llm.outliers import reject_outliers, text_statistics
from quarry.sources.work import WorkTables


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    where = {}
    for i in range(len(words) - 2):
        where.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {j for starts in where.values() if len(starts) > 1 for i in starts for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "\x0b", "\r", "<", "ab "]) for _ in range(n))
             for n in range(0, 200, 3)]
    texts += [None, "", " ", "a a a a a", "x y z x y z", "\n\n a\n a\n", "no break no break", "😀 😀 😀 😀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    got = {r[0]: tuple(r)[1:] for r in text_statistics(docs).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_outliers_of_each_group(spark):
    rng = random.Random(4)
    row = lambda i, group, words, symbols, repeats: (i, group, words, words * 5, symbols, 0, repeats)
    rows = [row(i, rng.choice(["a", "b", None]), int(rng.lognormvariate(5.5, 0.7)) + 50, 0, 0) for i in range(900)]
    rows += [row(1000 + i, g, 300, 600, 0) for i, g in enumerate(["a", "b", None])]
    rows += [row(1010, "a", 300, 0, 290), row(1020, "single", 200, 0, 0), row(1030, "a", 0, 0, 0)]
    table = spark.createDataFrame(rows, "doc_id INT, g STRING, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG")
    judged = {r.doc_id: r.typical for r in reject_outliers(table, ("g",), WorkTables(spark, "test")).collect()}
    assert len(judged) == len(rows)
    assert not any(judged[i] for i in (1000, 1001, 1002, 1010, 1030))
    assert judged[1020]
    assert all(judged[i] for i in range(900))
    assert reject_outliers(table.limit(0), ("g",), WorkTables(spark, "test")).count() == 0
