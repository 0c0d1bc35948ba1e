"""Repeated passages against a comparison of all strings, and suffix order against sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeated_text
from quarry.llm.repeated_text import remove_repeats
from quarry.llm.suffix_groups import suffix_array

FIELDS = "doc_id long, text string, key string, removed int"


def plain_kept(texts: list[str | None]) -> list[tuple[int, bytes]]:
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raws for i in range(len(r) - 199))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                gone[i:i + 200] = True
        out.append((int((np.diff(np.append(0, gone.astype(int))) == 1).sum()),
                    bytes(np.frombuffer(raw, np.uint8)[~gone])))
    return out


def invented_texts(seed: int) -> list[str | None]:
    """Made-up texts with shared passages, edited copies, periodic stretches and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé ", k=draw.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, texts = prose(60), [None, "", "short", "a" * 199, "a" * 201, "ab" * 300]
    for _ in range(30):
        texts.append(prose(draw.randint(0, 80)) + passage[draw.randint(0, 90):][:draw.randint(150, 400)] + prose(30))
    base = prose(300)
    for _ in range(10):
        at = draw.randint(0, len(base))
        texts.append(base[:at] + word() + base[at + draw.randint(0, 5):])
    return texts + [base, base, texts[8], texts[8] + "x"]


@pytest.mark.parametrize("part_size", [2000, 5])
def test_equals_a_comparison_of_all_strings(spark, monkeypatch, part_size):
    monkeypatch.setattr(repeated_text, "CONTEXTS", part_size)
    texts = invented_texts(part_size)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], FIELDS)
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert docs.count() == len(rows)
    for i, (spans, kept) in enumerate(plain_kept(texts)):
        assert (len(rows[i].removed), bytes(rows[i].kept)) == (spans, kept), i
        assert rows[i].key == "k" and rows[i].text == texts[i]


def test_stored_documents_equal_a_comparison_of_all_strings(spark, sf0001):
    rows = repeated_text.repeated_text_query(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    expected = dict(zip(texts, plain_kept(list(texts.values()))))
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 0
    for r in rows:
        spans, kept = expected[r.doc_id]
        assert (r.n_spans, r.n_bytes - r.n_removed) == (spans, len(kept))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], FIELDS)).count() == 0


def test_suffix_order_equals_sorting():
    draw = random.Random(4)
    for _ in range(500):
        symbols = [0] + [draw.choice([0, 1, 1, 2, 3]) for _ in range(draw.randint(0, 40))]
        order = suffix_array(np.array(symbols)).tolist()
        ends = [(symbols + [0]).index(0, i) for i in range(len(symbols))]
        suffixes = [symbols[i:ends[i]] for i in order]
        assert sorted(order) == list(range(len(symbols)))
        assert suffixes == sorted(suffixes)
