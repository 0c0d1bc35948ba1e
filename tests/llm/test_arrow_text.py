"""Word spans and hashes against Python's own regular expressions."""

import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import arrow_text as T

TEXTS = ["", None, "a", " a  b\n", "Über straße\x0bx", "one two three one two three", "\t\n ", "x" * 50,
         "no break", "END", "end"]


@pytest.mark.parametrize("table,pattern", [(T.NOT_BLANK, r"[^\x20\x09-\x0D]+"),
                                           (T.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_the_pattern(table, pattern, monkeypatch):
    monkeypatch.setattr(T, "RUN_BYTES", 16)
    hashes = {}
    texts = pa.array(TEXTS * 3)
    seen = 0
    for run in T.runs(texts):
        found = T.words(run, table)
        for i in range(len(run.starts)):
            text = re.sub("[A-Z]+", lambda m: m[0].lower(), TEXTS[(run.first + i) % len(TEXTS)] or "")
            raw = run.data.tobytes()
            spans = slice(found.bounds[i], found.bounds[i + 1])
            got = [raw[b:e].decode().lower() for b, e in zip(found.begin[spans], found.end[spans])]
            want = re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text)) \
                if table is T.NOT_BLANK else re.findall(pattern, text)
            assert [w.lower() for w in want] == got
            for word, value in zip(got, found.hash[spans]):
                assert hashes.setdefault(word, value) == value
            seen += 1
    assert seen == len(texts)
    assert len(set(hashes.values())) == len(hashes)


def test_shingles_of_short_texts():
    ids = np.arange(1, 4, dtype=np.uint64)
    assert len(T.shingles(ids, 4)) == 1
    assert len(T.shingles(ids[:0], 4)) == 0
    assert len(T.shingles(np.tile(ids, 5), 4)) == 3
