"""Secret patterns and the trained field. All credentials here are made up for the test."""

import random
import re
import time

from quarry.llm.samples import training_texts
from quarry.llm.secret_scan import base_spans, find_secrets, model_spans, train
from quarry.llm.spans import add_new


def test_patterns():
    text = 'Password = "abcdefghijkl" token: short apikey=\'A/b+c_d-e.f=g\' AKIA' + "X7" * 8 + " AKIA12 " + "0af" * 6
    found = {(kind, text[a:b]) for kind, a, b in base_spans(text)}
    assert found == {("assign", 'Password = "abcdefghijkl'), ("assign", "apikey='A/b+c_d-e.f=g"),
                     ("access", "AKIA" + "X7" * 8), ("hex", "0af" * 6)}


def test_patterns_equal_the_regular_expressions():
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 12), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
             "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    parts = ["Token", "api_key", "APIKEY", "secret", "=", ":", " ", "'", '"', "AKIA", "X7Q9", "0af93b", "abcdef", "é", "/x+", "\n"]
    rng, seen = random.Random(11), set()
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        for kind, (pattern, passes) in kinds.items():
            want = [m.span() for m in re.finditer(pattern, text) if passes(m)]
            assert [s[1:] for s in base_spans(text) if s[0] == kind] == want, (kind, text)
            seen |= {kind} if want else set()
    assert seen == set(kinds)


def test_field_finds_what_the_patterns_miss():
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    known = [f'the river token = "{key(40)}" and stone, order item{i}number of 3 parts' for i in range(300)]
    weights = train(known)
    upper = [f'a line with passphrase = "{key(40).upper()}" at the end' for _ in range(50)]
    assert sum(bool(model_spans(t, weights)) for t in upper) >= 45
    assert not any(model_spans(f"see item{i}number of 3 parts", weights) for i in range(50))


def test_field_reads_every_piece_of_a_text():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(2, 8)))
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    prose = lambda: " ".join(word() for _ in range(20))
    weights = train([f'{prose()} token = "{key()}" {prose()}. {word()}@{word()}.example, {rng.randrange(99)}' for _ in range(300)])
    for text, secret in [("password: P@ssw0rd!2024", "P@ssw0rd!2024"), ("Authorization: Basic dXNlcjpwYXNz", "dXNlcjpwYXNz"),
                         ('{"user":"bob","password":"P@ss,w0rd!"}', "P@ss,w0rd!")]:
        assert [text[a:b] for _, a, b in model_spans(text, weights)] == [secret]
    assert not any(model_spans(t, weights) for t in ["the token was lost", "Secret: the garden", prose()])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, 'é token = "0123456789abcdef"', "x")], "doc_id INT, text STRING, spans STRING")
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert rows[1].spans == rows[2].spans == "" and rows[1].base_sha256.startswith("e3b0c442")
    assert rows[3].spans == "assign:2:27,hex:11:27"
    assert find_secrets(docs.limit(0)).count() == 0


def test_many_spans_are_merged_in_little_time():
    base = [("hex", 20 * i, 20 * i + 16) for i in range(200_000)] + [("assign", 30, 50)]
    found = [("secret", 20 * i + 16 + i % 2, 20 * i + 20) for i in range(200_000)]
    began = time.process_time()
    assert len(add_new(base, found)) == len(base) + len(found) - 1  # the one within the assignment
    assert time.process_time() - began < 5


def test_training_texts_are_distinct_and_bounded(spark):
    texts = spark.createDataFrame([("copy",)] * 500 + [(f"text {i}" * 5000,) for i in range(100)] + [(None,)], "t STRING")
    chosen = [r.t for r in training_texts(texts, 1000, texts.count()).collect()]
    assert len(chosen) == len(set(chosen)) == 102 and max(len(t or "") for t in chosen) == 20_000
    assert training_texts(texts, 50, 10).count() == 50
