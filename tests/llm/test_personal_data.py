"""Patterns and tagger for personal data. All addresses and numbers are made up for the test."""

import random
import re

from quarry.llm.personal_data import KINDS, base_spans, find_personal_data, model_spans, train, training_windows


def test_emails_equal_the_regular_expression():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice("aB1.@@-_ é") for _ in range(rng.randrange(30)))
        assert [s[1:] for s in base_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)], text


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def test_numbers_equal_the_regular_expressions():
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {"ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    rng, seen = random.Random(12), set()
    for alphabet in ("012.", "0127 -", "+12 ().-", "+0123456789 .-é"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            for kind, (pattern, passes) in kinds.items():
                want = [m.span() for m in re.finditer(pattern, text) if passes(m[0])]
                assert [s[1:] for s in base_spans(text) if s[0] == kind] == want, (kind, text)
                seen |= {kind} if want else set()
    assert seen == set(kinds)


def test_patterns():
    text = "at 10.20.30.255 or 10.20.30.256, card 4111-1111 1111 1111, 4111111111111112, +1 (555) 010-9999 x +12 3"
    assert [(k, text[a:b]) for k, a, b in base_spans(text)] == [
        ("ip", "10.20.30.255"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def sentences(seed, count):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(2, 8)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    value = [lambda: f"{word()}@{word()}.example.com", lambda: f"{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}",
             lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: number(2)]
    return [" ".join([*(word() for _ in range(6)), rng.choice(value)(), *(word() for _ in range(6))]) for _ in range(count)]


def test_tagger_agrees_on_held_out_texts():
    weights = train(sentences(1, 600))
    texts = sentences(2, 300)
    right = total = 0
    for text, found in zip(texts, model_spans(texts, weights)):
        want = base_spans(text)
        total += max(len(want), len(found))
        right += len(set(want) & set(found))
    assert right >= 0.9 * total


def test_rare_kinds_are_learned_among_many_numbers():
    numbers = " ".join(f"part {i} of {i * 7}" for i in range(20_000))
    texts = [numbers, *sentences(3, 400)]
    assert {tag for tag, _ in training_windows([*texts, "card 4111-1111 1111 1111"])} == set(range(len(KINDS) + 1))
    held_out = [t for t in sentences(4, 200) if any(s[0] == "email" for s in base_spans(t))]
    found = model_spans(held_out, train(texts))
    assert sum(any(s[0] == "email" for s in spans) for spans in found) >= 0.9 * len(held_out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é a@b.example"), (3, "é a@b.example")], "doc_id INT, text STRING")
    rows = find_personal_data(docs).collect()
    assert [r.n_email for r in sorted(rows, key=lambda r: r.doc_id)] == [0, 0, 1, 1]
    assert all(r.spans.startswith("email:2:13") for r in rows if r.doc_id == 3)
    assert find_personal_data(docs.limit(0)).count() == 0
