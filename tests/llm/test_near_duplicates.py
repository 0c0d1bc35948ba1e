"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from quarry.llm import near_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows, size):
    """Component of every row by comparing each pair of sets."""
    sets = [shingle_set(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sets, label


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    out = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 30, 120, 600]))]
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 8])):
                copy[rng.randrange(len(copy))] = word()
            out.append("  ".join(copy).upper())
    texts = [*out, None, "", " \n", "one", "ONE", "one two"]
    rng.shuffle(texts)
    return [*((i * 3, t) for i, t in enumerate(texts)), (0, texts[0]), (3, texts[8]), (None, out[0]), (None, "alone here")]


def test_components_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING").withColumnRenamed("text", "body")
    got = sorted((tuple(r) for r in near_duplicate_components(table, text="body", shingle_words=4).collect()), key=str)
    sets, label = all_pairs(rows, 4)
    want = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [d for (d, _), x in zip(rows, label) if x == label[i] and d is not None]
        lowest = min(ids) if ids else None
        want.append((doc_id, len(sets[i]), lowest, doc_id == lowest))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("block", [60])
def test_no_link_is_lost_among_many_variants(spark, monkeypatch, block):
    """Similarities within the group lie on both sides of the limit, so few of its pairs are links."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(block)
    base, variants = [f"w{i}" for i in range(400)], []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(400), 7):
            copy[at] = f"x{rng.random()}"
        variants.append((i, " ".join(copy)))
    _, label = all_pairs(variants, 4)
    got = {r.doc_id: r.component_id for r in near_duplicate_components(
        spark.createDataFrame(variants, "doc_id LONG, text STRING"), shingle_words=4).collect()}
    assert 1 < len(set(label)) < 390
    assert got == {i: label.index(label[i]) for i in range(400)}


def test_no_pair_is_compared_twice(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    confirmed, compared = near_duplicates._confirmed, []

    def recorded(pairs, size, percent):
        compared.append([(bytes(r.a), bytes(r.b)) for r in pairs.select("a", "b").collect()])
        return confirmed(pairs, size, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", recorded)
    rng = random.Random(5)
    variants = []
    for group in range(12):  # one large group and some small ones, with similarities on both sides of the limit
        base = [f"g{group}w{i}" for i in range(200)]
        for _ in range(3 if group else 60):
            copy = list(base)
            for at in rng.sample(range(200), 4):
                copy[at] = f"x{rng.random()}"
            variants.append((len(variants), " ".join(copy)))
    _, label = all_pairs(variants, 4)
    got = {r.doc_id: r.component_id for r in near_duplicate_components(
        spark.createDataFrame(variants, "doc_id LONG, text STRING"), shingle_words=4).collect()}
    assert got == {i: label.index(x) for i, x in enumerate(label)}
    pairs = [pair for some in compared for pair in some]
    assert len(compared) > 2 and len(set(pairs)) == len(pairs)


def test_stage_keeps_one_of_each_group(spark, rows):
    table = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id LONG, text STRING, doc_key STRING")
    kept = drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    sets, label = all_pairs(rows, 5)
    blank = len({(d, t) for (d, t), s in zip(rows, sets) if not s})
    assert kept.count() == len({x for x, s in zip(label, sets) if s}) + blank
    assert drop_near_duplicates(spark, table.limit(0), "").count() == 0
