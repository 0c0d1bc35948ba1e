"""The prefix tree against a plain one built from dictionaries, whatever the chunks."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from quarry.llm import prefix_trie as trie
from quarry.llm.prefix_trie import conversation_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return Counter((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                    saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, ids in members.items())


def invented_conversations(seed: int) -> list[tuple[int, list[tuple[str, str]]]]:
    """Made-up chats over few texts, so that many share their beginnings."""
    draw = random.Random(seed)
    chats = [(i, [(draw.choice("ua"), draw.choice(["", "hi", "é", "no", "yes"])) for _ in range(draw.randint(0, 6))])
             for i in range(400)]
    long = [("u", str(i % 7)) for i in range(300)]
    return chats + [(500 + i, chats[7][1]) for i in range(100)] + [(-70000, long), (900000, long[:200])]


@pytest.mark.parametrize("chunk", [50_000, 40])
def test_equals_a_plain_tree(spark, monkeypatch, chunk):
    chats = invented_conversations(chunk)
    monkeypatch.setattr(trie, "CHUNK", chunk)
    rows = prefix_trie(spark.createDataFrame(chats, TURNS)).collect()
    assert Counter(map(tuple, rows)) == plain_trie(chats)


def test_turns_in_order_with_nulls(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (1, 1, "a", None), (2, 0, "u", "x")]
    made = {r.conv_id: [tuple(t) for t in r.turns]
            for r in conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert made == {1: [("", "a"), ("a", ""), ("u", "b")], 2: [("u", "x")]}


def test_odd_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    row, = prefix_trie(spark.createDataFrame([(4, None), (None, [("u", "x")]), (4, [])], TURNS)).collect()
    assert tuple(row)[:7] == (4, 0, None, 2, 0, 1, 0)
    assert row.ends_sha256 == hashlib.sha256(b"4,4").hexdigest()
