"""Property checks on generated input: parsing against a plain-Python parser, and counts
that must not depend on partitioning."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import adjacency as A
from quarry.plans import visits as V

DIGITS = re.compile(r"[0-9]+")


def plain_parse(line: str):
    """The adjacency rule written directly: None for a reject, else (id, targets)."""
    if ":" not in line:
        return None
    head, rest = line.split(":", 1)
    source = head.strip(" \t")
    if not DIGITS.fullmatch(source):
        return None
    between = rest.split(":", 1)[0]
    targets = [int(t) for t in re.split(r"[ \t]+", between) if DIGITS.fullmatch(t)]
    return int(source), targets


# made-up adjacency lines: short tokens from digits, separators, colons and junk letters
token = st.text(alphabet="0123456789", min_size=1, max_size=6)
junk = st.text(alphabet="0123456789: \t-xa#", max_size=20)
shaped = st.builds(lambda lead, src, sep, targets, tail: f"{lead}{src}:{sep}{' '.join(targets)}{tail}",
                   st.sampled_from(["", " ", "\t"]), token, st.sampled_from(["", " ", "\t", "  "]),
                   st.lists(st.one_of(token, st.sampled_from(["12a", "", "x"])), max_size=6),
                   st.sampled_from(["", " ", "\t", ": 9 9", "::"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(shaped, junk), min_size=1, max_size=60))
def test_adjacency_matches_plain_parser(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    expected = [plain_parse(v) for v in lines]
    got = sorted((r.page_id, list(r.outlinks)) for r in A.parse_adjacency(df).collect())
    assert got == sorted((i, t) for i, t in (e for e in expected if e is not None))
    rejects = sorted(r.value for r in A.adjacency_rejects(df).collect())
    assert rejects == sorted(v for v, e in zip(lines, expected) if e is None)


name = st.one_of(st.none(), st.sampled_from(["", "ALDER", "alder", "ALDER ", "B\u00e9", "Be\u0301"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(name, name, name, name, name), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=7))
def test_counts_ignore_partitioning(spark, rows, partitions):
    visits = spark.createDataFrame(rows, ",".join(f"{c} string" for c in V.PAIR_KEY))
    one = {tuple(r) for r in V.pair_counts(visits.coalesce(1)).collect()}
    many = {tuple(r) for r in V.pair_counts(visits.repartition(partitions)).collect()}
    assert one == many
    assert sum(r[-1] for r in one) == len(rows)
    tops = [tuple(r) for r in V.visit_rankings(visits.repartition(partitions)).collect()]
    assert sorted(tops) == sorted(tuple(r) for r in V.visit_rankings(visits.coalesce(1)).collect())
    by_visitor = {tuple(r[:3]): r[3] for r in V.visitor_counts(visits).collect()}
    for key, n in by_visitor.items():
        assert n == sum(1 for r in rows if tuple(v or "" for v in r[:3]) == key)
    assert visits.select(F.count(F.lit(1))).first()[0] == len(rows)
