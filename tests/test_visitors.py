"""Visitor identities and co-visitors against plain versions; all names are made up."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quarry.plans import visitors as V
from tests.oracle import assert_same_rows

FIELDS = "namelast string, namefirst string, namemid string, uin string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_co_visitors_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(V.top_co_visitors_query(spark, tables), V.TOP_CO_VISITORS_SQL, tables) == 10


@pytest.mark.parametrize("rows_per_visit,visits", [(2, 30), (12, 60), (3, 400)])
def test_top_co_visitors_with_a_huge_appointment(spark, rows_per_visit, visits):
    draw = random.Random(visits)
    rows = [(f"N{draw.randint(0, 40):02}", None if draw.random() < 0.1 else "A", "", str(u))
            for u in range(visits) for _ in range(rows_per_visit)]
    rows += [(f"H{i:04}", "A", None, "huge") for i in range(900)] + [("X", "Y", "Z", ""), ("X", "Z", "Z", None)]
    met = defaultdict(set)
    for last, first, mid, uin in rows:
        if uin:
            met[uin].add((last, first or "", mid or ""))
    pairs = Counter(p for members in met.values() for p in combinations(sorted(members), 2))
    expected = sorted(pairs.items(), key=lambda p: (-p[1], p[0]))[:10]
    found = V.top_co_visitors(spark.createDataFrame(rows, FIELDS), busiest=5).collect()
    assert [((tuple(r[1:4]), tuple(r[4:7])), r.appointments) for r in found] == expected
    assert [r.rank for r in found] == list(range(1, 11))


def test_no_pairs(spark):
    assert V.top_co_visitors(spark.createDataFrame([("A", "B", "", "1")], FIELDS)).count() == 0
    assert V.top_co_visitors(spark.createDataFrame([], FIELDS)).count() == 0


def test_identities_ignore_case_blanks_and_encoding_only(spark):
    usual, apart = "ALD\u00c9R", "ALDE\u0301R"
    one = [usual, "ald\u00e9r", "\u3000Ald\u00e9r\t", "AlDe\u0301R", apart, usual]
    others = ["ALDER", "ALD\u00c8R", "ALD \u00c9R", "ALD'\u00c9R", "", None]
    rows = [(n, "STRASSE", "\u0399", "1") for n in one + others] + [(apart, "stra\u00dfe", "\u03b9", "1")]
    found = {(r.namelast, r.namefirst): (r.n, r.person_last, r.person_first)
             for r in V.visitor_identities(spark.createDataFrame(rows, FIELDS)).collect()}
    assert {found[n, "STRASSE"][1:] for n in one} == {(usual, "STRASSE")}
    assert found[apart, "stra\u00dfe"] == (1, usual, "STRASSE") and found[usual, "STRASSE"][0] == 2
    for name in others[:4]:
        assert found[name, "STRASSE"][1] == name
    assert found["", "STRASSE"] == (2, "", "STRASSE")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_of_stored_visits(spark, data_root, folder):
    counts = Counter(tuple(v or "" for v in r) for r in spark.read.parquet(f"{data_root}/{folder}/visit_records.parquet")
                     .select("namelast", "namefirst", "namemid").collect())
    form = lambda s: unicodedata.normalize("NFD", unicodedata.normalize("NFD", re.sub(r"\s+", " ", s).strip()).casefold())
    people = defaultdict(list)
    for name, n in counts.items():
        people[tuple(map(form, name))].append((-n, name))
    expected = {(*name, -n, *min(spellings)[1]) for spellings in people.values() for n, name in spellings}
    assert {tuple(r) for r in V.visitor_identities_query(spark, f"{data_root}/{folder}").collect()} == expected
