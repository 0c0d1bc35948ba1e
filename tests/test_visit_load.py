"""The load of visitor-log releases against a plain version; invented rows."""

import os
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans import visit_load as L


def plain_time(text: str | None, clock: bool = True) -> datetime | None:
    found = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})" + (r" ([0-9]{1,2}):([0-9]{2})" if clock else ""), text or "")
    if not found:
        return None
    month, day, year, *rest = map(int, found.groups())
    try:
        return datetime(year + 2000 if len(found[3]) == 2 else year, month, day, *rest)
    except ValueError:
        return None


def plain_load(rows: list[dict]) -> Counter:
    records = {}
    for row in rows:
        key = tuple(row[c] or "" for c in L.COLUMNS if c != "release_date")
        released = plain_time(row["release_date"], clock=False)
        records.setdefault(key, []).append(released and released.date())
    out = Counter()
    for key, dates in records.items():
        row = dict(zip([c for c in L.COLUMNS if c != "release_date"], key))
        typed = {c: v or None for c, v in row.items()} | {c: plain_time(row[c]) for c in L.TIMES}
        people = row["total_people"]
        typed["total_people"] = int(people) if re.fullmatch("[0-9]+", people) and int(people) < 2**31 else None
        typed["release_date"] = min(filter(None, dates), default=None)
        out[tuple(typed[c] for c in L.COLUMNS)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log(spark, data_root, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{data_root}/{folder}/visit_records.parquet").collect()]
    assert Counter(map(tuple, L.visit_log_load_query(spark, f"{data_root}/{folder}").collect())) == plain_load(rows)


def release(spark, rows: list[dict]):
    schema = ", ".join(f"{c} STRING" for c in L.COLUMNS)
    return spark.createDataFrame([tuple(row.get(c) for c in L.COLUMNS) for row in rows], schema)


def test_overlapping_releases(spark, scratch):
    times = ["4/12/25 8:04", "04/12/2025 08:04", "2/30/25 8:04", "4/12/25", " 4/12/25 8:04", "4/12/25 24:00", "4/12/125 8:04", "", None,
             "2025-4-12 8:04", "12/31/2024 23:59", "4/12/25 8:4"]
    first = [{"namelast": f"N{i}", "toa": t, "total_people": p, "release_date": "5/1/2025"}
             for i, (t, p) in enumerate(zip(times, ["3", "007", "x", "-1", "99999999999", "1.0", "", None, "٣", "5 ", "2", "0"]))]
    second = [dict(row, release_date=d) for row, d in zip(first, ["4/30/25", "6/1/2025", "junk", None])]
    second += [{"namelast": "late", "release_date": "6/1/2025"}, {"namelast": "late", "namemid": "", "release_date": "6/2/2025"}]
    table = os.path.join(scratch, "log")
    loaded = lambda: Counter(map(tuple, L.loaded_records(spark, table).collect()))
    as_rows = lambda *releases: [{c: row.get(c) for c in L.COLUMNS} for r in releases for row in r]
    L.load_release(release(spark, first), table)
    assert loaded() == plain_load(as_rows(first))
    L.load_release(release(spark, second), table)
    assert loaded() == plain_load(as_rows(first, second))
    before = sorted(os.listdir(os.path.join(table, "records")))
    L.load_release(release(spark, second), table)
    assert loaded() == plain_load(as_rows(first, second))
    assert sorted(os.listdir(os.path.join(table, "records"))) == before
    listed = L.unreadable_records(spark, table)
    assert {r.toa for r in listed.filter(F.array_contains("unreadable", "toa")).collect()} == set(times[2:7]) | {times[9], times[11]}
    assert listed.filter("release_date = 'junk'").first().unreadable == ["toa", "total_people", "release_date"]
    assert L.loaded_records(spark, table).agg(F.min("release_date")).first()[0] == date(2025, 4, 30)
