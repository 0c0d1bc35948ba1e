"""Busiest endpoints from stored summaries against exact counts."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators.access_log import access_records
from quarry.plans import hourly_tops as H


def check(rows, counts: dict[int, Counter]) -> None:
    """Each answer keeps within a thousandth of its 24 hours' requests."""
    found = defaultdict(dict)
    for r in rows:
        found[int((r.range_end - datetime(1970, 1, 1)).total_seconds()) // 3600 - 1][r.endpoint] = (r.rank, r.n_estimate)
    assert set(found) == set(counts)
    for hour, top in found.items():
        exact = sum((counts.get(h, Counter()) for h in range(hour - 23, hour + 1)), Counter())
        error = 0.001 * exact.total()
        tenth = sorted(exact.values(), reverse=True)[9] if len(exact) > 9 else 0
        assert all(abs(n - exact[e]) <= error for e, (_, n) in top.items())
        assert {e for e, n in exact.items() if n > tenth + 2 * error} <= set(top)
        assert [e for e, _ in sorted(top.items(), key=lambda t: t[1][0])] == sorted(top, key=lambda e: (-top[e][1], e))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log(spark, data_root, folder):
    counts = defaultdict(Counter)
    lines = spark.read.parquet(f"{data_root}/{folder}/access_lines.parquet")
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    for r in access_records(lines).groupBy(hour, "endpoint").count().collect():
        counts[r.hour][r.endpoint] += r["count"]
    check(H.top_endpoints_last_day_query(spark, f"{data_root}/{folder}").collect(), counts)


def test_later_lines_and_many_endpoints(spark, scratch):
    draw, counts, folder = random.Random(1), defaultdict(Counter), os.path.join(scratch, "summaries")
    for part in range(2):
        rows = []
        for _ in range(30_000):
            ts = datetime(2026, 3, 2) + timedelta(seconds=draw.randint(0, 7200))
            endpoint = f"/{int(draw.paretovariate(0.3)) % 40_000}"
            counts[int((ts - datetime(1970, 1, 1)).total_seconds()) // 3600][endpoint] += 1
            rows.append((f'h - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET {endpoint} HTTP/1.1" 200 1',))
        H.add_to_summaries(spark.createDataFrame(rows, "value STRING"), folder)
    check(H.last_day_at_every_hour(H.stored_summaries(spark, folder)).collect(), counts)
