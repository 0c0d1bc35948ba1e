from datetime import datetime

import pytest

from quarry.plans import topics as T
from tests.oracle import assert_same_rows

CASES = [
    (T.audit_matching_query, T.AUDIT_MATCHING_MESSAGES_SQL),
    (T.audit_records_query, T.AUDIT_RECORDS_SQL),
    (T.command_counts_query, T.COMMAND_COUNTS_SQL),
    (T.user_command_counts_query, T.USER_COMMAND_COUNTS_SQL),
    (T.denied_per_hour_query, T.DENIED_PER_HOUR_SQL),
    (T.topic_window_counts_query, T.TOPIC_WINDOW_COUNTS_SQL),
    (T.dedup_query, T.TOPIC_RECORDS_DEDUP_SQL),
    (lambda s, d: T.message_counters(T._records(s, d)), T.MESSAGE_COUNTERS_SQL),
    (lambda s, d: T.word_counts(T._records(s, d)), T.MESSAGE_WORD_COUNTS_SQL),
    (lambda s, d: T.command_counts_per_interval(T._records(s, d)), T.COMMAND_COUNTS_PER_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_denied_commands_count_by_exact_user_and_hour(spark):
    # audit lines made up for the test
    line = "allowed={}\tuser={} cmd=open src=/a dst=null"
    rows = [("audit", line.format(*x).encode(), datetime(2026, 3, 2, hour, minute)) for *x, hour, minute in [
        ("false", "ann", 9, 0), ("false", "ann", 9, 59), ("false", "ann", 10, 0), ("false", "Ann", 9, 5),
        ("true", "ann", 9, 1), ("FALSE", "ann", 9, 2)]]
    rows += [("other", rows[0][1], rows[0][2]), ("audit", None, rows[0][2])]
    records = spark.createDataFrame(rows, "topic STRING, value BINARY, timestamp TIMESTAMP").selectExpr(
        "*", "0 AS partition", "0L AS offset")
    found = T.denied_per_hour(records).selectExpr("hour(window_start)", "user_name", "denied").collect()
    assert sorted(map(tuple, found)) == [(9, "Ann", 1), (9, "ann", 2), (10, "ann", 1)]
