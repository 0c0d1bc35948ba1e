"""Physical-plan properties that keep the jobs scalable."""

import pytest

from quarry.plans import access as AC
from quarry.plans import links as L
from quarry.plans import topics as T
from quarry.plans import visits as V


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_partial_top_k(spark, sf001):
    plan = _plan(V.top_visitors_query(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(V.top_visitors_per_visitee_query(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(V.visitor_counts_query(spark, sf001))
    assert "ReadSchema: struct<namelast:string,namefirst:string,namemid:string>" in plan
    plan = _plan(T.command_counts_query(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,audit), IsNotNull(value)]" in plan


@pytest.mark.parametrize("query", [
    V.visit_rankings_query, V.distinct_counts_query, L.page_degrees_query,
    L.pages_no_inlinks_query, AC.stats_by_host_query, AC.stats_windowed_query,
    AC.late_dropped_window_counts_query, T.command_counts_query, T.user_command_counts_query,
])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [
    V.visit_rankings_query, L.page_degrees_query, AC.stats_by_endpoint_query, T.command_counts_query,
])
def test_no_single_partition_exchange_of_input(spark, sf001, query):
    assert "SinglePartition" not in _plan(query(spark, sf001))


def test_access_lines_are_matched_once(spark, sf001):
    plan = _plan(AC.records_query(spark, sf001))
    assert plan.count("regexp_replace") == 1
    assert "RLIKE" not in plan
    plan = _plan(T.audit_records_query(spark, sf001))
    assert plan.count("regexp_extract") == 1


def test_adjacency_lines_are_parsed_once(spark, sf001):
    plan = _plan(L.link_edges_query(spark, sf001))
    assert plan.count("transform(filter(split(") == 1
