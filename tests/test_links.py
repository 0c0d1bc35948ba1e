import pytest

from quarry.plans import links as L
from tests.oracle import assert_same_rows

CASES = [
    (L.adjacency_fields_query, L.ADJACENCY_FIELDS_SQL),
    (L.parse_adjacency_query, L.PARSE_ADJACENCY_SQL),
    (L.adjacency_rejects_query, L.ADJACENCY_REJECTS_SQL),
    (L.link_edges_query, L.LINK_EDGES_SQL),
    (L.linking_pages_query, L.LINKING_PAGES_SQL),
    (L.linked_pages_query, L.LINKED_PAGES_SQL),
    (L.pages_no_outlinks_query, L.PAGES_NO_OUTLINKS_SQL),
    (L.pages_no_inlinks_query, L.PAGES_NO_INLINKS_SQL),
    (L.link_report_query, L.LINK_REPORT_SQL),
    (L.dead_end_pages_query, L.DEAD_END_PAGES_SQL),
    (L.page_degrees_query, L.PAGE_DEGREES_SQL),
    (L.isolated_pages_query, L.ISOLATED_PAGES_SQL),
    (L.dangling_link_targets_query, L.DANGLING_LINK_TARGETS_SQL),
    (L.self_linked_pages_query, L.SELF_LINKED_PAGES_SQL),
    (L.repeated_links_query, L.REPEATED_LINKS_SQL),
    (L.title_ids_query, L.TITLE_IDS_SQL),
    (L.top_linked_pages_query, L.TOP_LINKED_PAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_top_linked_pages_with_few_links(spark):
    from quarry.plans.links import top_linked_pages
    edges = spark.createDataFrame([(0, 4), (7, 4), (7, 4), (1, 1), (1, 9)], "src BIGINT, dst BIGINT")
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(6)], "page_id BIGINT, title STRING")
    got = sorted(tuple(r) for r in top_linked_pages(edges, titles, 6, k=3).collect())
    assert got == [(1, 4, "t4", 2), (2, 1, "t1", 1), (3, 0, "t0", 0)]
