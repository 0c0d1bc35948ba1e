import pytest

from quarry.plans import visits as V
from tests.oracle import assert_same_rows

CASES = [
    (V.visitor_counts_query, V.VISITOR_COUNTS_SQL),
    (V.visitee_counts_query, V.VISITEE_COUNTS_SQL),
    (V.pair_counts_query, V.PAIR_COUNTS_SQL),
    (V.top_visitors_query, V.TOP_VISITORS_SQL),
    (V.top_visitees_query, V.TOP_VISITEES_SQL),
    (V.top_pairs_query, V.TOP_PAIRS_SQL),
    (V.visit_rankings_query, V.VISIT_RANKINGS_SQL),
    (V.ranking_text_query, V.RANKING_TEXT_SQL),
    (V.top_visitors_per_visitee_query, V.TOP_VISITORS_PER_VISITEE_SQL),
    (V.distinct_counts_query, V.DISTINCT_COUNTS_SQL),
    (V.visits_per_month_query, V.VISITS_PER_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0
