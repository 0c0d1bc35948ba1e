"""Visitor-log rankings: who visits most, who is visited most, and which pairs recur.

Keys are raw text. NULL and '' are one value (both shown as ''); there is no trimming,
case folding or Unicode normalization, so 'ALDER', 'alder' and 'ALDER ' are three keys.
Every row counts, repeated rows included. Rankings order by count descending and break
ties by the key columns ascending (binary order of UTF-8 text, i.e. code-point order).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.patterns import APPOINTMENT_TIME_FORMAT
from quarry.functions.text import blank_if_null
from quarry.operators.counting import count_by, sum_counts, top_k, top_k_per_group
from quarry.operators.sketches import distinct_estimates, frequent_keys
from quarry.sources.files import csv_scan, ranking_line, write_lines
from quarry.sources.tables import read_table

VISITOR_KEY = ("namelast", "namefirst", "namemid")
VISITEE_KEY = ("visitee_namefirst", "visitee_namelast")
PAIR_KEY = VISITOR_KEY + VISITEE_KEY
RANKINGS = {"visitors": VISITOR_KEY, "visitees": VISITEE_KEY, "pairs": PAIR_KEY}
TOP_K = 10


def visit_keys(visits: DataFrame, keys=PAIR_KEY) -> DataFrame:
    """The key columns with NULL read as ''; all other columns are pruned."""
    return visits.select(*[blank_if_null(c).alias(c) for c in keys])


# ---------------------------------------------------------------- operators on a visit log

def visitor_counts(visits: DataFrame) -> DataFrame:
    return count_by(visit_keys(visits, VISITOR_KEY), VISITOR_KEY)


def visitee_counts(visits: DataFrame) -> DataFrame:
    return count_by(visit_keys(visits, VISITEE_KEY), VISITEE_KEY)


def pair_counts(visits: DataFrame) -> DataFrame:
    return count_by(visit_keys(visits), PAIR_KEY)


def top_visitors(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(visitor_counts(visits), "n", VISITOR_KEY, k)


def top_visitees(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(visitee_counts(visits), "n", VISITEE_KEY, k)


def top_pairs(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(pair_counts(visits), "n", PAIR_KEY, k)


def visit_rankings(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    """The three rankings in one table, one row per ranking and rank.

    The log is scanned and shuffled once: pair counts are computed, and visitor and
    visitee counts are sums of pair counts (the pair shuffle is reused by all three).
    Columns outside a ranking's key are NULL in its rows.
    """
    pairs = pair_counts(visits)
    sources = {"visitors": sum_counts(pairs, VISITOR_KEY),
               "visitees": sum_counts(pairs, VISITEE_KEY),
               "pairs": pairs}
    parts = []
    for name, keys in RANKINGS.items():
        top = top_k(sources[name], "n", keys, k)
        parts.append(top.select(
            F.lit(name).alias("ranking"), "rank",
            *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in PAIR_KEY],
            F.col("n").cast("bigint").alias("n")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ranking_text(rankings: DataFrame) -> DataFrame:
    """Each ranked key as the text line the visitor job writes: ``([k1,k2,...],n)``."""
    lines = None
    for name, keys in RANKINGS.items():
        part = (rankings.filter(F.col("ranking") == name)
                .select("ranking", "rank", ranking_line(keys).alias("line")))
        lines = part if lines is None else lines.unionByName(part)
    return lines


def top_visitors_per_visitee(visits: DataFrame, k: int = 3) -> DataFrame:
    """For each visitee, the k visitors with the most rows, ties by visitor key."""
    ranked = top_k_per_group(pair_counts(visits), VISITEE_KEY, "n", VISITOR_KEY, k)
    return ranked.select(*VISITEE_KEY, "rank", *VISITOR_KEY, "n")


def distinct_counts(visits: DataFrame) -> DataFrame:
    """Exact numbers of rows, distinct visitors, visitees and pairs.

    Distinct visitors and visitees are counted over the pair counts, which are
    already reduced by the first shuffle.
    """
    pairs = pair_counts(visits)
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visit_rows"),
        F.count_distinct(*[F.col(c) for c in VISITOR_KEY]).alias("visitors"),
        F.count_distinct(*[F.col(c) for c in VISITEE_KEY]).alias("visitees"),
        F.count(F.lit(1)).alias("pairs"))


def approx_distinct_counts(visits: DataFrame, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct visitors, visitees and pairs (within a few percent; exact when small)."""
    return distinct_estimates(visit_keys(visits),
                              {"visitors": VISITOR_KEY, "visitees": VISITEE_KEY,
                               "pairs": PAIR_KEY}, exact_below=exact_below)


def approx_top_visitees(visits: DataFrame, k: int = TOP_K, error: float = 0.001) -> DataFrame:
    """The k most visited people from a bounded-memory frequent-key summary.

    ``n_estimate`` is within ``error`` times the row count of the visitee's count.
    """
    hitters = frequent_keys(visit_keys(visits, VISITEE_KEY), VISITEE_KEY, error)
    return top_k(hitters, "n_estimate", VISITEE_KEY, k)


def visits_per_month(visits: DataFrame) -> DataFrame:
    """Visit rows per month of appointment start (NULL month: date missing or unreadable)."""
    start = F.try_to_timestamp(F.col("appt_start_date"), F.lit(APPOINTMENT_TIME_FORMAT))
    month = F.trunc(F.to_date(start), "month")
    return visits.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("visit_rows"))


# ---------------------------------------------------------------- queries over stored tables

def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_records")


def visitor_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_counts(_visits(spark, tables_dir))


def visitee_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitee_counts(_visits(spark, tables_dir))


def pair_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_counts(_visits(spark, tables_dir))


def top_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_visitors(_visits(spark, tables_dir))


def top_visitees_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_visitees(_visits(spark, tables_dir))


def top_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pairs(_visits(spark, tables_dir))


def visit_rankings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_rankings(_visits(spark, tables_dir))


def ranking_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_text(visit_rankings(_visits(spark, tables_dir)))


def top_visitors_per_visitee_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_visitors_per_visitee(_visits(spark, tables_dir))


def distinct_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_counts(_visits(spark, tables_dir))


def approx_distinct_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_counts(_visits(spark, tables_dir))


def approx_top_visitees_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_visitees(_visits(spark, tables_dir))


def visits_per_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_per_month(_visits(spark, tables_dir))


# ---------------------------------------------------------------- the command-line job

def run_visit_job(spark: SparkSession, csv_path: str, out_dir: str, k: int = TOP_K,
                  multiline: bool = True) -> DataFrame:
    """Read a visitor log CSV and write the three rankings as text folders.

    Writes ``out_dir/visitors``, ``out_dir/visitees`` and ``out_dir/pairs``, one
    ``([k1,...],n)`` line per ranked key in rank order; an existing folder is an error.
    With ``multiline`` False, for logs without line breaks inside fields, many tasks can
    share a large file. Returns the typed rankings.
    """
    rankings = visit_rankings(csv_scan(spark, csv_path, multiline), k).persist()
    try:
        lines = ranking_text(rankings)
        for name in RANKINGS:
            write_lines(lines.filter(F.col("ranking") == name), os.path.join(out_dir, name),
                        order_by="rank", single_file=True)
    finally:
        rankings.unpersist()
    return rankings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Top visitors, visitees and pairs of a visitor log")
    parser.add_argument("input", help="visitor log CSV file or folder, with a header line")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("-k", type=int, default=TOP_K, help="rows per ranking")
    parser.add_argument("--single-line", action="store_true",
                        help="no field holds a line break, so that many tasks can share a large file")
    args = parser.parse_args(argv)
    from quarry.session import build_session
    spark = build_session("visit-rankings")
    run_visit_job(spark, args.input, args.output, args.k, multiline=not args.single_line)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Each statement states a query's result over the stored tables, registered as views
# under their table names; the tests compare the Spark jobs with them.

_VISIT_KEYS_SQL = """
  SELECT coalesce(namelast, '') AS namelast, coalesce(namefirst, '') AS namefirst,
         coalesce(namemid, '') AS namemid, coalesce(visitee_namefirst, '') AS visitee_namefirst,
         coalesce(visitee_namelast, '') AS visitee_namelast
  FROM visit_records"""

VISITOR_COUNTS_SQL = f"""
WITH k AS ({_VISIT_KEYS_SQL})
SELECT namelast, namefirst, namemid, count(*) AS n FROM k GROUP BY 1, 2, 3"""

VISITEE_COUNTS_SQL = f"""
WITH k AS ({_VISIT_KEYS_SQL})
SELECT visitee_namefirst, visitee_namelast, count(*) AS n FROM k GROUP BY 1, 2"""

PAIR_COUNTS_SQL = f"""
WITH k AS ({_VISIT_KEYS_SQL})
SELECT namelast, namefirst, namemid, visitee_namefirst, visitee_namelast, count(*) AS n
FROM k GROUP BY 1, 2, 3, 4, 5"""

TOP_VISITORS_SQL = f"""
WITH c AS ({VISITOR_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, namelast, namefirst, namemid) AS INTEGER) AS rank FROM c)
SELECT namelast, namefirst, namemid, n, rank FROM r WHERE rank <= 10"""

TOP_VISITEES_SQL = f"""
WITH c AS ({VISITEE_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, visitee_namefirst, visitee_namelast) AS INTEGER) AS rank FROM c)
SELECT visitee_namefirst, visitee_namelast, n, rank FROM r WHERE rank <= 10"""

TOP_PAIRS_SQL = f"""
WITH c AS ({PAIR_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, namelast, namefirst, namemid,
                                         visitee_namefirst, visitee_namelast) AS INTEGER) AS rank FROM c)
SELECT namelast, namefirst, namemid, visitee_namefirst, visitee_namelast, n, rank FROM r WHERE rank <= 10"""

VISIT_RANKINGS_SQL = f"""
SELECT 'visitors' AS ranking, rank, namelast, namefirst, namemid,
       CAST(NULL AS VARCHAR) AS visitee_namefirst, CAST(NULL AS VARCHAR) AS visitee_namelast, n
FROM ({TOP_VISITORS_SQL})
UNION ALL
SELECT 'visitees', rank, NULL, NULL, NULL, visitee_namefirst, visitee_namelast, n
FROM ({TOP_VISITEES_SQL})
UNION ALL
SELECT 'pairs', rank, namelast, namefirst, namemid, visitee_namefirst, visitee_namelast, n
FROM ({TOP_PAIRS_SQL})"""

RANKING_TEXT_SQL = f"""
SELECT ranking, rank,
       '([' || CASE ranking
         WHEN 'visitors' THEN namelast || ',' || namefirst || ',' || namemid
         WHEN 'visitees' THEN visitee_namefirst || ',' || visitee_namelast
         ELSE namelast || ',' || namefirst || ',' || namemid || ',' || visitee_namefirst || ',' || visitee_namelast
       END || '],' || CAST(n AS VARCHAR) || ')' AS line
FROM ({VISIT_RANKINGS_SQL})"""

TOP_VISITORS_PER_VISITEE_SQL = f"""
WITH c AS ({PAIR_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY visitee_namefirst, visitee_namelast
                                         ORDER BY n DESC, namelast, namefirst, namemid) AS INTEGER) AS rank FROM c)
SELECT visitee_namefirst, visitee_namelast, rank, namelast, namefirst, namemid, n FROM r WHERE rank <= 3"""

DISTINCT_COUNTS_SQL = f"""
WITH k AS ({_VISIT_KEYS_SQL})
SELECT count(*) AS visit_rows,
       count(DISTINCT (namelast, namefirst, namemid)) AS visitors,
       count(DISTINCT (visitee_namefirst, visitee_namelast)) AS visitees,
       count(DISTINCT (namelast, namefirst, namemid, visitee_namefirst, visitee_namelast)) AS pairs
FROM k"""

VISITS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', try_strptime(appt_start_date, '%m/%d/%y %H:%M')) AS DATE) AS month,
       count(*) AS visit_rows
FROM visit_records GROUP BY 1"""
