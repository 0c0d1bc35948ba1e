"""Link-graph jobs over a title listing and an adjacency listing.

Page ids are title positions: row i (0-based, in stored order across the whole
listing) of the title listing is page i, so the titled ids are exactly 0..N-1 for N
titles. Jobs that need only the id set use ``spark.range(N)`` instead of numbering the
titles; jobs that show titles number them exactly (see ``quarry.operators.numbering``).
Adjacency parsing and the reject rules are in ``quarry.operators.adjacency``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import adjacency as A
from quarry.operators.counting import top_k, top_k_per_group
from quarry.operators.numbering import number_parquet_rows, number_text_lines
from quarry.operators.shared import busy_items, pair_partitions, shared_counts
from quarry.sources.files import id_line, text_scan, write_lines
from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables


def title_ids(spark: SparkSession, node_count: int) -> DataFrame:
    """The titled page ids 0..N-1 as ``page_id``."""
    return spark.range(node_count).select(F.col("id").alias("page_id"))


def pages_no_outlinks(ids: DataFrame, adjacency: DataFrame, include_empty: bool = False) -> DataFrame:
    """Titled ids that are the source of no valid line (an empty list is a line).

    With ``include_empty``, pages whose lines all have empty target lists are returned
    too (the pages with no outgoing link at all).
    """
    if include_empty:
        return dead_end_pages(ids, A.link_edges(adjacency))
    return ids.join(A.linking_pages(adjacency), "page_id", "left_anti")


def pages_no_inlinks(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Titled ids that no valid line links to; a self-link counts as an inlink."""
    return ids.join(A.linked_pages(edges), "page_id", "left_anti")


def dead_end_pages(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Titled ids with no outgoing link at all (no line, or only empty lists)."""
    sources = edges.select(F.col("src").alias("page_id")).distinct()
    return ids.join(sources, "page_id", "left_anti")


def link_report(ids: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Both answers of the link job in one table: ``kind`` and ``page_id``."""
    edges = A.link_edges(adjacency)
    return (pages_no_outlinks(ids, adjacency).select(F.lit("no_outlinks").alias("kind"), "page_id")
            .unionByName(pages_no_inlinks(ids, edges)
                         .select(F.lit("no_inlinks").alias("kind"), "page_id")))


def page_degrees(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct outgoing and incoming links of every titled page (0 when none).

    Out-links count untitled targets too. The distinct arcs are computed once; each arc
    then yields one row for its source (an out-link) and one for its target (an
    in-link), so both degrees come from a single aggregation and a single join.
    """
    arcs = A.distinct_arcs(edges)
    ends = arcs.select(F.inline(F.array(
        F.struct(F.col("src").alias("page_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("page_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    degrees = ends.groupBy("page_id").agg(F.sum("o").cast("bigint").alias("out_links"),
                                          F.sum("i").cast("bigint").alias("in_links"))
    return (ids.join(degrees, "page_id", "left")
            .select("page_id",
                    F.coalesce("out_links", F.lit(0).cast("bigint")).alias("out_links"),
                    F.coalesce("in_links", F.lit(0).cast("bigint")).alias("in_links")))


def isolated_pages(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Titled ids that are neither the source nor the target of any link.

    The link ends are deduplicated first (partially, before the shuffle), so a hub page
    contributes one row to the anti join instead of one per link.
    """
    touched = (edges.select(F.col("src").alias("page_id"))
               .unionByName(edges.select(F.col("dst").alias("page_id")))
               .distinct())
    return ids.join(touched, "page_id", "left_anti")


def dangling_link_targets(edges: DataFrame, node_count: int) -> DataFrame:
    """Targets without a title (id N or above): number of links and of linking pages."""
    return (edges.filter(F.col("dst") >= node_count)
            .groupBy(F.col("dst").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("links"),
                 F.count_distinct("src").alias("sources")))


def self_linked_pages(edges: DataFrame) -> DataFrame:
    """Ids that list themselves among their own targets."""
    return edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("page_id")).distinct()


def repeated_links(edges: DataFrame) -> DataFrame:
    """Links listed more than once for the same source, with their number of listings."""
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def top_linked_pages(edges: DataFrame, titles: DataFrame, node_count: int, k: int = 10) -> DataFrame:
    """The k titled pages linked from the most distinct pages, with their titles.

    ``titles`` holds ``page_id`` (0 to ``node_count`` - 1) and ``title``; only the k winners
    are looked up in it. Where fewer than k pages are linked, the lowest other ids follow
    with no links; these are among the first 2k ids.
    """
    linked = edges.filter(F.col("dst") < node_count).select("src", "dst").distinct()
    first = edges.sparkSession.range(min(2 * k, node_count)).select(F.lit(None).cast("bigint").alias("src"), F.col("id").alias("dst"))
    in_links = linked.unionByName(first).groupBy(F.col("dst").alias("page_id")).agg(F.count("src").alias("in_links"))
    top = top_k(in_links, "in_links", ["page_id"], k)
    return titles.join(F.broadcast(top), "page_id").select("rank", "page_id", "title", "in_links")


def related_pages(edges: DataFrame, node_count: int, k: int = 10) -> DataFrame:
    """For each titled page, the k others that most pages link to together with it.

    Every source counts, whatever its number of links. A page's pairs are counted together, so that just
    its first k are sent on. The number of tasks grows with that of the pairs.
    """
    tables = WorkTables(edges.sparkSession, "related-pages")
    arcs = tables.keep(A.distinct_arcs(edges, node_count))
    busy = tables.keep(busy_items(arcs, "src", "dst"))
    counts = shared_counts(arcs, "src", "dst", busy=busy).select(F.col("a").alias("page_id"), F.col("b").alias("related_id"), "shared")
    top = top_k_per_group(counts, ["page_id"], "shared", ["related_id"], k).select("page_id", "rank", "related_id", "shared")
    related = tables.keep(top, 4 * pair_partitions(arcs, "src"))
    tables.drop(arcs, busy)
    return related


# ---------------------------------------------------------------- queries over stored tables

def _listings(spark: SparkSession, tables_dir: str):
    titles = read_table(spark, tables_dir, "page_titles")
    lines = read_table(spark, tables_dir, "link_lines")
    return titles, lines


def _ids_and_adjacency(spark: SparkSession, tables_dir: str):
    titles, lines = _listings(spark, tables_dir)
    return title_ids(spark, titles.count()), A.parse_adjacency(lines)


def title_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_parquet_rows(read_table(spark, tables_dir, "page_titles"))


def adjacency_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.adjacency_fields(read_table(spark, tables_dir, "link_lines"))


def parse_adjacency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_adjacency(read_table(spark, tables_dir, "link_lines"))


def adjacency_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.adjacency_rejects(read_table(spark, tables_dir, "link_lines"))


def link_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.link_edges(parse_adjacency_query(spark, tables_dir))


def linking_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.linking_pages(parse_adjacency_query(spark, tables_dir))


def linked_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.linked_pages(link_edges_query(spark, tables_dir))


def pages_no_outlinks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return pages_no_outlinks(ids, adjacency)


def pages_no_inlinks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return pages_no_inlinks(ids, A.link_edges(adjacency))


def link_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return link_report(ids, adjacency)


def dead_end_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return dead_end_pages(ids, A.link_edges(adjacency))


def page_degrees_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return page_degrees(ids, A.link_edges(adjacency))


def isolated_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, adjacency = _ids_and_adjacency(spark, tables_dir)
    return isolated_pages(ids, A.link_edges(adjacency))


def dangling_link_targets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles, lines = _listings(spark, tables_dir)
    return dangling_link_targets(A.link_edges(A.parse_adjacency(lines)), titles.count())


def self_linked_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return self_linked_pages(link_edges_query(spark, tables_dir))


def repeated_links_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_links(link_edges_query(spark, tables_dir))


def top_linked_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles, lines = _listings(spark, tables_dir)
    return top_linked_pages(A.link_edges(A.parse_adjacency(lines)), number_parquet_rows(titles), titles.count())


def related_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles, lines = _listings(spark, tables_dir)
    return related_pages(A.link_edges(A.parse_adjacency(lines)), titles.count())


# ---------------------------------------------------------------- the command-line job

class MalformedLinesError(ValueError):
    """Raised in strict mode when the adjacency listing holds lines that do not parse."""


def run_link_job(spark: SparkSession, titles_path: str, links_path: str, out_dir: str,
                 start: int = 0, strict: bool = False) -> DataFrame:
    """Read the two text listings and write the link report.

    Writes ``out_dir/no_outlinks`` and ``out_dir/no_inlinks`` (one ``[id]`` line per
    page) and the rejected adjacency lines to ``out_dir/rejects``; an existing folder is
    an error. ``start`` is the id of the first title (0, or 1 for listings counted from 1).
    The report (page ids only) is checkpointed once and both kinds are written from it.
    With ``strict``, a listing with malformed lines fails before anything is written.
    """
    if strict:
        bad = A.adjacency_rejects(text_scan(spark, links_path)).limit(1).collect()
        if bad:
            raise MalformedLinesError(f"adjacency line does not parse: {bad[0].value!r}")
    titles = number_text_lines(spark, titles_path, start=start)
    node_ids = titles.select("page_id")
    lines = text_scan(spark, links_path)
    adjacency = A.parse_adjacency(lines)
    report = link_report(node_ids, adjacency).checkpoint()
    for kind in ("no_outlinks", "no_inlinks"):
        write_lines(report.filter(F.col("kind") == kind).select(id_line("page_id").alias("line")),
                    os.path.join(out_dir, kind))
    write_lines(A.adjacency_rejects(lines).select(F.col("value").alias("line")),
                os.path.join(out_dir, "rejects"))
    return report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Pages with no outlinks and no inlinks")
    parser.add_argument("titles", help="title listing, one title per line")
    parser.add_argument("links", help="adjacency listing, '<id>: <target> ...' per line")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--start", type=int, default=0, help="id of the first title")
    parser.add_argument("--strict", action="store_true",
                        help="fail on malformed adjacency lines instead of setting them aside")
    args = parser.parse_args(argv)
    from quarry.session import build_session
    spark = build_session("link-report")
    run_link_job(spark, args.titles, args.links, args.output, args.start, args.strict)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_PARSED_LINES_SQL = r"""
  SELECT value,
         strpos(value, ':') > 0
           AND regexp_full_match(trim(split_part(value, ':', 1), ' 	'), '[0-9]+') AS valid,
         TRY_CAST(trim(split_part(value, ':', 1), ' 	') AS BIGINT) AS page_id,
         list_transform(
           list_filter(string_split_regex(split_part(value, ':', 2), '[ 	]+'),
                       lambda t: regexp_full_match(t, '[0-9]+')),
           lambda t: TRY_CAST(t AS BIGINT)) AS outlinks
  FROM link_lines"""

PARSE_ADJACENCY_SQL = f"""
SELECT page_id, outlinks FROM ({_PARSED_LINES_SQL}) WHERE valid"""

ADJACENCY_REJECTS_SQL = f"""
SELECT value FROM ({_PARSED_LINES_SQL}) WHERE NOT valid"""

ADJACENCY_FIELDS_SQL = r"""
SELECT split_part(value, ':', 1) AS page_id,
       CASE WHEN strpos(value, ':') > 0
            THEN regexp_replace(split_part(value, ':', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
       END AS outlinks_page_id
FROM link_lines"""

LINK_EDGES_SQL = f"""
SELECT page_id AS src, unnest(outlinks) AS dst FROM ({PARSE_ADJACENCY_SQL})"""

LINKING_PAGES_SQL = f"""
SELECT DISTINCT page_id FROM ({PARSE_ADJACENCY_SQL})"""

LINKED_PAGES_SQL = f"""
SELECT DISTINCT dst AS page_id FROM ({LINK_EDGES_SQL})"""

_TITLE_IDS_SET_SQL = """
  SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS page_id FROM page_titles"""

PAGES_NO_OUTLINKS_SQL = f"""
SELECT page_id FROM ({_TITLE_IDS_SET_SQL})
WHERE page_id NOT IN (SELECT page_id FROM ({LINKING_PAGES_SQL}))"""

PAGES_NO_INLINKS_SQL = f"""
SELECT page_id FROM ({_TITLE_IDS_SET_SQL})
WHERE page_id NOT IN (SELECT page_id FROM ({LINKED_PAGES_SQL}))"""

LINK_REPORT_SQL = f"""
SELECT 'no_outlinks' AS kind, page_id FROM ({PAGES_NO_OUTLINKS_SQL})
UNION ALL
SELECT 'no_inlinks' AS kind, page_id FROM ({PAGES_NO_INLINKS_SQL})"""

DEAD_END_PAGES_SQL = f"""
SELECT page_id FROM ({_TITLE_IDS_SET_SQL})
WHERE page_id NOT IN (SELECT src FROM ({LINK_EDGES_SQL}))"""

PAGE_DEGREES_SQL = f"""
WITH arcs AS (SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL})),
o AS (SELECT src AS page_id, count(*) AS out_links FROM arcs GROUP BY 1),
i AS (SELECT dst AS page_id, count(*) AS in_links FROM arcs GROUP BY 1)
SELECT t.page_id, coalesce(o.out_links, 0) AS out_links, coalesce(i.in_links, 0) AS in_links
FROM ({_TITLE_IDS_SET_SQL}) t LEFT JOIN o USING (page_id) LEFT JOIN i USING (page_id)"""

ISOLATED_PAGES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL})
SELECT page_id FROM ({_TITLE_IDS_SET_SQL})
WHERE page_id NOT IN (SELECT src FROM e) AND page_id NOT IN (SELECT dst FROM e)"""

DANGLING_LINK_TARGETS_SQL = f"""
SELECT dst AS page_id, count(*) AS links, count(DISTINCT src) AS sources
FROM ({LINK_EDGES_SQL})
WHERE dst >= (SELECT count(*) FROM page_titles)
GROUP BY 1"""

SELF_LINKED_PAGES_SQL = f"""
SELECT DISTINCT src AS page_id FROM ({LINK_EDGES_SQL}) WHERE src = dst"""

REPEATED_LINKS_SQL = f"""
SELECT src, dst, count(*) AS n FROM ({LINK_EDGES_SQL}) GROUP BY 1, 2 HAVING count(*) > 1"""

TITLE_IDS_SQL = """
SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS page_id, title FROM page_titles"""

TOP_LINKED_PAGES_SQL = f"""
WITH d AS ({PAGE_DEGREES_SQL}),
r AS (SELECT page_id, in_links,
             CAST(row_number() OVER (ORDER BY in_links DESC, page_id) AS INTEGER) AS rank FROM d)
SELECT r.rank, r.page_id, t.title, r.in_links
FROM r JOIN ({TITLE_IDS_SQL}) t USING (page_id)
WHERE r.rank <= 10"""

RELATED_PAGES_SQL = f"""
WITH arcs AS (SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL})
              WHERE greatest(src, dst) < (SELECT count(*) FROM page_titles)),
pairs AS (SELECT p.dst AS page_id, q.dst AS related_id, count(*) AS shared
          FROM arcs p JOIN arcs q ON p.src = q.src AND p.dst <> q.dst GROUP BY 1, 2)
SELECT page_id, CAST(rank AS INTEGER) AS rank, related_id, shared
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY shared DESC, related_id) AS rank FROM pairs)
WHERE rank <= 10"""
