"""Who the visitors are: spellings of one name, and visitors who come together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.counting import top_k, top_k_per_group
from quarry.operators.shared import pair_partitions, shared_counts
from quarry.plans.visits import TOP_K, VISITOR_KEY, visitor_counts
from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables

#: The characters with Unicode's White_Space property, as in a regular expression's brackets.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(f"[{WHITE_SPACE}]+")
#: Visitors whose shared appointments are counted first, to learn how many a top pair has at least.
BUSIEST = 1000


def folded_name(name: str) -> str:
    """A name's form for canonical caseless matching, without stray white space."""
    single = _BLANKS.sub(" ", name).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", single).casefold())


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded_name)


def visitor_identities(visits: DataFrame) -> DataFrame:
    """Every spelling of a visitor's name with its rows ``n`` and the most frequent spelling of that person.

    Spellings are one person if they differ just in case, in stray white space or in whether
    accents are composed. Only distinct spellings are compared, so a frequent visitor costs no more.
    """
    counts = visitor_counts(visits)
    keyed = WorkTables(visits.sparkSession, "identities").keep(
        counts.select("*", F.struct(*[_folded(c).alias(c) for c in VISITOR_KEY]).alias("person")))
    usual = keyed.groupBy("person").agg(F.min(F.struct(-F.col("n"), *VISITOR_KEY)).alias("usual"))
    return keyed.join(usual, "person").select(
        *VISITOR_KEY, "n", F.col("usual.namelast").alias("person_last"), F.col("usual.namefirst").alias("person_first"),
        F.col("usual.namemid").alias("person_mid"))


def top_co_visitors(visits: DataFrame, k: int = TOP_K, busiest: int = BUSIEST) -> DataFrame:
    """The k pairs of visitors with most appointments in common, ties by name.

    A pair shares no more appointments than its rarer visitor has. The pairs among the ``busiest``
    visitors therefore tell how many appointments a visitor needs to be in a top pair at all, and
    just those visitors are paired. Where fewer than k pairs met twice, pairs that met once fill the
    ranking; the first by name are among the first few members of each appointment.
    """
    tables = WorkTables(visits.sparkSession, "co-visitors")
    visitor = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in VISITOR_KEY])
    members = tables.keep(visits.filter("uin != ''").select("uin", visitor.alias("visitor")).distinct())
    came = tables.keep(members.groupBy("visitor").agg(F.count(F.lit(1)).alias("came")))
    first = came.orderBy(F.desc("came"), "visitor").limit(busiest).select("visitor")
    busy = tables.keep(members.join(first, "visitor"))
    known = [r.shared for r in tables.keep(
        shared_counts(busy, "uin", "visitor").orderBy(F.desc("shared")).limit(k), pair_partitions(busy, "uin")).collect()]
    least = max(2, min(known) if len(known) == k else 0)
    often = tables.keep(members.join(came.filter(F.col("came") >= least), "visitor"))
    pairs, partitions = shared_counts(often, "uin", "visitor"), pair_partitions(often, "uin")
    if least == 2:
        pairs = tables.keep(pairs, partitions)
        early = tables.keep(top_k_per_group(members.withColumn("same", F.lit(0)), ["uin"], "same", ["visitor"], 2 * k))
        pairs = pairs.unionByName(shared_counts(early, "uin", "visitor").join(pairs, ["a", "b"], "left_anti"))
        partitions = max(partitions, pair_partitions(early, "uin"))
    top = tables.keep(top_k(pairs, "shared", ["a", "b"], k), partitions)
    return top.select("rank", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in VISITOR_KEY],
                      F.col("shared").alias("appointments"))


# ---------------------------------------------------------------- queries over stored tables

def visitor_identities_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_identities(read_table(spark, tables_dir, "visit_records"))


def top_co_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_co_visitors(read_table(spark, tables_dir, "visit_records"))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

TOP_CO_VISITORS_SQL = """
WITH m AS (SELECT DISTINCT uin, coalesce(namelast, '') AS l, coalesce(namefirst, '') AS f, coalesce(namemid, '') AS m
           FROM visit_records WHERE uin <> ''),
pairs AS (SELECT a.l AS a_namelast, a.f AS a_namefirst, a.m AS a_namemid,
                 b.l AS b_namelast, b.f AS b_namefirst, b.m AS b_namemid, count(*) AS appointments
          FROM m a JOIN m b ON a.uin = b.uin AND (a.l, a.f, a.m) < (b.l, b.f, b.m) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY appointments DESC, a_namelast, a_namefirst, a_namemid,
                               b_namelast, b_namefirst, b_namemid) AS INTEGER) AS rank, *
FROM pairs ORDER BY rank LIMIT 10"""
