"""Load releases of the visitor log into one typed table that holds each record once.

Releases overlap: a record published again differs in its release date only. It is stored
once, with the earliest date that could be read. Texts stay as they are, with '' as NULL;
times, dates and numbers get their types, and what cannot be read becomes NULL. Records with
such values are also listed in a table of their own, as published. Loading a release again
changes nothing, and a load rewrites only the parts of the table in which it changes a record.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import csv_scan
from quarry.sources.tables import read_table
from quarry.streaming.tables import VersionedTable, current_rows

TIMES = ("toa", "appt_made_date", "appt_start_date", "appt_end_date", "appt_cancel_date")
COLUMNS = ("namelast", "namefirst", "namemid", "uin", "bdgnbr", "access_type", "toa", "poa", "appt_made_date",
           "appt_start_date", "appt_end_date", "appt_cancel_date", "total_people", "visitee_namelast",
           "visitee_namefirst", "meeting_loc", "meeting_room", "description", "release_date")
_TYPES = {**dict.fromkeys(TIMES, "TIMESTAMP"), "total_people": "INT", "release_date": "DATE"}
RECORD_SCHEMA = "record_id STRING, " + ", ".join(f"{c} {_TYPES.get(c, 'STRING')}" for c in COLUMNS)
UNREADABLE_SCHEMA = "record_id STRING, " + ", ".join(f"{c} STRING" for c in COLUMNS) + ", unreadable ARRAY<STRING>"

_DATE = r"[0-9]{1,2}/[0-9]{1,2}/"


def _read(text: Column, clock: str, form: str) -> Column:
    """A time in ``form`` if ``text`` is ``M/D/Y`` and ``clock``; NULL if it is written otherwise or impossible.

    Month and day have one or two digits, the year four, or two that mean 20YY.
    """
    whole_year = F.regexp_replace(text, rf"\A{_DATE}(?=[0-9]{{2}}{clock}\z)", r"$0\20")
    return F.when(whole_year.rlike(rf"\A{_DATE}[0-9]{{4}}{clock}\z"), F.try_to_timestamp(
        F.concat(whole_year, F.lit(" +0000")) if "Z" in form else whole_year, F.lit(form)))


def read_time(text: Column) -> Column:
    """``M/D/Y H:MM`` on a 24-hour clock, taken as UTC."""
    return _read(text, " [0-9]{1,2}:[0-9]{2}", "M/d/yyyy H:mm Z")


def read_date(text: Column) -> Column:
    """``M/D/Y``."""
    return _read(text, "", "M/d/yyyy").cast("date")


def typed_rows(visits: DataFrame) -> DataFrame:
    """Each row with its record's id, the typed columns as ``typed`` and the published ones as ``text``."""
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in COLUMNS]
    same = F.to_json(F.array(*[F.coalesce(c, F.lit("")) for c in COLUMNS if c != "release_date"]))
    published = visits.select(F.sha2(same, 256).alias("record_id"), F.struct(*text).alias("text"))

    def typed(name: str) -> Column:
        value = F.col("text")[name]
        if name in TIMES:
            return read_time(value)
        if name == "release_date":
            return read_date(value)
        return F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("int")) if name == "total_people" else value

    return published.select("record_id", "text", F.struct(*[typed(c).alias(c) for c in COLUMNS]).alias("typed"))


def _once(rows: DataFrame) -> DataFrame:
    """One row per record, with its earliest release date; its other columns are equal."""
    rest = [c for c in COLUMNS if c != "release_date"]
    return (rows.groupBy("record_id").agg(F.min("release_date").alias("release_date"), F.first(F.struct(*rest)).alias("row"))
            .select("record_id", "row.*", "release_date").select("record_id", *COLUMNS))


def load_release(visits: DataFrame, folder: str) -> None:
    """Merge a release (all columns as text) into the tables under ``folder``; begins them if there are none."""
    spark = visits.sparkSession
    records, unreadable = VersionedTable(f"{folder}/records"), VersionedTable(f"{folder}/unreadable")
    rows = typed_rows(visits)
    known = records.read(spark, RECORD_SCHEMA).select("record_id", F.struct("release_date").alias("known"))
    earlier = F.col("release_date") < F.coalesce(F.col("known.release_date"), F.lit("9999-12-31").cast("date"))
    changed = (_once(rows.select("record_id", "typed.*")).join(known, "record_id", "left")
               .filter(F.col("known").isNull() | earlier).drop("known"))
    records.merge(changed, ["record_id"], records.last_batch(spark) + 1,
                  lambda stored, fresh: _once(stored.unionByName(fresh)))
    lost = F.array_compact(F.array(*[F.when(F.col("text")[c].isNotNull() & F.col("typed")[c].isNull(), F.lit(c))
                                     for c in _TYPES]))
    listed = rows.select("record_id", "text.*", lost.alias("unreadable")).filter(F.size("unreadable") > 0).distinct()
    unreadable.merge(listed, ["record_id"], unreadable.last_batch(spark) + 1,
                     lambda stored, fresh: stored.unionByName(fresh).distinct())


def loaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table: every record of the releases loaded so far, once."""
    return current_rows(spark, f"{folder}/records", RECORD_SCHEMA).select(*COLUMNS)


def unreadable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a date, time or number that could not be read, as published, and those columns' names."""
    return current_rows(spark, f"{folder}/unreadable", UNREADABLE_SCHEMA).drop("record_id")


def visit_log_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table after loading the stored log."""
    folder = os.path.join(fresh_dir(spark, "visit-load"), "log")
    load_release(read_table(spark, tables_dir, "visit_records"), folder)
    return loaded_records(spark, folder)


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Merge a release of the visitor log into a typed table")
    parser.add_argument("release", help="visitor log CSV file or folder, with a header line")
    parser.add_argument("table", help="folder of the table; begun if it does not exist")
    parser.add_argument("--single-line", action="store_true",
                        help="no field holds a line break, so that many tasks can share a large file")
    args = parser.parse_args(argv)
    from quarry.session import build_session
    spark = build_session("visit-load")
    load_release(csv_scan(spark, args.release, multiline=not args.single_line), args.table)


if __name__ == "__main__":
    main()
