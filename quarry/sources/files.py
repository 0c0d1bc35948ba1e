"""CSV and text readers, and the text sinks the batch jobs write.

Paths may use any Hadoop file system scheme (``file:``, ``hdfs:``, ``s3a:``);
credentials come from the Hadoop configuration, never from the path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header line; every column is a nullable string.

    Quoted fields keep their commas, doubled quotes become one quote, leading and
    trailing spaces are kept, and empty fields are NULL. ``multiline`` allows line
    breaks inside quoted fields; it reads each file in one task, so keep large
    inputs split into many files (set it False for logs known to have no breaks).
    """
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", str(multiline).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, as ``value STRING``."""
    return spark.read.text(path)


def ranking_line(keys: Sequence[str], by: str = "n") -> Column:
    """The text form of one ranked key: ``([k1,k2,...],n)``, NULL written as ''.

    Values are not quoted or escaped, so a comma inside a name reads like a separator;
    the typed ranking DataFrames carry the unambiguous values.
    """
    joined = F.array_join(F.array(*[F.col(k) for k in keys]), ",", "")
    return F.concat(F.lit("(["), joined, F.lit("],"), F.col(by).cast("string"), F.lit(")"))


def id_line(column: str) -> Column:
    """The text form of a one-column row: ``[value]``."""
    return F.concat(F.lit("["), F.col(column).cast("string"), F.lit("]"))


def write_lines(lines: DataFrame, path: str, order_by: str | None = None,
                single_file: bool = False) -> None:
    """Write the single column ``line`` as a text folder; fail if the folder exists.

    ``single_file`` with ``order_by`` writes one file in that order; use it only for
    short outputs such as top-k rankings.
    """
    out = lines
    if single_file:
        out = out.coalesce(1)
    if order_by is not None:
        out = out.sortWithinPartitions(order_by)
    out.select("line").write.mode("errorifexists").text(path)


def delete_own_folder(spark: SparkSession, folder: str, owner_root: str) -> None:
    """Delete ``folder`` if it lies under ``owner_root``, a folder this run created.

    Used only for intermediate tables a job wrote itself; any other path is left alone.
    """
    if not folder.startswith(owner_root.rstrip("/") + "/"):
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
