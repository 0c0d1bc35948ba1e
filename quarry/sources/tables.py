"""Access to the parquet tables a job reads, by folder and table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster's cores before CPU-heavy parsing.

    A small table stored as one file or row group is scanned by one task, which would
    then parse every line alone. When the scan has fewer partitions than the cluster
    has cores, the rows are redistributed round-robin; large inputs, which already
    scan in many tasks, are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the parquet table ``name`` as a file stream.

    A file stream must watch a folder, so the folder is watched with a glob that admits
    only this table's file or files (``name.parquet``, or a folder of that name).
    """
    reader = spark.readStream.schema(schema)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        reader = reader.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)
