"""Intermediate tables of a job, in a folder of its own under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir
from quarry.sources.files import delete_own_folder


#: Has Spark delete an execution's shuffle files at its end instead of at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


class WorkTables:
    """Writes a job's intermediate results and reads them back, which cuts their lineage.

    The tables lie in shared storage, so a lost executor costs no earlier step. A stored
    table needs its shuffles no more, so their files go as soon as it is written. ``drop``
    deletes tables of this run that nothing reads any more. Every table that a join broadcasts
    passes through Spark's driver; a job of many rounds can lower their size to ``broadcast_bytes``.
    """

    def __init__(self, spark: SparkSession, purpose: str, broadcast_bytes: int | None = None):
        self.spark = spark
        self.broadcast_bytes = broadcast_bytes
        self.root = fresh_dir(spark, purpose)
        self.paths: dict[int, str] = {}
        self.written = 0

    def keep(self, df: DataFrame, partitions: int | None = None) -> DataFrame:
        """Write ``df`` and return the stored table.

        With ``partitions``, every shuffle on the way deals its rows into so many tasks, however few
        bytes they hold: for steps that make many rows of each one they read.
        """
        self.written += 1
        path = f"{self.root}/t{self.written:05d}"
        settings = {SHUFFLE_CLEANUP: "true"}
        if partitions is not None:
            settings |= {SHUFFLE_PARTITIONS: str(partitions), COALESCE: "false"}
        if self.broadcast_bytes is not None:
            settings[BROADCAST_LIMIT] = str(self.broadcast_bytes)
        before = {name: self.spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            self.spark.conf.set(name, value)
        try:
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned."""
        for table in tables:
            path = self.paths.pop(id(table), None)
            if path is not None:
                delete_own_folder(self.spark, path, self.root)
