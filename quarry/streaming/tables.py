"""Tables that stream jobs write one micro-batch at a time.

``write_batch`` logs a batch's rows under ``folder/batch_id=N``, for ``read_batches`` to
combine. ``VersionedTable`` holds current values instead, such as one row per key: a batch
writes the next version of just those buckets of keys in which it changes a row.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.files import delete_own_folder
from quarry.sources.tables import is_folder

#: Batches whose versions stay: a reader may hold the one before the newest, and a replay starts from it.
KEPT_BATCHES = 2
#: Parts into which a table's keys are hashed. A table keeps the number it was begun with.
BUCKETS = 16


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Store a micro-batch's rows; a replayed batch replaces its earlier output."""
    batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All stored batches, with their ``batch_id``; empty (with ``schema``) before the first."""
    if not is_folder(spark, folder):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("long"))
    return spark.read.parquet(folder)


class VersionedTable:
    """A stored table whose rows each micro-batch replaces or merges, a bucket of keys at a time.

    A version is a folder of its own, named by batch and time of writing, with a subfolder for
    each bucket that the batch changed. A reader takes every bucket from the newest finished
    version that has it, so it never meets a half-written one. A replayed batch starts again from
    the versions before it and so changes nothing. Superseded buckets are deleted by the run that
    wrote them; the last ones of a stopped run stay.
    """

    def __init__(self, folder: str, buckets: int = BUCKETS):
        self.folder = folder
        self.buckets = buckets
        self.written: dict[int, list[tuple[int, str]]] = {}

    def _finished(self, spark: SparkSession) -> list[tuple[int, list[str]]]:
        """Batch number and bucket folders of every finished version, oldest first."""
        if not is_folder(spark, self.folder):
            return []
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        versions = sorted((status.getPath() for status in files.listStatus(path(self.folder))), key=lambda p: p.getName())
        return [(int(version.getName().split("-")[0]), [s.getPath().toString() for s in files.listStatus(version) if s.isDirectory()])
                for version in versions if files.exists(path(version, "_SUCCESS"))]

    def last_batch(self, spark: SparkSession) -> int:
        """The number of the last finished batch, -1 before the first."""
        return max((batch for batch, _ in self._finished(spark)), default=-1)

    def read(self, spark: SparkSession, schema: StructType | str, before: int | None = None,
             buckets: Collection[int] | None = None) -> DataFrame:
        """The current rows, or those before the batch ``before``; empty if there are none. Optionally of some buckets."""
        newest = {int(folder.rpartition("=")[2]): folder for batch, folders in self._finished(spark)
                  if before is None or batch < before for folder in folders}
        paths = [folder for bucket, folder in newest.items() if buckets is None or bucket in buckets]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def _write(self, table: DataFrame, batch_id: int, changed: Collection[int]) -> None:
        """Write ``table``, which has a column ``bucket``, and delete this run's superseded buckets."""
        version = os.path.join(self.folder, f"{batch_id:012d}-{time.time_ns():020d}")
        table.write.partitionBy("bucket").parquet(version)
        for bucket in changed:
            own = self.written.setdefault(bucket, [])
            own.append((batch_id, version))
            kept = sorted({batch for batch, _ in own})[-KEPT_BATCHES:]
            self.written[bucket] = [(batch, old) for batch, old in own if batch in kept]
            used = {old for versions in self.written.values() for _, old in versions}
            for batch, old in own:
                if batch not in kept:
                    unused = os.path.join(old, f"bucket={bucket}") if old in used else old
                    delete_own_folder(table.sparkSession, unused, self.folder)

    def replace(self, table: DataFrame, batch_id: int) -> None:
        """Write ``table`` as the whole table after ``batch_id``; for small tables, as it is a single bucket."""
        self._write(table.withColumn("bucket", F.lit(0)), batch_id, [0])

    def merge(self, rows: DataFrame, keys: Sequence[str], batch_id: int,
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store ``combine(stored, rows)`` for every bucket in which ``rows`` has a key; the others stay untouched."""
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")
        rows = rows.persist()
        try:
            changed = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
            if changed:
                stored = self.read(rows.sparkSession, rows.schema, before=batch_id, buckets=changed)
                combined = combine(stored, rows).withColumn("bucket", bucket)
                self._write(combined.hint("rebalance", F.col("bucket")), batch_id, changed)
        finally:
            rows.unpersist()

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Take in ``rows``, one per key, in place of the stored rows with their keys."""
        values = [c for c in rows.columns if c not in keys]

        def newest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
            both = stored.withColumn("_new", F.lit(0)).unionByName(fresh.withColumn("_new", F.lit(1)))
            return both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row")).select(*keys, "_row.*")

        self.merge(rows, keys, batch_id, newest)


def upsert_writer(folder: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the latest row of every key (update output mode)."""
    table = VersionedTable(folder)
    return lambda batch, batch_id: table.upsert(batch, keys, batch_id)


def current_rows(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The rows of a versioned table as of its last finished batch."""
    return VersionedTable(folder).read(spark, schema)
