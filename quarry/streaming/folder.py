"""Log files landing in a folder, exposed to SQL one micro-batch at a time.

The file source lists the folder on every trigger and reads files it has not read
before, including those already present when the job first starts; the list of
finished files is part of the checkpoint, so a restarted job does not reread them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def folder_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """A stream of the lines (``value``) of new text files in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def batch_sql(stream: DataFrame, view: str,
              handle: Callable[[SparkSession, int], None]):
    """Register every micro-batch as the SQL table ``view`` and call ``handle``.

    ``handle(session, batch_id)`` runs its SQL with ``session.sql``: the view lives in
    the batch's own session, not in the one that started the stream.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        handle(batch.sparkSession, batch_id)
    return stream.writeStream.foreachBatch(per_batch)
