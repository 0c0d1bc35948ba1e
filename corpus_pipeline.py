"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all the documents its predecessor
left and returns a DataFrame, which is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import mix_documents
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.quality import drop_poor_documents
from quarry.llm.sharding import shard_documents
from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables

STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_documents),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus made from the stored ``documents`` table."""
    tables = WorkTables(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        made = tables.keep(stage(spark, docs, tables_dir))
        tables.drop(docs)
        docs = made
    return docs
