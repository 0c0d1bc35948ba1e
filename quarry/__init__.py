"""quarry: Spark jobs for visit rankings, link-graph analysis and log streams.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``quarry.sources``   -- readers and writers (parquet tables, CSV, text, broker records, sinks)
* ``quarry.functions`` -- column expressions (text trimming, joining, the log patterns)
* ``quarry.operators`` -- reusable operators (counting, top-k, parsing, numbering, sketches)
* ``quarry.plans``     -- the batch jobs, one function of ``(spark, tables_dir)`` per query
* ``quarry.streaming`` -- Structured Streaming jobs sharing the batch parsing and aggregation code
"""

__version__ = "0.1.0"
