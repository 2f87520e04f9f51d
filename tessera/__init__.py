"""tessera: market-data, reporting and streaming jobs written as Spark DataFrame plans.

Layout:

- ``tessera.functions``: column expressions (parsing, cleaning, small math).
- ``tessera.sources``: readers and writers (text, CSV, Parquet, JDBC, partition overwrite).
- ``tessera.operators``: reusable ``DataFrame -> DataFrame`` building blocks
  (time-series windows, as-of fill, latest-version filters, profiling, upserts).
- ``tessera.plans``: the domain jobs composed from them (ticks, banking, publications, ...).
- ``tessera.streaming``: Structured Streaming versions of the tick ingest and payment routing.
- ``tessera.jobs``: one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
