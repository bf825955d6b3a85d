"""stowline: move operational to-do records into a data lake with Spark.

The library ingests keyed event streams into raw and parsed tables, turns
database change events into current-state mirror tables, validates, reshapes,
updates and groups records in bulk, and moves them between JSON lines,
tab-separated dumps, Parquet tables and JDBC.  Every job is a DataFrame,
Spark SQL or Structured Streaming plan; nothing runs row by row in Python.

Layout:

* ``functions`` - column expressions (JSON codec, dates, message keys, text).
* ``sources`` / ``sinks`` - readers and writers for the stores.
* ``operators`` - ``DataFrame -> DataFrame`` transforms shared by batch and
  streaming jobs.
* ``streaming`` - Structured Streaming jobs.
* ``plans`` - end-to-end jobs over a folder of input tables, one per query.
"""

__version__ = "0.1.0"
