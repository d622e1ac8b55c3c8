"""Promotion sales analytics on Apache Spark.

The package lands a retail star schema (sales, promotion, store, calendar) in an
Avro landing zone, joins promoted sales to their dimensions, totals weekday and
weekend sales per region, promotion and month, publishes the result as CSV and
as a serving table, and answers reports over it.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming so that Catalyst plans the work.

Sub-packages:

* ``sources``   -- reading and writing tables: Parquet sources, the Avro landing
  zone with commit records, CSV export and bulk load, JDBC extraction.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame transformations (enrichment, the
  monthly split, reports, data quality, version handling, analytics).
* ``plans``     -- jobs that read the source tables from a folder and run
  operators end to end (loads, publishing, refresh, backfill).
* ``streaming`` -- Structured Streaming jobs over the sales stream.
"""

__version__ = "0.1.0"
