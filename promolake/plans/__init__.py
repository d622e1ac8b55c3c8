"""Jobs that read the source tables from a folder and run operators end to end.

Every job takes a SparkSession and the folder holding the source tables (one
Parquet dataset per table) and returns a DataFrame.  Jobs that must write
(enriched Parquet, CSV exports, serving tables, landing batches) write below a
new folder under the session's shared checkpoint root.
"""
