"""Reading and writing tables: Parquet sources, Avro landing, CSV, JDBC."""
