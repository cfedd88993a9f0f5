"""Output sinks: keyed Parquet tables, relational databases and search indexes."""
